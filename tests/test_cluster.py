"""Silhouette and k-means on hand-made and real inputs."""

import numpy as np
import pytest

from cadenza import config
from cadenza.plans import segments
from cadenza.session import output_dir
from cadenza.sources.versions import current_table


def test_reports_of_the_clusterings_can_be_read_back(spark, sf001):
    labelled = segments.track_kmeans(spark, sf001)
    centers = current_table(spark, output_dir(spark, "track_kmeans", sf001) + "/centers")
    assert sorted(r.cluster for r in centers.collect()) == [r.cluster for r in labelled.select("cluster").distinct().orderBy("cluster").collect()]
    sample = segments.pca_sample_by_cluster(spark, sf001).toPandas()
    ranges = current_table(spark, output_dir(spark, "pca_sample_by_cluster", sf001) + "/score_ranges").first()
    assert ranges["min_pc1"] == (sample["pc1"].min() if len(sample) else None)
