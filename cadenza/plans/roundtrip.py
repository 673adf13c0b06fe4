"""CSV text round trips of the raw tables, and the drift analyses of stored segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza import config
from cadenza.operators import drift as T
from cadenza.operators.drift import vector_width
from cadenza.plans.drift import bins_of, run_drift
from cadenza.plans.segments import current_segments
from cadenza.session import new_run_dir, output_dir
from cadenza.sources import schemas
from cadenza.sources.csv import read_csv, write_csv
from cadenza.sources.tables import read_genre_tracks, read_tracks
from cadenza.sources.versions import replace_table


def tracks_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'tracks_csv')}/tracks_csv"
    write_csv(read_tracks(spark, data_dir), path)
    return read_csv(spark, path, schemas.RAW_TRACKS)


def genre_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'genre_csv')}/genre_tracks_csv"
    write_csv(read_genre_tracks(spark, data_dir), path)
    return read_csv(spark, path, schemas.GENRE_TRACKS)


def drift_effects_from_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift effects computed from the stored segmented table's scores, not recomputed ones."""
    seg = current_segments(spark, data_dir)
    scores = seg.table.select("id", "year", "scores")
    out = output_dir(spark, "drift_effects_from_segments", data_dir)
    return run_drift(spark, data_dir, scores, vector_width(scores, "scores"), out).effects


def segment_drift_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks per cluster, year and band of distance from the cluster's own recent centroid, to see
    whether the segments drift differently. The centroids are stored beside."""
    table = current_segments(spark, data_dir).table.select("cluster", "year", "scores")
    k = vector_width(table, "scores")
    cents = replace_table(T.centroids(table, "scores", "year", "recent", config.CENTROID_WINDOW, k, by=["cluster"]),
                          f"{output_dir(spark, 'segment_drift_by_cluster', data_dir)}/centroids")
    return T.bin_counts(bins_of(T.attach_distance(table, cents, "scores", "year", k=k, by=["cluster"])), by=["cluster"])


# Reference SQL (DuckDB): a round trip returns its input unchanged.
TRACKS_CSV_ROUNDTRIP_SQL = "SELECT * FROM tracks"
GENRE_CSV_ROUNDTRIP_SQL = "SELECT * FROM genre_tracks"
