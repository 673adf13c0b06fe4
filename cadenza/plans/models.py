"""The fitted track model shared by the decomposition, clustering and drift jobs.

One aggregate pass over the clean rows gives the moments; the scaler, the PCA and the SVD
are all derived from them on the driver (12 x 12 values). Scores are column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import config
from cadenza.operators import clean as C
from cadenza.operators.decompose import PCAFit, SVDFit, fit_pca, fit_svd, pca_scores_expr, svd_u_expr
from cadenza.functions.vectors import pinned
from cadenza.operators.features import Moments, feature_moments, features_expr
from cadenza.sources.tables import read_tracks
from cadenza.sources.versions import stored


@dataclass
class TrackModel:
    clean: DataFrame
    moments: Moments
    pca: PCAFit
    svd: SVDFit

    def vectors(self, keep=("id", "year")) -> DataFrame:
        """Clean rows with their unscaled feature array."""
        return self.clean.select(*keep, features_expr().alias("features"))

    def scaled(self, keep=("id", "year"), center: bool = False) -> DataFrame:
        """Clean rows with their features in standard deviations, from 0 or from the mean."""
        return self.clean.select(*keep, scale_expr_from_columns(self.moments, center).alias("scaled"))

    def scores(self, keep=("id", "year"), k: int | None = None) -> DataFrame:
        """Clean rows with the first k PCA scores (k from the threshold rule by default)."""
        return self.scaled(keep).select(*keep, pinned(pca_scores_expr("scaled", self.pca, k)).alias("scores"))

    def svd_u(self, keep=("id", "year")) -> DataFrame:
        return self.scaled(keep).select(*keep, svd_u_expr("scaled", self.svd).alias("u"))


def scale_expr_from_columns(m: Moments, center: bool = False):
    """Each feature, less its mean if ``center``, over its deviation; 0 if that is 0."""
    value = lambda c, mean: F.col(c).cast("double") - F.lit(float(mean)) if center else F.col(c).cast("double")
    return F.array(*[value(c, mean) / F.lit(float(s)) if s > 0 else F.lit(0.0)
                     for c, s, mean in zip(config.FEATURE_COLUMNS, m.sd, m.mean)])


def fit_track_model(clean: DataFrame, threshold: float = config.VARIANCE_THRESHOLD,
                    max_k: int = config.SVD_MAX_K) -> TrackModel:
    feats = clean.select(features_expr().alias("features"))
    m = feature_moments(feats, "features", config.FEATURE_COLUMNS)
    return TrackModel(clean, m, fit_pca(m, threshold), fit_svd(m, threshold, max_k))


def track_model(spark: SparkSession, data_dir: str) -> TrackModel:
    """Clean the raw tracks and fit the model on them.

    The typed rows are written once, so that later passes read only the columns they need instead
    of parsing the raw text again."""
    return fit_track_model(stored(C.clean_tracks(read_tracks(spark, data_dir)), "clean_tracks"))

