"""Feature vectors, scaling, PCA and SVD of the clean tracks, and the SVD outlier report."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import config
from cadenza.operators import clean as C
from cadenza.plans import cleaning
from cadenza.operators import decompose as D
from cadenza.operators.relational import top_n
from cadenza.operators.sampling import sample_about_n, sample_fraction
from cadenza.operators.features import assemble_features, feature_moments, features_expr
from cadenza.functions.vectors import dot_literal
from cadenza.plans.models import TrackModel, scale_expr_from_columns, track_model
from cadenza.session import output_dir
from cadenza.sources.tables import read_tracks
from cadenza.sources.versions import current_table, replace_table, stored

log = logging.getLogger(__name__)


def track_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_features(C.clean_tracks(read_tracks(spark, data_dir)))


def scaled_track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_model(spark, data_dir).scaled()


def track_pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.pca_spectrum(spark, track_model(spark, data_dir).pca)


def track_pca_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.pca_k(spark, track_model(spark, data_dir).pca)


def track_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_model(spark, data_dir).scores()


def track_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    pca = track_model(spark, data_dir).pca
    return D.loadings(spark, config.FEATURE_COLUMNS, pca.vectors, pca.k)


def track_svd_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.svd_spectrum(spark, track_model(spark, data_dir).svd)


def track_svd_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.svd_k(spark, track_model(spark, data_dir).svd)


def track_svd_u(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_model(spark, data_dir).svd_u()


def track_svd_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    svd = track_model(spark, data_dir).svd
    return D.loadings(spark, config.FEATURE_COLUMNS, svd.vectors, svd.k)


def track_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = C.clean_tracks(read_tracks(spark, data_dir))
    return sample_fraction(clean, "id", 0.1, config.SAMPLE_SEED)


def track_sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = C.clean_tracks(read_tracks(spark, data_dir))
    return sample_about_n(clean, "id", 1000, config.SAMPLE_SEED)


def svd_score_sample(model: TrackModel, n: int = 1000, seed: int = config.SAMPLE_SEED) -> DataFrame:
    sample = sample_about_n(model.clean, "id", n, seed)
    scaled = sample.select("id", scale_expr_from_columns(model.moments).alias("scaled"))
    return scaled.select(
        "id",
        D.svd_score_expr("scaled", model.svd, 1).alias("score1"),
        D.svd_score_expr("scaled", model.svd, 2).alias("score2"),
    )


def svd_outliers(model: TrackModel, cutoff: float = 7.5, side: str = "below", n: int = 10) -> DataFrame:
    """The n rows with the lowest first SVD score among those beyond the cut-off."""
    keep = ("id", "name", "artists", "year")
    scored = model.scaled(keep).select(*keep, D.svd_score_expr("scaled", model.svd, 1).alias("score1"))
    cut = F.col("score1") < cutoff if side == "below" else F.col("score1") > cutoff
    ranked = top_n(scored.where(cut), [F.col("score1"), F.col("id"), F.col("name")], n)
    return ranked.select("rank", "id", "name", "artists", "year", "score1")


def track_svd_score_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return svd_score_sample(track_model(spark, data_dir))


def track_svd_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return svd_outliers(track_model(spark, data_dir))


@dataclass
class SVDReport:
    outliers: DataFrame
    spectrum: DataFrame
    loadings: DataFrame
    score_sample: DataFrame


def run_svd_report(spark: SparkSession, data_dir: str) -> SVDReport:
    """Truncated SVD of the scaled features: outliers, spectrum, loadings and a
    score sample, each stored in place of the earlier table."""
    model = track_model(spark, data_dir)
    svd = model.svd
    log.info("svd rank %d reaches %.4f of the energy", svd.k, svd.cumulative[svd.k - 1])
    out = output_dir(spark, "svd_outlier_report", data_dir)
    return SVDReport(
        replace_table(svd_outliers(model), f"{out}/outliers"),
        replace_table(D.svd_spectrum(spark, svd), f"{out}/spectrum"),
        replace_table(D.loadings(spark, config.FEATURE_COLUMNS, svd.vectors, svd.k), f"{out}/loadings"),
        replace_table(svd_score_sample(model), f"{out}/score_sample"),
    )


def svd_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_svd_report(spark, data_dir).outliers


def early_model_fit_by_year(spark: SparkSession, data_dir: str, before: int = 2000,
                            threshold: float = config.VARIANCE_THRESHOLD) -> DataFrame:
    """How much of each year's variation a model of the tracks before ``before`` leaves unexplained.

    Means, deviations and principal components of the early tracks are stored, and all tracks are
    scored with the stored model: ``unexplained`` is the share of the squared standardised
    features outside the first components that reach the threshold. A year that rises above the
    early ones has sounds that the early tracks did not."""
    clean = stored(C.clean_tracks(read_tracks(spark, data_dir)).select("year", *config.FEATURE_COLUMNS), "clean_tracks")
    early = clean.where(F.col("year") < before)
    if early.limit(2).count() < 2:
        return spark.createDataFrame([], "year int, n bigint, unexplained double")
    moments = feature_moments(early.select(features_expr().alias("features")), "features", config.FEATURE_COLUMNS)
    pca = D.fit_pca(moments, threshold)
    out = f"{output_dir(spark, 'early_model', data_dir)}/model"
    rows = [(i, name, float(moments.mean[i]), float(moments.sd[i]), pca.k, [float(w) for w in pca.vectors[i]])
            for i, name in enumerate(config.FEATURE_COLUMNS)]
    replace_table(spark.createDataFrame(rows, "place int, feature string, mean double, deviation double, k int, weights array<double>"), out)
    model = current_table(spark, out).orderBy("place").collect()  # one row per feature
    z = F.array(*[(F.col(r["feature"]) - r["mean"]) / r["deviation"] if r["deviation"] > 0 else F.lit(0.0) for r in model])
    scored = clean.select("year", z.alias("z"))
    squares = lambda terms: sum((t * t for t in terms), F.lit(0.0))
    rest = squares(dot_literal("z", [r["weights"][j] for r in model]) for j in range(model[0]["k"], len(model)))
    whole = squares(F.col("z")[i] for i in range(len(model)))
    return scored.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum(rest).alias("u"), F.sum(whole).alias("t")).select(
        "year", "n", F.when(F.col("t") > 0, F.col("u") / F.col("t")).alias("unexplained"))


# Reference SQL (DuckDB) for the jobs that plain SQL can state.

_FEATURES = ["energy", "loudness", "danceability", "valence", "tempo", "time_signature",
             "acousticness", "instrumentalness", "mode", "duration", "key", "speechiness"]
_CLEAN_SQL = cleaning.CLEAN_TRACKS_SQL

TRACK_FEATURE_VECTORS_SQL = f"SELECT id, year, [{', '.join(_FEATURES)}] AS features FROM ({_CLEAN_SQL})"

SCALED_TRACK_FEATURES_SQL = (
    f"WITH c AS ({_CLEAN_SQL}), s AS (SELECT "
    + ", ".join(f"stddev_samp({f}) AS sd_{f}" for f in _FEATURES)
    + " FROM c) SELECT id, year, ["
    + ", ".join(f"CASE WHEN sd_{f} > 0 THEN {f} / sd_{f} ELSE 0.0 END" for f in _FEATURES)
    + "] AS scaled FROM c, s"
)

_HASH_SQL = "(('0x' || substr(md5('42:' || id), 1, 8))::UBIGINT / 4294967296.0)"

TRACK_SAMPLE_SQL = f"SELECT * FROM ({_CLEAN_SQL}) WHERE {_HASH_SQL} < 0.1"

TRACK_SAMPLE_N_SQL = (f"WITH c AS ({_CLEAN_SQL}) SELECT c.* FROM c, (SELECT COUNT(*) AS n FROM c) t "
                      f"WHERE {_HASH_SQL} < least(1.0, 1000.0 / t.n)")
