"""Drift of the typical track: period centroids, distances from them, distance bands, and
interrupted time-series effects of the year 2000 on the yearly band counts."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import config
from cadenza.operators import drift as T
from cadenza.operators import intervention as I
from cadenza.operators.breakpoints import trend_segments
from cadenza.operators.relational import top_n
from cadenza.plans.models import TrackModel, track_model
from cadenza.session import output_dir
from cadenza.sources.tables import read_period_events
from cadenza.sources.versions import replace_table, stored

log = logging.getLogger(__name__)


def _scores(model: TrackModel, keep=("id", "year")) -> DataFrame:
    return model.scores(keep)


def yearly_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    m = track_model(spark, data_dir)
    return T.centroids(_scores(m), "scores", "year", "cohort", k=m.pca.k)


def cumulative_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    m = track_model(spark, data_dir)
    return T.centroids(_scores(m), "scores", "year", "history", k=m.pca.k)


def recent_of(scores: DataFrame, k: int, window: int = config.CENTROID_WINDOW) -> DataFrame:
    return T.centroids(scores, "scores", "year", "recent", window=window, k=k)


def recent_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    m = track_model(spark, data_dir)
    return recent_of(_scores(m), m.pca.k)


def centroid_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trajectory(recent_centroids(spark, data_dir))


def centroid_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.movement(recent_centroids(spark, data_dir))


def distances_of(scores: DataFrame, k: int, window: int = config.CENTROID_WINDOW) -> DataFrame:
    """Rows whose year has a recent centroid, with their distance from it."""
    cents = stored(recent_of(scores, k, window), "centroids")
    return T.attach_distance(scores, cents, "scores", "year", k=k)


def track_centroid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = track_model(spark, data_dir)
    return distances_of(_scores(m), m.pca.k).select("id", "year", "distance")


def bins_of(distances: DataFrame) -> DataFrame:
    return T.distance_bins(distances, "distance", config.DISTANCE_WIDTH, config.DISTANCE_MIN)


def track_distance_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    m = track_model(spark, data_dir)
    return bins_of(distances_of(_scores(m), m.pca.k)).select(
        "id", "year", "distance", "bin_index", "distance_bin")


def distance_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = track_model(spark, data_dir)
    return T.bin_counts(bins_of(distances_of(_scores(m), m.pca.k)))


def most_typical_tracks(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    m = track_model(spark, data_dir)
    d = distances_of(_scores(m, ("id", "name", "artists", "year")), m.pca.k)
    ranked = top_n(d.where(F.col("distance").isNotNull()),
                   [F.col("distance"), F.col("id"), F.col("name")], n)
    return ranked.select("rank", "id", "name", "artists", "year", "distance")


def distance_quantiles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    m = track_model(spark, data_dir)
    return T.distance_quantiles(distances_of(_scores(m), m.pca.k))


# Interrupted time series over the distance bands.

def band_series(counts: DataFrame, max_bin: int = config.ITS_MAX_BIN) -> DataFrame:
    """(series, year, y) for bands 1..max_bin; years without a count are absent."""
    return counts.where(F.col("bin_index").between(1, max_bin)).select(
        F.col("bin_index").alias("series"), "year", F.col("track_count").cast("double").alias("y"))


def _band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = track_model(spark, data_dir)
    # Period-sized; stored so the several fits below do not recompute the whole chain.
    return stored(T.bin_counts(bins_of(distances_of(_scores(m), m.pca.k))), "band_counts")


def its_design(spark: SparkSession, data_dir: str) -> DataFrame:
    s = band_series(_band_counts(spark, data_dir))
    return I.its_design(s, I.Design())


def its_event_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    s = band_series(_band_counts(spark, data_dir))
    return I.its_event_values(s, read_period_events(spark, data_dir))


def its_fourier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    s = band_series(_band_counts(spark, data_dir))
    return I.its_fourier(s, I.Design())


def _designed(spark: SparkSession, data_dir: str, counts: DataFrame) -> tuple[DataFrame, I.Design]:
    design = I.Design()
    return I.full_design(band_series(counts), design, read_period_events(spark, data_dir)), design


def its_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    designed, design = _designed(spark, data_dir, _band_counts(spark, data_dir))
    return I.fit_coefficients(designed, design)


def its_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.effects(its_coefficients(spark, data_dir))


def _fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    designed, design = _designed(spark, data_dir, _band_counts(spark, data_dir))
    return I.fit_values(designed, design).withColumnRenamed("period", "year")


def its_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fitted(spark, data_dir).select("series", "year", "y", "fitted", "lower", "upper")


def its_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fitted(spark, data_dir).select("series", "year", "trend", "cycle", "events", "intervention")


def its_bayesian_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    designed, design = _designed(spark, data_dir, _band_counts(spark, data_dir))
    return I.fit_bayesian(designed, design)


def band_label(bin_index, width: float = config.DISTANCE_WIDTH):
    lo = bin_index * F.lit(width)
    hi = lo + F.lit(width)
    if float(width).is_integer():
        lo, hi = lo.cast("bigint"), hi.cast("bigint")
    return F.concat_ws(" - ", lo.cast("string"), hi.cast("string"))


@dataclass
class DriftResult:
    effects: DataFrame
    centroids: DataFrame
    trajectory: DataFrame
    movement: DataFrame
    distances: DataFrame
    counts: DataFrame
    fitted: DataFrame
    components: DataFrame


def run_drift(spark: SparkSession, data_dir: str, scores: DataFrame, k: int, out_dir: str) -> DriftResult:
    """Recent centroids, distances, band counts and the band fits from a scored table, each
    stored under ``out_dir`` in place of the earlier table."""
    store = lambda df, name: replace_table(df, f"{out_dir}/{name}")
    cents = store(recent_of(scores, k), "centroids")
    dist = store(T.attach_distance(scores, cents, "scores", "year", k=k).select("id", "year", "distance"), "distances")
    counts = store(T.bin_counts(bins_of(dist)), "counts")
    designed, design = _designed(spark, data_dir, counts)
    coefs = I.fit_coefficients(designed, design)
    wide = I.effects_wide(coefs)
    eff = wide.select(
        F.col("series").alias("bin_index"), band_label(F.col("series")).alias("distance_bin"),
        "n", "status", "level_change", "level_lower", "level_upper",
        "slope_change", "slope_lower", "slope_upper",
    )
    fitted = store(I.fit_values(designed, design).withColumnRenamed("period", "year"), "fitted")
    return DriftResult(
        store(eff, "effects"), cents, store(T.trajectory(cents), "trajectory"), store(T.movement(cents), "movement"), dist,
        counts, fitted.select("series", "year", "y", "fitted", "lower", "upper"),
        fitted.select("series", "year", "trend", "cycle", "events", "intervention"),
    )


def drift_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    m = track_model(spark, data_dir)
    return run_drift(spark, data_dir, _scores(m), m.pca.k, output_dir(spark, "drift_effects", data_dir)).effects


def bin_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks per release year (rows) and band of distance from the recent typical track (columns)."""
    return T.bin_pivot(_band_counts(spark, data_dir))


def drift_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The straight pieces into which each band's yearly counts fall, without assuming when they change."""
    return trend_segments(band_series(_band_counts(spark, data_dir))).withColumnRenamed("series", "bin_index")


def drift_placebo_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift model refitted with every year in place of 2000, to see whether 2000 stands out."""
    designed, design = _designed(spark, data_dir, _band_counts(spark, data_dir))
    return I.fit_placebos(designed, design).withColumnRenamed("series", "bin_index")
