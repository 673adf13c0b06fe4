"""Period centroids, their movement, and each item's distance from its period's centroid.

Centroids come from one grouped aggregate of per-period sums and counts; the cumulative and
moving forms are range windows over that period-sized table, never over the entity rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def vector_width(df: DataFrame, vector_col: str) -> int:
    row = df.select(F.size(vector_col).alias("k")).where(F.col("k") >= 0).first()
    return int(row["k"]) if row else 0


def period_sums(df: DataFrame, vector_col: str, period: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Rows and element sums per period and group (partially aggregated on every partition)."""
    v = F.col(vector_col)
    return df.groupBy(*by, period).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(v[i]).alias(f"_s{i}") for i in range(k)]
    )


def centroids(df: DataFrame, vector_col: str, period: str = "year", mode: str = "cohort",
              window: int = 2, k: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Mean vector per period, within each group of the columns ``by``.

    ``cohort``: rows of the period. ``history``: rows up to and including the period.
    ``recent``: rows with period in [p - window, p] by value; the first ``window`` distinct
    periods give no row. Means are over rows (sums over counts), not of period means.
    """
    if mode not in ("cohort", "history", "recent"):
        raise ValueError(f"unknown centroid mode {mode!r}")
    k = vector_width(df, vector_col) if k is None else k
    sums = period_sums(df, vector_col, period, k, by)
    ordered = Window.partitionBy(*by).orderBy(period)
    names = ["n"] + [f"_s{i}" for i in range(k)]
    if mode == "cohort":
        acc = sums
    else:
        frame = (ordered.rangeBetween(Window.unboundedPreceding, 0) if mode == "history"
                 else ordered.rangeBetween(-window, 0))
        acc = sums.select(*by, period, *[F.sum(c).over(frame).alias(c) for c in names],
                          F.row_number().over(ordered).alias("_pos"))
        if mode == "recent":
            acc = acc.where(F.col("_pos") > window)
    return acc.select(
        *by, period, F.col("n").cast("bigint").alias("n"),
        F.array(*[(F.col(f"_s{i}") / F.col("n")).alias(f"c{i}") for i in range(k)]).alias("centroid"),
    )


def trajectory(cents: DataFrame, period: str = "year") -> DataFrame:
    """First two centroid elements with time scaled to 0..1 over the centroid periods."""
    w = Window.partitionBy()
    lo, hi = F.min(period).over(w), F.max(period).over(w)
    return cents.select(
        period,
        F.try_element_at("centroid", F.lit(1)).alias("x"),
        F.try_element_at("centroid", F.lit(2)).alias("y"),
        F.when(hi != lo, (F.col(period) - lo) / (hi - lo)).cast("double").alias("t"),
    )


def movement(cents: DataFrame, period: str = "year") -> DataFrame:
    """Change of the centroid since the previous centroid period, in every element."""
    w = Window.orderBy(period)
    prev = cents.select(
        period, F.lag(period).over(w).alias("prev_year"), "centroid",
        F.lag("centroid").over(w).alias("_prev"),
    ).where(F.col("prev_year").isNotNull())
    delta = F.zip_with("centroid", "_prev", lambda a, b: a - b)
    return prev.select(period, "prev_year", delta.alias("delta")).withColumn(
        "step", F.sqrt(F.aggregate("delta", F.lit(0.0), lambda acc, x: acc + x * x))
    )


def _distance(a: Column, b: Column, k: int) -> Column:
    total = None
    for i in range(k):
        d = F.try_element_at(a, F.lit(i + 1)) - F.try_element_at(b, F.lit(i + 1))
        total = d * d if total is None else total + d * d
    return F.when((F.size(a) == k) & (F.size(b) == k), F.sqrt(total))


def attach_distance(df: DataFrame, cents: DataFrame, vector_col: str, period: str = "year",
                    k: int | None = None, out: str = "distance", by: Sequence[str] = ()) -> DataFrame:
    """Rows whose period has a centroid, with their Euclidean distance from it.

    The centroid table is period-sized. Given as a stored table, its size in bytes is known and
    Spark broadcasts it, so a period holding a third of all rows never concentrates on one task.
    """
    k = vector_width(df, vector_col) if k is None else k
    joined = df.join(cents.select(*by, period, F.col("centroid").alias("_centroid")), [*by, period], "inner")
    return joined.withColumn(out, _distance(F.col(vector_col), F.col("_centroid"), k)).drop("_centroid")


def distance_bins(df: DataFrame, distance: str = "distance", width: float = 1.0,
                  min_distance: float = 1.0) -> DataFrame:
    """Rows with distance >= min_distance in bands of the given width, labelled 'lo - hi'."""
    d = F.col(distance)
    kept = df.where(d.isNotNull() & ~F.isnan(d) & (d >= F.lit(min_distance)))
    idx = F.floor(d / F.lit(float(width))).cast("int")
    lo = F.col("bin_index") * F.lit(width)
    hi = lo + F.lit(width)
    if float(width).is_integer():
        lo, hi = lo.cast("bigint"), hi.cast("bigint")
    return kept.withColumn("bin_index", idx).withColumn(
        "distance_bin", F.concat_ws(" - ", lo.cast("string"), hi.cast("string"))
    )


def bin_counts(binned: DataFrame, period: str = "year", by: Sequence[str] = ()) -> DataFrame:
    """Rows per (period, band), within each group of the columns ``by``."""
    return binned.groupBy(*by, period, "bin_index", "distance_bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("track_count")
    )


def bin_pivot(counts: DataFrame, period: str = "year", first: int = 1, last: int = 8,
              fill_zero: bool = False) -> DataFrame:
    """One row per period and one column per band, bin_1 to bin_8, in the order of the bands.

    Bands outside ``first`` to ``last`` are left out, and periods that have no other. A band
    without rows in a period is null, or 0 with ``fill_zero``.
    """
    bands = list(range(first, last + 1))
    wide = (counts.where(F.col("bin_index").between(first, last)).groupBy(period)
            .pivot("bin_index", bands).agg(F.sum("track_count")))
    cell = lambda b: F.coalesce(F.col(str(b)), F.lit(0)) if fill_zero else F.col(str(b))
    return wide.select(period, *[cell(b).cast("bigint").alias(f"bin_{b}") for b in bands])


def distance_quantiles(df: DataFrame, distance: str = "distance", period: str = "year",
                       accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of distance per period (rank error
    at most n / accuracy), from mergeable sketches."""
    d = F.col(distance)
    q = F.percentile_approx(d, F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        df.where(d.isNotNull())
        .groupBy(period)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select(period, "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"))
    )
