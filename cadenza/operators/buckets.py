"""Labelling rows by buckets: date segments, top categories and equal-width bins.

Each bucketing reads a handful of edges or values (bounded by the bucket count) and labels
rows with one projection; no join and no shuffle of the labelled table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def date_edges(df: DataFrame, date_col: str, n: int) -> list:
    """Edges d(i * s) for i < n and the last date, over the m sorted distinct dates, s = m // n."""
    dates = df.select(F.col(date_col).alias("d")).where(F.col("d").isNotNull()).distinct()
    m = dates.count()
    if m == 0:
        return []
    s = m // n
    wanted = sorted({i * s for i in range(n)} | {m - 1})
    # The window runs over the distinct dates only (one row per date), never the rows.
    pos = dates.select("d", (F.row_number().over(Window.orderBy("d")) - 1).alias("p"))
    found = {r["p"]: r["d"] for r in pos.where(F.col("p").isin(*wanted)).collect()}
    return [found[i * s] for i in range(n)] + [found[m - 1]]


def date_segments(df: DataFrame, date_col: str, n: int, out: str = "segment") -> DataFrame:
    """Label each row 'e_i - e_(i+1)' for the first i with e_i <= date < e_(i+1); rows
    matching none (the last date, or all rows when there are fewer dates than segments)
    take the last segment. Dates are written YYYY-MM-DD."""
    edges = date_edges(df, date_col, n)
    if not edges:
        return df.withColumn(out, F.lit(None).cast("string"))
    labels = [f"{edges[i].isoformat()} - {edges[i + 1].isoformat()}" for i in range(n)]
    d = F.col(date_col)
    expr: Column = F.when(d.isNotNull(), F.lit(labels[-1]))
    for i in range(n - 2, -1, -1):
        lo, hi = F.lit(edges[i]), F.lit(edges[i + 1])
        expr = F.when((d >= lo) & (d < hi), F.lit(labels[i])).otherwise(expr)
    return df.withColumn(out, expr)


def top_values(df: DataFrame, col: str, n: int) -> list:
    """The n most frequent non-null values, ties broken by the value ascending."""
    if n <= 0:
        return []
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return [r[col] for r in counts.orderBy(F.col("_n").desc(), F.col(col)).limit(n).collect()]


def top_categories(df: DataFrame, col: str, n: int, other: str = "Others", out: str = "bucket") -> DataFrame:
    """The n - 1 most frequent values keep their text; every other value becomes ``other``."""
    keep = top_values(df, col, n - 1)
    c = F.col(col)
    label = F.when(c.isNull(), F.lit(None).cast("string")).when(
        c.isin(*keep) if keep else F.lit(False), c.cast("string")).otherwise(F.lit(other))
    return df.withColumn(out, label)


def equal_width_edges(df: DataFrame, col: str, n: int) -> list[float] | None:
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if row["lo"] is None:
        return None
    lo, hi = float(row["lo"]), float(row["hi"])
    return [lo + i * (hi - lo) / n for i in range(n + 1)]


def equal_width_bins(df: DataFrame, col: str, n: int, out: str = "bin") -> DataFrame:
    """n bins of equal width from min to max, b_i <= v < b_(i+1); the maximum (and any value
    outside every bin) takes the last bin. Labels read '%.2f-%.2f'."""
    edges = equal_width_edges(df, col, n)
    if edges is None:
        return df.withColumn(out, F.lit(None).cast("string"))
    labels = [f"{edges[i]:.2f}-{edges[i + 1]:.2f}" for i in range(n)]
    v = F.col(col)
    expr: Column = F.when(v.isNotNull(), F.lit(labels[-1]))
    if edges[-1] > edges[0]:
        for i in range(n - 2, -1, -1):
            expr = F.when((v >= F.lit(edges[i])) & (v < F.lit(edges[i + 1])), F.lit(labels[i])).otherwise(expr)
    return df.withColumn(out, expr)


def typed_buckets(df: DataFrame, col: str, n: int) -> tuple[Column, Column]:
    """Bucket number (1 to n) and label of a column's values, by the column's type.

    Dates get segments of equally many distinct dates, numbers bins of equal width, and other
    values the n - 1 most frequent ones, most frequent first, then 'Others'. Edges and values are
    those of ``date_segments``, ``equal_width_bins`` and ``top_categories``. Nulls stay null.
    """
    kind, c = df.schema[col].dataType, F.col(col)
    if not isinstance(kind, (T.DateType, T.NumericType)):
        keep = top_values(df, col, n - 1)
        bucket = F.lit(n)
        for i, value in enumerate(keep, start=1):
            bucket = F.when(c == F.lit(value), i).otherwise(bucket)
        bucket = F.when(c.isNotNull(), bucket)
        return bucket, F.when(bucket < n, c.cast("string")).when(bucket == n, "Others")
    dated = isinstance(kind, T.DateType)
    edges = date_edges(df, col, n) if dated else equal_width_edges(df, col, n)
    if not edges:
        return F.lit(None).cast("int"), F.lit(None).cast("string")
    shown = [e.isoformat() if dated else f"{e:.2f}" for e in edges]
    bucket = F.lit(n)
    for i in range(n - 2, -1, -1):
        bucket = F.when((c >= F.lit(edges[i])) & (c < F.lit(edges[i + 1])), i + 1).otherwise(bucket)
    labels = F.array(*[F.lit(f"{a}{' - ' if dated else '-'}{b}") for a, b in zip(shown, shown[1:])])
    bucket = F.when(c.isNotNull(), bucket)
    return bucket, F.get(labels, bucket - 1)
