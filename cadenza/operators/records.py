"""Keyed records: the latest version of every key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str = "track_id", order: str = "fetched_at") -> DataFrame:
    """For every key the row with the greatest ``order`` value, all columns unchanged.

    One grouped ``max_by``, partially aggregated on every partition, so even a key that
    repeats on many rows sends one row per partition through the shuffle.
    """
    cols = [c for c in df.columns]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
    return latest.select("_r.*")
