"""Repeatable samples decided by a hash of seed and key, identical in any engine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.hashing import unit_hash


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose md5-derived unit hash of '<seed>:<key>' is below min(fraction, 1).

    Rows sharing a key share the decision; repeated rows stay repeated.
    """
    return df.where(unit_hash(key, seed) < F.lit(min(float(fraction), 1.0)))


def sample_about_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """About n rows: the fraction is n over the row count (a scalar, one count job)."""
    total = df.count()
    fraction = 1.0 if total == 0 else n / total
    return sample_fraction(df, key, fraction, seed)
