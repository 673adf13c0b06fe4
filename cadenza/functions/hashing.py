"""Repeatable, engine-independent row selection keyed on text ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5('<seed>:<key>')."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)
