"""The record before each record of the same key, in time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.versions import stored


def with_previous(df: DataFrame, by: str, order: Sequence[str], value: str, part: Column, name: str = "previous") -> DataFrame:
    """Adds ``name``: a struct with the ``value`` of the key's previous row, null for its first row.

    ``order`` must tell all rows of a key apart. ``part`` must never fall in that order, such as the
    day of a time: rows are ordered within a key's parts, and the last row of each part is handed
    on to the next one. So a key on very many rows is spread over many tasks.
    """
    own = Window.partitionBy(by, "_part").orderBy(*order)
    rows = df.withColumn("_part", part)
    inner = rows.withColumns({"_inner": F.lag(F.struct(value)).over(own), "_first": F.row_number().over(own) == 1})
    last = rows.groupBy(by, "_part").agg(F.max_by(F.struct(value), F.struct(*order)).alias("_last"))
    carried = last.select(by, "_part", F.lag("_last").over(Window.partitionBy(by).orderBy("_part")).alias("_carried"))
    return inner.join(carried, [by, "_part"]).select(
        *df.columns, F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_inner")).alias(name))


def in_parts(df: DataFrame, by: str, order: Sequence[str], name: str = "part", part_rows: int = 200_000) -> DataFrame:
    """Adds ``name``: the number of a row's part, where parts of about ``part_rows`` follow each other in
    the order of keys and times. So a key with very many rows at nearly the same time has several."""
    rows = stored(df, "records")
    parts = rows.count() // part_rows + 1
    return stored(rows.repartitionByRange(parts, by, *order).withColumn(name, F.spark_partition_id()), "records_in_parts")
