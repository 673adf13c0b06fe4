"""The texts that a good part of all rows hold, from summaries of bounded size.

Every task keeps ``counters`` texts of each column with their counts. When there are more, the count
of the first one too many is taken off all of them and those left with nothing go (Misra and Gries,
1982). No count falls short by more than rows / counters, and added-up summaries keep that bound.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trimmed(counts: Counter, counters: int) -> Counter:
    """At most ``counters`` of the counts, all lowered by the largest one that goes."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return Counter({text: n - cut for text, n in counts.items() if n > cut})


def _summaries(names: list[str], counters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, rows = {name: Counter() for name in names}, 0
        for batch in batches:
            rows += batch.num_rows
            for name, column in zip(names, batch.columns):
                found = pc.value_counts(column.drop_null())
                kept[name].update(dict(zip(found.field("values").to_pylist(), found.field("counts").to_pylist())))
                kept[name] = trimmed(kept[name], counters)
        out = [(name, text, n) for name in names for text, n in kept[name].items()] + [(name, None, rows) for name in names]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.string(), pa.string(), pa.int64()))],
                                         ["column_name", "text", "n"])

    return run


def frequent_texts(df: DataFrame, share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Rows (column_name, frequent) for text columns: the sorted texts on at least ``share`` of all rows.

    All of these are listed, and none on fewer than ``share`` less 1 / ``counters`` of the rows.
    Columns without such a text have no row."""
    parts = df.mapInArrow(_summaries(df.columns, counters), "column_name string, text string, n long")
    counts = parts.groupBy("column_name", "text").agg(F.sum("n").alias("n"))
    rows = counts.where("text IS NULL").select("column_name", F.col("n").alias("rows"))
    held = counts.where("text IS NOT NULL").join(rows, "column_name").where(F.col("n") >= (share - 1 / counters) * F.col("rows"))
    return held.groupBy("column_name").agg(F.array_sort(F.collect_list("text")).alias("frequent"))
