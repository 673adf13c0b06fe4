"""Mixing sources to target weights by fitting a subset sum to each source's word budget.

Per source, documents are counted by exact length. Whole passes over the source come first. The
remaining budget takes an equal share of every length, then a bounded knapsack over the lengths
that are left closes the gap. Seeded hashes choose which documents of a length are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import words
from cadenza.llm.tables import any_columns, documents, number_in_class, store

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEED = 11
#: Most words that the knapsack fits exactly, which bounds its memory.
GAP = 1 << 16

#: Water filling over one row per source: in the order of the level at which a source reaches its
#: cap, those below the common level stop at the cap and the others share the rest by weight.
TARGETS_SQL = """
WITH weighed AS (
  SELECT source, source_size, {cap} * source_size AS most,
         element_at(array({weights}), cast((row_number() OVER (ORDER BY source NULLS LAST) - 1) % {n} + 1 AS int)) AS weight
  FROM {sizes}
), levels AS (
  SELECT *, most / weight AS own_level,
         (sum(source_size) OVER () - coalesce(sum(most) OVER (ORDER BY most / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
           / sum(weight) OVER (ORDER BY most / weight, source ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS level
  FROM weighed
)
SELECT source, source_size,
       least(most, weight * coalesce(max(CASE WHEN own_level > level THEN level END) OVER (), max(own_level) OVER ())) AS target
FROM levels
"""


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [np.diff(words.word_spans(data, offsets)[2]) for _, _, data, offsets in words.chunks(batch.column("text"))]
        kept = [k for k, name in enumerate(batch.schema.names) if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(k) for k in kept], pa.array(np.concatenate(sizes or [np.zeros(0)]).astype(np.int64))],
            [*[batch.schema.names[k] for k in kept], "size"])


def closest_subset(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many of each length to take for the largest sum up to ``budget`` (bounded knapsack).

    Bit b of an integer says that the sum b can be reached. A count is split into powers of two;
    the search ends as soon as the budget itself is reached.
    """
    reached, steps, taken = 1, [], [0] * len(lengths)
    mask = (1 << (budget + 1)) - 1
    for k in sorted(range(len(lengths)), key=lambda k: lengths[k]):
        left, part = min(counts[k], budget // lengths[k]), 1
        while left and not reached >> budget & 1:
            n = min(part, left)
            steps.append((k, n, reached))
            reached |= reached << n * lengths[k] & mask
            left, part = left - n, part * 2
    total = reached.bit_length() - 1
    for k, n, before in reversed(steps):
        if not before >> total & 1:
            taken[k] += n
            total -= n * lengths[k]
    return taken


def _fit(group: pd.DataFrame) -> pd.DataFrame:
    """``whole`` passes over the source, and of each length ``extra`` documents once more."""
    group = group.sort_values("size", ignore_index=True)
    size, n = group["size"].to_numpy(), group["n"].to_numpy()
    total, target = int(group["source_size"][0]), float(group["target"][0])
    whole = min(int(target // total), MOST_REPEATS) if total else 0
    budget = round(target - whole * total)
    extra = np.array([int(c) * budget // total if total else 0 for c in n], np.int64)
    budget -= int((extra * size).sum())
    gap = min(2 * int(size[-1]), GAP)
    for k in range(len(size) - 1, -1, -1):  # long ones first, until a few lengths' worth is left
        if size[k] and budget > gap:
            more = min(int(n[k] - extra[k]), (budget - gap // 2) // int(size[k]))
            extra[k] += more
            budget -= more * int(size[k])
    if budget > gap:  # what is left over are documents of more than half the budget: one more at most
        fits = np.flatnonzero((size <= budget) & (extra < n) & (size > 0))
        if len(fits):
            extra[fits[-1]] += 1
            budget -= int(size[fits[-1]])
    use = np.flatnonzero(size > 0)
    if 0 < budget <= gap and len(use):
        extra[use] += closest_subset(size[use].tolist(), (n - extra)[use].tolist(), budget)
    return group.assign(whole=whole, extra=extra)[["source", "size", "source_size", "target", "whole", "extra"]]


def mix_sources(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",), weights: tuple[int, ...] = WEIGHTS,
                seed: int = SEED) -> DataFrame:
    """How often each document enters the mix: keys, source, size, source_size, target, copies, taken.

    ``docs`` needs the ``keys``, ``source`` and ``text``; other columns are ignored. A document's
    size is its number of words (null text: 0). Sources in code-point order, null last as a source
    of its own, have the repeating ``weights`` and share the size of all; a target stops at three
    times its source's size and the others share what it leaves. ``taken`` is size times copies,
    with at most three copies. The choice depends on keys and seed alone; equal rows may get
    different copies, as one set of rows the result stays the same. No documents, no rows.
    """
    measured = docs.select(*keys, F.col("source").cast("string").alias("source"), F.col("text").cast("binary").alias("text"))
    kept = measured.drop("text").schema.add("size", "long")
    sized = store(measured.mapInArrow(_measure, kept), "sizes")
    lengths = store(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "lengths")
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = docs.sparkSession.sql(TARGETS_SQL.format(sizes="{sizes}", cap=f"{MOST_REPEATS}D", n=len(weights), weights=", ".join(map(str, weights))), sizes=sizes)
    same = lengths["source"].eqNullSafe(targets["source"])
    fitted = (lengths.join(targets, same).select(lengths["source"], "size", "n", "source_size", "target")
              .groupBy("source").applyInPandas(_fit, "source string, size long, source_size long, target double, whole long, extra long"))
    plan = store(fitted, "fitted").withColumnsRenamed({"source": "_source", "size": "_size"})
    lots = sized.withColumn("_lot", F.xxhash64(F.lit(seed), *keys))
    ranked = number_in_class(lots, ["source", "size"], ["_lot", *keys])
    copies = F.col("whole") + (F.col("rank") < F.col("extra")).cast("long")
    return (ranked.join(plan, ranked["source"].eqNullSafe(plan["_source"]) & (ranked["size"] == plan["_size"]))
            .withColumn("copies", copies).withColumn("taken", F.col("size") * F.col("copies"))
            .select(*keys, "source", "size", "source_size", "target", "copies", "taken"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that their sources weigh 5, 2, 1, 5, 2, 1, ..."""
    return mix_sources(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")


@any_columns
def mix_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The given documents, each as often as the mix takes it. Documents without words, which
    weigh nothing, go."""
    keyed = docs.withColumn("_text", F.xxhash64("text", "source")).withColumn(
        "_nth", F.expr("row_number() OVER (PARTITION BY doc_id, _text ORDER BY lang)"))
    keys = ("doc_id", "_text", "_nth")
    chosen = mix_sources(keyed, keys).where("taken > 0").select(*[F.col(k).alias(f"_mix{k}") for k in keys], "copies")
    on = (keyed["doc_id"].eqNullSafe(chosen["_mixdoc_id"]) & (keyed["_text"] == chosen["_mix_text"]) & (keyed["_nth"] == chosen["_mix_nth"]))
    return (keyed.join(chosen, on).withColumn("_copy", F.explode(F.expr("sequence(1, copies)")))
            .select(*[keyed[c] for c in docs.columns]))
