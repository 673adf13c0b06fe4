"""Tables that the corpus operators share: inputs, written intermediates, numbering in classes."""

from __future__ import annotations

import uuid
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import work_root

#: Java pattern of what separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's shared folder and read back: later steps neither
    repeat the work nor depend on the executors that did it."""
    path = f"{work_root(df.sparkSession).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def any_columns(stage):
    """A pipeline stage that works whatever the columns besides doc_id, text, lang and source are
    called: they have neutral names while the stage runs. It must return the columns that it gets."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        own = ("doc_id", "text", "lang", "source")
        neutral = [c if c in own else f"column{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*neutral), data_dir).toDF(*docs.columns)

    return run


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: crc32 of the id as text, modulo ``folds`` (null id: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def number_in_class(df: DataFrame, keys: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... within each class of ``keys``, in an order that hashes fix.

    A class is split into slices by a hash of ``order``; rows are numbered within a slice and
    moved by the slices' running counts, so a class with a third of all rows is still numbered
    by many tasks. Equal rows take neighbouring numbers. ``df`` is read twice.
    """
    slices = 1024
    df = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    same = lambda a, b: [a[k].eqNullSafe(b[f"_{k}"]) for k in [*keys, "_slice"]]
    counts = df.groupBy(*keys, "_slice").agg(F.count("*").alias("_n"))
    before = f"sum(_n) over (partition by {', '.join(keys)} order by _slice rows between unbounded preceding and 1 preceding)"
    starts = counts.select(*[F.col(k).alias(f"_{k}") for k in [*keys, "_slice"]],
                           F.coalesce(F.expr(before), F.lit(0)).alias("_before"))
    place = f"row_number() over (partition by {', '.join([*keys, '_slice'])} order by {', '.join(order)})"
    ranked = df.withColumn("_row", F.expr(place) - 1)
    on = same(ranked, starts)
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    return (ranked.join(starts, cond)
            .withColumn(name, (F.col("_row") + F.col("_before")).cast("long"))
            .select(*[c for c in df.columns if c != "_slice"], name))
