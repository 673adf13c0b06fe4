"""Repeated runs of lines: a suffix array over line ids, by distributed prefix doubling.

Suffixes of the documents' line sequences are ranked by their first line, then by their first 2,
4, ... lines: within a rank, the rank of the suffix that starts that many lines later decides. A
rank at depth 2**k is an interval of suffixes whose common prefix has 2**k lines or more. Two
overlapping ranks name a run of any length, and so the interval of all its copies, of which the
first stays. Longer repeated runs are unions of the shortest ones that count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.columns import let, text_words
from cadenza.llm.tables import any_columns, documents, store

MIN_WORDS = 5


def _ahead(value: str, by: int) -> Column:
    """The value of the line ``by`` lines later (or earlier, if negative) in the same document; null
    if there is none, or one up to there occurs nowhere else."""
    order = Window.partitionBy("doc_id").orderBy("line")
    return F.when(F.lead("line", by).over(order) == F.col("line") + by, F.lead(value, by).over(order))


def rank_suffixes(lines: DataFrame, depth: int) -> DataFrame:
    """Adds r0, r1, ... to rows (doc_id, line, id): the suffix's rank by its first 1, 2, ..., 2**depth lines.

    A rank is the number of smaller suffixes. Suffixes are first counted by pairs of ranks, and
    these counts are added up within a rank, so no task sorts all copies of a frequent line.
    """
    slices = lines.groupBy("id").agg(F.count("*").alias("n")).withColumn("slice", F.shiftright("id", 54))
    before = slices.groupBy("slice").agg(F.sum("n").alias("all")).selectExpr("slice", "sum(all) OVER (ORDER BY slice) - all AS before")
    first = slices.join(before, "slice").selectExpr("id", "before + sum(n) OVER (PARTITION BY slice ORDER BY id) - n AS r0")
    ranked = store(lines.join(first, "id"), "ranks")
    for k in range(depth):
        pairs = ranked.withColumn("next", F.coalesce(_ahead(f"r{k}", 1 << k), F.lit(-1)))
        counts = pairs.groupBy(f"r{k}", "next").agg(F.count("*").alias("n"))
        refined = counts.selectExpr(f"r{k}", "next", f"r{k} + sum(n) OVER (PARTITION BY r{k} ORDER BY next) - n AS r{k + 1}")
        ranked = store(pairs.join(refined, [f"r{k}", "next"]).drop("next"), "ranks")
    return ranked


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to delete: rows (doc_id, lines), the places of a document's lines, counted from 0.

    ``docs`` needs ``doc_id`` and ``text``. A run of lines with at least ``min_words`` words is
    deleted where it also starts earlier: in a document with a smaller doc_id, or further up.
    Blank lines count for nothing and stay. Rows with equal doc_id are taken for one document of
    which the copies are equally early. Rows with null text or doc_id have no lines to delete.
    """
    split = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "text"))
    filled = split.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        "doc_id", "place", F.xxhash64("text").alias("id"), F.least(F.size(text_words(F.col("text"))), F.lit(min_words)).alias("words"))
    filled = store(filled.distinct(), "lines")
    often = filled.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    numbered = filled.selectExpr("doc_id", "place", "id", "words", "row_number() OVER (PARTITION BY doc_id ORDER BY place) AS line")
    depth = max(min_words.bit_length() - 1, 0)
    ranked = rank_suffixes(numbered.join(often, "id", "left_semi"), depth)

    def shortest(sign: int) -> Column:
        """Fewest lines from here on (or up to here) with enough words, all of them repeated."""
        total, runs = F.col("words"), []
        for n in range(1, min_words + 1):
            runs.append(F.when(total >= min_words, n))
            total = total + F.col(f"words{sign * n}") if n < min_words else total
        return F.coalesce(*runs)

    near = [sign * n for sign in (1, -1) for n in range(1, min_words)]
    ranked = ranked.select("*", *[_ahead("words", by).alias(f"words{by}") for by in near])
    ends = ranked.withColumn("ahead", shortest(1)).withColumn("back", shortest(-1))
    runs = ends.selectExpr("doc_id", "explode(array(struct(line AS line, ahead AS n), struct(line - back + 1 AS line, back AS n))) AS run").selectExpr("doc_id", "run.*").where("n IS NOT NULL").distinct()
    names = ranked.select("doc_id", "line", F.array(*[f"r{k}" for k in range(depth + 1)]).alias("ranks"))
    runs = runs.withColumn("k", F.floor(F.log2("n")).cast("int")).withColumn("last", F.expr("line + n - shiftleft(1, k)"))
    runs = (runs.join(names, ["doc_id", "line"]).withColumn("head", F.expr("ranks[k]")).drop("ranks")
            .join(names.withColumnRenamed("line", "last"), ["doc_id", "last"]).withColumn("tail", F.expr("ranks[k]")).drop("ranks"))
    runs = store(runs.select("doc_id", "line", "n", "head", "tail"), "runs")
    first = runs.groupBy("n", "head", "tail").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = runs.join(first, ["n", "head", "tail"]).where("struct(doc_id, line) > first")
    covered = later.select("doc_id", F.explode(F.expr("sequence(line, line + n - 1)")).alias("line")).distinct()
    return covered.join(numbered.select("doc_id", "line", "place"), ["doc_id", "line"]).groupBy("doc_id").agg(F.sort_array(F.collect_list("place")).alias("lines"))


def drop_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All rows of ``docs`` with their columns, repeated lines deleted from ``text`` (see
    repeated_lines), and ``_deleted``, the number of deleted lines."""
    gone = repeated_lines(docs, min_words).select(F.col("doc_id").alias("_doc"), "lines")
    text = docs["text"]
    places = F.array_except(F.sequence(F.lit(0), F.size(F.split(text, "\n")) - 1), F.col("lines"))
    left = let(F.split(text, "\n"), lambda all_lines: F.array_join(F.transform(places, lambda i: F.get(all_lines, i)), "\n"))
    joined = docs.join(gone, docs["doc_id"] == gone["_doc"], "left")
    return joined.select(*[F.when(F.col("lines").isNull(), text).otherwise(left).alias("text") if c == "text" else docs[c] for c in docs.columns],
                         F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("_deleted"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated runs of lines, and how many lines went."""
    return drop_lines(documents(spark, data_dir)).select("doc_id", F.col("_deleted").alias("n_deleted"), "text")


@any_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without repeated runs of lines; those that this leaves blank go."""
    left = drop_lines(docs).where((F.col("_deleted") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*docs.columns)
