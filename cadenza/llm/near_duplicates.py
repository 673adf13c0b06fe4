"""Near-duplicate documents: banded MinHash candidates, verified batch by batch, then exactly.

Similarity is the Jaccard similarity of the documents' sets of word runs (shingles). Documents
that share a band of MinHash values are candidates. A candidate pair's signatures are compared
in batches: after each, the pair is dropped if, from a uniform prior, the posterior chance that
its similarity reaches the threshold has fallen below ``miss``. Survivors are confirmed on their
full shingle sets, and confirmed links give the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import words
from cadenza.llm.graph import connected_components
from cadenza.llm.tables import any_columns, documents, store

#: A pair at similarity 0.8 shares no band of 5 values among 30 with a chance of 7 in a million.
BANDS, ROWS = 30, 5
BATCH = 30
MISS = 1e-6
#: All pairs between groups are made in buckets of up to so many members; larger ones are compared
#: in blocks of so many documents.
SMALL_BUCKET, BLOCK = 32, 1024
_SEEDS = np.random.default_rng(77).integers(0, 1 << 32, (2, BANDS * ROWS), dtype=np.uint32)
_FLIP, _TIMES = _SEEDS[0][:, None], _SEEDS[1][:, None] | np.uint32(1)


def least_matches(percent: int, miss: float) -> list[int]:
    """For 1, 2, ... compared batches, the fewest equal values with which a pair stays."""

    def chance(m: int, n: int) -> float:
        # posterior Beta(m + 1, n - m + 1) above s: a binomial tail, by the beta-binomial identity
        s = percent / 100
        return sum(math.comb(n + 1, i) * s**i * (1 - s) ** (n + 1 - i) for i in range(m + 1))

    return [next(m for m in range(n + 1) if chance(m, n) >= miss) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]


def _signature(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(values), 512):
        np.minimum(least, ((values[None, k:k + 512] ^ _FLIP) * _TIMES).min(axis=1), out=least)
    return least


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in words.chunks(batch.column(1)):
                hashes, rows = words.word_hashes(data, offsets)
                sets = [words.shingles(hashes[rows[i]:rows[i + 1]], size) for i in range(hi - lo)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([words.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array([_signature(s).tobytes() for s in sets], pa.binary()),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in words.chunks(batch.column(1)):
                hashes, rows = words.word_hashes(data, offsets)
                sets = [np.sort(words.shingles(hashes[rows[i]:rows[i + 1]], size).view(np.int64)) for i in range(hi - lo)]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.ListArray.from_arrays(ends, np.concatenate(sets))],
                    ["doc", "shingles"])
    return run


def _matrix(column: pa.Array) -> np.ndarray:
    data, offsets = words.text_column(column)
    return data[offsets[0]:offsets[-1]].view(np.uint32).reshape(len(column), BANDS * ROWS)


def _band_hashes(signatures: np.ndarray) -> np.ndarray:
    values = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), values.shape[:2])
    for k in range(ROWS):
        total = words.mix(total + values[:, :, k])
    return total.view(np.int64)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _band_hashes(_matrix(batch.column(1)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.reshape(-1)), pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], ["bucket", "doc"])


def _promising(least: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = _matrix(batch.column(2)), _matrix(batch.column(3))
            alive, equal = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for k, most in enumerate(least):
                part = slice(k * BATCH, (k + 1) * BATCH)
                equal[alive] += (one[alive, part] == two[alive, part]).sum(axis=1)
                alive = alive[equal[alive] >= most]
            yield pa.RecordBatch.from_arrays([batch.column(k).take(pa.array(alive)) for k in (0, 1)], ["a", "b"])
    return run


def _links_between(least: list[int], percent: int):
    def run(key: tuple, outside: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        """One confirmed link from each outside document to every other group that it has in a block.

        Pairs that meet in several buckets are confirmed in that of their first common band."""
        links: list[tuple[int, int]] = []
        if len(outside) and len(members):
            one, two = (np.frombuffer(b"".join(x["signature"]), np.uint32).reshape(len(x), -1) for x in (outside, members))
            bands, own = _band_hashes(two), _band_hashes(one)
            docs, labels = members["doc"].to_numpy(), members["label"].to_numpy()
            sizes = members["shingles"].map(len).to_numpy()
            starts, every = np.cumsum(sizes) - sizes, np.concatenate(members["shingles"].to_numpy())
            for i, (doc, label, shingles) in enumerate(zip(outside["doc"], outside["label"], outside["shingles"])):
                alive, equal = np.flatnonzero(labels != label), np.zeros(len(docs), np.int64)
                for k, most in enumerate(least):
                    part = slice(k * BATCH, (k + 1) * BATCH)
                    equal[alive] += (two[alive, part] == one[i, part]).sum(axis=1)
                    alive = alive[equal[alive] >= most]
                common = bands[alive] == own[i]
                alive = alive[own[i][common.argmax(axis=1)] == key[0]]
                for group in np.unique(labels[alive]):
                    near = alive[labels[alive] == group]
                    for m in near[np.argsort(-equal[near], kind="stable")]:
                        theirs = every[starts[m]:starts[m] + sizes[m]]
                        place = np.minimum(np.searchsorted(shingles, theirs), len(shingles) - 1)
                        both = int((shingles[place] == theirs).sum())
                        if 100 * both >= percent * (len(shingles) + len(theirs) - both):
                            links.append((min(doc, docs[m]), max(doc, docs[m])))
                            break
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def _compare_blocks(outside: DataFrame, members: DataFrame, content: DataFrame, least: list[int], percent: int) -> DataFrame:
    """Confirmed links (a, b) between the groups of large buckets, found block by block."""
    ways = {"across": f"ceil((n_members - n_main) / {BLOCK})", "down": f"ceil(n_members / {BLOCK})"}

    def blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(content, "doc").selectExpr(
            "bucket AS cell", f"pmod(xxhash64(doc), {ways[own]}) AS {own}", f"explode(sequence(0L, {ways[other]} - 1)) AS {other}",
            "doc AS doc", "label AS label", "signature AS signature", "shingles AS shingles").groupBy("cell", "across", "down")

    return blocks(outside, "across", "down").cogroup(blocks(members, "down", "across")).applyInPandas(
        _links_between(least, percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80,
                          miss: float = MISS) -> DataFrame:
    """Groups of near copies: one row (doc_id, n_shingles, component_id, kept) per input row.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words are what
    stands between ASCII white space, A-Z lower-cased. Documents are linked if 100 times the
    shared shingles reach ``min_percent`` times all shingles of both; a document with fewer than
    ``shingle_words`` words has its whole sequence as one shingle. ``component_id`` is the
    smallest doc_id that links reach, ``kept`` says whether it is the row's own. Null, empty and
    blank texts have no shingles and no links. Rows with equal doc_id count as one document. A
    null doc_id is linked with nothing: its component is null and it is kept.

    Equal shingle sets are collapsed first. In each bucket the members are compared with one
    member, and those that this joins need no further comparison among each other. The rest is
    then compared with all members outside its group: pair by pair in small buckets, block by block
    in large ones, which give one link for each document and other group. So no link between groups
    is lost, and a bucket of thousands of near copies never makes all its pairs.
    """
    if BATCH * len(least := least_matches(min_percent, miss)) != BANDS * ROWS:
        raise ValueError("the batches must cover the signature")
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = store(text.mapInArrow(_sign(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, signature binary"), "signatures")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    key = ["set_a", "set_b", "n_shingles"]
    first = usable.groupBy(*key).agg(F.min("doc_id").alias("doc"), F.count("*").alias("n"))
    copies = usable.join(first.where("n > 1"), key).where("doc_id != doc").selectExpr("doc_id AS a", "doc AS b")
    unique = usable.select(F.col("doc_id").alias("doc"), *key, "signature").join(first.drop("n"), [*key, "doc"], "left_semi")
    unique = store(unique.select("doc", "set_a", "signature").dropDuplicates(["doc", "set_a"]), "unique")

    buckets = unique.select("doc", "signature").mapInArrow(_buckets, "bucket long, doc long")
    shared = buckets.groupBy("bucket").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low != high")
    members = store(buckets.join(shared.select("bucket"), "bucket"), "members")
    involved = members.select("doc").distinct()
    sets = store(text.withColumnRenamed("doc_id", "doc").join(involved, "doc", "left_semi")
                 .mapInArrow(_sets(shingle_words), "doc long, shingles array<long>"), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda df, name, value: df.select(F.col("doc").alias(name), F.col(value).alias(f"{name}_{value}"))
        likely = (pairs.join(side(unique, "a", "signature"), "a").join(side(unique, "b", "signature"), "b")
                  .select("a", "b", "a_signature", "b_signature").mapInArrow(_promising(least), "a long, b long").distinct())
        both = F.size(F.array_intersect("a_shingles", "b_shingles"))
        return store(likely.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
                     .where(100 * both >= min_percent * (F.size("a_shingles") + F.size("b_shingles") - both))
                     .select("a", "b"), "confirmed")

    ordered = ("least(doc, other) AS a", "greatest(doc, other) AS b")
    pivots = members.groupBy("bucket").agg(F.min("doc").alias("other"))
    tried = store(members.join(pivots, "bucket").where("doc != other").selectExpr(*ordered).distinct(), "pairs")
    links = confirmed(tried)

    def outside_pairs(most: int | None) -> tuple[DataFrame, DataFrame]:
        """Members of buckets with several groups, and those among them outside the largest group;
        of the small buckets, or of the others."""
        labelled = store(members.join(connected_components(links).withColumnRenamed("node", "doc"), "doc", "left")
                         .selectExpr("bucket", "doc", "coalesce(component, doc) AS label"), "labelled")
        largest = (labelled.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket")
                   .agg(F.max_by("label", "n").alias("main"), F.count("*").alias("labels"), F.sum("n").alias("n_members"), F.max("n").alias("n_main"))
                   .where(f"labels > 1 AND n_members {'<=' if most else '>'} {SMALL_BUCKET}"))
        mixed = labelled.join(largest, "bucket")
        return mixed, mixed.where("label != main")

    mixed, outside = outside_pairs(SMALL_BUCKET)
    rest = (mixed.join(outside.selectExpr("bucket", "doc AS other", "label AS other_label"), "bucket")
            .where("label != other_label").selectExpr(*ordered).distinct().join(tried, ["a", "b"], "left_anti"))
    links = store(links.unionByName(confirmed(rest)), "links")
    mixed, outside = outside_pairs(None)
    content = unique.select("doc", "signature").join(sets, "doc")
    links = links.unionByName(store(_compare_blocks(outside, mixed, content, least, min_percent), "links"))
    links = links.unionByName(copies)
    component = connected_components(links).withColumnRenamed("node", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(component, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents by their runs of four words."""
    return near_duplicate_groups(documents(spark, data_dir), shingle_words=4)


@any_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near copies (runs of five words, similarity 0.8): of each group the
    one with the smallest doc_id stays, once; rows without doc_id all stay."""
    gone = near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
