"""Repeated passages: every byte covered by a long string that also starts earlier is removed.

Each string of LENGTH bytes points to the smallest hash among its shorter grams, its anchor, so
equal strings have equal anchors wherever they stand. Neighbouring strings with a common anchor
form a stretch. Equal stretches are settled at once: the first stays. Where different stretches
share an anchor, the suffixes of their first copies are sorted block by block, and strings that
are equal stand side by side there.

A passage in very many documents gives its outer anchors a different stretch in each. Such a group
is divided before it is sorted: its strings are halved by their place around the anchor, and each
half is grouped by the bytes that all its strings hold. Equal strings stay together, stretches that
differ only outside the half become equal and are settled, and what stands alone goes. This is
repeated until every group is small, at the latest when a part is one string long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import words
from cadenza.llm.suffixes import sort_suffixes
from cadenza.llm.tables import documents, store

LENGTH, GRAM = 100, 32
#: About so many stretches are sorted together.
BLOCK_STRETCHES = 3000
#: Groups with more different stretches are divided before they are sorted.
CROWDED = 256
_VALUES = np.random.default_rng(41).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in words.chunks(batch.column(1)):
            if len(data) < LENGTH:
                continue
            sums, down = words.prefix_hash(data, _VALUES), words.powers(len(data) + 1)[1]
            grams = words.mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(sums) - GRAM])
            bits = np.uint64(len(grams).bit_length())
            least, span, width = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64), 1, LENGTH - GRAM + 1
            while span < width:
                move = min(span, width - span)
                least, span = np.minimum(least[:-move], least[move:]), span + move
            anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            row = np.repeat(np.arange(hi - lo), np.diff(offsets))[:len(anchors)]
            whole = np.arange(len(anchors)) + LENGTH <= offsets[1:][row]
            new = np.ones(len(anchors), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
            start = np.flatnonzero(new)
            n = np.diff(np.append(start, len(anchors)))
            start, n = start[whole[start]], n[whole[start]]
            content = words.mix((sums[start + n + LENGTH - 1] - sums[start]) * down[start] + n.astype(np.uint64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(lo, hi - lo).take(pa.array(row[start])), pa.array(start - offsets[row[start]]), pa.array(n.astype(np.int32)),
                pa.array(grams[anchors[start]].view(np.int64)), pa.array((anchors[start] - start).astype(np.int32)),
                pa.array(content.view(np.int64))], ["doc_id", "start", "n", "anchor", "at", "content"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each document's wanted stretches."""
    for batch in batches:
        for doc, text, wanted in zip(batch.column(0), batch.column(1), batch.column(2)):
            text, wanted = text.as_py(), wanted.as_py()
            column = lambda name, kind: pa.array([w[name] for w in wanted], kind)
            yield pa.RecordBatch.from_arrays([
                pa.array([doc.as_py()] * len(wanted), pa.int64()), column("start", pa.int64()), column("n", pa.int32()),
                column("anchor", pa.int64()), column("at", pa.int32()), column("crowded", pa.bool_()),
                pa.array([text[w["start"]:w["start"] + w["n"] + LENGTH - 1] for w in wanted], pa.binary())],
                ["doc_id", "start", "n", "anchor", "at", "crowded", "bytes"])


def _hashed(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each piece begins in the joined pieces, and of every string within one: its piece, place and hash."""
    sizes = np.array([len(b) for b in pieces], np.int64)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum(sizes)
    of = np.repeat(np.arange(len(sizes)), sizes)
    places = np.flatnonzero(np.arange(len(data)) + LENGTH <= ends[of])
    sums = words.prefix_hash(data, _VALUES)
    hashes = words.mix((sums[places + LENGTH] - sums[places]) * words.powers(len(data) + 1)[1][places])
    return ends - sizes, of[places], places, hashes


def _trimmed(block: pd.DataFrame) -> pd.DataFrame:
    """The stretches from their first to their last string whose hash occurs twice in the block."""
    begin, of, places, hashes = _hashed(list(block["bytes"]))
    _, kind, count = np.unique(hashes, return_inverse=True, return_counts=True)
    of, places = of[count[kind] > 1], places[count[kind] > 1]
    kept, first = np.unique(of, return_index=True)
    last = np.append(first[1:], len(places))[:len(kept)] - 1
    lo, hi = places[first] - begin[kept], places[last] - begin[kept] + LENGTH
    rows = block.iloc[kept]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "start": rows["start"].to_numpy() + lo,
                         "bytes": [b[i:j] for b, i, j in zip(rows["bytes"], lo, hi)]})


def _later_copies(block: pd.DataFrame) -> pd.DataFrame:
    """Runs of strings in a block of stretches that also start earlier in the corpus."""
    block = _trimmed(block)
    if not len(block):
        return pd.DataFrame({"doc_id": [], "start": [], "n": []})
    text, order = sort_suffixes(list(block["bytes"]))
    sizes = block["bytes"].map(len).to_numpy()
    first = np.cumsum(sizes + 1) - sizes - 1
    places = np.array(order)
    of = np.searchsorted(first, places, "right") - 1
    fits = places - first[of] + LENGTH <= sizes[of]
    places, of = places[fits], of[fits]
    docs, starts = block["doc_id"].to_numpy()[of], block["start"].to_numpy()[of] + places - first[of]
    strings = [text[i:i + LENGTH] for i in places.tolist()]
    # neighbours with a common prefix of the whole length belong to one interval
    interval = np.cumsum([0, *(a != b for a, b in zip(strings, strings[1:]))]) if strings else np.zeros(0, np.int64)
    sort = np.lexsort((starts, docs, interval))
    docs, starts, interval = docs[sort], starts[sort], interval[sort]
    head = np.searchsorted(interval, interval)
    later = (docs != docs[head]) | (starts != starts[head])
    docs, starts = (x[later] for x in (docs, starts))
    sort = np.lexsort((starts, docs))
    docs, starts = docs[sort], starts[sort]
    new = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + 1))[:len(docs)])
    ends = np.append(new[1:], len(docs))[:len(new)] - 1
    return pd.DataFrame({"doc_id": docs[new], "start": starts[new], "n": (starts[ends] - starts[new] + 1).astype(np.int32)})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts, counts in zip(batch.column(1), batch.column(2), batch.column(3)):
            text = text.as_py() or b""
            edges = np.zeros(len(text) + 1, np.int64)
            if starts.is_valid:
                starts = starts.values.to_numpy()
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + counts.values.to_numpy() + LENGTH - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            left = np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(text), len(text) - len(left), spans, left))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], pa.array([r[3] for r in rows], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _divided(crowded: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Later copies found while dividing (doc_id, start, n), small groups left to sort (doc_id,
    start, bytes, anchor: a key of the group) and the number of their rows.

    ``crowded`` has the bytes of different stretches, their number of strings n and how far the
    anchor stands from their start. Strings are told by how far the anchor stands from theirs."""
    widest = LENGTH - GRAM
    copies, small, rows = [], [], 0
    parts = crowded.select("*", F.explode(F.array(*[F.struct(F.lit(a).alias("near"), F.lit(b).alias("far"))
                                                    for a, b in _halves(0, widest)])).alias("part"))
    while True:
        # a part holds the strings from place ``lo`` to ``hi`` of the stretch; all have the core in common
        held = parts.select("doc_id", "start", "n", "anchor", "at", "bytes", "part.near", "part.far").withColumns({
            "lo": F.greatest(F.col("at") - F.col("far"), F.lit(0)), "hi": F.least(F.col("at") - F.col("near"), F.col("n") - 1)}).where("lo <= hi")
        held = held.selectExpr(
            "doc_id", "start + lo AS start", "hi - lo + 1 AS n", "at - lo AS at", "near", "far", f"substring(bytes, lo + 1, hi - lo + {LENGTH}) AS bytes",
            f"xxhash64(anchor, near, substring(bytes, at - near + 1, {LENGTH} - far + near)) AS anchor")
        held = held.withColumn("content", F.xxhash64("bytes", "at"))
        firsts = store(held.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "n", "at", "near", "far", "bytes")).alias("first"),
                                                             F.count("*").alias("copies")), "part_firsts")
        again = firsts.where("copies > 1").select("anchor", "content", F.col("first.doc_id").alias("doc"), F.col("first.start").alias("place"))
        copies.append(held.drop("bytes").join(again, ["anchor", "content"]).where("struct(doc_id, start) > struct(doc, place)").select("doc_id", "start", "n"))
        several = store(firsts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "part_kinds")
        left = firsts.select("anchor", "first.*").join(several, "anchor")
        small.append(left.where(F.col("kinds") <= CROWDED).select("doc_id", "start", "bytes", "anchor"))
        sizes = several.agg(F.sum(F.when(F.col("kinds") <= CROWDED, F.col("kinds"))).alias("small"), F.max("kinds").alias("most")).first()
        rows += sizes["small"] or 0
        if (sizes["most"] or 0) <= CROWDED:
            union = lambda frames: reduce(DataFrame.unionByName, frames)
            return union(copies), union(small), rows
        middle = F.floor((F.col("near") + F.col("far")) / 2).cast("int")
        halves = F.array(F.struct("near", middle.alias("far")), F.struct((middle + 1).alias("near"), "far"))
        parts = left.where(F.col("kinds") > CROWDED).drop("kinds").select("*", F.explode(halves).alias("part")).drop("near", "far")


def _halves(near: int, far: int) -> list[tuple[int, int]]:
    middle = (near + far) // 2
    return [(near, middle), (middle + 1, far)]


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Every text without the bytes that a string of 100 bytes repeats: one row per input row.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A string is repeated
    if it starts earlier too: in a smaller doc_id, or further up in the same one. Strings never
    cross documents and are judged on the input. Gives doc_id, n_bytes, n_removed, n_spans and
    ``kept``, the bytes that remain. Null text is empty. Rows with equal doc_id count as equally
    early; rows without doc_id keep all and repeat nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    known = texts.where("doc_id IS NOT NULL AND length(text) >= 100")
    stretches = store(known.mapInArrow(_stretches, "doc_id long, start long, n int, anchor long, at int, content long"), "stretches")
    # counts are stored before they are joined, so that the join may split an anchor over tasks
    common = store(stretches.groupBy("anchor").agg(F.count("*").alias("copies")).where("copies > 1").select("anchor"), "common")
    shared = store(stretches.join(common, "anchor"), "shared")
    firsts = store(shared.groupBy("anchor", "content", "n").agg(F.min(F.struct("doc_id", "start", "at")).alias("first")), "firsts")
    later = shared.join(firsts, ["anchor", "content", "n"]).where("struct(doc_id, start, at) > first").select("doc_id", "start", "n")
    several = store(firsts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "several")
    unsettled = store(firsts.join(several, "anchor").select("first.*", "n", "anchor", (F.col("kinds") > CROWDED).alias("crowded")), "unsettled")
    wanted = unsettled.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "anchor", "at", "crowded")).alias("wanted"))
    pieces = store(known.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        _cut, "doc_id long, start long, n int, anchor long, at int, crowded boolean, bytes binary"), "pieces")
    copies, small, rows = _divided(pieces.where("crowded").drop("crowded"))
    blocks = (unsettled.where("NOT crowded").count() + rows) // BLOCK_STRETCHES + 1
    small = small.unionByName(pieces.where("NOT crowded").select("doc_id", "start", "bytes", "anchor"))
    sorted_out = (small.groupBy(F.pmod("anchor", F.lit(blocks)).alias("block"))
                  .applyInPandas(_later_copies, "doc_id long, start long, n int"))
    marks = (store(later.unionByName(sorted_out).unionByName(copies), "marks").groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts")))
    return texts.join(marks, "doc_id", "left").select("doc_id", "text", "starts", "counts").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    return remove_repeated_bytes(documents(spark, data_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
