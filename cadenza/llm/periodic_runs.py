"""Stretches of text that repeat themselves at once, such as a phrase said over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are the same) and
at least REPEATS * q words (SHORTEST words or more) that no neighbouring word extends.

Periods are searched octave by octave. For the periods q from P to 2P - 1, boundaries stand every
P words. A run matches itself q words later over at least three blocks of P words, so it holds the
whole blocks after two neighbouring boundaries. Each tile of an octave looks up, for all its
boundaries, the periods whose Z value (how many words from the boundary on recur q words later)
reaches P, and extends the outermost ones by their exact Z values, forwards and backwards. Tiles
reach into each other, so what one tile sees of a run touches what the next one sees; the pieces
meet by document and period, and are joined there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm import words
from cadenza.llm.tables import store

REPEATS, SHORTEST = 4, 6
#: Words of a tile, or so many blocks of its octave if these are longer.
TILE_WORDS, TILE_BLOCKS = 1 << 16, 16
_VALUES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PIECES = "array<struct<period:bigint,first:bigint,last:bigint>>"


class _Sequence:
    """Word hashes of several documents in a row, each closed by a value of its own, so that no
    match crosses documents."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, before = words.word_spans(data, offsets)
        self.counts = np.diff(before)
        self.begins = before[:-1] + np.arange(len(self.counts))
        sums = words.prefix_hash(data, _VALUES)
        hashes = words.mix((sums[ends] - sums[starts]) * words.powers(len(data) + 1)[1][starts])
        self.size = len(hashes) + len(self.counts)
        values = words.mix(np.arange(self.size, dtype=np.uint64) + np.uint64(0x5DEECE66D))
        values[np.arange(len(hashes)) + np.repeat(np.arange(len(self.counts)), self.counts)] = hashes
        up, self.down = words.powers(self.size + 1)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def block(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the ``length`` values from each position on."""
        return (self.sums[at + length] - self.sums[at]) * self.down[at]

    def reach(self, at: np.ndarray, period: np.ndarray, most: int, back: bool) -> np.ndarray:
        """How many values from ``at`` on (or before it) recur ``period`` later, ``most`` (a power
        of two) at most."""
        found, step = np.zeros(len(at), np.int64), most
        while step:
            lo = at - found - step if back else at + found
            fits = (found + step <= most) & (lo >= 0) & (lo + period + step <= self.size)
            lo = np.where(fits, lo, 0)
            other = np.where(fits, lo + period, 0)
            found += step * (fits & (self.block(lo, step) == self.block(other, step)))
            step //= 2
        return found

    def tile(self, lo: int, hi: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Periods of one octave (``size`` and longer) with the stretches that recur so much later,
        as seen from the boundaries in [lo, hi): period, first position, end."""
        top = min(hi + 2 * size, self.size - size + 1)
        hashes = self.block(np.arange(lo, max(lo, top)), size)
        rows = -(-len(hashes) // size)
        table = np.zeros(rows * size, np.uint64)
        table[:len(hashes)] = hashes
        table = table.reshape(rows, size)
        edge, shift = np.nonzero(table[1:] == table[:-1, :1])
        inside = edge < (hi - lo) // size
        edge, shift = edge[inside], shift[inside]
        order = np.lexsort((edge, shift))
        edge, shift = edge[order], shift[order]
        new = np.ones(len(edge), bool)
        new[1:] = (shift[1:] != shift[:-1]) | (edge[1:] != edge[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(edge))[:len(first)] - 1
        period = shift[first] + size
        begin, end = lo + edge[first] * size, lo + (edge[last] + 1) * size
        # a run that lies in this tile alone has the blocks after two boundaries at least
        open_end = (begin == lo) | (end >= hi)
        keep = open_end | (last > first)
        period, begin, end, open_end = period[keep], begin[keep], end[keep], open_end[keep]
        begin, end = begin - self.reach(begin, period, size, True), end + self.reach(end, period, size, False)
        keep = open_end | (end - begin + period >= np.maximum(SHORTEST, REPEATS * period))
        return period[keep], begin[keep], end[keep]

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Number of each piece's document, ascending; its period, first word and end."""
        found, size = [np.zeros((3, 0), np.int64)], 1
        while max(SHORTEST, REPEATS * size) <= self.counts.max(initial=0):
            span = max(TILE_WORDS, TILE_BLOCKS * size)
            for lo in range(0, self.size, span):
                found.append(np.stack(self.tile(lo, lo + span, size)))
            size *= 2
        period, begin, end = np.concatenate(found, axis=1)
        row = np.searchsorted(self.begins, begin, "right") - 1
        order = np.argsort(row, kind="stable")
        row = row[order]
        return row, np.stack([period[order], begin[order] - self.begins[row], end[order] - self.begins[row]])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each document's pieces (null without any) to its words joined by one blank."""
    for batch in batches:
        column = batch.column(1)
        for lo, hi, data, offsets in words.chunks(column):
            row, pieces = _Sequence(data, offsets).pieces()
            ends = np.searchsorted(row, np.arange(hi - lo + 1)).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(x) for x in pieces], ["period", "first", "last"])
            listed = pa.ListArray.from_arrays(pa.array(ends, mask=np.append(np.diff(ends) == 0, False)), fields)
            texts = [b" ".join(bytes(data[a:b]).split()) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), pa.array(texts, pa.binary()).cast(pa.string()), listed],
                ["doc_id", "text", "pieces"])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves of each run only its first period."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if runs:
                parts = text.split(" ")
                edges = np.zeros(len(parts) + 1, np.int64)
                for run in runs:
                    edges[run["start"] + run["period"]] += 1
                    edges[run["start"] + run["length"]] -= 1
                text = " ".join([parts[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), batch.column(2)],
                                         ["doc_id", "text", "runs"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text without repetitions, and runs, an array of (start,
    period, length) in words, by start and period.

    Words are what stands between ASCII white space; the text returned has one blank between them,
    and of every run only its first period. Null text counts as empty and gives empty text without
    runs. Repeated and null ids are separate documents; an empty table gives an empty one; other
    columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    searched = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _search, f"doc_id {kind}, text string, pieces {_PIECES}")
    plain = searched.where("pieces IS NULL")
    found = store(searched.where("pieces IS NOT NULL").withColumn("number", F.monotonically_increasing_id()), "pieces")

    own = Window.partitionBy("number", "period").orderBy("first", "last")
    before = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    joined = (found.select("number", F.inline("pieces"))
              .withColumn("new", F.when(F.col("first") <= before, 0).otherwise(1))
              .withColumn("stretch", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("number", "period", "stretch").agg(F.min("first").alias("start"), F.max("last").alias("last")))
    # a stretch that has a period has its multiples too: the smallest one counts
    runs = (joined.withColumn("length", F.col("last") - F.col("start") + F.col("period"))
            .where(F.col("length") >= F.greatest(F.lit(SHORTEST), REPEATS * F.col("period")))
            .groupBy("number", "start", "length").agg(F.min("period").alias("period"))
            .groupBy("number").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))
    schema = f"doc_id {kind}, text string, runs array<struct<start:bigint,period:bigint,length:bigint>>"
    none = F.array().cast("array<struct<start:bigint,period:bigint,length:bigint>>")
    collapsed = found.select("number", "doc_id", "text").join(runs, "number", "left").select(
        "doc_id", "text", F.coalesce("runs", none).alias("runs")).mapInArrow(_without_repeats, schema)
    return plain.select("doc_id", "text", none.alias("runs")).unionByName(collapsed)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (start, length, period and how often the
    period fits, in thousandths; nulls without a run), and digests of all runs and of the text
    that :func:`collapse_runs` leaves."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.col("longest")
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-top["start"]).alias("start"), top["length"].alias("length"),
        (-top["period"]).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
