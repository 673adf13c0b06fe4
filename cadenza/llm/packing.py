"""Best-fit packing of tokenized documents into sequences of a fixed length.

Tokens are ids of a public tokenizer file. Best-fit decreasing runs over the number of pieces of
each length, not over pieces: a length has at most as many steps as there are groups of equally
filled sequences, so the plan depends on the sequence length alone, however many documents there
are. The pieces are then numbered within their length by many tasks and find their places in it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.tables import documents, number_in_class, store

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
KEPT_WORDS = 500_000
#: How byte-level vocabularies write a blank.
BLANK = "\u0120"


class Encoder:
    """Token ids of texts as little-endian 32-bit integers.

    The vocabulary never merges across a blank between two other characters, so the ids of what
    stands between blanks are looked up among those seen before. New words are encoded together
    and cut apart where a token starts with a blank. Texts with a special token, or with a blank
    next to white space on its right, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.starts = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.starts[[i for token, i in vocabulary.items() if token.startswith(BLANK)]] = True

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, new: list[str]) -> bool:
        """Adds the ids of words; false if the vocabulary does not keep them apart."""
        ids = self.whole(" " + " ".join(new))
        places = (4 * np.flatnonzero(self.starts[np.frombuffer(ids, "<u4")])).tolist()
        if len(places) != len(new):
            return False
        self.known.update(zip(new, (ids[i:j] for i, j in zip(places, [*places[1:], len(ids)]))))
        return True

    def __call__(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        known = self.known
        try:
            ids = [known[w] for w in rest]
        except KeyError:
            new = set(rest).difference(known)
            if any(not w or w[0].isspace() for w in new) or any(s in text for s in self.special):
                return self.whole(text)
            if len(known) > KEPT_WORDS:
                known.clear()
                new = set(rest)
            if not self.learn(list(new)):
                return self.whole(text)
            ids = [known[w] for w in rest]
        return self.whole(first) + b"".join(ids)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(tokenizer_json)


def _cut(tokenizer, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer.value), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                n, start = len(ids) // 4, 0
                for piece, stop in enumerate(range((n - 1) % size + 1, n + 1, size)):
                    rows.append((i, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            row, *values = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(values[0].astype(np.int32)), *map(pa.array, values[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


class TightestFit:
    """Open sequences by remaining capacity, in a segment tree over the capacities."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.used = [0] * (2 * self.leaves)
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]

    def _count(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.used[node] += by
            node //= 2

    def add(self, capacity: int, first: int, n: int) -> None:
        self.groups[capacity].append((first, n))
        self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Removes a group of the smallest capacity that holds ``length``: capacity, first, n."""
        node = length + self.leaves
        while not self.used[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, *self.groups[capacity].pop()


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing of ``counts`` pieces by length into sequences of ``size``.

    Rows (length, rank, sequence, each, offset): from number ``rank`` of its length on, pieces go
    ``each`` to a sequence, from ``sequence`` and ``offset`` on. After one piece is placed, its
    sequence is the tightest for the next of equal length while it has room, so a group of equal
    sequences is filled in one step with the same result as piece by piece.
    """
    tree, plan, opened = TightestFit(size), [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            found = tree.take(length)
            if not found:
                n = -(-left // (size // length))
                tree.add(size, opened, n)
                opened += n
                continue
            capacity, first, n = found
            each = capacity // length
            for sequences, pieces in ((min(n, left // each), each), (1, left % each)):
                if sequences and pieces and n and left >= pieces and (pieces == each or left < each):
                    plan.append((length, rank, first, pieces, size - capacity))
                    tree.add(capacity - pieces * length, first, sequences)
                    rank, left = rank + sequences * pieces, left - sequences * pieces
                    first, n = first + sequences, n - sequences
            if n:
                tree.add(capacity, first, n)
    return plan


def _place(plan: list[tuple[int, int, int, int, int]]):
    lengths, ranks, sequences, each, offsets = np.array(sorted(plan), np.int64).reshape(-1, 5).T
    keys = (lengths << 44) + ranks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (length << 44) + rank, "right") - 1
            step = rank - ranks[at]
            placed = sequences[at] + step // each[at], offsets[at] + step % each[at] * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, placed)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Places of all documents' tokens in sequences of at most ``size`` tokens.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored, null text is empty.
    A document is its ids followed by the end id. Longer ones are cut into whole sequences, but
    for the first piece. One row per piece: doc_id, piece, start, length, ids_crc32 (of its ids
    as unsigned little-endian 32-bit integers), sequence_id, offset. Repeated rows are packed as
    often as they occur; an empty table gives no rows. ``tokenizer_file`` defaults to the
    50,257-id byte-level file in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = store(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_cut(tokenizer, size), schema), "pieces")
    # at most one row per length up to `size`
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranked = number_in_class(pieces, ["length"], ["doc_id", "piece", "start", "ids_crc32"])
    return ranked.mapInArrow(_place(best_fit(counts, size)), f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(documents(spark, data_dir))


def pack_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The given documents packed into sequences of 1024 tokens."""
    return pack_documents(docs)
