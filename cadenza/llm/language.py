"""Language of texts by error-correcting output codes.

Every known language has a codeword of bits. For each bit a linear classifier over byte trigrams
tells the languages whose bit is set from the others. A text gets the language whose codeword
costs the least, summing over the bits a loss that weighs how sure each classifier is, so that a
few wrong bits do no harm. A close second makes the result ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import words
from cadenza.llm.tables import documents, fold

BUCKET_BITS = 12
#: Profiles of so many texts are held at a time.
PROFILE_ROWS = 1024
#: At most so many labelled documents of each language are learned from, chosen by a hash.
LEARNED_PER_LANGUAGE = 250
RIDGE = 0.02
UNKNOWN = "und"
#: Bytes as the classifiers see them: lower-case letters, bytes of longer characters, else blank.
_FOLDED = np.full(256, 32, np.uint32)
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def trigram_profiles(column: pa.Array) -> Iterator[np.ndarray]:
    """Square roots of the hashed trigram shares of each text, so that every row has length 1."""
    for lo, hi, data, offsets in words.chunks(column):
        b = _FOLDED[data]
        codes = ((b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS) if len(b) > 2 else b[:0]
        for first in range(0, hi - lo, PROFILE_ROWS):
            counts = np.zeros((min(PROFILE_ROWS, hi - lo - first), 1 << BUCKET_BITS), np.float32)
            for i in range(len(counts)):
                start, end = offsets[first + i:first + i + 2]
                counts[i] = np.bincount(codes[start:max(start, end - 2)], minlength=1 << BUCKET_BITS)
            yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 per language: all ways to split up to five languages, else of many
    random codes the one whose closest rows differ most."""
    if n <= 5:
        splits = np.arange(1, 1 << max(0, n - 1))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    draw, best = np.random.default_rng(5), (-1, None)
    for _ in range(50):
        code = draw.choice([-1.0, 1.0], (n, int(np.ceil(10 * np.log2(n)))))
        code = code[:, np.abs(code.sum(axis=0)) < n]
        apart = code.shape[1] - (code @ code.T - 2 * code.shape[1] * np.eye(n)).max()
        best = max(best, (apart, code), key=lambda x: x[0])
    return best[1]


@dataclass
class LanguageModel:
    """Languages, their codewords, and a column of trigram weights for each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def decode(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its share of the belief, and whether the second comes close."""
        margins = np.clip(profiles @ self.weights, -2, 2)
        losses = np.exp(-margins[:, None, :] * self.code[None]).sum(axis=2)
        belief = np.exp(losses.min(axis=1, keepdims=True) - losses)
        belief /= belief.sum(axis=1, keepdims=True)
        best = belief.argmax(axis=1)
        top = np.sort(belief, axis=1)
        return best, top[:, -1], (top[:, -2] > top[:, -1] / 2 if len(self.languages) > 1 else np.zeros(len(top), bool))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [p.astype("<f2").tobytes() for part in trigram_profiles(batch.column(1)) for p in part]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "profile"])


def learn_languages(docs: DataFrame, per_language: int = LEARNED_PER_LANGUAGE) -> LanguageModel:
    """A model from rows (doc_id, text, lang), of each language up to ``per_language`` documents;
    rows without language or letters teach nothing."""
    ranked = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).selectExpr(
        "doc_id", "lang", "row_number() OVER (PARTITION BY lang ORDER BY xxhash64(doc_id), doc_id) AS place")
    chosen = ranked.where(F.col("place") <= per_language).select("doc_id", "lang").distinct()
    rows = (docs.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("lang", F.col("text").cast("binary"))
            .mapInArrow(_profile, "lang string, profile binary").toPandas())
    languages = sorted(rows["lang"].unique())
    code = codewords(len(languages))
    if not len(rows):
        return LanguageModel([], code, np.zeros((1 << BUCKET_BITS, code.shape[1])))
    x = np.frombuffer(b"".join(rows["profile"]), "<f2").reshape(len(rows), -1).astype(np.float64)
    of = rows["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    share = 1 / np.bincount(of)[of] * len(rows) / len(languages)
    # ridge regression of the bits in its dual form: one system of as many unknowns as documents
    dual = np.linalg.solve(x @ x.T + np.diag(RIDGE * len(rows) / 100 / share), code[of])
    return LanguageModel(languages, code, x.T @ dual)


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, object)
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = [model.decode(p) for p in trigram_profiles(batch.column("text"))]
            best, score, close = (np.concatenate(x) for x in zip(*parts))
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.where(lettered, names[best], UNKNOWN), pa.string()),
                 pa.array(np.where(lettered, score, 0.0)), pa.array(close & lettered)],
                ["doc_id", "lang_pred", "score", "ambiguous"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: one row (doc_id, lang_pred, score, ambiguous) per input row.

    ``docs`` needs ``doc_id`` (long) and ``text``; nothing else is read. A null text or one without
    a letter is "und" with score 0, as is every text if the model knows no language.
    """
    text = F.col("text").cast("string")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.cast("binary").alias("text"), lettered.alias("lettered"))
    if not model.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    return rows.mapInArrow(_predict(model), "doc_id long, lang_pred string, score double, ambiguous boolean")


def held_out(doc_id: Column) -> Column:
    return fold(doc_id, 3) == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = documents(spark, data_dir)
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
