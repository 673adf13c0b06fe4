"""Log-likelihood of documents under a gated recurrent language model.

Corpus-wide token counts give the base score. The recurrent model knows the most frequent tokens;
all others share one symbol, whose probability is split by their counts. Its output is factored:
first the token's class, then the token within the class; there are as many classes as tokens in
one, so a larger vocabulary costs its square root only. The model learns by back-propagation
through windows of some steps with the state carried on, in all partitions at once, whose weights
are averaged. Scoring carries the state from the first token of a document to its end.

A task reads many documents side by side, in lanes. A lane goes from one document to the next, and
a long one goes on in its lane while later batches fill the others.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import words
from cadenza.llm.tables import documents, fold, store

HIDDEN = 16
#: Most tokens that the recurrent model tells apart, itself of bounded size in every task.
SYMBOLS = 1 << 12
#: Tokens whose counts every task holds; the counts of rarer ones are joined.
FREQUENT = 1 << 15
LANES, WINDOW = 512, 16
PASSES, RATE = 1, 0.1
#: Tokens of a text that are learned from in one go.
LESSON = 1024
#: Gradients count as if each step had so many tokens.
STEP_TOKENS = 128
END = np.uint64(0)
OTHER = 1


class Vocabulary:
    """Counts of the frequent tokens, and the model's symbols: 0 end, 1 others, then by count."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        self.classes = int(np.ceil(np.sqrt(min(len(tokens) + 2, SYMBOLS))))
        order = np.lexsort((tokens, -counts, tokens != END))
        symbols = np.full(len(tokens), OTHER, np.int32)
        known = order[:self.classes**2 - 1]
        symbols[known] = np.arange(len(known)) + (np.arange(len(known)) > 0)
        sort = np.argsort(tokens)
        self.tokens, self.counts, self.symbols = tokens[sort], counts[sort], symbols[sort]
        self.total, self.distinct = total, distinct
        used = self.symbols != OTHER
        self.other_total = total - int(self.counts[used].sum())
        self.other_distinct = distinct - int(used.sum())
        self.frequency = np.ones(self.classes**2)
        self.frequency[self.symbols[used]] += self.counts[used]
        self.frequency[OTHER] += self.other_total

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token among the frequent ones, and whether it is one."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
        place = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return place, self.tokens[place] == tokens


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


class GatedModel:
    """Gated recurrent cell with a class-factored output, in single precision."""

    def __init__(self, frequency: np.ndarray):
        draw = np.random.default_rng(19)
        self.classes = size = math.isqrt(len(frequency))
        share = (frequency / frequency.sum()).reshape(size, size)
        self.weights = {
            "inputs": draw.normal(0, 0.1, (size * size, 3 * HIDDEN)),
            "state": draw.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)),
            "classes": np.zeros((HIDDEN, size)), "class_bias": np.log(share.sum(axis=1)),
            "members": np.zeros((size, HIDDEN, size)), "member_bias": np.log(share / share.sum(axis=1, keepdims=True)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def step(self, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what its gradient needs; ``given`` is what the inputs add to the gates."""
        h = HIDDEN
        held = state @ self.weights["state"]
        gates = _sigmoid(given[:, :2 * h] + held[:, :2 * h])
        keep, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(given[:, 2 * h:] + reset * held[:, 2 * h:])
        return new + keep * (state - new), keep, reset, new, held[:, 2 * h:]

    def output(self, states: np.ndarray, targets: np.ndarray, learn: bool = False):
        """Natural log probability of each target; with ``learn`` also the gradients."""
        w = self.weights
        kind, member = targets // self.classes, targets % self.classes
        row, ones = np.arange(len(targets)), np.ones(self.classes, np.float32)

        def chances(x: np.ndarray, right: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Log probability of the right column, and the error of all: the right one less the chances."""
            hit = x[row, right]
            x = np.exp(x, out=x)  # can't overflow: weights are bounded, and so are states
            total = x @ ones
            if learn:
                x *= (-1 / total)[:, None]
                x[row, right] += 1
            return hit - np.log(total), x

        score, error = chances(states @ w["classes"] + w["class_bias"], kind, row)
        if learn:
            grad = {"classes": states.T @ error, "class_bias": np.ones(len(error), np.float32) @ error,
                    "members": np.zeros_like(w["members"]), "member_bias": np.zeros_like(w["member_bias"])}
            back = error @ w["classes"].T
        order = np.argsort(kind.astype(np.int16), kind="stable")
        ends = np.searchsorted(kind[order], np.arange(self.classes + 1)).tolist()
        states, member, inner = states[order], member[order], np.empty_like(score)
        down = np.empty_like(states) if learn else None
        for c in range(self.classes):
            lo, hi = ends[c], ends[c + 1]
            if lo < hi:
                own = states[lo:hi]
                inner[lo:hi], error = chances(own @ w["members"][c] + w["member_bias"][c], member[lo:hi], row[:hi - lo])
                if learn:
                    grad["members"][c], grad["member_bias"][c] = own.T @ error, np.ones(hi - lo, np.float32) @ error
                    np.matmul(error, w["members"][c].T, out=down[lo:hi])
        score[order] += inner
        if learn:
            back[order] += down
        return (score, grad, back) if learn else score

    def run(self, symbols: np.ndarray, first: np.ndarray, learn=None, start=None) -> tuple[np.ndarray, tuple]:
        """Log probabilities of a grid (steps, lanes) of symbols, and where the lanes are left.

        -1 pads. ``first`` marks the documents' first tokens, where the state starts anew; lanes go
        on from ``start``, what an earlier run left. ``learn`` takes each window's gradients."""
        steps, lanes = symbols.shape
        score = np.zeros((steps, lanes), np.float32)
        state, before = start or (np.zeros((lanes, HIDDEN), np.float32), np.zeros(lanes, np.int64))
        window = WINDOW if learn else 8 * WINDOW  # the state is carried on, so this changes no score
        for lo in range(0, steps, window):
            hi = min(lo + window, steps)
            inputs = np.concatenate([before[None], np.maximum(symbols[lo:hi - 1], 0)])
            inputs[first[lo:hi]] = 0  # a document starts as if after an end
            goes_on = (~first[lo:hi]).astype(np.float32)[:, :, None]
            given, trace = self.weights["inputs"][inputs], []
            for t in range(hi - lo):
                old = state * goes_on[t]
                state, *inner = self.step(given[t], old)
                trace.append((old, *inner, state) if learn else (state,))
            before = np.maximum(symbols[hi - 1], 0)
            used = symbols[lo:hi] >= 0
            states = np.stack([x[-1] for x in trace])
            if learn is None:
                score[lo:hi][used] = self.output(states[used], symbols[lo:hi][used])
            elif used.any():
                score[lo:hi][used], grad, back = self.output(states[used], symbols[lo:hi][used], True)
                errors = np.zeros_like(states)
                errors[used] = back
                learn(grad | self.back(inputs, goes_on, trace, errors), int(used.sum()))
        return score, (state, before)

    def back(self, inputs: np.ndarray, goes_on: np.ndarray, trace: list, errors: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one window's log probability with regard to the recurrent weights."""
        w, h = self.weights, HIDDEN
        old, keep, reset, new, held = (np.stack([x[k] for x in trace]) for k in range(5))
        to_new, to_keep, to_reset = (1 - keep) * (1 - new * new), (old - new) * keep * (1 - keep), held * reset * (1 - reset)
        given, inner = np.empty((2, *inputs.shape, 3 * h), np.float32)
        back, later = np.ascontiguousarray(w["state"].T), np.zeros_like(errors[0])
        for t in range(len(trace) - 1, -1, -1):
            error = errors[t] + later
            d_new = error * to_new[t]
            inner[t, :, :h], inner[t, :, h:2 * h], inner[t, :, 2 * h:] = error * to_keep[t], d_new * to_reset[t], d_new * reset[t]
            given[t, :, 2 * h:] = d_new
            later = (error * keep[t] + inner[t] @ back) * goes_on[t]
        given[:, :, :2 * h] = inner[:, :, :2 * h]
        grad = {"inputs": np.zeros_like(w["inputs"]), "state": old.reshape(-1, h).T @ inner.reshape(-1, 3 * h)}
        order = np.argsort(inputs.astype(np.int16), axis=None, kind="stable")
        symbol, starts = np.unique(inputs.ravel()[order], return_index=True)
        grad["inputs"][symbol] = np.add.reduceat(given.reshape(-1, 3 * h)[order], starts, axis=0)
        return grad

    def update(self, grad: dict[str, np.ndarray], n: int) -> None:
        """One step of adaptive-rate ascent on the summed gradients of ``n`` tokens."""
        if not hasattr(self, "squares"):
            self.squares = {k: np.full_like(v, 1e-3) for k, v in self.weights.items()}
        for name, g in grad.items():
            g = np.clip(g * np.float32(STEP_TOKENS / n), -5, 5)
            self.squares[name] += g * g
            w = self.weights[name]
            w += np.float32(RATE) * g / np.sqrt(self.squares[name])
            if "bias" not in name:
                np.clip(w, -4, 4, out=w)


class Lanes:
    """Documents read side by side. ``feed`` gives the next documents, ``finish`` reads what is left;
    both return the total of every document so far, by number."""

    def __init__(self, model: GatedModel, learn: bool = False):
        self.model, self.learn = model, model.update if learn else None
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(LANES)]
        self.load = [(0, lane) for lane in range(LANES)]
        self.place = np.zeros((LANES, HIDDEN), np.float32), np.zeros(LANES, np.int64)
        self.totals = np.zeros(0)

    def feed(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        lengths, number = np.diff(offsets), len(self.totals)
        self.totals = np.append(self.totals, np.zeros(len(lengths)))
        for i in np.argsort(-lengths, kind="stable").tolist():  # the longest first, each into the emptiest lane
            load, lane = self.load[0]
            cells = np.empty((3, lengths[i]), np.int32)
            cells[0], cells[1], cells[2] = symbols[offsets[i]:offsets[i + 1]], number + i, 0
            cells[2, 0] = 1
            self.waiting[lane].append(cells)
            heapq.heapreplace(self.load, (load + int(lengths[i]), lane))
        return self._read(self.load[0][0] // WINDOW * WINDOW)

    def finish(self) -> np.ndarray:
        while (longest := max(load for load, _ in self.load)) > 0:
            # half of the lanes at least are read to their end each time, and then left out
            self._read(max(WINDOW, sorted(load for load, _ in self.load if load)[sum(load > 0 for load, _ in self.load) // 2]) if longest > WINDOW else longest)
        return self.totals

    def _read(self, steps: int) -> np.ndarray:
        if steps <= 0:
            return self.totals
        busy = np.array(sorted(lane for load, lane in self.load if load))
        grid = np.zeros((3, steps, len(busy)), np.int32)
        grid[0] = -1
        for k, lane in enumerate(busy):
            cells = np.concatenate(self.waiting[lane], axis=1)
            grid[:, :min(steps, cells.shape[1]), k] = cells[:, :steps]
            self.waiting[lane] = [cells[:, steps:]]
        self.load = [(max(0, load - steps), lane) for load, lane in self.load]
        heapq.heapify(self.load)
        score, place = self.model.run(grid[0].astype(np.int64), grid[2] > 0, self.learn, tuple(x[busy] for x in self.place))
        for whole, part in zip(self.place, place):
            whole[busy] = part
        used = grid[0] >= 0
        self.totals += np.bincount(grid[1][used], score[used], len(self.totals))
        return self.totals


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows lo to hi, their tokens (word hashes, then the end), and the offsets of the rows in these."""
    for lo, hi, data, offsets in words.chunks(column, 1 << 21):
        hashes, rows = words.word_hashes(data, offsets)
        hashes = np.where(hashes == END, np.uint64(1), hashes)
        yield lo, hi, np.insert(hashes, rows[1:], END), rows + np.arange(len(rows))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, tokens, _ in _tokens(batch.column(0)):
            token, count = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(count.astype(np.int64))], ["token", "n"])


def _symbols(vocabulary: Vocabulary, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place among the frequent tokens, whether it is one, and symbol of each token."""
    place, known = vocabulary.find(tokens)
    return place, known, np.where(known, vocabulary.symbols[place] if len(vocabulary.symbols) else OTHER, OTHER)


def _learn(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = pickle.loads(shared.value)
        lanes, n = Lanes(model, learn=True), 0
        for batch in batches:
            for _, _, tokens, offsets in _tokens(batch.column(0)):
                # each part of a long text is a lesson of its own, so that all lanes end at about the same time
                parts = np.union1d(offsets, np.arange(0, len(tokens), LESSON))
                lanes.feed(_symbols(vocabulary, tokens)[2], parts)
                n += len(tokens)
        if n:
            lanes.finish()
            flat = np.concatenate([w.ravel() for w in model.weights.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * n), pa.array(np.full(len(flat), n))], ["place", "value", "n"])
    return run


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = pickle.loads(shared.value)
        lanes, ready = Lanes(model), []
        for batch in batches:
            for lo, hi, tokens, offsets in _tokens(batch.column(1)):
                place, known, symbols = _symbols(vocabulary, tokens)
                log = np.log10(vocabulary.counts[place] + 1.0) * known if len(vocabulary.counts) else np.zeros(len(tokens))
                sums = lambda x: np.add.reduceat(x.astype(np.float64), offsets[:-1])
                lanes.feed(symbols, offsets)
                rare = np.flatnonzero(~known)
                ends = np.searchsorted(rare, offsets).astype(np.int32)
                ready.append([
                    batch.column(0).slice(lo, hi - lo), pa.array(np.diff(offsets)), pa.array(sums(known).astype(np.int64)),
                    pa.array(sums(symbols == OTHER).astype(np.int64)), pa.array(sums(log)), sums(log * (symbols == OTHER)),
                    pa.ListArray.from_arrays(ends, tokens[rare].view(np.int64))])
        totals, start = lanes.finish() / np.log(10), 0
        for columns in ready:
            columns[5] = pa.array(columns[5] + totals[start:start + len(columns[0])])
            start += len(columns[0])
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "n_other", "base_log", "model_log", "rare"])
    return run


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of all ``docs`` by a model of ``training``, one row per input row.

    Both need ``doc_id`` (long) and ``text``; null text is empty and consists of the end token.
    Gives doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 of
    add-one unigram probabilities) and score (the recurrent model's log10 probability). Without
    training documents every base probability is 1, and the model gives its starting values.
    """
    text = F.col("text").cast("binary").alias("text")
    counts = store(training.select(text).mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "counts")
    totals = counts.agg(F.sum("n").alias("total"), F.count("*").alias("distinct")).first()
    top = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).toPandas()
    if totals["total"] and not (top["token"] == 0).any():
        ended = counts.where("token = 0").toPandas()
        top.iloc[-1] = ended.iloc[0]
    vocabulary = Vocabulary(top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), totals["total"] or 0, totals["distinct"])
    model, context = GatedModel(vocabulary.frequency), docs.sparkSession.sparkContext
    lessons = training.select(text)
    for _ in range(PASSES):
        shared = context.broadcast(pickle.dumps((vocabulary, model)))
        mean = (lessons.mapInArrow(_learn(shared), "place long, value double, n long").groupBy("place")
                .agg((F.sum("value") / F.sum("n")).alias("value")).toPandas().sort_values("place")["value"].to_numpy())
        start = 0
        for name, w in model.weights.items() if len(mean) else ():
            model.weights[name] = mean[start:start + w.size].reshape(w.shape).astype(np.float32)
            start += w.size
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    scored = store(rows.mapInArrow(_score(context.broadcast(pickle.dumps((vocabulary, model)))),
                                   "doc_id long, n_tokens long, n_known long, n_other long, base_log double, model_log double, rare array<long>"), "scored")
    # rows with the same id and the same rare tokens have the same sums
    keyed = scored.withColumn("tokens", F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.col("doc_id").isNull(), "rare"))
    rare = keyed.where(F.size("rare") > 0).groupBy("tokens").agg(F.first("rare").alias("rare")).select("tokens", F.explode("rare").alias("token"))
    found = rare.join(counts, "token").groupBy("tokens").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("log"))
    log, more = F.coalesce("log", F.lit(0.0)), F.coalesce("more", F.lit(0))
    per_token = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    per_other = float(np.log10(vocabulary.other_total + vocabulary.other_distinct + 1))
    return keyed.join(found, "tokens", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base_log") + log - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("model_log") + log - F.col("n_other") * per_other).alias("score"))


def held_out(doc_id: Column) -> Column:
    return fold(doc_id, 7) == 2


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from the six sevenths that are not held out."""
    docs = documents(spark, data_dir)
    scores = score_documents(docs, docs.where(~held_out(F.col("doc_id"))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
