"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector by the cells in which its projections on a few Gaussian directions fall.
A query visits its own bucket and then those one cell away, in the order of their estimated
success: the smaller the expected squared distances to the crossed cell walls, the sooner.
Candidates of all tables are ranked by their exact distance.

How many tables, directions and how wide a cell suit the vectors is measured: the true neighbours
of a few pilot vectors are found by one pass over all rows, and of the shapes that find nearly all
of them the one that visits the fewest vectors is used. Vectors in clusters so get finer buckets
the more of them there are; vectors without any structure are compared with most others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import store
from cadenza.llm.words import mix

#: Most buckets that a query visits in a table.
PROBES = 32
#: Shapes are judged on at most so many vectors, of which the first are pilots; all vectors are indexed.
FITTED_ROWS, PILOTS = 2000, 100
#: Share of the pilots' true neighbours that a shape must find.
RECALL = 0.95
#: Most vectors and queries, about, that one group compares.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000
FOUND = "query_id long, vec_id long, score double"


class Shape(NamedTuple):
    tables: int
    directions: int
    #: Cell width in standard deviations of a projection.
    width: float


#: The first finds almost everything and serves lengths of vectors that the sample lacks.
SHAPES = [Shape(1, 2, 4.0), *(Shape(t, d, w) for t in (1, 2, 4, 8) for d in (2, 3, 4, 6, 8, 12, 16) for w in (0.5, 1.0, 1.5, 2.0, 3.0))]


@cache
def perturbations(directions: int) -> np.ndarray:
    """The likeliest ways to leave a cell, best first, as rows of 0 and 1 over its walls from the
    nearest to the farthest.

    The expected squared distance of the j-th nearest wall, for a uniform place in the cell, is
    that of an order statistic. The j-th nearest and the j-th farthest wall belong to one
    direction, so only one of them can be crossed.
    """
    m = directions
    near = np.arange(1, m + 1)
    nearest = near * (near + 1) / (4 * (m + 1) * (m + 2))
    walls = np.concatenate([nearest, (1 - near / (m + 1) + nearest)[::-1]])
    found, waiting = [()], [(walls[0], (0,))]
    while waiting and len(found) < PROBES:
        cost, crossed = heapq.heappop(waiting)
        if not any(2 * m - 1 - j in crossed for j in crossed):
            found.append(crossed)
        last = crossed[-1]
        if last + 1 < 2 * m:
            heapq.heappush(waiting, (cost - walls[last] + walls[last + 1], (*crossed[:-1], last + 1)))
            heapq.heappush(waiting, (cost + walls[last + 1], (*crossed, last + 1)))
    return np.array([np.isin(np.arange(2 * m), crossed) for crossed in found]).astype(np.int64)


class Hashes:
    """Hash tables for vectors of one length; length and shape alone fix the directions."""

    def __init__(self, size: int, spread: float, shape: Shape):
        draw = np.random.default_rng([29, size])
        self.shape = shape
        self.directions = draw.normal(size=(size, shape.tables * shape.directions)) / (shape.width * spread)
        self.offsets = draw.uniform(size=shape.tables * shape.directions)
        self.size = size

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.directions + self.offsets).reshape(-1, self.shape.tables, self.shape.directions)

    def bucket(self, cells: np.ndarray) -> np.ndarray:
        """Bucket numbers of cells, given as table by ... by direction after the first axis."""
        table = np.arange(self.shape.tables, dtype=np.uint64).reshape(-1, *[1] * (cells.ndim - 3))
        total = mix(np.uint64(self.size * 64) + np.broadcast_to(table, cells.shape[:-1]))
        for k in range(self.shape.directions):
            total = mix(total + cells[..., k].astype(np.int64).view(np.uint64))
        return total.view(np.int64)

    def index(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        return self.bucket(np.floor(self.cells(vectors)))

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """The buckets that each vector visits in each table (second axis), most promising first."""
        places, m = self.cells(vectors), self.shape.directions
        own = np.floor(places)
        inside = places - own
        nearest = np.argsort(np.concatenate([inside, 1 - inside], axis=-1), axis=-1, kind="stable")
        crossed = np.zeros((*own.shape[:2], len(perturbations(m)), 2 * m))
        np.put_along_axis(crossed, np.broadcast_to(nearest[:, :, None, :], crossed.shape), perturbations(m)[None, None].astype(float), axis=-1)
        return self.bucket(own[:, :, None, :] + crossed[..., m:] - crossed[..., :m])


def best_hashes(sample: np.ndarray, near: dict[int, np.ndarray]) -> Hashes:
    """The tables that compare the fewest vectors of the sample among those that find the share
    ``RECALL`` of ``near``, the true neighbours of some of its rows."""
    size, spread = sample.shape[1], max(float(np.sqrt(sample.var(axis=0).sum())), 1e-9)
    best, least = Hashes(size, spread, SHAPES[0]), np.inf
    if not near:
        return best
    pilots, owner = sample[list(near)], np.repeat(np.arange(len(near)), [len(v) for v in near.values()])
    wanted = np.concatenate(list(near.values()))
    for shape in SHAPES:
        hashes = Hashes(size, spread, shape)
        visited = hashes.probes(pilots)
        met = (visited[owner] == hashes.index(wanted)[:, :, None]).any(axis=(1, 2)).mean()
        if met < RECALL:
            continue
        buckets, rows = np.unique(hashes.index(sample), return_counts=True)
        place = np.minimum(np.searchsorted(buckets, visited), len(buckets) - 1)
        compared = float(rows[place][buckets[place] == visited].sum())
        if compared < least:
            best, least = hashes, compared
    return best


def _near_pilots(pilots: dict[int, np.ndarray], k: int):
    """Of each batch, the ``k`` vectors nearest to each pilot of their length, itself excluded."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["vector"].map(len)):
                vectors = np.stack(part["vector"]).astype(np.float64)
                for n, pilot in enumerate(pilots.get(size, ())):
                    score = ((vectors - pilot) ** 2).sum(axis=1)
                    score[score == 0] = np.inf
                    first = np.argsort(score, kind="stable")[:k]
                    first = first[np.isfinite(score[first])]
                    yield pd.DataFrame({"size": size, "pilot": n, "score": score[first], "vector": list(vectors[first])})
    return run


def fit_hashes(unique: DataFrame, k: int) -> dict[int, Hashes]:
    """Hash tables for each length of vectors in a sample of ``unique`` (column ``vector``)."""
    lots = unique.select("vector", F.xxhash64("vector").alias("lot")).orderBy("lot").limit(FITTED_ROWS).toPandas()["vector"]
    samples = {size: np.stack(part).astype(np.float64) for size, part in lots.groupby(lots.map(len))}
    share = max(PILOTS // max(len(samples), 1), 1)
    pilots = {size: sample[:share] for size, sample in samples.items()}
    place = F.row_number().over(Window.partitionBy("size", "pilot").orderBy("score", "vector"))
    near = (unique.select("vector").mapInPandas(_near_pilots(pilots, k), "size int, pilot int, score double, vector array<double>")
            .withColumn("place", place).where(F.col("place") <= k).toPandas())
    true = {key: np.stack(part) for key, part in near.groupby(["size", "pilot"])["vector"]}
    return {size: best_hashes(sample, {n: true[size, n] for n in range(share) if (size, n) in true}) for size, sample in samples.items()}


def _hashed(fitted: dict[int, Hashes], probing: bool):
    tables = dict(fitted)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["vector"].map(len)):
                if size not in tables:
                    tables[size] = Hashes(size, 1.0, SHAPES[0])
                vectors = np.stack(part["vector"]).astype(np.float64)
                buckets = (tables[size].probes(vectors) if probing else tables[size].index(vectors)).reshape(len(part), -1)
                out = part.loc[part.index.repeat(buckets.shape[1])]
                yield out.assign(bucket=buckets.reshape(-1))
    return run


def _rank(k: int):
    def run(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` nearest rows of a block for each query, by exact distance and smallest id."""
        found: list[tuple[int, int, float]] = []
        sizes = index["vector"].map(len)
        for size, part in queries.groupby(queries["vector"].map(len)):
            own = index[sizes == size]
            if not len(own):
                continue
            vectors, ids = np.stack(own["vector"]).astype(np.float64), own["ids"].to_numpy()
            least = np.array([i[0] for i in ids])
            for query, vector in zip(part["query_id"], part["vector"]):
                score = np.sqrt(((vectors - vector.astype(np.float64)) ** 2).sum(axis=1))
                near = np.arange(len(score))
                if len(near) > k + 1:
                    near = np.flatnonzero(score <= np.partition(score, k)[k])
                near = near[np.lexsort((least[near], score[near]))][:k + 1]
                best = sorted((score[n], i) for n in near for i in ids[n] if i != query)[:k]
                found += [(query, i, s) for s, i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    Both tables need ``vec_id`` (long) and ``embedding`` (array of numbers). The score is the
    Euclidean distance in double precision; ties go to the smaller vec_id. Vectors that are null,
    empty, zero or hold null or non-finite components take no part, nor do rows without vec_id.
    Only vectors of equal length are compared, and never two of the same vec_id. A query with
    fewer than ``k`` results in the buckets that it visits is compared with all vectors.

    Equal vectors are indexed once, with their k + 1 smallest ids. Large buckets are split into
    blocks of vectors and of queries, each of which meets each of the other side.
    """
    usable = ("vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x != 0) "
              "AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(usable).withColumnRenamed("embedding", "vector")
    asked = store(clean(queries).withColumnRenamed("vec_id", "query_id").distinct(), "queries")
    places = Window.partitionBy("vector").orderBy("vec_id")
    unique = store(clean(vectors).distinct().withColumn("place", F.row_number().over(places)).where(F.col("place") <= k + 1)
                   .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    fitted = fit_hashes(unique, k)

    def compare(asked: DataFrame, unique: DataFrame) -> DataFrame:
        count = lambda df, size, name: df.groupBy("bucket").agg(F.ceil(F.count("*") / size).alias(name))
        blocks = store(count(unique, BLOCK_ROWS, "n_down").join(count(asked, BLOCK_QUERIES, "n_across"), "bucket"), "blocks")
        split = unique.join(blocks, "bucket").selectExpr("bucket", "pmod(xxhash64(vector), n_down) AS down", "explode(sequence(0L, n_across - 1)) AS across", "vector", "ids")
        spread = asked.join(blocks, "bucket").selectExpr("bucket", "explode(sequence(0L, n_down - 1)) AS down", "pmod(xxhash64(query_id), n_across) AS across", "vector", "query_id")
        cell = ["bucket", "down", "across"]
        return spread.groupBy(*cell).cogroup(split.groupBy(*cell)).applyInPandas(_rank(k), FOUND)

    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    best = lambda df: df.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", place).where(F.col("rank") <= k)
    found = store(best(compare(asked.mapInPandas(_hashed(fitted, True), "query_id long, vector array<double>, bucket long"),
                               unique.mapInPandas(_hashed(fitted, False), "vector array<double>, ids array<long>, bucket long"))), "found")
    enough = found.where(F.col("rank") == k).select("query_id")
    short = store(asked.join(enough, "query_id", "left_anti").withColumn("bucket", F.lit(0)), "short")
    if not short.isEmpty():
        found = found.join(short.select("query_id").distinct(), "query_id", "left_anti").unionByName(best(compare(short, unique.withColumn("bucket", F.lit(0)))))
    return found.select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
