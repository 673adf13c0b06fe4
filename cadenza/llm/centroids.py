"""k-means on whole numbers, with the centroids of each round in a vantage-point tree.

Components become integers, so sums, means and distances are exact and a result doesn't depend on
how rows are dealt out. Every round builds a small tree over the centroids and broadcasts it. Each
vector visits the tree's nodes in the order of how near a centroid in them could be, and leaves out
those that can't hold one as near as the best so far. A node that could just equal it is visited,
so ties are seen, and the centroid with the smaller number takes them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Centroids that a leaf holds at most.
LEAF = 2
LONGEST = (1 << 63) - 1


@dataclass(frozen=True)
class Node:
    """The centroids compared here, and children with the least and greatest distance of theirs
    from the first of these."""

    centroids: tuple[int, ...]
    children: tuple[tuple[int, float, float], ...] = ()


def small_enough(width: int) -> int:
    """Components below this keep squared distances within 64-bit integers."""
    return 1 << (61 - width.bit_length()) // 2


def roots(squares: np.ndarray) -> np.ndarray:
    """Distances of exact squared distances, as floats."""
    if squares.dtype == object:
        return np.array([float(min(math.isqrt(x), 10**300)) for x in squares], float)
    return np.sqrt(squares.astype(float))


def build_tree(centroids: np.ndarray) -> list[Node]:
    """Nodes of a vantage-point tree, the root first: each splits its centroids into those nearer
    to its first one and those farther away."""
    nodes: list[Node | None] = []

    def grow(members: list[int]) -> int:
        place = len(nodes)
        nodes.append(None)
        if len(members) <= LEAF:
            nodes[place] = Node(tuple(members))
            return place
        vantage, rest = members[0], members[1:]
        away = roots(((centroids[rest] - centroids[vantage]) ** 2).sum(1))
        order = np.argsort(away, kind="stable")
        halves = [half for half in np.array_split(order, 2) if len(half)]
        nodes[place] = Node((vantage,), tuple(
            (grow([rest[i] for i in half]), float(away[half].min()), float(away[half].max())) for half in halves))
        return place

    grow(list(range(len(centroids))))
    return nodes


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: Sequence[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the smallest number on a tie) and squared distance."""
    n = len(vectors)
    label, best, reach = np.full(n, -1), np.zeros(n, vectors.dtype), np.full(n, np.inf)
    nearest_possible = np.full((n, len(tree)), np.inf)
    nearest_possible[:, 0] = 0
    rows = np.arange(n)
    while len(rows):
        node = nearest_possible[rows].argmin(1)
        bound = nearest_possible[rows, node]
        going = bound <= reach[rows]
        going &= np.isfinite(bound)
        rows, node = rows[going], node[going]
        nearest_possible[rows, node] = np.inf
        for place in np.unique(node):
            here = rows[node == place]
            away = None
            for c in tree[place].centroids:
                square = ((vectors[here] - centroids[c]) ** 2).sum(1)
                away = square if away is None else away
                better = (label[here] < 0) | (square < best[here]) | ((square == best[here]) & (c < label[here]))
                label[here[better]], best[here[better]] = c, square[better]
            reach[here] = roots(best[here])
            away = roots(away)
            for child, least, greatest in tree[place].children:
                slack = 1e-9 * (away + greatest) + 1e-9  # rounding must not hide an equal distance
                nearest_possible[here, child] = np.maximum(np.maximum(least - away, away - greatest) - slack, 0)
    return label, best


def whole_vectors(column: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have exactly ``width`` finite components, and floor(scale * x) of these."""
    fits = (pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False) == width)
    flat = pc.list_flatten(column.filter(pa.array(fits))).cast(pa.float64())
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(pc.fill_null(flat, np.nan).to_numpy(zero_copy_only=False).reshape(-1, width) * scale)
    finite = np.isfinite(scaled).all(1)
    fits[fits] = finite
    scaled = scaled[finite]
    if np.abs(scaled).max(initial=0) < small_enough(width):
        return fits, scaled.astype(np.int64)
    return fits, np.frompyfunc(int, 1, 1)(scaled).astype(object)


def _assigned(column: pa.Array, width: int, scale: int, centroids: np.ndarray, tree: Sequence[Node]):
    fits, vectors = whole_vectors(column, width, scale)
    if vectors.dtype != centroids.dtype:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    return fits, vectors, *nearest(vectors, centroids, tree)


def _as_array(centroids: list[list[int]]) -> np.ndarray:
    small = all(abs(x) < small_enough(len(c)) for c in centroids for x in c)
    return np.array(centroids, np.int64 if small else object)


def _totals(shared, width: int, scale: int):
    """Task function: count, summed squared distance and summed components of each centroid's vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, tree = shared.value
        count, inertia = [0] * len(centroids), [0] * len(centroids)
        sums: list = [0] * len(centroids)
        for batch in batches:
            _, vectors, label, distance = _assigned(batch.column(0), width, scale, centroids, tree)
            for c in np.unique(label):
                own = label == c
                count[c] += int(own.sum())
                # Python's integers from batch to batch: no sum can overflow
                inertia[c] += sum(distance[own].tolist())
                sums[c] = sums[c] + vectors[own].sum(0).astype(object)
        used = [c for c, n in enumerate(count) if n]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([count[c] for c in used], pa.int64()),
             pa.array([str(inertia[c]) for c in used], pa.string()),
             pa.array([",".join(map(str, sums[c])) for c in used], pa.string())], ["cluster", "n", "inertia", "sums"])

    return run


def _add(group: pd.DataFrame) -> pd.DataFrame:
    """Adds up one centroid's totals: a row from each task."""
    sums = [sum(column) for column in zip(*(map(int, x.split(",")) for x in group["sums"]))]
    return pd.DataFrame({"cluster": group["cluster"][:1], "n": [group["n"].sum()],
                         "inertia": [str(sum(map(int, group["inertia"])))], "sums": [",".join(map(str, sums))]})


def _rows(shared, width: int, scale: int, inertia: list[int], digests: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, tree = shared.value
        total = min(sum(inertia), LONGEST)
        for batch in batches:
            fits, _, label, distance = _assigned(batch.column(1), width, scale, centroids, tree)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(fits)), pa.array(label, pa.int32()),
                 pa.array([min(d, LONGEST) for d in distance.tolist()], pa.int64()),
                 pa.array([min(inertia[c], LONGEST) for c in label], pa.int64()),
                 pa.array([total] * len(label), pa.int64()), pa.array([digests[c] for c in label], pa.string())],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return run


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024,
                    seed: int = 3) -> DataFrame:
    """Clusters the ``embedding`` vectors of exactly ``width`` finite components.

    Component x counts as floor(scale * x). The first centroids are the ``k`` vectors with the
    smallest sha256 of ``seed:vec_id``; each round moves every centroid to the rounded-down mean of
    its vectors, and one without vectors stays. One row per vector: vec_id, cluster, distance
    (squared), cluster_inertia and inertia (squared distances summed over its cluster and over
    all) and a digest of the centroid. Sums beyond the largest long are given as that.

    Other vectors have no row. Equal vectors share a cluster; with fewer than ``k`` vectors there
    are fewer clusters, and without any the result is empty. Rows without an id are clustered, but
    taken as first centroids last. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    rows = vectors.select("vec_id", "embedding")
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x * scale) < float("inf"), F.lit(False)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.where((F.size("embedding") == width) & whole).orderBy(digest.asc_nulls_last()).limit(k).collect()
    if not first:
        return spark.createDataFrame([], schema)
    centroids = [[math.floor(x * scale) for x in r["embedding"]] for r in first]

    def share(points: list[list[int]]):
        table = _as_array(points)
        return spark.sparkContext.broadcast((table, build_tree(table)))

    def totals(shared) -> dict[int, tuple[int, int, list[int]]]:
        columns = "cluster int, n long, inertia string, sums string"
        found = (rows.select("embedding").mapInArrow(_totals(shared, width, scale), columns)
                 .groupBy("cluster").applyInPandas(_add, columns).collect())
        return {r["cluster"]: (r["n"], int(r["inertia"]), [int(x) for x in r["sums"].split(",")]) for r in found}

    shared = share(centroids)
    found = totals(shared)
    for _ in range(rounds):
        moved = [[x // found[c][0] for x in found[c][2]] if c in found else point for c, point in enumerate(centroids)]
        if moved == centroids:
            break
        centroids = moved
        shared.unpersist()
        shared = share(centroids)
        found = totals(shared)
    inertia = [found[c][1] if c in found else 0 for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return rows.mapInArrow(_rows(shared, width, scale, inertia, digests), schema)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the embeddings of a folder."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
