"""Ranks, top-N helpers and connected groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.versions import stored

def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first n rows of each group under a total order; rank 1..n.

    Spark plans the rank filter as a group limit that runs before the shuffle, so a hot
    group sends at most n rows per partition.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows under a total order, ranked 1..n (a take-ordered plan, no full sort)."""
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def connected_groups(edges: DataFrame, source: str = "source", target: str = "target") -> DataFrame:
    """Rows (item, group): the smallest item that a chain of edges reaches, whatever their direction.

    Each pass hands every item the smallest group among its neighbours, and then the group that
    this one's own item has, until none changes. So a long chain takes few passes.
    """
    links = stored(edges.select(F.col(source).alias("item"), F.col(target).alias("near")).unionByName(
        edges.select(F.col(target).alias("item"), F.col(source).alias("near"))).distinct(), "links")
    groups = stored(links.groupBy("item").agg(F.least(F.min("near"), F.col("item")).alias("group")), "groups")
    while True:
        least = (links.join(groups.withColumnsRenamed({"item": "near", "group": "other"}), "near")
                 .groupBy("item").agg(F.min("other").alias("other")))
        near = groups.join(least, "item").select("item", "group", F.least("group", "other").alias("new"))
        ahead = groups.select(F.col("item").alias("new"), F.col("group").alias("next"))
        moved = stored(near.join(ahead, "new").select(
            "item", F.least("new", "next").alias("group"), (F.least("new", "next") < F.col("group")).alias("changed")), "groups")
        groups = moved.drop("changed")
        if moved.where("changed").isEmpty():
            return groups
