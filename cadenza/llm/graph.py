"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) to rows (node, component): the smallest node that can be reached.

    Alternates two steps until all links form stars around the smallest nodes: every node hands
    its smallest neighbour to its larger neighbours, then to its smaller ones. Both are a
    minimum by node and a join, so a node with very many links needs no list of them. Nodes
    without links do not appear; links from a node to itself or with nulls are ignored.
    """
    edges = store(links.where("a != b").selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct(), "links")
    while True:
        state = (edges.groupBy("u").agg(F.count("*").alias("n"))
                 .join(edges.select(F.col("v").alias("u"), F.lit(1).alias("inner")).distinct(), "u", "left")
                 .agg(F.max("n").alias("n"), F.max("inner").alias("inner")).first())
        if (state["n"] or 1) == 1 and not state["inner"]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        both = edges.unionByName(edges.selectExpr("v AS u", "u AS v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) AS m")
        edges = both.join(least, "u").where("v > u AND v != m").selectExpr("v AS u", "m AS v").distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = store(edges.join(least, "u").selectExpr("explode(array(u, v)) AS u", "m AS v")
                      .where("u != v").distinct(), "links")
