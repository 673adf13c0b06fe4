"""Frequent itemsets and association rules, level by level, over weighted baskets.

Identical baskets are first collapsed into one row with a weight (map-side combined), so a
basket repeated on a third of all rows costs one row per partition, not a hot task. Level k
extends each frequent (k-1)-set contained in a basket by the basket's larger frequent items;
summing the weights per candidate gives its exact frequency. Every frequent k-set is reached
this way, because its (k-1)-prefix is frequent and contained in the same baskets. Optional
grouping columns (``by``) mine every group at once with its own support threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.relational import top_n, top_n_per_group
from cadenza.sources.versions import stored


def weighted_baskets(baskets: DataFrame, items: str = "items", by: Sequence[str] = ()) -> DataFrame:
    """Distinct (group, basket) rows with their multiplicity ``w``; null baskets dropped."""
    return (baskets.where(F.col(items).isNotNull())
            .groupBy(*by, F.array_sort(F.array_distinct(items)).alias("basket"))
            .agg(F.count(F.lit(1)).alias("w")))


def _thresholds(weighted: DataFrame, by: Sequence[str], min_support: float) -> DataFrame:
    """Baskets per group (N) and the smallest frequency that reaches the support, exactly."""
    support = F.lit(Decimal(str(min_support)))
    return weighted.groupBy(*by).agg(F.sum("w").alias("N")).select(
        *by, "N", F.ceil(F.col("N").cast("decimal(38,0)") * support).cast("long").alias("min_count"))


def frequent_itemsets(baskets: DataFrame, min_support: float, items: str = "items",
                      by: Sequence[str] = (), max_size: int | None = None) -> DataFrame:
    """Every non-empty item set whose frequency reaches ``min_support`` of its group's baskets.

    Columns: by..., items (sorted), size, freq. Empty baskets count in N.
    """
    by = list(by)
    weighted = stored(weighted_baskets(baskets, items, by), "baskets")
    if by:
        limits = stored(_thresholds(weighted, by, min_support).select(*by, "min_count"), "limits")

        def keep(counts: DataFrame) -> DataFrame:
            return (counts.join(limits, by, "inner")
                    .where(F.col("freq") >= F.col("min_count")).drop("min_count"))
    else:
        total = weighted.agg(F.sum("w").alias("n")).first()["n"] or 0
        min_count = math.ceil(Decimal(total) * Decimal(str(min_support)))

        def keep(counts: DataFrame) -> DataFrame:
            return counts.where(F.col("freq") >= F.lit(min_count))

    singles = stored(keep(weighted.select(*by, F.explode("basket").alias("item"), "w")
                          .groupBy(*by, "item").agg(F.sum("w").alias("freq"))), "itemsets")
    levels = [singles.select(*by, F.array("item").alias("items"), F.lit(1).alias("size"), "freq")]
    # Each basket restricted to its frequent items; extensions only ever use these.
    exploded = weighted.select(*by, "basket", "w", F.explode("basket").alias("item"))
    restricted = (exploded.join(singles.select(*by, "item"), by + ["item"], "left_semi")
                  .groupBy(*by, "basket", "w").agg(F.array_sort(F.collect_list("item")).alias("frequent")))
    contained = stored(restricted.select(*by, "frequent", "w", F.explode("frequent").alias("_i")).select(
        *by, "frequent", "w", F.array("_i").alias("set")), "contained")
    size = 1
    while max_size is None or size < max_size:
        size += 1
        last = F.element_at("set", -1)
        # Extensions are counted as they are made; only those of frequent sets are written.
        extended = contained.select(
            *by, "frequent", "w", "set",
            F.explode(F.filter("frequent", lambda x: x > last)).alias("_next"),
        ).select(*by, "frequent", "w", F.concat("set", F.array("_next")).alias("set"))
        found = stored(keep(extended.groupBy(*by, "set").agg(F.sum("w").alias("freq"))), "itemsets")
        if found.isEmpty():
            break
        levels.append(found.select(*by, F.col("set").alias("items"), F.lit(size).alias("size"), "freq"))
        contained = stored(extended.join(found.select(*by, "set"), by + ["set"], "left_semi"), "contained")
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(*by, "items", F.col("size").cast("int"), F.col("freq").cast("bigint"))


def basket_count(baskets: DataFrame, items: str = "items") -> int:
    return baskets.where(F.col(items).isNotNull()).count()


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Rules X -> y from frequent sets: confidence, lift and support (thresholds inclusive)."""
    whole = itemsets.where(F.col("size") >= 2).select(F.col("items").alias("_s"), F.col("freq").alias("_fs"))
    split = whole.select("_s", "_fs", F.explode("_s").alias("_y")).select(
        F.array_remove("_s", F.col("_y")).alias("antecedent"), "_y", "_fs")
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_fx"))
    single = itemsets.where(F.col("size") == 1).select(F.col("items")[0].alias("_y"), F.col("freq").alias("_fy"))
    n = F.lit(float(n_baskets))
    rules = (split.join(ante, "antecedent", "inner")
             .withColumn("confidence", F.col("_fs") / F.col("_fx"))
             .where(F.col("confidence") >= F.lit(min_confidence))
             .join(single, "_y", "inner"))
    return rules.select(
        "antecedent", F.array("_y").alias("consequent"), "confidence",
        (F.col("confidence") / (F.col("_fy") / n)).alias("lift"), (F.col("_fs") / n).alias("support"),
    )


def itemset_label(items: str = "items"):
    return F.when(F.size(items) == 1, F.col(items)[0]).otherwise(F.array_join(items, " , "))


def top_itemsets(itemsets: DataFrame, sizes: Sequence[int] = (1, 2, 3), n: int = 20) -> DataFrame:
    labelled = itemsets.where(F.col("size").isin(*sizes)).withColumn("label", itemset_label())
    ranked = top_n_per_group(labelled, ["size"], [F.col("freq").desc(), F.col("label")], n)
    return ranked.select("size", F.col("rank").cast("int"), "label", "items", "freq")


def rule_edges(rules: DataFrame, min_confidence: float = 0.4, n: int = 50) -> DataFrame:
    one = rules.where((F.size("antecedent") == 1) & (F.col("confidence") >= F.lit(min_confidence))).select(
        F.col("antecedent")[0].alias("source"), F.col("consequent")[0].alias("target"), "confidence", "lift")
    ranked = top_n(one, [F.col("confidence").desc(), F.col("source"), F.col("target")], n)
    return ranked.select(F.col("rank").cast("int"), "source", "target", "confidence", "lift")


def rule_nodes(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("source").alias("item"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("target").alias("item"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )))
    return ends.groupBy("item").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree"),
    ).withColumn("degree", F.col("out_degree") + F.col("in_degree"))


def pair_counts(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Baskets containing each unordered pair of distinct items (item_a < item_b).

    Each item meets those after it in the sorted basket; counts are summed with map-side
    combining.
    """
    ordered = baskets.where(F.size(F.col(items)) >= 2).select(F.array_sort(F.array_distinct(F.col(items))).alias("items"))
    first = ordered.select("items", F.posexplode("items").alias("place", "item_a"))
    pairs = first.select("item_a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("item_b"))
    return (pairs.where(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).cast("bigint").alias("baskets")))
