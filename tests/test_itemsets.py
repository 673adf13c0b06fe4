"""Frequent sets and rules against the hand-worked baskets and brute-force counting."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cadenza.operators import itemsets as M

BASKETS = [["rock", "pop"], ["rock", "pop", "indie"], ["rock", "indie"], ["jazz"], [], None]


def _df(spark, baskets, extra=None):
    rows = [(b,) if extra is None else (extra[i], b) for i, b in enumerate(baskets)]
    schema = "items array<string>" if extra is None else "g int, items array<string>"
    return spark.createDataFrame(rows, schema)


def test_hand_case(spark):
    b = _df(spark, BASKETS)
    sets = {tuple(r["items"]): r["freq"] for r in M.frequent_itemsets(b, 0.4).collect()}
    assert sets == {("rock",): 3, ("pop",): 2, ("indie",): 2, ("pop", "rock"): 2, ("indie", "rock"): 2}
    rules = M.association_rules(M.frequent_itemsets(b, 0.4), M.basket_count(b), 0.4).collect()
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["confidence"], r["lift"], r["support"]) for r in rules}
    assert got[(("pop",), ("rock",))] == pytest.approx((1.0, 5 / 3, 0.4))
    assert got[(("indie",), ("rock",))] == pytest.approx((1.0, 5 / 3, 0.4))
    assert got[(("rock",), ("pop",))] == pytest.approx((2 / 3, 5 / 3, 0.4))
    assert len(got) == 4
    edges = M.rule_edges(M.association_rules(M.frequent_itemsets(b, 0.4), 5, 0.4), 0.4, 50)
    degree = {r["item"]: r["degree"] for r in M.rule_nodes(edges).collect()}
    assert degree == {"rock": 4, "pop": 2, "indie": 2}


def _brute(baskets, min_support):
    baskets = [sorted(set(b)) for b in baskets if b is not None]
    n = len(baskets)
    counts = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            for c in combinations(b, k):
                counts[c] += 1
    return {c: f for c, f in counts.items() if f >= min_support * n}


def test_random_baskets_match_brute_force(spark):
    rng = np.random.default_rng(7)
    items = [f"g{i}" for i in range(8)]
    baskets = [list(rng.choice(items, size=rng.integers(0, 6), replace=False)) for _ in range(300)]
    baskets += [["g1", "g2", "g3"]] * 100  # one basket repeated on a quarter of the rows
    got = {tuple(r["items"]): r["freq"] for r in M.frequent_itemsets(_df(spark, baskets), 0.05).collect()}
    assert got == _brute(baskets, 0.05)


def test_groups_use_their_own_threshold(spark):
    baskets = [["a", "b"]] * 3 + [["a"]] * 7 + [["c"]] * 2
    groups = [1] * 10 + [2] * 2
    got = {(r["g"], tuple(r["items"])): r["freq"]
           for r in M.frequent_itemsets(_df(spark, baskets, groups), 0.3, by=["g"]).collect()}
    assert got == {(1, ("a",)): 10, (1, ("b",)): 3, (1, ("a", "b")): 3, (2, ("c",)): 2}


def test_matches_mllib_fpgrowth_on_genre_baskets(spark, sf001):
    from pyspark.ml.fpm import FPGrowth

    from cadenza.plans.genres import baskets_of
    from cadenza.sources.tables import read_genre_tracks
    b = baskets_of(read_genre_tracks(spark, sf001)).select("items")
    ours = {tuple(r["items"]): r["freq"] for r in M.frequent_itemsets(b, 0.02).collect()}
    model = FPGrowth(itemsCol="items", minSupport=0.02).fit(b)
    theirs = {tuple(sorted(r["items"])): r["freq"] for r in model.freqItemsets.collect()}
    assert ours == theirs


def test_pair_counts(spark):
    got = {(r["item_a"], r["item_b"]): r["baskets"] for r in M.pair_counts(_df(spark, BASKETS)).collect()}
    assert got == {("pop", "rock"): 2, ("indie", "pop"): 1, ("indie", "rock"): 2}


def test_top_itemsets_labels(spark):
    top = M.top_itemsets(M.frequent_itemsets(_df(spark, BASKETS), 0.4)).collect()
    assert [(r["size"], r["rank"], r["label"]) for r in top] == [
        (1, 1, "rock"), (1, 2, "indie"), (1, 3, "pop"), (2, 1, "indie , rock"), (2, 2, "pop , rock")]
