"""Centroids, movement, distances and bands on the hand-worked table of four years."""

import pytest

from cadenza.operators import drift as T

ROWS = [(2000, [0.0, 0.0]), (2000, [2.0, 0.0]), (2001, [4.0, 6.0]), (2002, [2.0, 2.0]),
        (2005, [0.0, 0.0]), (2005, [6.0, 8.0])]


@pytest.fixture()
def scores(spark):
    return spark.createDataFrame([(f"t{i}", y, v) for i, (y, v) in enumerate(ROWS)],
                                 "id string, year int, scores array<double>")


def _by_year(df):
    return {r["year"]: (r["n"], [pytest.approx(x) for x in r["centroid"]]) for r in df.collect()}


def test_cohort_history_recent(scores):
    assert _by_year(T.centroids(scores, "scores", "year", "cohort", k=2)) == {
        2000: (2, [1, 0]), 2001: (1, [4, 6]), 2002: (1, [2, 2]), 2005: (2, [3, 4])}
    assert _by_year(T.centroids(scores, "scores", "year", "history", k=2)) == {
        2000: (2, [1, 0]), 2001: (3, [2, 2]), 2002: (4, [2, 2]), 2005: (6, [7 / 3, 8 / 3])}
    # a range frame by value: the gap to 2005 shrinks its window to 2005 alone
    assert _by_year(T.centroids(scores, "scores", "year", "recent", window=2, k=2)) == {
        2002: (4, [2, 2]), 2005: (2, [3, 4])}


def test_unknown_mode_is_rejected(scores):
    with pytest.raises(ValueError):
        T.centroids(scores, "scores", "year", "moving", k=2)


def test_movement_distance_and_counts(scores):
    recent = T.centroids(scores, "scores", "year", "recent", window=2, k=2)
    mv = T.movement(recent).collect()
    assert [(r["year"], r["prev_year"]) for r in mv] == [(2005, 2002)]
    assert mv[0]["delta"] == pytest.approx([1.0, 2.0])
    assert mv[0]["step"] == pytest.approx(5 ** 0.5)
    dist = T.attach_distance(scores, recent, "scores", "year", k=2)
    got = sorted((r["year"], round(r["distance"], 9)) for r in dist.collect())
    assert got == [(2002, 0.0), (2005, 5.0), (2005, 5.0)]
    counts = T.bin_counts(T.distance_bins(dist, "distance", 1.0, 1.0)).collect()
    assert [tuple(r) for r in counts] == [(2005, 5, "5 - 6", 2)]


def test_null_or_short_vectors_give_null_distance(spark):
    rows = spark.createDataFrame([("a", 2000, [1.0]), ("b", 2000, None), ("c", 2000, [1.0, 1.0])],
                                 "id string, year int, scores array<double>")
    cents = spark.createDataFrame([(2000, 3, [0.0, 0.0])], "year int, n bigint, centroid array<double>")
    got = {r["id"]: r["distance"] for r in T.attach_distance(rows, cents, "scores", "year", k=2).collect()}
    assert got["a"] is None and got["b"] is None
    assert got["c"] == pytest.approx(2 ** 0.5)


def test_trajectory_scales_time(spark):
    cents = spark.createDataFrame([(1990, 1, [1.0, 2.0]), (2000, 1, [3.0, 4.0])],
                                  "year int, n bigint, centroid array<double>")
    got = [tuple(r) for r in T.trajectory(cents).orderBy("year").collect()]
    assert got == [(1990, 1.0, 2.0, 0.0), (2000, 3.0, 4.0, 1.0)]


def test_quantiles_are_within_the_allowed_rank_error(spark):
    rows = spark.createDataFrame([(2000, float(i)) for i in range(1, 1001)], "year int, distance double")
    q = T.distance_quantiles(rows).first()
    for p, v in ((0.1, q["p10"]), (0.5, q["p50"]), (0.9, q["p90"])):
        assert abs(v - p * 1000) <= 0.01 * 1000 + 1
