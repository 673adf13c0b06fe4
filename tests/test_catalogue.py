"""Whole-catalogue reports, neighbours, breaks and keyed streams. Rows built here are made up."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators.breakpoints import trend_segments
from cadenza.operators.clean import clean_tracks
from cadenza.operators.compare import table_changes
from cadenza.operators.frequent import frequent_texts, trimmed
from cadenza.operators.previous import in_parts, with_previous
from cadenza.operators.relational import connected_groups
from cadenza.plans import catalogue, decomposition, genres
from cadenza.session import output_dir
from cadenza.sources import schemas
from cadenza.sources.csv import read_csv_exports, write_csv
from cadenza.sources.tables import read_genre_tracks, read_tracks
from cadenza.sources.versions import current_table
from cadenza.streaming import jobs, keyed


def nearest_by_comparison(rows, n):
    ids = sorted({i for i, _ in rows})
    vectors = {i: np.array([v for j, v in rows if j == i]) for i in ids}
    away = lambda a, b: float(np.sqrt(((vectors[a][:, None] - vectors[b][None]) ** 2).sum(2)).min())
    return {i: sorted((away(i, j), j) for j in ids if j != i)[:n] for i in ids}


def test_breaks_are_found_where_planted(spark):
    noise = np.random.default_rng(2).normal(0, 0.3, 60)
    series = {"straight": [3.0 * i + 5 for i in range(60)], "noisy": list(noise + 4), "one": [7.0],
              "jump": [i + 40.0 * (i >= 25) + noise[i] for i in range(60)],
              "bend": [2.0 * i - 5 * max(i - 39, 0) + noise[i] for i in range(60)]}
    rows = [(name, 1950 + i, float(y)) for name, ys in series.items() for i, y in enumerate(ys)]
    rows += [(f"scaled {name}", year, 1000 * y) for name, year, y in rows] + [(None, 1950, 1.0), ("null", None, 1.0)]
    found = {}
    for r in trend_segments(spark.createDataFrame(rows, "series string, year int, y double")).orderBy("series", "segment").collect():
        found.setdefault(r.series, []).append(r)
    starts = {name: [r.first_year for r in rs] for name, rs in found.items()}
    assert starts["straight"] == starts["noisy"] == [1950] and starts["jump"] == [1950, 1975]
    assert len(starts["bend"]) == 2 and abs(starts["bend"][1] - 1989) <= 2
    assert all(starts[f"scaled {name}"] == starts[name] for name in series)
    assert found["one"][0].slope is None and found["straight"][0].slope == pytest.approx(3)
    assert found["jump"][1].level == pytest.approx(65, abs=1)


def test_exports_with_different_column_orders(spark, odd, tmp_path):
    raw = read_tracks(spark, odd)
    first = F.pmod(F.xxhash64("id"), F.lit(3)) == 0
    write_csv(raw.where(first), str(tmp_path / "a"))
    write_csv(raw.where(~first).select(*sorted(raw.columns), F.lit("x, y").alias("remark")), str(tmp_path / "b"))
    read = read_csv_exports(spark, f"{tmp_path}/*", schemas.RAW_TRACKS)
    assert read.exceptAll(raw).isEmpty() and raw.exceptAll(read).isEmpty()
    write_csv(raw.drop("name"), str(tmp_path / "c"))
    with pytest.raises(ValueError, match="name"):
        read_csv_exports(spark, str(tmp_path / "c"), schemas.RAW_TRACKS)


def test_table_changes_count_repeated_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "k string, a string, b string")
    old = table([("same", "1", None), ("less", "1", "x"), ("less", "1", "x"), ("gone", "1", "x"), ("null", None, ""), (None, "1", "x")])
    new = table([("same", "1", None), ("less", "1", "x"), ("new", "1", "x"), ("new", "1", "x"), ("null", "", None), (None, "2", "x")])
    rows = {r.k: (r.status, r.removed, r.added) for r in table_changes(old, new.select("b", "k", "a"), "k").collect()}
    assert rows == {"less": ("changed", 1, 0), "gone": ("removed", 1, 0), "new": ("added", 0, 2), "null": ("changed", 1, 1), None: ("changed", 1, 1)}
    assert table_changes(old, old, "k").isEmpty()


def test_previous_record_of_each_key(spark):
    draw = random.Random(3)
    rows = sorted({("hot" if draw.random() < 0.4 else f"k{draw.randint(0, 30)}", draw.randint(0, 90), draw.randint(0, 3)) for _ in range(900)})
    df = spark.createDataFrame([(k, t, i, None if t % 7 == 0 else f"{k}{t}{i}") for k, t, i in rows], "k string, t int, i int, v string")
    got = {(r.k, r.t, r.i): r.p for r in with_previous(df.repartition(7), "k", ["t", "i"], "v", F.floor(F.col("t") / 10), "p").collect()}
    before = {}
    for k, t, i in rows:
        expected = before.get(k)
        assert (got[k, t, i] is None) if expected is None else (got[k, t, i].v == expected[0])
        before[k] = (None if t % 7 == 0 else f"{k}{t}{i}",)


def test_a_key_with_all_records_at_one_time_is_spread(spark):
    df = spark.createDataFrame([("hot", 7, i, i * i) for i in range(2000)] + [(f"k{i}", 7, i, i) for i in range(50)], "k string, t int, i int, v int")
    parts = in_parts(df, "k", ["t", "i"], part_rows=200)
    assert max(r["count"] for r in parts.groupBy("part").count().collect()) < 600
    got = {(r.k, r.i): r.previous for r in with_previous(parts, "k", ["t", "i"], "v", F.col("part")).collect()}
    assert len(got) == 2050 and all(got["hot", i].v == (i - 1) ** 2 for i in range(1, 2000))
    assert got["hot", 0] is None and got["k7", 7] is None


def test_groups_of_tracks_list_each_group_once(spark):
    rows = spark.createDataFrame([("a", 1990, ["x", "y"]), ("a", 1990, ["x", "y"]), ("a", 2000, ["x"]), ("b", 1990, [])],
                                 "id string, decade int, genres array<string>")
    got = [tuple(r) for r in catalogue._groups_of_tracks(rows).collect()]
    expected = {("all", None, None): 2, ("decade", 1990, None): 2, ("decade", 2000, None): 1, ("genre", None, "x"): 1, ("genre", None, "y"): 1,
                ("genre", None, None): 1, ("decade_genre", 1990, "x"): 1, ("decade_genre", 1990, "y"): 1, ("decade_genre", 2000, "x"): 1,
                ("decade_genre", 1990, None): 1}
    assert {g: got.count(g) for g in got} == expected


def test_frequent_texts_within_their_bound(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "b"]) if draw.random() < 0.3 else f"r{i}", None if i % 2 else "é", "") for i in range(4000)]
    df = spark.createDataFrame(rows, "x string, y string, z string").repartition(6)
    found = {r.column_name: r.frequent for r in frequent_texts(df, 0.1, counters=50).collect()}
    assert found == {"x": ["a", "b"], "y": ["é"], "z": [""]}
    assert trimmed(Counter(a=5, b=3, c=2, d=2), 2) == Counter(a=3, b=1)


def test_profile_of_the_raw_table(spark, odd):
    raw = read_tracks(spark, odd).toPandas()
    for r in catalogue.tracks_profile(spark, odd).collect():
        column = raw[r.column_name]
        counts = column.value_counts()
        assert r.nulls == column.isna().sum() and abs(r.distinct_values - len(counts)) <= max(1, 0.05 * len(counts))
        assert set(counts[counts >= 0.01 * len(raw)].index) <= set(r.frequent) <= set(counts[counts >= 0.009 * len(raw)].index)
        assert r.frequent == sorted(r.frequent)
    assert [r.unreadable for r in catalogue.tracks_profile(spark, odd).where("column_name = 'release_date'").collect()][0] > 0


def test_long_chains_are_one_group(spark):
    order = random.Random(5).sample(range(100, 400), 300)
    edges = [(f"n{a}", f"n{b}") for a, b in zip(order, order[1:])] + [("x", "y")]
    groups = {r.item: r.group for r in connected_groups(spark.createDataFrame(edges, "source string, target string")).collect()}
    assert groups == {f"n{i}": "n100" for i in order} | {"x": "x", "y": "x"}


def test_artist_network_against_plain_search(spark, odd):
    lists = genres._artists(spark, odd).select("id", "artist_list").collect()
    tracks, near = {}, {}
    for r in lists:
        for a in r.artist_list or ():
            tracks.setdefault(a, set()).add(r.id)
            near.setdefault(a, set()).update(set(r.artist_list) - {a})
    group = {}
    for a in sorted(near):
        todo = [] if a in group else [a]
        while todo:
            b = todo.pop()
            if b not in group:
                group[b] = a
                todo += near[b]
    sizes = Counter(group.values())
    got = {r.artist_id: tuple(r)[1:] for r in catalogue.artist_network(spark, odd).collect()}
    assert got == {a: (len(tracks[a]), len(near[a]), group[a], sizes[group[a]]) for a in near}
    pairs = current_table(spark, output_dir(spark, "artist_network", odd) + "/partners")
    assert pairs.count() == sum(map(len, near.values())) // 2


def test_mix_and_own_sound_explain_the_whole_change(spark, odd):
    rows = catalogue.drift_by_genre_mix(spark, odd).collect()
    assert sum(r.share_before for r in rows) == pytest.approx(1) and sum(r.share_after for r in rows) == pytest.approx(1)
    scaled = decomposition.scaled_track_features(spark, odd).toPandas()
    late = scaled["year"] >= 2000
    change = np.mean(scaled["scaled"][late].tolist(), axis=0) - np.mean(scaled["scaled"][~late].tolist(), axis=0)
    assert np.sum([np.add(r.mix, r.within) for r in rows], axis=0) == pytest.approx(change, abs=1e-9)


def test_reach_estimates_do_not_depend_on_how_days_are_merged(spark, sf01):
    got = {(r.genre, r.decade): r.artists for r in catalogue.genre_artist_reach(spark, sf01).collect()}
    daily = current_table(spark, output_dir(spark, "genre_artist_reach", sf01) + "/daily")
    halves = daily.groupBy("genre", "decade", F.dayofmonth("day") % 2).agg(F.hll_union_agg("artists").alias("artists"))
    assert {(r.genre, r.decade): r.artists for r in catalogue.merged_reach(halves).collect()} == got
    records = genres.baskets_of(read_genre_tracks(spark, sf01)).where("artist_id IS NOT NULL AND release_year RLIKE '^[1-9][0-9]{3}$'")
    truth = records.select("artist_id", F.explode("items").alias("genre")).groupBy("genre").agg(F.count_distinct("artist_id").alias("n")).collect()
    assert all(abs(got[r.genre, None] - r.n) <= max(1, 0.05 * r.n) for r in truth)


def test_years_are_dated_better_than_by_a_linear_model(spark, sf01):
    dated = catalogue.release_year_from_sound(spark, sf01).toPandas()
    clean = clean_tracks(read_tracks(spark, sf01)).select("id", "year", *catalogue.FEATURES).toPandas()
    held = clean["id"].isin(dated["id"])
    x = np.column_stack([np.ones(len(clean)), clean[catalogue.FEATURES].to_numpy(float)])
    weights = np.linalg.lstsq(x[~held], clean["year"][~held].to_numpy(float), rcond=None)[0]
    linear = np.sqrt(np.mean((x[held] @ weights - clean["year"][held]) ** 2))
    error = np.sqrt(np.mean(dated["ahead"] ** 2))
    assert len(dated) == held.sum() and error <= 1.02 * linear
    out = output_dir(spark, "release_year_from_sound", sf01)
    assert current_table(spark, f"{out}/error").first()["error"] == pytest.approx(error)


def test_keyed_results_survive_stops_and_late_rows(spark, odd, tmp_path):
    records = read_genre_tracks(spark, odd).repartition(4)
    parts = records.withColumn("_p", F.pmod(F.xxhash64(*records.columns), F.lit(4)))
    every = lambda: keyed.keyed_results(spark, str(tmp_path / "out"), "artist_id")
    run = lambda: jobs.run(keyed.start_genre_changes(spark, f"{tmp_path}/in/*", str(tmp_path / "out"), str(tmp_path / "check"), 1))
    seen = []
    for p in (2, 0, 3, 1):
        seen.append(p)
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{tmp_path}/in/w{p}")
        run()
        so_far = genres.baskets_of(parts.where(F.col("_p").isin(seen))).where("artist_id IS NOT NULL").select("artist_id", "fetched_at", "track_id", "items")
        expected = keyed.genre_changes(so_far)
        assert every().exceptAll(expected).isEmpty() and expected.exceptAll(every()).isEmpty()
    run()  # nothing new, nothing repeated
    assert every().count() == expected.count() > 0
