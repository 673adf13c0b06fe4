"""Stored tables are replaced as a whole, and operators that build on them."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from cadenza.operators import buckets as B
from cadenza.operators import drift as T
from cadenza.operators.clean import id_duplicates
from cadenza.operators.itemsets import pair_counts
from cadenza.operators.relational import connected_groups
from cadenza.plans import cleaning, segments
from cadenza.session import output_dir
from cadenza.sources.versions import RunningTable, current_table, replace_table, versions


def test_readers_get_the_newest_version(spark, tmp_path):
    table = str(tmp_path / "table")
    assert current_table(spark, table) is None
    for n in (3, 5):
        assert replace_table(spark.range(n), table).count() == n
        assert current_table(spark, table).count() == n
    assert [n for n, _ in versions(spark, table)] == [0, 1]


def test_a_running_table_removes_only_its_own_versions(spark, tmp_path):
    table = str(tmp_path / "table")
    replace_table(spark.range(1), table)
    running = RunningTable(table)
    for n in range(2, 6):
        running.replace(spark.range(n))
    assert [n for n, _ in versions(spark, table)] == [0, 3, 4]
    assert current_table(spark, table).count() == 5
    assert len(glob.glob(f"{table}/v*")) == 3


def test_a_second_run_replaces_the_clean_table(spark, odd):
    first, second = cleaning.clean_tracks(spark, odd).count(), cleaning.clean_tracks(spark, odd).count()
    assert first == second
    assert current_table(spark, f"{output_dir(spark, 'clean_tracks', odd)}/clean_tracks").count() == first


def test_reports_read_stored_segments_until_the_tracks_change(spark, sf001, tmp_path, monkeypatch):
    shutil.copyfile(os.path.join(sf001, "tracks.parquet"), tmp_path / "tracks.parquet")
    data, runs = str(tmp_path), []
    job = segments.run_segments
    monkeypatch.setattr(segments, "run_segments", lambda *args: runs.append(args) or job(*args))
    table = segments.segment_tracks(spark, data)
    sizes = {r["cluster"]: r["rows"] for r in segments.cluster_sizes(spark, data).collect()}
    assert len(runs) == 1 and sizes == {r["cluster"]: r["count"] for r in table.groupBy("cluster").count().collect()}
    assert segments.cluster_profiles(spark, data).count() == len(sizes) and len(runs) == 1
    half = spark.read.parquet(os.path.join(sf001, "tracks.parquet")).where("crc32(id) % 2 = 0").toPandas()
    half.to_parquet(tmp_path / "tracks.parquet")
    assert sum(r["rows"] for r in segments.cluster_sizes(spark, data).collect()) < sum(sizes.values())
    assert len(runs) == 2


def test_bands_as_columns(spark):
    counts = spark.createDataFrame([(2000, 1, "1 - 2", 4), (2000, 9, "9 - 10", 1), (2001, 8, "8 - 9", 2), (2002, 9, "9 - 10", 3)],
                                   "year int, bin_index int, distance_bin string, track_count bigint")
    rows = {r["year"]: r for r in T.bin_pivot(counts).collect()}
    assert set(rows) == {2000, 2001}
    assert rows[2000]["bin_1"] == 4 and rows[2000]["bin_8"] is None and rows[2001]["bin_8"] == 2
    assert T.bin_pivot(counts, fill_zero=True).where("year = 2000").first()["bin_8"] == 0


def test_centroids_within_groups(spark):
    rows = [(c, y, [float(c * y)]) for c in (1, 2) for y in range(4)]
    cents = T.centroids(spark.createDataFrame(rows, "c int, year int, v array<double>"), "v", "year", "recent", 2, by=["c"])
    assert {(r["c"], r["year"]): (r["n"], r["centroid"][0]) for r in cents.collect()} == {
        (1, 2): (3, 1.0), (1, 3): (3, 2.0), (2, 2): (3, 2.0), (2, 3): (3, 4.0)}


def test_groups_join_along_edges_of_any_direction(spark):
    chain = [(f"n{i + 1}", f"n{i}") if i % 2 else (f"n{i}", f"n{i + 1}") for i in range(6)]
    groups = connected_groups(spark.createDataFrame([*chain, ("x", "y"), ("y", "x")], "source string, target string"))
    assert {r["item"]: r["group"] for r in groups.collect()} == {**{f"n{i}": "n0" for i in range(7)}, "x": "x", "y": "x"}
    assert connected_groups(spark.createDataFrame([], "source string, target string")).count() == 0


def test_buckets_by_type_agree_with_the_single_forms(spark):
    df = spark.createDataFrame([(i, float(i % 7), "abcab"[i % 5], f"20{i % 9 + 10}-01-01") for i in range(40)] + [(99, None, None, None)],
                               "id int, number double, word string, day string").withColumn("day", F.to_date("day"))
    for col, single, out in (("number", B.equal_width_bins, "bin"), ("word", B.top_categories, "bucket"), ("day", B.date_segments, "segment")):
        bucket, label = B.typed_buckets(df, col, 3)
        rows = single(df, col, 3).select(bucket.alias("n"), label.alias("label"), F.col(out).alias("expected")).collect()
        assert all(r["label"] == r["expected"] for r in rows)
        assert {r["n"] for r in rows} == {None, 1, 2, 3}


def test_pairs_of_a_long_basket(spark):
    baskets = spark.createDataFrame([([f"g{i:03d}" for i in range(600)],), (["g001", "g000", "g001"],), ([],), (None,)], "items array<string>")
    pairs = pair_counts(baskets)
    assert pairs.count() == 600 * 599 // 2
    assert [tuple(r) for r in pairs.where("baskets > 1").collect()] == [("g000", "g001", 2)]


def test_a_null_field_is_another_version_than_its_text(spark):
    rows = spark.createDataFrame([("a", None), ("a", "null"), ("a", ""), ("a", ""), ("b", "x"), ("c", "x"), ("c", "x")], "id string, name string")
    assert sorted(map(tuple, id_duplicates(rows).collect())) == [("a", 4, 3), ("c", 2, 1)]
