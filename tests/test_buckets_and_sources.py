"""Buckets, hashed samples, CSV round trips and latest records on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadenza.functions.hashing import unit_hash
from cadenza.operators import buckets as B
from cadenza.operators.records import latest_per_key
from cadenza.operators.sampling import sample_fraction
from cadenza.sources import csv
from cadenza.sources.csv import read_csv, write_csv


def test_date_segments(spark):
    days = [dt.date(2000, 1, 1) + dt.timedelta(days=i) for i in range(7)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "i int, d date")
    got = [r["segment"] for r in B.date_segments(df, "d", 3).orderBy("i").collect()]
    assert got == ["2000-01-01 - 2000-01-03"] * 2 + ["2000-01-03 - 2000-01-05"] * 2 + \
        ["2000-01-05 - 2000-01-07"] * 3


def test_fewer_dates_than_segments_go_to_the_last(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1),), (dt.date(2000, 1, 2),)], "d date")
    assert {r["segment"] for r in B.date_segments(df, "d", 5).collect()} == {"2000-01-01 - 2000-01-02"}


def test_top_categories(spark):
    df = spark.createDataFrame([(v,) for v in "aaabbcd"], "v string")
    got = sorted(r["bucket"] for r in B.top_categories(df, "v", 3).collect())
    assert got == ["Others", "Others", "a", "a", "a", "b", "b"]


def test_equal_width_bins(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 2.5, 5.0, 10.0)], "v double")
    got = sorted(r["bin"] for r in B.equal_width_bins(df, "v", 2).collect())
    assert got == ["0.00-5.00", "0.00-5.00", "5.00-10.00", "5.00-10.00"]
    const = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    assert {r["bin"] for r in B.equal_width_bins(const, "v", 3).collect()} == {"1.00-1.00"}


def test_hashed_sample_is_decided_by_key(spark):
    ids = [f"id{i % 50}" for i in range(500)]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    kept = sample_fraction(df, "id", 0.3, 42)
    per_id = kept.groupBy("id").count().collect()
    assert all(r["count"] == 10 for r in per_id)
    import hashlib
    expect = {i for i in set(ids) if int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 < 0.3}
    assert {r["id"] for r in per_id} == expect
    assert df.select(unit_hash("id", 42).alias("h")).agg(F.max("h")).first()[0] < 1


def test_csv_round_trip_keeps_every_field(spark, tmp_path):
    # made-up values that exercise quoting, blanks, nulls and empty text
    rows = [("a", 'He said "hi", then left', "  padded  ", None),
            ("b", "", "['x', \"y's\"]", "naïve – カナ"),
            ("c", "line,with,commas", None, "")]
    df = spark.createDataFrame(rows, "k string, a string, b string, c string")
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_one_csv_file_is_read_in_many_parts(spark, tmp_path, monkeypatch):
    # made-up values: fields over many lines, with quotes, delimiters and blanks where parts may begin
    texts = ['plain', 'two\nlines', '\n\n"quoted", \n"', 'a,"\n",b\n' * 9, "", None, 'x\r\ny', ' "', '"\n', "end\r"]
    rows = [(str(i), texts[i % 10], texts[i * 7 % 9]) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, a string, b string")
    write_csv(df.coalesce(1), str(tmp_path / "csv"))
    parts, stored = [], csv.stored
    monkeypatch.setattr(csv, "stored", lambda df, name: parts.append(df.rdd.getNumPartitions()) or stored(df, name))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("97", "1000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            back = read_csv(spark, str(tmp_path / "csv"), df.schema).collect()
            assert sorted(back, key=lambda r: int(r.k)) == df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts[0] > 50 and parts[1] > 5


def test_csv_of_other_writers(spark, tmp_path):
    # made-up text: quotes inside unquoted fields, and lines that end with both characters
    (tmp_path / "a.csv").write_bytes(b'k,a\r\n1,5" disc\r\n2,"x\r\ny"\r\n3,\r\n\r\n4,"7"" disc"')
    got = read_csv(spark, str(tmp_path / "a.csv"), spark.createDataFrame([], "k string, a string").schema).collect()
    assert sorted(map(tuple, got)) == [("1", '5" disc'), ("2", "x\r\ny"), ("3", None), ("4", '7" disc')]
    (tmp_path / "b.csv").write_bytes(b"k,a\r1,x\r")
    with pytest.raises(Exception, match="line feed"):
        read_csv(spark, str(tmp_path / "b.csv"), spark.createDataFrame([], "k string, a string").schema)


def test_latest_per_key(spark):
    rows = [("t1", "old", dt.datetime(2026, 3, 1)), ("t1", "new", dt.datetime(2026, 3, 5)),
            ("t1", "late", dt.datetime(2026, 3, 3)), ("t2", "only", dt.datetime(2026, 3, 2))]
    df = spark.createDataFrame(rows, "track_id string, v string, fetched_at timestamp_ntz")
    got = {r["track_id"]: r["v"] for r in latest_per_key(df).collect()}
    assert got == {"t1": "new", "t2": "only"}
