"""Streaming jobs survive a stop and restart and end with the batch result."""

import pytest
from pyspark.sql import functions as F

from cadenza.operators.clean import clean_tracks
from cadenza.operators.itemsets import pair_counts
from cadenza.plans.genres import baskets_of
from cadenza.sources import schemas
from cadenza.sources.tables import read_genre_tracks, read_tracks
from cadenza.streaming import jobs


def _arrive(df, inbox, parts, which):
    tagged = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in which:
        tagged.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{inbox}/w{p}")


@pytest.mark.parametrize("restart_after", [1, 2])
def test_clean_stream_equals_batch(spark, odd, tmp_path, restart_after):
    raw = read_tracks(spark, odd)
    inbox, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _arrive(raw, inbox, 4, range(restart_after))
    jobs.run(jobs.start_clean_stream(spark, f"{inbox}/*", out, ck, 1))
    _arrive(raw, inbox, 4, range(restart_after, 4))
    jobs.run(jobs.start_clean_stream(spark, f"{inbox}/*", out, ck, 1))
    # a third start with nothing new must not repeat anything
    jobs.run(jobs.start_clean_stream(spark, f"{inbox}/*", out, ck, 1))
    got = spark.read.parquet(out)
    assert got.exceptAll(clean_tracks(raw)).count() == 0
    assert clean_tracks(raw).exceptAll(got).count() == 0


def test_pair_counts_and_latest_records_stream(spark, odd, tmp_path):
    records = read_genre_tracks(spark, odd)
    inbox = str(tmp_path / "in")
    _arrive(records, inbox, 3, range(2))
    out, ck = str(tmp_path / "pairs"), str(tmp_path / "ck1")
    tab, ck2 = str(tmp_path / "latest"), str(tmp_path / "ck2")
    jobs.run(jobs.start_pair_counts(spark, f"{inbox}/*", out, ck, 1))
    jobs.run(jobs.start_latest_records(spark, f"{inbox}/*", tab, ck2, 1))
    _arrive(records, inbox, 3, [2])
    jobs.run(jobs.start_pair_counts(spark, f"{inbox}/*", out, ck, 1))
    jobs.run(jobs.start_latest_records(spark, f"{inbox}/*", tab, ck2, 1))
    expect = pair_counts(baskets_of(records))
    got = jobs.running_pair_counts(spark, out)
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
    from cadenza.operators.records import latest_per_key
    latest = jobs.latest_records(spark, tab)
    batch = latest_per_key(records)
    assert latest.exceptAll(batch).count() == 0 and batch.exceptAll(latest).count() == 0
    assert schemas.GENRE_TRACKS.fieldNames() == latest.columns
