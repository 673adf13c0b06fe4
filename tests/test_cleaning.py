"""Cleaning rules on one valid raw row with single fields changed."""

import datetime as dt

import pytest

from cadenza import config
from cadenza.operators import clean as C
from cadenza.sources.schemas import RAW_TRACKS

BASE = {
    "id": "0000000000000000000001", "name": "Song", "popularity": "50", "duration_ms": "180000",
    "explicit": "0", "artists": "['A']", "id_artists": "['1111111111111111111111']",
    "release_date": "1990-05-05", "danceability": "0.5", "energy": "0.5", "key": "5",
    "loudness": "-5.0", "mode": "1", "speechiness": "0.05", "acousticness": "0.3",
    "instrumentalness": "0.1", "liveness": "0.1", "valence": "0.5", "tempo": "120.0",
    "time_signature": "4",
}


def _raw(spark, changes):
    rows = []
    for ch in changes:
        r = dict(BASE)
        r.update(ch)
        rows.append(tuple(r[c] for c in config.RAW_TRACK_COLUMNS))
    return spark.createDataFrame(rows, RAW_TRACKS)


KEPT = [{"duration_ms": "90000"}, {"release_date": "1922"}, {"release_date": "1922-03"},
        {"release_date": "1920-01-01"}, {"release_date": "2020-12-31"},
        {"instrumentalness": "0", "speechiness": "0.75"},
        {"instrumentalness": "0.001", "speechiness": "0.9"}, {"tempo": " 120.5 "}]
DROPPED = [({"release_date": "1919-12-31"}, "out_of_range"), ({"release_date": "2021-01-01"}, "out_of_range"),
           ({"release_date": "2020-02-30"}, "bad_date"), ({"tempo": "x"}, "incomplete"),
           ({"tempo": "NaN"}, "incomplete"), ({"name": None}, "incomplete"),
           ({"instrumentalness": "0", "speechiness": "0.9"}, "spoken_word")]


def test_kept_rows(spark):
    out = C.clean_tracks(_raw(spark, KEPT)).collect()
    assert len(out) == len(KEPT)
    assert out[0]["duration"] == pytest.approx(1.5)
    dates = {r["release_date"] for r in out}
    assert {dt.date(1922, 1, 1), dt.date(1922, 3, 1), dt.date(1920, 1, 1), dt.date(2020, 12, 31)} <= dates
    assert out[1]["year"] == 1922


def test_dropped_rows_and_reasons(spark):
    raw = _raw(spark, [c for c, _ in DROPPED])
    assert C.clean_tracks(raw).count() == 0
    reasons = sorted(r["reason"] for r in C.track_rejects(raw).collect())
    assert reasons == sorted(r for _, r in DROPPED)


def test_rejects_and_clean_partition_the_input(spark, odd):
    from cadenza.sources.tables import read_tracks
    raw = read_tracks(spark, odd)
    assert C.clean_tracks(raw).count() + C.track_rejects(raw).count() == raw.count()


def test_stage_counts_never_rise(spark, odd):
    from cadenza.sources.tables import read_tracks
    rows = {r["stage"]: r["rows"] for r in C.stage_counts(read_tracks(spark, odd)).collect()}
    assert rows["raw"] >= rows["dated"] >= rows["complete"] >= rows["clean"]


def test_repeated_rows_stay_repeated(spark):
    raw = _raw(spark, [{}, {}, {"popularity": "60"}])
    assert C.clean_tracks(raw).count() == 3
    dup = C.id_duplicates(raw).collect()
    assert [(r["rows"], r["versions"]) for r in dup] == [(3, 2)]
