"""Cleaning jobs: the typed clean table, its rejects, stage counts and raw-table checks."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import clean as C
from cadenza.session import output_dir
from cadenza.sources import schemas
from cadenza.sources.csv import read_csv_exports
from cadenza.sources.tables import read_tracks
from cadenza.sources.versions import replace_table, stored

log = logging.getLogger(__name__)


@dataclass
class CleanResult:
    clean: DataFrame
    rejects: DataFrame
    raw_rows: int
    clean_rows: int


def run_clean(raw: DataFrame, out_dir: str) -> CleanResult:
    """Raw tracks to the clean table and its rejects, both written as Parquet in place
    of earlier ones.

    One scan writes the clean rows and counts raw and clean rows on the way (observed
    metrics, no extra job); a second narrow scan writes the rejects with their reason.
    """
    before, after = Observation("raw_rows"), Observation("clean_rows")
    counted = raw.observe(before, F.count(F.lit(1)).alias("rows"))
    clean = C.clean_tracks(counted).observe(after, F.count(F.lit(1)).alias("rows"))
    stored_clean = replace_table(clean, f"{out_dir}/clean_tracks")
    raw_rows, clean_rows = int(before.get["rows"]), int(after.get["rows"])
    log.info("clean_tracks: %d raw rows, %d clean rows", raw_rows, clean_rows)
    rejects = replace_table(C.track_rejects(raw), f"{out_dir}/track_rejects")
    return CleanResult(stored_clean, rejects, raw_rows, clean_rows)


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed table of complete, in-range tracks without spoken-word rows (written, read back)."""
    return run_clean(read_tracks(spark, data_dir), output_dir(spark, "clean_tracks", data_dir)).clean


def clean_csv_exports(spark: SparkSession, csv_path: str) -> CleanResult:
    """The clean table and its rejects straight from the catalogue's CSV export, which is parsed once."""
    return run_clean(stored(read_csv_exports(spark, csv_path, schemas.RAW_TRACKS), "csv_tracks"), output_dir(spark, "clean_tracks", csv_path))


def track_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cleaning drops, with the first rule each fails (written beside the clean table)."""
    return run_clean(read_tracks(spark, data_dir), output_dir(spark, "clean_tracks", data_dir)).rejects


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.stage_counts(read_tracks(spark, data_dir))


def track_id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.id_duplicates(read_tracks(spark, data_dir))


def cast_track_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_numbers(read_tracks(spark, data_dir))


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.release_dates(read_tracks(spark, data_dir))


def tracks_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.in_date_range(read_tracks(spark, data_dir))


def complete_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.complete_rows(read_tracks(spark, data_dir))


def spoken_word_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.spoken_word(read_tracks(spark, data_dir))


def clean_tracks_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table with one folder per year; rows per written year partition."""
    clean = C.clean_tracks(read_tracks(spark, data_dir))
    # Rows meet by year, so each task writes few year folders; a large year is split among tasks.
    stored = replace_table(clean.hint("rebalance", "year"), f"{output_dir(spark, 'clean_tracks_by_year', data_dir)}/clean_tracks", ["year"])
    return stored.groupBy("year").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


# Reference SQL (DuckDB, over views named after the tables) stating what the jobs return.

_NUMBER_RE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NAN_RE = r"^\s*NaN\s*$"


def _sql_number(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{_NUMBER_RE}') THEN TRY_CAST(trim({c}) AS DOUBLE) "
            f"WHEN regexp_matches({c}, '{_NAN_RE}') THEN 'NaN'::DOUBLE END")


def _sql_date(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN regexp_matches({t}, '^[1-9][0-9]{{3}}$') THEN make_date({t}::INTEGER, 1, 1) "
            f"WHEN regexp_matches({t}, '^[1-9][0-9]{{3}}-[0-9]{{2}}$') "
            f"THEN try_strptime({t} || '-01', '%Y-%m-%d')::DATE "
            f"WHEN regexp_matches({t}, '^[1-9][0-9]{{3}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN try_strptime({t}, '%Y-%m-%d')::DATE END")


def _nan_null(e: str) -> str:
    return f"CASE WHEN isnan({e}) THEN NULL ELSE {e} END"


_NUMERIC = ["popularity", "danceability", "energy", "key", "loudness", "mode", "speechiness",
            "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature"]
_RAW = ["id", "name", "popularity", "duration_ms", "explicit", "artists", "id_artists", "release_date",
        "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
        "instrumentalness", "liveness", "valence", "tempo", "time_signature"]
_CLEAN = ["id", "name", "popularity", "explicit", "artists", "id_artists", "release_date",
          "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
          "instrumentalness", "liveness", "valence", "tempo", "time_signature", "duration", "year"]

# Typed columns beside the raw ones (raw names prefixed r_), with each row's reject reason.
TYPED_TRACKS_CTE = (
    "parsed AS (SELECT " + ", ".join(f"{c} AS r_{c}" for c in _RAW) + ", "
    + f"{_sql_date('release_date')} AS t_date, "
    + ", ".join(f"{_nan_null(_sql_number(c))} AS t_{c}" for c in _NUMERIC + ["duration_ms"])
    + " FROM tracks), "
    "typed AS (SELECT r_id AS id, r_name AS name, t_popularity AS popularity, r_explicit AS explicit, "
    "r_artists AS artists, r_id_artists AS id_artists, t_date AS release_date, "
    + ", ".join(f"t_{c} AS {c}" for c in _NUMERIC[1:])
    + ", t_duration_ms / 60000.0 AS duration, CAST(year(t_date) AS INTEGER) AS year, "
    + ", ".join(f"r_{c}" for c in _RAW) + " FROM parsed), "
    "flagged AS (SELECT *, CASE WHEN release_date IS NULL THEN 'bad_date' "
    "WHEN release_date < DATE '1920-01-01' OR release_date > DATE '2020-12-31' THEN 'out_of_range' "
    "WHEN " + " OR ".join(f"{c} IS NULL" for c in _CLEAN) + " THEN 'incomplete' "
    "WHEN instrumentalness < 0.001 AND speechiness > 0.75 THEN 'spoken_word' END AS reason FROM typed)"
)

CLEAN_TRACKS_SQL = f"WITH {TYPED_TRACKS_CTE} SELECT {', '.join(_CLEAN)} FROM flagged WHERE reason IS NULL"

TRACK_REJECTS_SQL = (f"WITH {TYPED_TRACKS_CTE} SELECT "
                     + ", ".join(f"r_{c} AS {c}" for c in _RAW) + ", reason FROM flagged WHERE reason IS NOT NULL")

STAGE_ROW_COUNTS_SQL = (
    f"WITH {TYPED_TRACKS_CTE} "
    "SELECT 'raw' AS stage, COUNT(*)::BIGINT AS rows FROM flagged UNION ALL "
    "SELECT 'dated', COUNT(*) FILTER (WHERE reason IS NULL OR reason IN ('incomplete', 'spoken_word')) FROM flagged "
    "UNION ALL SELECT 'complete', COUNT(*) FILTER (WHERE reason IS NULL OR reason = 'spoken_word') FROM flagged "
    "UNION ALL SELECT 'clean', COUNT(*) FILTER (WHERE reason IS NULL) FROM flagged"
)

CAST_TRACK_NUMBERS_SQL = (
    "SELECT id, " + ", ".join(f"{_sql_number(c)} AS {c}" for c in _NUMERIC)
    + f", {_sql_number('duration_ms')} / 60000.0 AS duration FROM tracks"
)

PARSE_RELEASE_DATE_SQL = (
    f"SELECT id, release_date AS release_date_text, {_sql_date('release_date')} AS release_date, "
    f"CAST(year({_sql_date('release_date')}) AS INTEGER) AS year FROM tracks"
)

TRACKS_IN_DATE_RANGE_SQL = (
    f"SELECT {', '.join(_RAW)}, release_day, CAST(year(release_day) AS INTEGER) AS year FROM "
    f"(SELECT *, {_sql_date('release_date')} AS release_day FROM tracks) "
    "WHERE release_day BETWEEN DATE '1920-01-01' AND DATE '2020-12-31'"
)

COMPLETE_TRACKS_SQL = (
    f"SELECT {', '.join(_RAW)} FROM tracks WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in ("id", "name", "explicit", "artists", "id_artists"))
    + " AND " + " AND ".join(f"({_nan_null(_sql_number(c))}) IS NOT NULL" for c in _NUMERIC + ["duration_ms"])
    + f" AND ({_sql_date('release_date')}) IS NOT NULL"
)

SPOKEN_WORD_TRACKS_SQL = (
    f"SELECT id, name, {_sql_number('instrumentalness')} AS instrumentalness, "
    f"{_sql_number('speechiness')} AS speechiness FROM tracks "
    f"WHERE {_nan_null(_sql_number('instrumentalness'))} < 0.001 "
    f"AND {_nan_null(_sql_number('speechiness'))} > 0.75"
)

TRACK_ID_DUPLICATES_SQL = (
    "SELECT id, SUM(n)::BIGINT AS rows, COUNT(*)::BIGINT AS versions FROM "
    f"(SELECT {', '.join(_RAW)}, COUNT(*) AS n FROM tracks GROUP BY ALL) GROUP BY id HAVING SUM(n) >= 2"
)

CLEAN_TRACKS_BY_YEAR_SQL = f"SELECT year, COUNT(*)::BIGINT AS rows FROM ({CLEAN_TRACKS_SQL}) GROUP BY year"
