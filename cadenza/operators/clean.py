"""Cleaning of the raw track catalogue: typed reads, range and completeness rules, rejects.

Every function here is a narrow projection or filter over the raw rows (no shuffle) except
``stage_counts`` (one global aggregate) and ``id_duplicates`` (two aggregations).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza import config
from cadenza.functions.parse import null_if_nan, parse_date, parse_number, parse_number_or_null


def cast_numbers(raw: DataFrame, columns=config.NUMERIC_TRACK_COLUMNS) -> DataFrame:
    """id, the numeric columns as doubles (NaN kept as NaN) and duration in minutes."""
    return raw.select(
        "id",
        *[parse_number(c).alias(c) for c in columns],
        (parse_number("duration_ms") / F.lit(60000.0)).alias("duration"),
    )


def release_dates(raw: DataFrame) -> DataFrame:
    """id, the raw date text, the date read from it and its year; no range filter."""
    d = parse_date("release_date")
    return raw.select(
        "id", F.col("release_date").alias("release_date_text"),
        d.alias("release_date"), F.year(d).alias("year"),
    )


def _typed_exprs() -> dict[str, Column]:
    """Expressions that read each clean-table column but the year from the raw text columns.

    NaN counts as missing, so every unreadable value is null.
    """
    e = {c: F.col(c) for c in ("id", "name", "explicit", "artists", "id_artists")}
    for c in config.NUMERIC_TRACK_COLUMNS:
        e[c] = parse_number_or_null(c)
    e["duration"] = parse_number_or_null("duration_ms") / F.lit(60000.0)
    e["release_date"] = parse_date("release_date")
    return e


def _in_range(d: Column, lo: str, hi: str) -> Column:
    return d.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))


def _spoken(instr: Column, speech: Column) -> Column:
    return (instr < F.lit(config.SPOKEN_INSTRUMENTALNESS_BELOW)) & (
        speech > F.lit(config.SPOKEN_SPEECHINESS_ABOVE)
    )


def _reason(lo: str, hi: str) -> Column:
    """Over typed columns: the first rule failed, in the order 'bad_date', 'out_of_range',
    'incomplete', 'spoken_word'; null when the row is kept."""
    complete = F.lit(True)
    for c in config.CLEAN_TRACK_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    d = F.col("release_date")
    return (
        F.when(d.isNull(), F.lit("bad_date"))
        .when(~_in_range(d, lo, hi), F.lit("out_of_range"))
        .when(~complete, F.lit("incomplete"))
        .when(_spoken(F.col("instrumentalness"), F.col("speechiness")), F.lit("spoken_word"))
    )


RAW_PREFIX = "_raw_"


def typed_tracks(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """The clean-table columns read from raw text, before any row is dropped.

    Each field is parsed exactly once per row. The typed row comes out of a generator over a
    one-element array: Catalyst pushes a filter through a projection by substituting the
    projected expressions into it, which would parse every field a second time for the
    cleaning rules, but it cannot push a filter on generated columns beneath the generator.
    With ``keep_raw`` the raw text columns ride along, prefixed ``_raw_``.
    """
    e = _typed_exprs()
    fields = [e[c].alias(c) for c in config.CLEAN_TRACK_COLUMNS if c != "year"]
    if keep_raw:
        fields += [F.col(c).alias(RAW_PREFIX + c) for c in config.RAW_TRACK_COLUMNS]
    generated = raw.select(F.inline(F.array(F.struct(*fields))))
    return generated.withColumn("year", F.year("release_date")).select(
        *config.CLEAN_TRACK_COLUMNS, *[RAW_PREFIX + c for c in config.RAW_TRACK_COLUMNS if keep_raw])


def clean_tracks(raw: DataFrame, lo: str = config.RELEASE_FROM, hi: str = config.RELEASE_TO) -> DataFrame:
    """Typed, complete, in-range rows without spoken word; repeated rows stay repeated."""
    return typed_tracks(raw).where(_reason(lo, hi).isNull())


def track_rejects(raw: DataFrame, lo: str = config.RELEASE_FROM, hi: str = config.RELEASE_TO) -> DataFrame:
    """Raw rows that cleaning drops, unchanged, with the first rule each fails."""
    typed = typed_tracks(raw, keep_raw=True)
    return typed.select(
        *[F.col(RAW_PREFIX + c).alias(c) for c in config.RAW_TRACK_COLUMNS], _reason(lo, hi).alias("reason")
    ).where(F.col("reason").isNotNull())


def in_date_range(raw: DataFrame, lo: str = config.RELEASE_FROM, hi: str = config.RELEASE_TO) -> DataFrame:
    """Raw rows whose release date reads and lies in [lo, hi], with the day and year read."""
    d = parse_date("release_date")
    return (
        raw.select(*config.RAW_TRACK_COLUMNS, d.alias("release_day"))
        .where(_in_range(F.col("release_day"), lo, hi))
        .withColumn("year", F.year("release_day"))
    )


def complete_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with every field present and readable (numbers not NaN, date readable)."""
    ok = F.col("id").isNotNull()
    for c in ("name", "explicit", "artists", "id_artists"):
        ok = ok & F.col(c).isNotNull()
    for c in config.NUMERIC_TRACK_COLUMNS + ["duration_ms"]:
        ok = ok & parse_number_or_null(c).isNotNull()
    ok = ok & parse_date("release_date").isNotNull()
    return raw.where(ok)


def spoken_word(raw: DataFrame) -> DataFrame:
    """Rows the spoken-word rule removes, judged on numbers alone."""
    instr, speech = parse_number("instrumentalness"), parse_number("speechiness")
    return raw.select("id", "name", instr.alias("instrumentalness"), speech.alias("speechiness")).where(
        _spoken(null_if_nan(F.col("instrumentalness")), null_if_nan(F.col("speechiness")))
    )


def stage_counts(raw: DataFrame, lo: str = config.RELEASE_FROM, hi: str = config.RELEASE_TO) -> DataFrame:
    """Rows surviving each cleaning stage, from one scan and one global aggregate."""
    r = F.col("reason")
    agg = typed_tracks(raw).select(_reason(lo, hi).alias("reason")).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(r.isNull() | r.isin("incomplete", "spoken_word")).alias("dated"),
        F.count_if(r.isNull() | (r == "spoken_word")).alias("complete"),
        F.count_if(r.isNull()).alias("clean"),
    )
    return agg.select(
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows"))
            for s in ("raw", "dated", "complete", "clean")
        ]))
    )


def id_duplicates(raw: DataFrame, key: str = "id") -> DataFrame:
    """Ids on two or more rows: their row count and number of distinct versions.

    Versions compare all columns with nulls equal, by a SHA-256 of the row as JSON (which names
    the columns present, so null differs from any text); only ids and digests are shuffled. Exact
    repeats collapse in the first, map-side combined aggregation, so a hot id never lands whole
    on one task.
    """
    version = F.sha2(F.to_json(F.struct(*raw.columns)), 256).alias("_version")
    versions = raw.select(key, version).groupBy(key, "_version").agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("rows") >= 2)
    )
