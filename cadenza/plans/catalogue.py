"""Reports on the whole catalogue: its profile before cleaning, totals by decade and genre, what
changed between deliveries, who records with whom, how named events and genres moved the sound."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import config
from cadenza.functions.parse import parse_date, parse_list, parse_number_or_null, parse_year
from cadenza.operators.clean import clean_tracks
from cadenza.operators.compare import table_changes
from cadenza.operators.features import feature_moments, features_expr
from cadenza.operators.frequent import frequent_texts
from cadenza.operators.relational import connected_groups
from cadenza.operators.sampling import sample_fraction
from cadenza.plans import cleaning
from cadenza.plans.genres import BASKETS_CTE, baskets_of, tracks_with_genres
from cadenza.session import output_dir
from cadenza.sources.tables import read_genre_tracks, read_period_events, read_tracks
from cadenza.sources.versions import replace_table, stored, versions

FEATURES = config.FEATURE_COLUMNS
#: Size of distinct-count sketches, as a power of two: a standard error of about 1 %.
SKETCH_SIZE = 13


def _array(names: str) -> Column:
    """The columns names0, names1, ... of all features as one array."""
    return F.array(*[F.col(f"{names}{i}") for i in range(len(FEATURES))])


def _clean(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return stored(clean_tracks(read_tracks(spark, data_dir)).select(*columns), "clean_tracks")


def tracks_profile(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """One row per raw column: nulls, texts that cleaning can't read, about how many different texts
    there are, and those on at least ``share`` of all rows. (a tenth less may be listed too)."""
    raw = read_tracks(spark, data_dir)
    readable = {c: parse_number_or_null(c) for c in [*config.NUMERIC_TRACK_COLUMNS, "duration_ms"]}
    readable["release_date"] = parse_date("release_date")
    counts = []
    for c in raw.columns:
        unread = F.count_if(F.col(c).isNotNull() & readable[c].isNull()) if c in readable else F.lit(0).cast("bigint")
        counts.append(F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("nulls"), unread.alias("unreadable"),
                               F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(SKETCH_SIZE))), F.lit(0)).alias("distinct_values")))
    profile = raw.agg(F.array(*counts).alias("c")).select(F.inline("c"))
    frequent = frequent_texts(raw, share)
    return profile.join(frequent, "column_name", "left").select(
        "column_name", "nulls", "unreadable", "distinct_values", F.coalesce("frequent", F.array().cast("array<string>")).alias("frequent"))


def genre_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct tracks, mean popularity and mean features of the catalogue as a whole, by
    decade, by genre and by both.

    A track counts once in each of its genres and once in totals that don't split by genre; tracks
    without a genre have the group with null genre."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")
    rows = stored(tracks_with_genres(spark, data_dir, "id", "year", "popularity", *FEATURES).select(
        "id", decade, "popularity", *FEATURES, "genres"), "tracks_with_genres")
    totals = [F.count("*").alias("rows"), F.avg("popularity").alias("mean_popularity"),
              *[F.avg(c).alias(f"m{i}") for i, c in enumerate(FEATURES)]]
    group = ["level", "decade", "genre"]

    whole = rows.groupingSets([["decade"], []], "decade").agg(F.grouping("decade").alias("g"), *totals).select(
        F.when(F.col("g") == 1, "all").otherwise("decade").alias("level"), "decade", F.lit(None).cast("string").alias("genre"),
        "rows", "mean_popularity", _array("m").alias("mean_features")).where("rows > 0")
    each = rows.withColumn("genre", F.explode_outer("genres")).groupingSets([["genre"], ["decade", "genre"]], "decade", "genre")
    split = each.agg(F.grouping("decade").alias("g"), *totals).select(
        F.when(F.col("g") == 1, "genre").otherwise("decade_genre").alias("level"), "decade", "genre",
        "rows", "mean_popularity", _array("m").alias("mean_features"))
    counts = _groups_of_tracks(rows).groupBy(group).agg(F.count("*").alias("tracks"))
    missing = lambda df, *columns: df.withColumns({c: F.lit(None) for c in columns})
    both = missing(whole.unionByName(split), "tracks").unionByName(missing(counts, "rows", "mean_popularity", "mean_features"))
    values = ["rows", "tracks", "mean_popularity", "mean_features"]
    return both.groupBy(group).agg(*[F.max(c).alias(c) for c in values])


def _groups_of_tracks(rows: DataFrame) -> DataFrame:
    """One row (level, decade, genre) for every track and group that it belongs to.

    A track's few rows are gathered first, so that its groups are told apart within one row instead
    of in a table of all tracks and groups."""
    kind = "struct<level:string,decade:int,genre:string>"
    of = lambda level, decade=None, genre=None: F.struct(*[x if x is not None else F.lit(None) for x in (F.lit(level), decade, genre)]).cast(kind)
    genres = lambda row: F.when(F.size(row["genres"]) > 0, row["genres"]).otherwise(F.array(F.lit(None).cast("string")))
    seen = rows.groupBy("id").agg(F.collect_set(F.struct("decade", "genres")).alias("seen"))
    groups = F.concat(F.array(of("all")), F.transform("seen", lambda row: of("decade", row["decade"])),
                      F.flatten(F.transform("seen", lambda row: F.transform(genres(row), lambda g: of("genre", None, g)))),
                      F.flatten(F.transform("seen", lambda row: F.transform(genres(row), lambda g: of("decade_genre", row["decade"], g)))))
    return seen.select(F.inline(F.array_distinct(groups)))


def drift_by_genre_mix(spark: SparkSession, data_dir: str, since: int = config.ITS_T0) -> DataFrame:
    """How much of the change in the mean scaled features comes from each genre's share (``mix``) and
    from the genre's own sound (``within``).

    A track with several genres counts in equal parts in each."""
    rows = stored(tracks_with_genres(spark, data_dir, "year", *FEATURES), "tracks_with_genres")
    moments = feature_moments(rows.select(features_expr().alias("v")), "v", FEATURES)
    late = F.col("year") >= since
    sides = rows.agg(F.count_if(~late).alias("before"), F.count_if(late).alias("after")).first()
    parts = rows.select(late.alias("late"), (1.0 / F.greatest(F.size("genres"), F.lit(1))).alias("part"),
                        F.explode_outer("genres").alias("genre"), *FEATURES)
    sums = []
    for side, own in (("b", ~F.col("late")), ("a", F.col("late"))):
        sums.append(F.coalesce(F.sum(F.when(own, F.col("part"))), F.lit(0.0)).alias(f"{side}w"))
        for i, (c, sd) in enumerate(zip(FEATURES, moments.sd)):
            scaled = F.col(c) / float(sd) if sd > 0 else F.lit(0.0)
            sums.append(F.sum(F.when(own, F.col("part") * scaled)).alias(f"{side}{i}"))
    genre = parts.groupBy("genre").agg(*sums).where(F.lit(min(sides["before"], sides["after"]) > 0))
    before, after = F.col("bw") / max(sides["before"], 1), F.col("aw") / max(sides["after"], 1)
    mix, within = [], []
    for i in range(len(FEATURES)):
        b, a = F.try_divide(f"b{i}", "bw"), F.try_divide(f"a{i}", "aw")
        b, a = F.coalesce(b, a), F.coalesce(a, b)  # a side without the genre takes the other side's sound
        mix.append((after - before) * (a + b) / 2)
        within.append((after + before) / 2 * (a - b))
    return genre.select("genre", before.alias("share_before"), after.alias("share_after"),
                        F.array(*mix).alias("mix"), F.array(*within).alias("within"))


def stored_changes(spark: SparkSession, table_dir: str, key: str) -> DataFrame:
    """What the newest version of a stored table changed against the one before it."""
    (_, old), (_, new) = versions(spark, table_dir)[-2:]
    return table_changes(spark.read.parquet(old), spark.read.parquet(new), key)


def artist_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every artist with their tracks, the artists they share a row with, and their connected group.

    The pairs of partners with their number of joint tracks are stored beside."""
    named = F.array_distinct(parse_list("id_artists")).alias("artists")
    rows = stored(clean_tracks(read_tracks(spark, data_dir)).select("id", named).where("size(artists) > 0").distinct(), "artist_lists")
    tracks = (rows.select("id", F.explode("artists").alias("artist_id")).distinct()
              .groupBy("artist_id").agg(F.count("*").alias("tracks")))
    couples = (rows.where("size(artists) > 1").select("id", "artists", F.explode("artists").alias("artist_a"))
               .select("id", "artist_a", F.explode("artists").alias("artist_b")).where("artist_a < artist_b").distinct())
    pairs = replace_table(couples.groupBy("artist_a", "artist_b").agg(F.count("*").alias("tracks")),
                          f"{output_dir(spark, 'artist_network', data_dir)}/partners")
    partners = (pairs.select(F.explode(F.array("artist_a", "artist_b")).alias("artist_id"))
                .groupBy("artist_id").agg(F.count("*").alias("partners")))
    groups = connected_groups(pairs, "artist_a", "artist_b").select(F.col("item").alias("artist_id"), F.col("group").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (tracks.join(partners, "artist_id", "left").join(groups, "artist_id", "left").join(sizes, "group_id", "left")
            .select("artist_id", "tracks", F.coalesce("partners", F.lit(0).cast("bigint")).alias("partners"),
                    F.coalesce("group_id", "artist_id").alias("group_id"), F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size")))


def genre_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many different artists each genre has, by decade and over all decades.

    Each day of fetched records gets a stored summary per genre and decade; the result comes from
    these alone, so old records need not be read again."""
    records = baskets_of(read_genre_tracks(spark, data_dir).where("artist_id IS NOT NULL"))
    decade = (F.floor(parse_year("release_year") / 10) * 10).cast("int")
    daily = (records.select(F.to_date("fetched_at").alias("day"), decade.alias("decade"), F.explode("items").alias("genre"), "artist_id")
             .where("decade IS NOT NULL").groupBy("day", "genre", "decade").agg(F.hll_sketch_agg("artist_id", F.lit(SKETCH_SIZE)).alias("artists")))
    return merged_reach(replace_table(daily, f"{output_dir(spark, 'genre_artist_reach', data_dir)}/daily"))


def merged_reach(summaries: DataFrame) -> DataFrame:
    """Artists per genre and decade, and per genre with null decade, from stored summaries."""
    merged = summaries.groupingSets([["genre", "decade"], ["genre"]], "genre", "decade").agg(F.hll_union_agg("artists").alias("artists"))
    return merged.select("genre", "decade", F.hll_sketch_estimate("artists").alias("artists"))


def event_study(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """How the mean features changed from the ``years`` before each named event to those after it, in
    standard deviations of the whole catalogue.

    Tracks are summed by release date first; each event then meets the dates of its window by year."""
    clean = _clean(spark, data_dir, "release_date", *FEATURES)
    moments = feature_moments(clean.select(features_expr().alias("v")), "v", FEATURES)
    dates = clean.groupBy("release_date").agg(F.count("*").alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(FEATURES)])
    events = read_period_events(spark, data_dir).select("event_name", "ds").distinct()
    first, end = F.add_months("ds", -12 * years), F.add_months("ds", 12 * years)
    windows = events.select("event_name", "ds", first.alias("first"), end.alias("end"),
                            F.explode(F.sequence(F.year(first), F.year(end))).alias("year"))
    inside = windows.join(dates.withColumn("year", F.year("release_date")), "year").where("release_date >= first AND release_date < end")
    after = F.col("release_date") >= F.col("ds")
    total = lambda c, side: F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0))
    sums = inside.groupBy("event_name", "ds").agg(
        total("n", ~after).alias("n_before"), total("n", after).alias("n_after"),
        *[total(f"s{i}", side).alias(f"{name}{i}") for i in range(len(FEATURES)) for name, side in (("b", ~after), ("a", after))])
    shift = F.array(*[(F.col(f"a{i}") / F.col("n_after") - F.col(f"b{i}") / F.col("n_before")) / float(sd) if sd > 0 else F.lit(0.0)
                      for i, sd in enumerate(moments.sd)])
    both = (F.col("n_before") > 0) & (F.col("n_after") > 0)
    found = events.join(sums, ["event_name", "ds"], "left").select(
        "event_name", "ds", F.coalesce("n_before", F.lit(0)).cast("bigint").alias("n_before"),
        F.coalesce("n_after", F.lit(0)).cast("bigint").alias("n_after"), F.when(both, shift).alias("shift"))
    return found.withColumn("distance", F.sqrt(F.aggregate("shift", F.lit(0.0), lambda t, x: t + x * x)))


def release_year_from_sound(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """The release year that each held-out track's features suggest, and how far that is ahead.

    Least squares on the features in standard deviations, their squares and products, from the
    tracks that are not held out. Features count up to four deviations from their mean, so that an
    odd recording is not dated far off. The model and its error are stored beside."""
    clean = _clean(spark, data_dir, "id", "year", *FEATURES)
    held = sample_fraction(clean, "id", fraction, config.SAMPLE_SEED)
    learned = clean.join(held.select("id").distinct(), "id", "left_anti")
    scale = feature_moments(learned.select(features_expr().alias("v")), "v", FEATURES)
    if scale.n == 0:
        return spark.createDataFrame([], "id string, year int, predicted_year double, ahead double")
    z = F.array(*[F.greatest(F.lit(-4.0), F.least(F.lit(4.0), (F.col(c) - float(m)) / float(sd))) if sd > 0 else F.lit(0.0)
                  for c, m, sd in zip(FEATURES, scale.mean, scale.sd)])
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
    terms = lambda df, *keep: df.select(*keep, z.alias("z"), "year").select(
        *keep, "year", F.concat(F.transform("z", lambda x: x), F.array(*[F.col("z")[i] * F.col("z")[j] for i, j in pairs])).alias("t"))
    names = [*FEATURES, *[f"{FEATURES[i]} * {FEATURES[j]}" for i, j in pairs]]
    m = feature_moments(terms(learned).select(F.concat("t", F.array(F.col("year").cast("double"))).alias("v")), "v", [*names, "year"])
    cov = m.cov[:-1, :-1]
    weights = np.linalg.lstsq(cov + 1e-9 * np.diag(np.diag(cov)), m.cov[:-1, -1], rcond=1e-12)[0]
    start = float(m.mean[-1] - weights @ m.mean[:-1])
    out = output_dir(spark, "release_year_from_sound", data_dir)
    scales = [(c, float(mean), float(sd)) for c, mean, sd in zip(FEATURES, scale.mean, scale.sd)]
    replace_table(spark.createDataFrame(scales, "feature string, mean double, deviation double"), f"{out}/scales")
    replace_table(spark.createDataFrame([("start", start), *zip(names, weights.tolist())], "term string, weight double"), f"{out}/weights")
    added = F.aggregate(F.zip_with("t", F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w), F.lit(start), lambda t, x: t + x)
    dated = stored(terms(held, "id").select("id", "year", added.alias("predicted_year")).withColumn("ahead", F.col("predicted_year") - F.col("year")), "dated")
    replace_table(dated.agg(F.count("*").alias("tracks"), F.sqrt(F.avg(F.col("ahead") * F.col("ahead"))).alias("error")), f"{out}/error")
    return dated


# Reference SQL (DuckDB) for the reports that plain SQL can state.

_ARTISTS = """list_distinct(list_transform(regexp_extract_all(id_artists, '''[^'']*''|"[^"]*"'), lambda s: s[2:-2]))"""
_MEANS = ", ".join(f"avg({c})" for c in FEATURES)

TRACKS_WITH_GENRES_CTE = (
    f"{BASKETS_CTE}, tagged AS (SELECT DISTINCT artist_id, unnest(items) AS genre FROM baskets WHERE artist_id IS NOT NULL), "
    f"c AS (SELECT row_number() OVER () AS row, *, year // 10 * 10 AS decade FROM ({cleaning.CLEAN_TRACKS_SQL})), "
    f"a AS (SELECT row, unnest({_ARTISTS}) AS artist_id FROM c), g AS (SELECT DISTINCT row, genre FROM a JOIN tagged USING (artist_id)), "
    "each AS (SELECT c.*, g.genre FROM c LEFT JOIN g USING (row))"
)

GENRE_DECADE_SUMMARY_SQL = f"WITH {TRACKS_WITH_GENRES_CTE} " + " UNION ALL ".join(
    f"SELECT '{level}' AS level, {decade}::INTEGER AS decade, {genre}::VARCHAR AS genre, COUNT(*) AS rows, COUNT(DISTINCT id) AS tracks, "
    f"avg(popularity) AS mean_popularity, [{_MEANS}] AS mean_features FROM {table} {group} HAVING COUNT(*) > 0"
    for level, decade, genre, table, group in (
        ("all", "NULL", "NULL", "c", ""), ("decade", "decade", "NULL", "c", "GROUP BY decade"),
        ("genre", "NULL", "genre", "each", "GROUP BY genre"), ("decade_genre", "decade", "genre", "each", "GROUP BY decade, genre")))

EVENT_STUDY_SQL = (
    f"WITH c AS ({cleaning.CLEAN_TRACKS_SQL}), e AS (SELECT DISTINCT event_name, ds FROM period_events), "
    "s AS (SELECT " + ", ".join(f"stddev_samp({c}) AS sd{i}" for i, c in enumerate(FEATURES)) + " FROM c), "
    "j AS (SELECT e.*, c.*, release_date >= ds AS after FROM e LEFT JOIN c ON release_date >= ds - INTERVAL 5 YEAR AND release_date < ds + INTERVAL 5 YEAR), "
    "m AS (SELECT event_name, ds, COUNT(*) FILTER (NOT after) AS n_before, COUNT(*) FILTER (after) AS n_after, ["
    + ", ".join(f"(avg({c}) FILTER (after) - avg({c}) FILTER (NOT after)) / any_value(sd{i})" for i, c in enumerate(FEATURES))
    + "] AS shift FROM j, s GROUP BY event_name, ds) SELECT *, sqrt(list_sum(list_transform(shift, lambda x: x * x))) AS distance FROM m"
)
