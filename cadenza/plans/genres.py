"""Genre jobs: baskets from fetched genre lists, frequent sets and rules, the rule graph,
genre profiles of the catalogue and per-genre interrupted time series."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza import config
from cadenza.functions.parse import parse_list, parse_year
from cadenza.operators import intervention as I
from cadenza.operators import itemsets as M
from cadenza.operators.clean import clean_tracks
from cadenza.operators.records import latest_per_key
from cadenza.operators.relational import connected_groups
from cadenza.plans import cleaning
from cadenza.plans.drift import distances_of
from cadenza.plans.models import track_model
from cadenza.session import output_dir
from cadenza.sources.tables import read_genre_tracks, read_period_events, read_tracks
from cadenza.sources.versions import replace_table, stored

log = logging.getLogger(__name__)


def baskets_of(records: DataFrame) -> DataFrame:
    """Rows whose genre text is a complete list, with its sorted distinct items."""
    return records.withColumn("items", parse_list("genres")).where(F.col("items").isNotNull())


def genre_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets_of(read_genre_tracks(spark, data_dir)).select("track_id", "fetched_at", "items")


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets_of(read_genre_tracks(spark, data_dir)).select("items")


def genre_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.frequent_itemsets(_baskets(spark, data_dir), config.ITEMSET_MIN_SUPPORT)


@dataclass
class RulesResult:
    rules: DataFrame
    itemsets: DataFrame
    top: DataFrame
    edges: DataFrame
    nodes: DataFrame


def mine_rules(baskets: DataFrame, min_support: float = config.ITEMSET_MIN_SUPPORT,
               min_confidence: float = config.RULE_MIN_CONFIDENCE) -> RulesResult:
    sets = M.frequent_itemsets(baskets, min_support)
    rules = stored(M.association_rules(sets, M.basket_count(baskets), min_confidence), "rules")
    edges = M.rule_edges(rules, min_confidence, 50)
    return RulesResult(rules, sets, M.top_itemsets(sets, (1, 2, 3), 20), edges, M.rule_nodes(edges))


def genre_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return mine_rules(_baskets(spark, data_dir)).rules


def genre_top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = M.frequent_itemsets(_baskets(spark, data_dir), config.ITEMSET_MIN_SUPPORT, max_size=3)
    return M.top_itemsets(sets, (1, 2, 3), 20)


def genre_rule_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return mine_rules(_baskets(spark, data_dir)).edges


def genre_rule_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mine_rules(_baskets(spark, data_dir)).nodes


def run_rules_report(spark: SparkSession, data_dir: str, out_dir: str) -> RulesResult:
    """Mine sets and rules and write the sets, the top sets, the edges and the node degrees."""
    res = mine_rules(_baskets(spark, data_dir))
    kept = {}
    for name, df in (("frequent_itemsets", res.itemsets), ("top_itemsets", res.top),
                     ("rule_edges", res.edges), ("rule_nodes", res.nodes), ("rules", res.rules)):
        kept[name] = replace_table(df, f"{out_dir}/{name}")
    return RulesResult(kept["rules"], kept["frequent_itemsets"], kept["top_itemsets"],
                       kept["rule_edges"], kept["rule_nodes"])


def genre_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_rules_report(spark, data_dir, output_dir(spark, "genre_rules_report", data_dir)).rules


def genre_rule_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connected groups of genres in the rule graph, largest first, as the data of its layout."""
    edges = stored(genre_rule_edges(spark, data_dir).select("source", "target"), "rule_edges")
    groups = connected_groups(edges)
    inside = edges.join(groups.withColumnRenamed("item", "source"), "source").groupBy("group").agg(F.count(F.lit(1)).alias("edges"))
    place = F.row_number().over(Window.orderBy(F.col("size").desc(), "group"))  # one row per group
    numbered = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size")).withColumn("component", place)
    return groups.join(numbered, "group").join(inside, "group").select("item", "component", "size", "edges")


def _artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tracks(read_tracks(spark, data_dir)).withColumn("artist_list", F.array_sort(F.array_distinct(parse_list("id_artists"))))


def tracks_with_genres(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The ``columns`` of every clean track and the genres of all its artists, sorted; an empty list
    if none is known.

    Genres are gathered once per distinct artist list, not per track."""
    tracks = stored(_artists(spark, data_dir).select(*columns, "id_artists", "artist_list"), "tracks")
    tagged = (baskets_of(read_genre_tracks(spark, data_dir)).where(F.col("artist_id").isNotNull())
              .select(F.col("artist_id").alias("artist"), F.explode("items").alias("genre")).distinct())
    lists = tracks.select("id_artists", "artist_list").distinct().select("id_artists", F.explode("artist_list").alias("artist"))
    genres = lists.join(tagged, "artist").groupBy("id_artists").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    return tracks.join(genres, "id_artists", "left").select(
        *columns, F.coalesce("genres", F.array().cast("array<string>")).alias("genres"))


def catalogue_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks_with_genres(spark, data_dir, "id", "name", "artists", "year")


def first_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song once, with its first release and how often it is listed.

    Rows are one song if their titles agree but for case and white space, and their artists but
    for order."""
    title = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    songs = _artists(spark, data_dir).select(
        title.alias("title"), F.coalesce("artist_list", F.array("id_artists")).alias("artist_ids"), "id", "name", "release_date")
    per_id = songs.groupBy("title", "artist_ids", "id").agg(  # so a song on very many rows is counted by many tasks
        F.min(F.struct("release_date", "id", "name")).alias("first"), F.count(F.lit(1)).alias("rows"))
    return per_id.groupBy("title", "artist_ids").agg(
        F.min("first").alias("first"), F.sum("rows").alias("listings"), F.count(F.lit(1)).alias("ids")).select(
        "title", "artist_ids", "first.id", "first.name", "first.release_date", "listings", "ids")


def genre_itemsets_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    b = baskets_of(read_genre_tracks(spark, data_dir))
    year = parse_year("release_year")
    decades = b.select((F.floor(year / 10) * 10).cast("int").alias("decade"), "items").where(
        F.col("decade").isNotNull())
    return M.frequent_itemsets(decades, config.ITEMSET_MIN_SUPPORT, by=["decade"])


def genre_tracks_upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetched record of every track (the batch form of the upsert)."""
    return latest_per_key(read_genre_tracks(spark, data_dir), "track_id", "fetched_at")


def _latest_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = genre_tracks_upsert_batch(spark, data_dir)
    return baskets_of(latest).select(F.col("track_id").alias("id"), "items")


def genre_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean features of the catalogue tracks carrying each genre (one vote per track id)."""
    clean = clean_tracks(read_tracks(spark, data_dir))
    d = len(config.FEATURE_COLUMNS)
    per_id = clean.groupBy("id").agg(
        *[F.avg(c).alias(f"_f{i}") for i, c in enumerate(config.FEATURE_COLUMNS)],
        F.avg("popularity").alias("_pop"))
    joined = _latest_baskets(spark, data_dir).join(per_id, "id", "inner")
    per_genre = joined.select("id", F.explode("items").alias("genre"), *[f"_f{i}" for i in range(d)], "_pop")
    agg = per_genre.groupBy("genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("tracks"),
        *[F.avg(f"_f{i}").alias(f"_m{i}") for i in range(d)], F.avg("_pop").alias("mean_popularity"))
    return agg.select("genre", "tracks", F.array(*[F.col(f"_m{i}") for i in range(d)]).alias("mean_features"),
                      "mean_popularity")


def genre_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each genre's catalogue tracks lie from the recent typical track of their year."""
    m = track_model(spark, data_dir)
    dist = distances_of(m.scores(), m.pca.k).where(F.col("distance").isNotNull())
    per_id = dist.groupBy("id").agg(F.avg("distance").alias("_d"))
    joined = _latest_baskets(spark, data_dir).join(per_id, "id", "inner")
    return (joined.select("id", F.explode("items").alias("genre"), "_d")
            .groupBy("genre").agg(F.count(F.lit(1)).cast("bigint").alias("tracks"),
                                  F.avg("_d").alias("mean_distance"), F.max("_d").alias("max_distance")))


def genre_release_its(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and slope change from 2000 in yearly record counts, fitted for every genre at once."""
    b = baskets_of(read_genre_tracks(spark, data_dir))
    yearly = (b.select(parse_year("release_year").alias("year"), F.explode("items").alias("genre"))
              .where(F.col("year").isNotNull())
              .groupBy("genre", "year").agg(F.count(F.lit(1)).cast("double").alias("y")))
    series = yearly.select(F.col("genre").alias("series"), "year", "y")
    design = I.Design()
    coefs = I.fit_coefficients(I.full_design(series, design, read_period_events(spark, data_dir)), design)
    return I.effects_wide(coefs).select(
        F.col("series").alias("genre"), F.col("n").cast("int"), "status", "level_change", "level_lower",
        "level_upper", "slope_change", "slope_lower", "slope_upper")


# Reference SQL (DuckDB) for the jobs that plain SQL can state.

_LIST_RE = (r"""^\s*\[\s*(('[^']*'|"[^"]*")\s*(,\s*('[^']*'|"[^"]*")\s*)*)?\]\s*$""")
_ITEMS_SQL = (r"""list_sort(list_distinct(list_transform(regexp_extract_all(genres, '''[^'']*''|"[^"]*"'), """
              r"""lambda s: s[2:-2])))""")
BASKETS_CTE = (f"baskets AS (SELECT *, {_ITEMS_SQL} AS items FROM genre_tracks "
               f"WHERE regexp_matches(genres, '{_LIST_RE.replace(chr(39), chr(39) * 2)}'))")

GENRE_BASKETS_SQL = f"WITH {BASKETS_CTE} SELECT track_id, fetched_at, items FROM baskets"

LATEST_RECORDS_SQL = (
    "SELECT track_id, track_name, artist_id, artist_name, genres, popularity, release_year, fetched_at "
    "FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) AS rn FROM genre_tracks) "
    "WHERE rn = 1"
)

GENRE_FEATURE_PROFILE_SQL = (
    f"WITH c AS ({cleaning.CLEAN_TRACKS_SQL}), "
    "per_id AS (SELECT id, " + ", ".join(f"avg({f}) AS f_{f}" for f in config.FEATURE_COLUMNS)
    + ", avg(popularity) AS pop FROM c GROUP BY id), "
    f"latest AS ({LATEST_RECORDS_SQL}), "
    f"lb AS (SELECT track_id AS id, {_ITEMS_SQL} AS items FROM latest "
    f"WHERE regexp_matches(genres, '{_LIST_RE.replace(chr(39), chr(39) * 2)}')), "
    "g AS (SELECT unnest(items) AS genre, per_id.* FROM lb JOIN per_id USING (id)) "
    "SELECT genre, COUNT(*)::BIGINT AS tracks, ["
    + ", ".join(f"avg(f_{f})" for f in config.FEATURE_COLUMNS)
    + "] AS mean_features, avg(pop) AS mean_popularity FROM g GROUP BY genre"
)
