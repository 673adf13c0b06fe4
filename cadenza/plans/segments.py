"""Segmenting tracks: k-means on PCA scores with the count chosen by silhouette, the stored
segmented table and the reports drawn from it, plus the bucketed samples and rankings."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import __version__, config
from cadenza.operators import buckets as B
from cadenza.operators import cluster as K
from cadenza.operators.relational import top_n_per_group
from cadenza.operators.sampling import sample_fraction
from cadenza.operators.similar import nearest_items
from cadenza.operators.clean import clean_tracks
from cadenza.plans import cleaning
from cadenza.plans.models import TrackModel, scale_expr_from_columns, track_model
from cadenza.session import output_dir
from cadenza.sources.tables import read_tracks, table_path
from cadenza.sources.versions import current_table, input_state, is_complete, replace_table, stored, write_version

log = logging.getLogger(__name__)

SEGMENT_KEEP = ("id", "name", "artists", "popularity", "release_date", "year")


def _labelled(scores: DataFrame, fit: K.KMeansFit) -> DataFrame:
    return scores.withColumn("cluster", fit.assign("scores").cast("int"))


def track_kmeans(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each clean track's cluster among k on its PCA scores; the centres are stored beside."""
    m = track_model(spark, data_dir)
    fit = K.fit_kmeans(m.scaled(), "scaled", k, seed=config.KMEANS_SEED, d=len(config.FEATURE_COLUMNS), basis=m.pca.basis())
    centers = spark.createDataFrame(list(enumerate(fit.centers.tolist())), "cluster int, center array<double>")
    replace_table(centers, f"{output_dir(spark, 'track_kmeans', data_dir)}/centers")
    return _labelled(m.scores(), fit).select("id", "year", "cluster")


def kmeans_sweep(model: TrackModel, ks=config.KMEANS_K_RANGE, seed: int = config.KMEANS_SEED):
    """Fit every k on the PCA scores of all tracks; return [(k, silhouette, fit)]."""
    out = K.sweep_kmeans(model.scaled(), "scaled", list(ks), seed=seed, d=len(config.FEATURE_COLUMNS), basis=model.pca.basis())
    for k, s, fit in out:
        log.info("k=%d silhouette=%s passes=%d", k, s, fit.iterations)
    return out


def track_kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    m = track_model(spark, data_dir)
    rows = [(k, s) for k, s, _ in kmeans_sweep(m)]
    return spark.createDataFrame(rows, "k int, silhouette double")


def decade_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    m = track_model(spark, data_dir)
    scored = m.scores().withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    s, c = K.silhouette(scored, "scores", "decade", m.pca.k)
    return spark.createDataFrame([(s, c)], "silhouette double, clusters int")


@dataclass
class SegmentResult:
    table: DataFrame
    k: int
    silhouettes: DataFrame
    sizes: DataFrame
    top_tracks: DataFrame
    sample: DataFrame


def best_k(sweep) -> tuple[int, K.KMeansFit]:
    """The first k with the highest silhouette; the first k of all if none has one."""
    k, _, fit = max(sweep, key=lambda x: -2.0 if x[1] is None else x[1])
    return k, fit


def run_segments(spark: SparkSession, model: TrackModel, out_dir: str, made_from: str) -> SegmentResult:
    """Sweep k, keep the best fit (no refit), and store every clean track with its cluster.

    Silhouettes, cluster sizes, top tracks and a score sample are stored beside it; all of them
    replace earlier tables. The last thing written is a record of the run: what its input was
    (``made_from``) and where its tables are."""
    sweep = kmeans_sweep(model)
    k, fit = best_k(sweep)
    features = F.array(*[F.col(c).cast("double") for c in config.FEATURE_COLUMNS])
    scaled = model.clean.select(*SEGMENT_KEEP, features.alias("features"),
                                scale_expr_from_columns(model.moments).alias("_z"))
    segmented = K.with_clusters(scaled, "_z", fit, model.pca.basis())
    store = lambda df, name: write_version(df, f"{out_dir}/{name}")
    paths = {"table": store(segmented, "segmented_tracks")}
    table = spark.read.schema(segmented.schema).parquet(paths["table"])
    sample = sample_fraction(table, "id", 0.1, config.SAMPLE_SEED).select("id", "cluster", "scores")
    paths |= {"silhouettes": store(spark.createDataFrame([(kk, s) for kk, s, _ in sweep], "k int, silhouette double"), "silhouettes"),
              "sizes": store(cluster_sizes_of(table), "cluster_sizes"), "top_tracks": store(top_per_cluster(table), "top_tracks"),
              "sample": store(sample, "score_sample")}
    store(spark.createDataFrame([(made_from, k, paths)], "made_from string, k int, paths map<string,string>"), "runs")
    return read_segments(spark, k, paths)


def read_segments(spark: SparkSession, k: int, paths: dict[str, str]) -> SegmentResult:
    return SegmentResult(k=k, **{name: spark.read.parquet(path) for name, path in paths.items()})


def cluster_sizes_of(segmented: DataFrame) -> DataFrame:
    return segmented.groupBy("cluster").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def top_per_cluster(segmented: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_n_per_group(segmented, ["cluster"],
                             [F.col("popularity").desc(), F.col("id"), F.col("name")], n)
    return ranked.select("cluster", F.col("rank").cast("int"), "id", "name", "artists",
                         "popularity", "release_date")


def profiles_of(segmented: DataFrame) -> DataFrame:
    d = len(config.FEATURE_COLUMNS)
    f = F.col("features")
    agg = segmented.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        *[F.avg(f[i]).alias(f"_m{i}") for i in range(d)],
        F.avg("popularity").alias("mean_popularity"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    )
    return agg.select("cluster", "rows", F.array(*[F.col(f"_m{i}") for i in range(d)]).alias("mean_features"),
                      "mean_popularity", "first_year", "last_year")


def _segment_source(spark: SparkSession, data_dir: str) -> str:
    return f"{__version__}:{input_state(spark, table_path(data_dir, 'tracks'))}"


def segment_tracks_result(spark: SparkSession, data_dir: str) -> SegmentResult:
    made_from = _segment_source(spark, data_dir)  # before the tracks are read: later changes count as changes
    return run_segments(spark, track_model(spark, data_dir), output_dir(spark, "segment_tracks", data_dir), made_from)


def current_segments(spark: SparkSession, data_dir: str) -> SegmentResult:
    """The stored segments, if the newest run had the tracks as they are now; otherwise a new run's."""
    runs = current_table(spark, f"{output_dir(spark, 'segment_tracks', data_dir)}/runs")
    run = runs.first() if runs is not None else None
    if run and run["made_from"] == _segment_source(spark, data_dir) and all(is_complete(spark, p) for p in run["paths"].values()):
        return read_segments(spark, run["k"], run["paths"])
    return segment_tracks_result(spark, data_dir)


def segment_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_tracks_result(spark, data_dir).table


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_segments(spark, data_dir).sizes


def top_tracks_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_segments(spark, data_dir).top_tracks


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles_of(current_segments(spark, data_dir).table)


def pc_columns(scores: str = "scores"):
    return [F.try_element_at(scores, F.lit(i)).alias(f"pc{i}") for i in (1, 2, 3)]


def score_ranges(sample: DataFrame) -> DataFrame:
    """One row with the smallest and largest of the first three scores."""
    return sample.agg(*[f(c).alias(f"{name}_{c}") for c in ("pc1", "pc2", "pc3") for name, f in (("min", F.min), ("max", F.max))])


def labelled_cluster_sample(segmented: DataFrame, fraction: float = 0.001, n: int = 5,
                            seed: int = config.SAMPLE_SEED) -> DataFrame:
    """A hashed sample of the segmented table, labelled by cluster with small clusters pooled."""
    sample = sample_fraction(segmented, "id", fraction, seed).select("id", "cluster", *pc_columns())
    keep = B.top_values(sample, "cluster", n - 1)
    label = F.when(F.col("cluster").isin(*keep) if keep else F.lit(False),
                   F.col("cluster").cast("string")).otherwise(F.lit("Others"))
    return sample.select("id", "pc1", "pc2", "pc3", label.alias("category"))


def pca_sample_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled sample; the ranges of its scores are stored beside."""
    sample = stored(labelled_cluster_sample(current_segments(spark, data_dir).table), "sample")
    replace_table(score_ranges(sample), f"{output_dir(spark, 'pca_sample_by_cluster', data_dir)}/score_ranges")
    return sample


def similar_tracks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` other tracks that sound most like each track, by distance of their PCA scores."""
    return nearest_items(track_model(spark, data_dir).scores(), "id", "scores", n)


def top_tracks_per_year(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    clean = track_model_clean(spark, data_dir)
    ranked = top_n_per_group(clean, ["year"], [F.col("popularity").desc(), F.col("id"), F.col("name")], n)
    return ranked.select("year", F.col("rank").cast("int"), "id", "name", "artists", "popularity",
                         "release_date")


def track_model_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tracks(read_tracks(spark, data_dir))


def release_date_segments(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    clean = track_model_clean(spark, data_dir).select("id", "release_date")
    return B.date_segments(clean, "release_date", n)


def top_artist_buckets(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    clean = track_model_clean(spark, data_dir).select("id", "artists")
    return B.top_categories(clean, "artists", n)


def popularity_bins(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    clean = track_model_clean(spark, data_dir).select("id", "popularity")
    return B.equal_width_bins(clean, "popularity", n)


def pca_sample_by_date_segment(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                               n: int = 5) -> DataFrame:
    """A hashed sample scored by the PCA of all clean rows, segmented by the sample's dates."""
    m = track_model(spark, data_dir)
    sample = sample_fraction(m.scores(("id", "release_date")), "id", fraction, config.SAMPLE_SEED)
    sample = stored(sample.select("id", "release_date", *pc_columns()), "sample")
    replace_table(score_ranges(sample), f"{output_dir(spark, 'pca_sample_by_date_segment', data_dir)}/score_ranges")
    return B.date_segments(sample, "release_date", n)


def pca_sample_by_column(spark: SparkSession, data_dir: str, fraction: float = 0.1, n: int = 5) -> DataFrame:
    """A hashed sample scored by the PCA of all clean rows, labelled by every column in turn.

    Dates, numbers and texts get the buckets of their type, drawn from the sample. The ranges of
    the scores are stored beside."""
    m = track_model(spark, data_dir)
    named = m.clean.columns
    sample = stored(sample_fraction(m.scores(named), "id", fraction, config.SAMPLE_SEED).select(*named, *pc_columns()), "sample")
    replace_table(score_ranges(sample), f"{output_dir(spark, 'pca_sample_by_column', data_dir)}/score_ranges")
    labels = []
    for c in named:
        if c != "id":
            bucket, label = B.typed_buckets(sample, c, n)
            labels.append(F.struct(F.lit(c).alias("column_name"), bucket.alias("bucket"), label.alias("label")))
    return sample.select("id", "pc1", "pc2", "pc3", F.inline(F.array(*labels))).select(
        "column_name", "id", "pc1", "pc2", "pc3", "bucket", "label")


# Reference SQL (DuckDB) for the rankings and buckets.

_CLEAN_SQL = cleaning.CLEAN_TRACKS_SQL

TOP_TRACKS_PER_YEAR_SQL = (
    "SELECT year, rank, id, name, artists, popularity, release_date FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY popularity DESC, id, name) AS INTEGER) AS rank "
    f"FROM ({_CLEAN_SQL})) WHERE rank <= 10"
)

RELEASE_DATE_SEGMENTS_SQL = (
    f"WITH c AS ({_CLEAN_SQL}), d AS (SELECT DISTINCT release_date AS d FROM c), "
    "p AS (SELECT d, row_number() OVER (ORDER BY d) - 1 AS p FROM d), m AS (SELECT COUNT(*) AS m FROM d), "
    "e AS (SELECT i, (SELECT p.d FROM p WHERE p.p = CASE WHEN i = 5 THEN m.m - 1 ELSE i * (m.m // 5) END) AS e "
    "FROM range(0, 6) r(i), m), "
    "seg AS (SELECT a.i, a.e AS lo, b.e AS hi, strftime(a.e, '%Y-%m-%d') || ' - ' || strftime(b.e, '%Y-%m-%d') AS label "
    "FROM e a JOIN e b ON b.i = a.i + 1) "
    "SELECT id, release_date, COALESCE((SELECT label FROM seg WHERE seg.i < 4 AND release_date >= seg.lo "
    "AND release_date < seg.hi ORDER BY seg.i LIMIT 1), (SELECT label FROM seg WHERE seg.i = 4)) AS segment FROM c"
)

TOP_ARTIST_BUCKETS_SQL = (
    f"WITH c AS ({_CLEAN_SQL}), top AS (SELECT artists FROM c GROUP BY artists "
    "ORDER BY COUNT(*) DESC, artists LIMIT 4) "
    "SELECT id, artists, CASE WHEN artists IN (SELECT artists FROM top) THEN artists ELSE 'Others' END AS bucket FROM c"
)

POPULARITY_BINS_SQL = (
    f"WITH c AS ({_CLEAN_SQL}), mm AS (SELECT min(popularity) AS lo, max(popularity) AS hi FROM c), "
    "b AS (SELECT i, lo + i * (hi - lo) / 5 AS a, lo + (i + 1) * (hi - lo) / 5 AS z FROM mm, range(0, 5) r(i)) "
    "SELECT id, popularity, (SELECT printf('%.2f-%.2f', a, z) FROM b WHERE "
    "(b.i < 4 AND popularity >= a AND popularity < z) OR b.i = 4 ORDER BY b.i LIMIT 1) AS bin FROM c"
)
