"""Streaming jobs. Each ``start_*`` returns a running query; ``run_*`` drives one to the end
of the available input (``availableNow``) and returns the stored result.

Sources are folders of Parquet files read with a fixed schema. No watermark is set: rows of
any period may arrive at any time and all of them count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza import config
from cadenza.functions.parse import parse_list
from cadenza.operators.clean import clean_tracks
from cadenza.operators.itemsets import pair_counts
from cadenza.operators.records import latest_per_key
from cadenza.sources import schemas
from cadenza.sources.versions import RunningTable, current_table


def source(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_clean_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Clean arriving raw track files and append each batch's clean rows to ``out_dir``.

    The file sink commits every batch in its own log, so readers of ``out_dir`` see each
    batch exactly once, also across restarts.
    """
    raw = source(spark, source_dir, schemas.RAW_TRACKS, files_per_batch)
    return (clean_tracks(raw).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_dir))


def _replace_each_batch(table_dir: str):
    table = RunningTable(table_dir)
    return lambda batch, batch_id: table.replace(batch)


def start_yearly_means(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Running per-year row counts and feature sums of the clean rows.

    The sums live in the query's state store; after every batch the year-sized table of sums
    is written to ``out_dir``. Means are derived on read (``yearly_means``).
    """
    clean = clean_tracks(source(spark, source_dir, schemas.RAW_TRACKS, files_per_batch))
    agg = clean.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(c)).alias(f"s{i}") for i, c in enumerate(config.FEATURE_COLUMNS)])
    return (agg.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(out_dir))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def yearly_means(spark: SparkSession, out_dir: str) -> DataFrame:
    sums = current_table(spark, out_dir)
    d = len(config.FEATURE_COLUMNS)
    return sums.select("year", F.col("n").cast("bigint").alias("n"),
                       F.array(*[F.col(f"s{i}") / F.col("n") for i in range(d)]).alias("mean_features"))


def start_pair_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Running counts of genre pairs over arriving genre records, late records included."""
    records = source(spark, source_dir, schemas.GENRE_TRACKS, files_per_batch)
    baskets = records.select(parse_list("genres").alias("items")).where(F.col("items").isNotNull())
    return (pair_counts(baskets).writeStream.outputMode("complete")
            .foreachBatch(_replace_each_batch(out_dir))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_latest_records(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                         files_per_batch: int | None = None, key: str = "track_id",
                         order: str = "fetched_at") -> StreamingQuery:
    """Merge arriving genre records into a table of the latest record per key.

    The stored table has one row per key. A batch is reduced to its latest row per key, merged with
    the stored rows, and the result replaces the table. A late row never replaces a newer one, and
    merging a batch again changes nothing, so a replay after a restart is harmless. Read the table
    with ``latest_records``.
    """
    records = source(spark, source_dir, schemas.GENRE_TRACKS, files_per_batch)
    table = RunningTable(table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        earlier = current_table(batch.sparkSession, table_dir)
        table.replace(latest_per_key(batch if earlier is None else earlier.unionByName(batch), key, order))

    return (records.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def latest_records(spark: SparkSession, table_dir: str) -> DataFrame:
    return current_table(spark, table_dir)


def running_pair_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_table(spark, out_dir)


def run(query: StreamingQuery) -> None:
    """Drive a query started with ``availableNow`` to the end of its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
