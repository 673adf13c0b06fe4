"""Results per key that stay right when rows arrive late, in any order and across restarts.

Every micro-batch is reduced and stored as a table of its own. Then the results of the keys it
touched are worked out anew from all stored batches and stored too; those of other keys stay as they
are. A batch that is repeated after a stop is stored under the same number and counts once, so
results neither miss nor repeat rows. Work follows the keys that a batch touches, not the table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.parse import parse_list
from cadenza.operators.clean import clean_tracks
from cadenza.operators.previous import in_parts, with_previous
from cadenza.sources import schemas
from cadenza.streaming.jobs import source


class BatchTable:
    """One stored table for each micro-batch of a stream, read as a whole."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark, self.table_dir = spark, table_dir

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.parquet(f"{self.table_dir}/b{batch_id:09d}-{uuid.uuid4().hex}")

    def batches(self) -> dict[int, str]:
        """The folder of each batch: the first complete one, if a batch was repeated."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.table_dir)
        files = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found: dict[int, str] = {}
        for name in sorted(s.getPath().getName() for s in (files.listStatus(root) if files.exists(root) else [])):
            number = re.fullmatch(r"b(\d+)-[0-9a-f]{32}", name)
            done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.table_dir}/{name}/_SUCCESS")
            if number and files.exists(done):
                found.setdefault(int(number[1]), f"{self.table_dir}/{name}")
        return found

    def read(self) -> DataFrame:
        """All rows, with the number of their batch."""
        folders = self.batches()
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/b(\d+)-[0-9a-f]{32}/[^/]*$", 1).cast("long")
        return self.spark.read.parquet(*folders.values()).withColumn("batch", number)


def start_keyed(rows: DataFrame, key: str, reduced: Callable[[DataFrame], DataFrame], results: Callable[[DataFrame], DataFrame],
                table_dir: str, checkpoint: str) -> StreamingQuery:
    """Keeps ``results`` of every key up to date over a stream of ``rows``.

    ``reduced`` condenses the rows of one batch; ``results`` gets the condensed rows of all batches
    for some keys, and must give the same for any split into batches. Read with ``keyed_results``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        facts, out = BatchTable(spark, f"{table_dir}/facts"), BatchTable(spark, f"{table_dir}/results")
        if batch_id not in facts.batches():
            facts.write(reduced(batch), batch_id)
        every = facts.read()
        touched = every.where(F.col("batch") == batch_id).select(key).distinct()
        new = results(every.drop("batch").join(touched, key, "left_semi"))
        # a touched key without results has a row of its own, so that its earlier results no longer count
        out.write(touched.join(new.withColumn("found", F.lit(True)), key, "left"), batch_id)

    return (rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def keyed_results(spark: SparkSession, table_dir: str, key: str) -> DataFrame:
    """The current results: those of the last batch that touched each key."""
    every = BatchTable(spark, f"{table_dir}/results").read()
    newest = every.groupBy(key).agg(F.max("batch").alias("batch"))
    return every.join(newest, [key, "batch"]).where("found").drop("batch", "found")


def active_periods(listings: DataFrame, gap: int = 5) -> DataFrame:
    """Periods of each artist from (artist_id, year, n): years at most ``gap`` apart belong together."""
    years = listings.groupBy("artist_id", "year").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("artist_id").orderBy("year")  # one row a year
    before = F.lag("year").over(own)
    periods = (years.withColumns({"new": F.when(F.col("year") - before <= gap, 0).otherwise(1),
                                  "away": F.when(F.col("year") - before > gap, F.col("year") - before)})
               .withColumn("period", F.sum("new").over(own).cast("int")))
    return periods.groupBy("artist_id", "period").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.sum("n").alias("listings"),
        F.max("away").alias("break_years"))


def start_active_periods(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                         files_per_batch: int | None = None, gap: int = 5) -> StreamingQuery:
    """Every artist's active periods over arriving raw track files."""
    clean = clean_tracks(source(spark, source_dir, schemas.RAW_TRACKS, files_per_batch))
    rows = clean.select("year", F.explode(F.array_distinct(parse_list("id_artists"))).alias("artist_id"))
    return start_keyed(rows, "artist_id", lambda batch: batch.groupBy("artist_id", "year").agg(F.count("*").alias("n")),
                       lambda listings: active_periods(listings, gap), table_dir, checkpoint)


def genre_changes(records: DataFrame) -> DataFrame:
    """The records whose genres differ from those of the same artist's record before them."""
    order = ["fetched_at", "track_id"]
    ordered = with_previous(in_parts(records.distinct(), "artist_id", order), "artist_id", order, "items", F.col("part"))
    return ordered.where(F.col("previous").isNotNull() & (F.col("previous.items") != F.col("items"))).select(
        "artist_id", "fetched_at", "track_id", F.col("previous.items").alias("before"), F.col("items").alias("after"))


def start_genre_changes(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Every change in an artist's genres over arriving genre records, corrected when late ones come."""
    records = source(spark, source_dir, schemas.GENRE_TRACKS, files_per_batch).select(
        "artist_id", "fetched_at", "track_id", parse_list("genres").alias("items")).where("artist_id IS NOT NULL AND items IS NOT NULL")
    return start_keyed(records, "artist_id", lambda batch: batch.distinct(), genre_changes, table_dir, checkpoint)
