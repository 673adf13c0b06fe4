"""Tables that are replaced as a whole, and intermediates that are written once.

Every write of a table is a new version in a folder of its own, and readers take the newest
complete one. A reader never meets a half-written table, a failed write changes nothing, and no
run deletes what another run wrote: old versions are left to the owner of the storage.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import new_run_dir


def _located(spark: SparkSession, path: str):
    """A path and its file system, whichever storage it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def is_complete(spark: SparkSession, version: str) -> bool:
    """Whether the folder of a version exists and was written to its end."""
    files, mark = _located(spark, f"{version}/_SUCCESS")
    return files.exists(mark)


def input_state(spark: SparkSession, path: str) -> str:
    """One value for the names, sizes and times of a table's files, which are not opened: results
    that were stored with the same value are still those of the table."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    row = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).first()
    return f"{row[0]}:{row[1]}"


def versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """Numbers and folders of a table's complete versions, oldest first."""
    files, root = _located(spark, table_dir)
    found = []
    for status in files.listStatus(root) if files.exists(root) else []:
        name = status.getPath().getName()
        if (number := re.fullmatch(r"v(\d+)-[0-9a-f]{32}", name)) and is_complete(spark, f"{table_dir}/{name}"):
            found.append((int(number[1]), f"{table_dir}/{name}"))
    return sorted(found)


def write_version(df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> str:
    """Writes ``df`` as the table's newest version and returns its folder."""
    earlier = versions(df.sparkSession, table_dir)
    path = f"{table_dir}/v{earlier[-1][0] + 1 if earlier else 0:09d}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return path


def current_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest version of a table, or None if it was never written."""
    found = versions(spark, table_dir)
    return spark.read.parquet(found[-1][1]) if found else None


def replace_table(df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replaces the table by ``df`` and returns it as stored."""
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, table_dir, partition_by))


class RunningTable:
    """A table that one run replaces again and again, such as a stream's result after each batch.

    Of the versions that this run wrote, it keeps the newest two (a reader may still hold the
    older one) and deletes the others; versions of other runs stay.
    """

    def __init__(self, table_dir: str):
        self.table_dir = table_dir
        self.written: list[str] = []

    def replace(self, df: DataFrame) -> None:
        self.written.append(write_version(df, self.table_dir))
        while len(self.written) > 2:
            files, place = _located(df.sparkSession, self.written.pop(0))
            files.delete(place, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps neither repeat the work nor depend on the executors that did it, and Spark knows
    the table's size in bytes when it chooses a join.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
