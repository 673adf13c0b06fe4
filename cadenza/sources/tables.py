"""Parquet scans of the catalogue tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw track catalogue, every column a nullable string."""
    return spark.read.schema(schemas.RAW_TRACKS).parquet(table_path(data_dir, "tracks"))


def read_genre_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched genre records; all text except the fetch timestamp."""
    return spark.read.schema(schemas.GENRE_TRACKS).parquet(table_path(data_dir, "genre_tracks"))


def read_period_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named events on the yearly time axis."""
    return spark.read.schema(schemas.PERIOD_EVENTS).parquet(table_path(data_dir, "period_events"))
