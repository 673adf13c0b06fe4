"""Fixed schemas of the raw inputs, so no scan ever infers types."""

from __future__ import annotations

from pyspark.sql import types as T

from cadenza.config import GENRE_TRACK_COLUMNS, RAW_TRACK_COLUMNS

RAW_TRACKS = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_TRACK_COLUMNS])

GENRE_TRACKS = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in GENRE_TRACK_COLUMNS[:-1]]
    + [T.StructField("fetched_at", T.TimestampNTZType(), True)]
)

PERIOD_EVENTS = T.StructType([
    T.StructField("event_name", T.StringType(), True),
    T.StructField("ds", T.DateType(), True),
    T.StructField("lower_window", T.IntegerType(), True),
    T.StructField("upper_window", T.IntegerType(), True),
])
