"""Headered CSV text that round-trips every field unchanged.

Fields are quoted where needed with inner double quotes doubled; blanks around values are
kept; null is written as an empty unquoted field and empty text as a quoted empty field, so
the two stay distinct. Timestamps carry all six fraction digits.

A quoted field may hold line breaks, so a line alone doesn't tell whether it begins a record. Large
files are still read by many tasks: each part of a file is followed for both cases, that it begins
between records or inside a field, and the ends of the parts before it tell which one holds.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.versions import stored

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV text to the new folder ``path``."""
    (df.write.options(**_COMMON)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", "false")
     .csv(path))


# The reader compares every field with the null marker after unquoting, so a quoted empty
# field is first read as this marker (a NUL character, never part of catalogue text) and
# then turned back into empty text.
_EMPTY_MARK = "\u0000"


# A line, read from the beginning of a record, that ends inside a quoted field.
_FIELD = r'(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*)?'
_LEFT_OPEN = rf'(?s)^(?:{_FIELD},)*"(?:[^"]|"")*$'


def _open_after(opens: np.ndarray, stays: np.ndarray, first: bool) -> np.ndarray:
    """Whether a field is open after each line, if one is (``first``) or isn't before all of them.

    ``opens`` tells it for a line that begins outside of fields, ``stays`` for one that begins inside."""
    flips = np.cumsum(opens & ~stays)
    known = np.maximum.accumulate(np.where(opens == stays, np.arange(len(opens)), -1))  # the last line that decides alone
    return np.where(known >= 0, opens[known] ^ ((flips - flips[known]) % 2 == 1), first ^ (flips % 2 == 1))


def _followed_lines(batches):
    """Task function: adds to each line its number in its part of a file and, for both cases of the
    part's beginning, the number of its record there, whether it is a record of its own and whether it
    ends inside a field. Record 0 began in an earlier part."""
    part, number, state, record = None, 0, [False, True], [0, 0]
    for batch in batches:
        value = batch.column(0)
        opens, stays = np.zeros(len(value), bool), np.ones(len(value), bool)
        quoted = np.flatnonzero(pc.match_substring(value, '"').to_numpy(zero_copy_only=False))
        lines = value.take(pa.array(quoted))
        opens[quoted] = pc.match_substring_regex(lines, _LEFT_OPEN).to_numpy(zero_copy_only=False)
        inside = pc.binary_join_element_wise(pa.scalar('"', lines.type), lines, pa.scalar("", lines.type))
        stays[quoted] = pc.match_substring_regex(inside, _LEFT_OPEN).to_numpy(zero_copy_only=False)
        file, start = batch.column(1).dictionary_encode(), batch.column(2).to_numpy()
        code = file.indices.to_numpy()
        ends = [*(np.flatnonzero((np.diff(code) != 0) | (np.diff(start) != 0)) + 1), len(value)]
        for lo, hi in zip([0, *ends], ends):
            if lo == hi:
                continue
            here = (file.dictionary[int(code[lo])].as_py(), int(start[lo]))
            if here != part:
                part, number, state, record = here, 0, [False, True], [0, 0]
                if not here[1] and "\r" in value[lo].as_py()[:-1]:
                    raise ValueError(f"{here[0]}: lines must end with a line feed")
            added = [pa.array(np.arange(number, number + hi - lo))]
            for case in (0, 1):
                after = _open_after(opens[lo:hi], stays[lo:hi], state[case])
                before = np.concatenate([[state[case]], after[:-1]])
                records = record[case] + np.cumsum(~before)
                added += [pa.array(records), pa.array(~before & ~after), pa.array(after)]
                state[case], record[case] = bool(after[-1]), int(records[-1])
            number += hi - lo
            yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, *added], names=[
                "value", "file", "start", "line", "record0", "whole0", "open0", "record1", "whole1", "open1"])


def _records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The records of CSV files but their headers, each as its text (column ``value``)."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    lines = stored(lines.mapInArrow(_followed_lines, "value string, file string, start long, line long, "
                                    "record0 long, whole0 boolean, open0 boolean, record1 long, whole1 boolean, open1 boolean"), "csv_lines")
    last = lines.groupBy("file", "start").agg(F.max_by(F.struct("record0", "open0", "record1", "open1"), "line").alias("last"))
    parts, file = [], None
    for row in last.orderBy("file", "start").collect():  # one row for each part of a file
        if row["file"] != file:
            file, inside, begun = row["file"], False, (0, 0)
        parts.append((file, row["start"], inside, *begun))
        case = int(inside)
        inside = row["last"][f"open{case}"]
        if row["last"][f"record{case}"]:
            begun = (row["start"], row["last"][f"record{case}"])
    known = spark.createDataFrame(parts, "file string, start long, inside boolean, begun_start long, begun_record long")
    of_case = lambda name: F.when(F.col("inside"), F.col(f"{name}1")).otherwise(F.col(f"{name}0"))
    lines = lines.join(F.broadcast(known), ["file", "start"]).select(
        "value", "file", "start", "line", of_case("whole").alias("whole"), of_case("record").alias("record"), "begun_start", "begun_record")
    begun = F.col("record") == 0
    pieces = lines.where(~F.col("whole")).groupBy(
        "file", F.when(begun, F.col("begun_start")).otherwise(F.col("start")).alias("in_part"),
        F.when(begun, F.col("begun_record")).otherwise(F.col("record")).alias("record"),
    ).agg(F.array_sort(F.collect_list(F.struct("start", "line", "value"))).alias("lines"))
    whole = lines.where("whole").select("value", F.col("start").alias("in_part"), "record")
    records = whole.unionByName(pieces.select(F.array_join("lines.value", "\n").alias("value"), "in_part", "record"))
    text = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))  # from \r\n
    return records.where("in_part > 0 OR record > 1").select(text.alias("value")).where("value <> ''")


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read headered CSV text with a fixed schema (no inference)."""
    options = {**_COMMON, "multiLine": "true", "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": _EMPTY_MARK, "header": "false"}
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
    df = _records(spark, path).select(F.inline(F.array(F.from_csv("value", fields, options))))  # one parse a record
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path`` (a folder, file or pattern) by their header.

    Only the first line of each file is read here, through Spark's own file systems."""
    found = defaultdict(list)
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    for row in spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0").collect():
        place = jvm.org.apache.hadoop.fs.Path(row["path"])
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(place.getFileSystem(conf).open(place), "UTF-8"))
        first = lines.readLine()
        lines.close()
        found[tuple(next(csv.reader([first.lstrip("\ufeff")])))].append(row["path"])
    return dict(found)


def read_csv_exports(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files whose headers may list the schema's columns in different orders.

    Spark matches the columns of a fixed schema by place, so files with the same header are read
    together, each kind with a schema of its own. Columns that the schema lacks are dropped; a file
    without one of the schema's columns is an error."""
    parts = []
    for header, files in headers(spark, path).items():
        if missing := set(schema.fieldNames()) - set(header):
            raise ValueError(f"{files[0]} lacks the columns {sorted(missing)}")
        fields = [schema[name] if name in schema.fieldNames() else T.StructField(name, T.StringType()) for name in header]
        parts.append(read_csv(spark, files, T.StructType(fields)).select(*schema.fieldNames()))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
