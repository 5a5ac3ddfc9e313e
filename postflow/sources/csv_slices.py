"""Slice files as CSV with a header, written and read so every value survives.

Spark's CSV defaults escape with a backslash and trim blanks on write; these
options quote fields that need it, double embedded quotes, keep blanks, write null as an
empty field and an empty string as ``""``, and keep timestamps to the microsecond.
On read, Spark would turn both kinds of empty field into null, so a quoted empty
field is read as a NUL marker first and mapped back to the empty string (a value
that is exactly one NUL character therefore reads back empty).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from postflow.sources.sinks import write_slices

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
EMPTY_MARKER = "\u0000"  # stands for a quoted empty field while reading

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv_slices(df: DataFrame, path: str, partition_col: str = "slice") -> None:
    """One CSV file set per slice under ``path/<partition_col>=<tag>``; rewriting a slice replaces it."""
    write_slices(df, path, partition_col, fmt="csv", **WRITE_OPTIONS)


def read_csv_slices(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read slice files back with a declared schema (the slice column comes from the folder)."""
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    strings = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns(
        {c: F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)) for c in strings}
    )
