"""Writes that are safe to replay.

* Slice-partitioned tables are written with dynamic partition overwrite, so
  rewriting a slice replaces exactly that slice.
* Mutable state (action counters, the bot's post table) is written as versions. Batch jobs
  compute it from all recorded slices, streams from the version before it.
* Append-only tables get one partition per batch id; a replayed batch id
  overwrites its own partition instead of appending twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.session import run_dir


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def save(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result under the shared folder and read it back.

    It outlives any executor, has a short plan, and its size is known to the planner.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_slices(
    df: DataFrame, path: str, partition_col: str = "slice", fmt: str = "parquet", scope: DataFrame | None = None, **options
) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions present.

    ``scope`` lists slices (in a column of that name) that this run is about. If one of them has
    no rows in ``df`` but was written before, its partition is emptied; no others are touched.

    The rows are first rebalanced by the partition column, so each slice is written
    by few tasks instead of one file per task and slice; adaptive execution sizes
    those partitions and splits a slice that holds an outsized share of rows.
    """
    if scope is not None:
        _empty_slices(df, path, partition_col, fmt, scope, options)
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )


def _empty_slices(df: DataFrame, path: str, partition_col: str, fmt: str, scope: DataFrame, options: dict) -> None:
    written = read_if_exists(df.sparkSession, path, fmt)
    if written is None:
        return
    tags = [x.select(F.col(partition_col).cast("string").alias("tag")).distinct() for x in (written, scope, df)]
    for row in tags[0].join(tags[1], "tag", "left_semi").join(tags[2], "tag", "left_anti").collect():
        # An empty file keeps the columns.
        df.drop(partition_col).limit(0).write.mode("overwrite").options(**options).format(fmt).save(f"{path}/{partition_col}={row.tag}")


def read_slices(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A slice-partitioned table; ``schema`` (DDL, with the partition column) also serves where nothing is written yet."""
    df = read_if_exists(spark, path, schema=schema)
    return spark.createDataFrame([], schema) if df is None else df


def write_batch(df: DataFrame, root: str, batch_id: int, skip_empty: bool = True) -> bool:
    """Write one batch's rows under ``root/batch=<id>``; returns whether anything was written."""
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("overwrite").parquet(f"{root}/batch={int(batch_id)}")
    return True


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """All batches written under ``root`` (only ids below ``before`` when given)."""
    df = read_if_exists(spark, root)
    if df is None:
        return None
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.drop("batch")


def write_version(df: DataFrame, root: str, version: str) -> str:
    """Write a new version of a state table and return its path.

    The data is written first and then a one-row entry in ``root/_versions``, so a
    version is visible to :func:`latest_version` only once its data is complete,
    and looking up versions reads the small log instead of the state data.
    """
    path = f"{root}/version={version}"
    df.write.mode("overwrite").parquet(path)
    entry = df.sparkSession.createDataFrame([(True,)], "complete boolean")
    entry.write.mode("overwrite").parquet(f"{root}/_versions/version={version}")
    return path


def latest_version(spark: SparkSession, root: str, before: str) -> str | None:
    """The greatest version name below ``before`` that was completely written, if any."""
    log = read_if_exists(spark, f"{root}/_versions")
    if log is None:
        return None
    versions = log.select(F.col("version").cast("string").alias("version"))
    return versions.where(F.col("version") < before).agg(F.max("version")).first()[0]


def state_before(spark: SparkSession, root: str, before: str, initial: DataFrame) -> DataFrame:
    """The state version preceding ``before``, or ``initial`` when there is none."""
    prior = latest_version(spark, root, before)
    return initial if prior is None else spark.read.parquet(f"{root}/version={prior}")
