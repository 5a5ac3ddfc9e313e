"""Parquet tables of the post domain, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.session import ensure_utc

TABLES = (
    "posts",
    "reactions",
    "feed_responses",
    "trending_casts",
    "channels",
    "scheduled_actions",
    "bot_casts",
    "feature_rows",
    "post_labels",
    "profiles",
    "action_counters",
    "channel_counts",
    "category_counts",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    The session is pinned to UTC first: all event times are UTC wall clock.
    """
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))
