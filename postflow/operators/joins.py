"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def channel_ids(channels: DataFrame) -> DataFrame:
    """``(channel_id, url)`` pairs; a renamed channel's URL maps to both of its ids."""
    return (
        channels.select(F.col("id").alias("channel_id"), F.col("url").alias("channel"))
        .where(F.col("channel").isNotNull())
        .dropDuplicates(["channel_id", "channel"])
    )
