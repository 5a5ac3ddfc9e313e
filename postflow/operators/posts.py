"""Post rows as the analytics see them: cleaned, one row per hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.clean import nil_to_null
from postflow.functions.time import slice_start

POST_STRING_COLUMNS = ("hash", "text", "parent_hash", "parent_url", "root_parent_url")


def clean_posts(posts: DataFrame) -> DataFrame:
    """Null every string cell that is exactly the sentinel, text included."""
    present = [c for c in POST_STRING_COLUMNS if c in posts.columns]
    return posts.withColumns({c: nil_to_null(c) for c in present})


def distinct_posts(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One cleaned row per hash.

    Rows sharing a hash are re-deliveries identical in every column, so the distinct rows
    are the posts. That is a hash aggregate with map-side partial merging: nothing is sorted,
    a hash delivered millions of times does not land on one task, and filters on the columns
    move below the shuffle. Select ``columns`` first so the scan reads only what is needed.
    """
    cols = list(dict.fromkeys(["hash", *(columns or posts.columns)]))
    return clean_posts(posts.select(*cols)).distinct()


def with_channel(posts: DataFrame) -> DataFrame:
    """Add ``channel``: the post's thread channel URL, null when missing."""
    return posts.withColumn("channel", nil_to_null("root_parent_url"))


def with_slice(posts: DataFrame, ts: str = "ts") -> DataFrame:
    return posts.withColumn("slice_start", slice_start(ts))


def distinct_reactions(reactions: DataFrame) -> DataFrame:
    """One row per reaction ``(target_hash, fid, reaction_type)`` with first/last time.

    Repeated deliveries and re-sends at a different time collapse into one reaction;
    partial aggregation keeps a viral post's rows spread over many tasks.
    """
    return reactions.groupBy("target_hash", "fid", "reaction_type").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
