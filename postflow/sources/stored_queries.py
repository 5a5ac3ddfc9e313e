"""Stored queries: named Spark SQL texts run with bound parameters over the table views.

Scheduled jobs ask for activity of a time range by name instead of carrying SQL
around; parameters are bound by Spark (``spark.sql(text, args=...)``), never
formatted into the text, and the optimizer sees the bounds as literals, so they
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.functions.clean import nil_to_null
from postflow.sources.tables import read_table

# Posts per channel URL with post time in [lo, hi); missing channels ('<nil>' or null) excluded.
CHANNEL_ACTIVITY = """
SELECT channel, count(DISTINCT hash) AS num_casts
FROM (SELECT hash, CASE WHEN root_parent_url = '<nil>' THEN NULL ELSE root_parent_url END AS channel
      FROM {posts} WHERE ts >= :lo AND ts < :hi)
WHERE channel IS NOT NULL
GROUP BY channel
"""

# Replies, likes and recasts of one author's posts made in [lo, hi), counted before :cutoff.
# Both tables are joined to the author's posts first, so only rows about these are grouped.
AUTHOR_ENGAGEMENT = """
WITH mine AS (SELECT DISTINCT hash FROM {posts} WHERE fid = :fid AND ts >= :lo AND ts < :hi),
replies AS (
    SELECT m.hash, count(DISTINCT p.hash) AS num_replies
    FROM {posts} p JOIN mine m ON p.parent_hash = m.hash WHERE p.ts < :cutoff GROUP BY m.hash),
reacts AS (
    SELECT m.hash,
           count(DISTINCT CASE WHEN reaction_type = 1 THEN fid END) AS num_likes,
           count(DISTINCT CASE WHEN reaction_type = 2 THEN fid END) AS num_recasts
    FROM {reactions} r JOIN mine m ON r.target_hash = m.hash WHERE r.ts < :cutoff GROUP BY m.hash)
SELECT m.hash, coalesce(num_replies, 0) AS num_replies, coalesce(num_likes, 0) AS num_likes,
       coalesce(num_recasts, 0) AS num_recasts
FROM mine m LEFT JOIN replies USING (hash) LEFT JOIN reacts USING (hash)
"""

STORED_QUERIES = {
    "channel_activity": (CHANNEL_ACTIVITY, ("posts",)),
    "author_engagement": (AUTHOR_ENGAGEMENT, ("posts", "reactions")),
}


def run_stored_query(spark: SparkSession, data_dir: str, name: str, **params) -> DataFrame:
    """Run stored query ``name`` with named parameters over the tables in ``data_dir``.

    Text cells of the result that are exactly the sentinel become null.
    """
    text, tables = STORED_QUERIES[name]
    found = spark.sql(text, args=params, **{table: read_table(spark, data_dir, table) for table in tables})
    return found.withColumns({c: nil_to_null(c) for c, kind in found.dtypes if kind == "string"})
