"""Approximate aggregates: distinct counts, delay quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.time import hours_between
from postflow.operators.posts import distinct_posts, with_channel
from postflow.operators.ranking import top_k_by_group

# HyperLogLog++ relative standard deviation: at 2% a 5% error bound is 2.5 sigma and
# 15% is 7.5 sigma; the sketch is about 6 KB per group.
DISTINCT_RSD = 0.02
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reactors(reactions: DataFrame) -> DataFrame:
    """Distinct users reacting to each post, counted exactly.

    A sketch per post would hold a fixed-size register array (kilobytes) for every
    post, while most posts have a handful of reactions; counting distinct
    ``(post, user)`` pairs moves a few bytes per pair instead, is exact (within any
    error bound), and its two aggregation phases spread a viral post's users over
    many tasks.
    """
    return (
        reactions.select("target_hash", "fid")
        .distinct()
        .groupBy("target_hash")
        .agg(F.count(F.lit(1)).alias("reactors"))
    )


def approx_channel_daily_authors(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct authors per channel and day; the set of rows is exact."""
    p = with_channel(posts.select("fid", "ts", "root_parent_url")).where(F.col("channel").isNotNull())
    return p.groupBy(F.to_date("ts").alias("day"), "channel").agg(
        F.approx_count_distinct("fid", rsd).alias("authors")
    )


def approx_reaction_delay_quantiles(posts: DataFrame, reactions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per channel: reaction count and approximate median and 90th percentile delay in hours."""
    r = reactions.groupBy("target_hash", "fid", "reaction_type").agg(F.min("ts").alias("r_ts"))
    p = with_channel(distinct_posts(posts, ["hash", "ts", "root_parent_url"])).where(F.col("channel").isNotNull())
    joined = r.join(p.select(F.col("hash").alias("target_hash"), F.col("ts").alias("p_ts"), "channel"), "target_hash")
    q = F.percentile_approx(hours_between("p_ts", "r_ts"), [0.5, 0.9], accuracy)
    return joined.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "channel", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def heavy_hitter_posts(reactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` posts with most distinct reactions of each day.

    Counts are exact: distinct ``(day, post, user, type)`` keys are aggregated with
    map-side combining, then a per-day top-k (planned as a partial top-k) keeps at
    most ``k`` rows per task per day, so a viral post adds no skew.
    """
    per_post = (
        reactions.select(F.to_date("ts").alias("day"), "target_hash", "fid", "reaction_type")
        .distinct()
        .groupBy("day", "target_hash")
        .agg(F.count(F.lit(1)).alias("reactions"))
    )
    ranked = top_k_by_group(per_post, ["day"], [F.desc("reactions"), F.asc("target_hash")], k)
    return ranked.select("day", "rank", "target_hash", "reactions")
