"""Top posts for what each scheduled action watches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.time import add_hours
from postflow.operators.features import publishable_features
from postflow.operators.joins import channel_ids
from postflow.operators.posts import distinct_posts
from postflow.operators.ranking import top_k_by_group


def scored_posts(posts: DataFrame, reactions: DataFrame, as_of: dt.datetime, window_hours: int) -> DataFrame:
    """Posts of the window before ``as_of`` with the distinct reactions they had by then as ``score``."""
    end = F.lit(as_of).cast("timestamp_ntz")
    recent = posts.where((F.col("ts") >= add_hours(end, -window_hours)) & (F.col("ts") < end))
    recent = distinct_posts(recent, ["hash", "root_parent_url"])
    given = reactions.where(F.col("ts") < end).select(F.col("target_hash").alias("hash"), "fid", "reaction_type")
    scores = given.join(recent.select("hash"), "hash", "left_semi").distinct().groupBy("hash").agg(F.count(F.lit(1)).alias("score"))
    return recent.join(scores, "hash", "left").withColumn("score", F.coalesce("score", F.lit(0)))


def action_digest(
    actions: DataFrame, channels: DataFrame, posts: DataFrame, feature_rows: DataFrame, reactions: DataFrame,
    as_of: dt.datetime | None = None, window_hours: int = 24, k: int = 10,
) -> DataFrame:
    """The ``k`` most reacted-to posts of the window in the channel or category of each action.

    ``as_of`` defaults to the latest post time. The best of two sets together are among the best of
    each, so every channel and every category is ranked once, and the short lists are merged for
    each pair that some action watches. Posts never meet the actions themselves.
    """
    as_of = as_of or posts.agg(F.max("ts")).first()[0]
    order = [F.desc("score"), F.asc("hash")]
    scored = scored_posts(posts, reactions, as_of, window_hours)
    by_channel = scored.join(channel_ids(channels), F.col("root_parent_url") == F.col("channel"))
    by_channel = top_k_by_group(by_channel.select(F.col("channel_id").alias("count_channel"), "hash", "score"), ["count_channel"], order, k)
    published = publishable_features(feature_rows).where("category is not null").select("hash", F.col("category").alias("count_category")).distinct()
    by_category = top_k_by_group(scored.select("hash", "score").join(published, "hash"), ["count_category"], order, k)

    watched = ["count_channel", "count_category"]
    pairs = actions.select(*watched).distinct()
    merged = [pairs.join(x.drop("rank"), key).select(*watched, "hash", "score") for x, key in ((by_channel, "count_channel"), (by_category, "count_category"))]
    best = top_k_by_group(merged[0].unionByName(merged[1]).distinct(), watched, order, k)
    same = [F.col(f"a.{x}").eqNullSafe(F.col(f"b.{x}")) for x in watched]
    return actions.alias("a").join(best.alias("b"), same).select("a.action_id", "b.rank", "b.hash", F.col("b.score").cast("bigint").alias("score"))
