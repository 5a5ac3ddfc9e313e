"""Engagement of posts: replies and reactions received up to a cut-off time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.time import add_hours, epoch_micros, hour_floor, slice_start
from postflow.operators.posts import distinct_posts, distinct_reactions

BOT_FID = 4242  # the bot account whose own posts are measured
ENGAGEMENT_HOURS = 74  # a post is measured 72 to 74 hours after it was made
COHORT_HOURS = 2
LIKE, RECAST = 1, 2  # reaction_type codes

ENGAGEMENT_COLUMNS = ["num_replies", "num_likes", "num_recasts"]


def measure_engagement(cohort: DataFrame, posts: DataFrame, reactions: DataFrame, arrival_limit: bool = False) -> DataFrame:
    """Replies, likes and recasts of each cohort post before its ``cutoff``.

    ``cohort`` has ``hash`` and ``cutoff`` (one row per hash). Replies are distinct
    posts whose parent is the cohort post; likes and recasts are distinct users per
    type. With ``arrival_limit`` the cohort also has ``arrive_by`` and only rows that
    arrived (``ingested_at``) before it count, which is what a run at the cut-off
    could have seen. Stored rows are joined to the cohort first and repeats collapse
    afterwards, so only the few rows about the cohort are aggregated; a viral post's
    join skew is split by adaptive execution.
    """
    c = cohort.select("hash", "cutoff", *(["arrive_by"] if arrival_limit else []))
    arrival = ["ingested_at"] if arrival_limit else []
    before_cutoff = F.col("ts") < F.col("cutoff")
    if arrival_limit:
        before_cutoff = before_cutoff & (F.col("ingested_at") < F.col("arrive_by"))
    replies = posts.select("hash", "parent_hash", "ts", *arrival)
    reacts = reactions.select("target_hash", "fid", "reaction_type", "ts", *arrival)
    reply_counts = (
        replies.join(c.withColumnRenamed("hash", "parent_hash"), "parent_hash")
        .where(before_cutoff)
        .groupBy(F.col("parent_hash").alias("hash"))
        .agg(F.count_distinct("hash").alias("num_replies"))
    )
    r = (
        reacts.join(c.withColumnRenamed("hash", "target_hash"), "target_hash")
        .where(before_cutoff)
        .select("target_hash", "fid", "reaction_type")
        .distinct()
    )
    reaction_counts = r.groupBy(F.col("target_hash").alias("hash")).agg(
        F.count_if(F.col("reaction_type") == LIKE).alias("num_likes"),
        F.count_if(F.col("reaction_type") == RECAST).alias("num_recasts"),
    )
    return (
        c.select("hash")
        .join(reply_counts, "hash", "left")
        .join(reaction_counts, "hash", "left")
        .select("hash", *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ENGAGEMENT_COLUMNS])
    )


def post_engagement(posts: DataFrame, reactions: DataFrame, author_fid: int = BOT_FID, hours: int = ENGAGEMENT_HOURS) -> DataFrame:
    """Engagement of every post of ``author_fid`` up to its slice start plus ``hours``."""
    cohort = distinct_posts(posts.where(F.col("fid") == author_fid), ["hash", "ts"]).select(
        "hash", add_hours(slice_start("ts"), hours).alias("cutoff")
    )
    return measure_engagement(cohort, posts, reactions)


def lagged_cohort(posts: DataFrame, run_time, author_fid: int = BOT_FID, hours: int = ENGAGEMENT_HOURS) -> DataFrame:
    """Posts of the author made ``hours`` to ``hours - 2`` hours before ``run_time``."""
    run = F.lit(run_time).cast("timestamp_ntz")
    lo, hi = add_hours(run, -hours), add_hours(run, -(hours - COHORT_HOURS))
    return distinct_posts(
        posts.where((F.col("fid") == author_fid) & (F.col("ts") >= lo) & (F.col("ts") < hi)), ["hash", "ts"]
    ).select("hash", run.alias("cutoff"))


def engagement_curve(posts: DataFrame, reactions: DataFrame, author_fid: int = BOT_FID, hours: int = 72) -> DataFrame:
    """Cumulative replies, likes and recasts of each author post at hours 1..``hours``.

    Each reply or reaction is placed at the first hour mark it precedes, counted per
    ``(hash, h)`` and summed along ``h`` with a running window; the window partitions
    hold ``hours`` rows per post. Replies and reactions are joined to the author's posts
    before repeats collapse, so only rows about these posts are shuffled for that.
    """
    mine = distinct_posts(posts.where(F.col("fid") == author_fid), ["hash", "ts"]).select(
        "hash", F.col("ts").alias("post_ts")
    )
    targets = mine.select(F.col("hash").alias("target_hash"))
    replies = (
        distinct_posts(posts.join(targets.withColumnRenamed("target_hash", "parent_hash"), "parent_hash", "left_semi"), ["hash", "parent_hash", "ts"])
        .select(F.col("parent_hash").alias("hash"), F.col("ts").alias("ev_ts"), F.lit(0).alias("kind"))
    )
    about = reactions.select("target_hash", "fid", "reaction_type", "ts", "ingested_at").join(targets, "target_hash", "left_semi")
    reacts = distinct_reactions(about).select(
        F.col("target_hash").alias("hash"), F.col("first_ts").alias("ev_ts"), F.col("reaction_type").alias("kind")
    )
    events = replies.unionByName(reacts).join(mine, "hash")
    micros = epoch_micros("ev_ts") - epoch_micros("post_ts")
    first_h = F.when(micros < 0, F.lit(1)).otherwise(F.floor(micros / F.lit(3_600_000_000)) + 1)
    per_hour = (
        events.withColumn("h", first_h.cast("int"))
        .where(F.col("h") <= hours)
        .groupBy("hash", "h")
        .agg(
            F.count_if(F.col("kind") == 0).alias("d_replies"),
            F.count_if(F.col("kind") == LIKE).alias("d_likes"),
            F.count_if(F.col("kind") == RECAST).alias("d_recasts"),
        )
    )
    grid = mine.select("hash", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("h"))
    w = Window.partitionBy("hash").orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = grid.join(per_hour, ["hash", "h"], "left")
    return out.select(
        "hash",
        F.col("h").cast("int").alias("h"),
        *[
            F.sum(F.coalesce(f"d_{n}", F.lit(0))).over(w).cast("bigint").alias(n)
            for n in ("replies", "likes", "recasts")
        ],
    )


def trending_top_k(posts: DataFrame, reactions: DataFrame, k: int = 10) -> DataFrame:
    """For every hour H, the ``k`` posts of [H - 1 h, H) with most distinct reactions before H.

    Hours run from the first to the last hour holding a post. The per-hour ranking
    is a ``row_number`` filter that Spark turns into a partial top-k before the
    shuffle, so an hour with many candidates still moves only ``k`` rows per task.
    """
    p = distinct_posts(posts, ["hash", "ts"]).select("hash", add_hours(hour_floor("ts"), 1).alias("hour"))
    last_hour = posts.agg(hour_floor(F.max("ts")).alias("h")).first()["h"]
    p = p.where(F.col("hour") <= F.lit(last_hour).cast("timestamp_ntz"))
    r = distinct_reactions(reactions.select("target_hash", "fid", "reaction_type", "ts", "ingested_at")).select(
        F.col("target_hash").alias("hash"), "first_ts"
    )
    # Inner join first (adaptive execution can split a viral post's partition on
    # either side of an inner join), then attach the one-row-per-post scores.
    counted = (
        r.join(p, "hash")
        .where(F.col("first_ts") < F.col("hour"))
        .groupBy("hour", "hash")
        .agg(F.count(F.lit(1)).alias("score"))
    )
    scores = p.join(counted, ["hour", "hash"], "left").withColumn("score", F.coalesce("score", F.lit(0)))
    w = Window.partitionBy("hour").orderBy(F.desc("score"), F.asc("hash"))
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("hour", F.col("rank").cast("int").alias("rank"), "hash", F.col("score").cast("bigint").alias("score"))
    )

