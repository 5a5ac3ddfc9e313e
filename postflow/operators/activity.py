"""Activity counts over posts and reactions: per slice, day, channel, author."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.time import (
    SLICE_HOURS,
    add_hours,
    as_utc_instant,
    hours_between,
    slice_deadline,
    slice_start,
    slice_tag,
)
from postflow.operators.joins import channel_ids
from postflow.operators.posts import distinct_posts, distinct_reactions, with_channel


def channel_slice_counts(posts: DataFrame) -> DataFrame:
    """Distinct posts per channel URL in every two-hour slice (null channels dropped)."""
    p = with_channel(posts.select("hash", "ts", "root_parent_url"))
    return (
        p.where(F.col("channel").isNotNull())
        .groupBy(slice_start("ts").alias("slice_start"), "channel")
        .agg(F.count_distinct("hash").alias("num_casts"))
    )


def channel_id_slice_counts(posts: DataFrame, channels: DataFrame) -> DataFrame:
    """Distinct posts per known channel id and slice; unknown URLs drop out.

    Counting happens per URL first and the (small) per-URL counts are joined to
    the channel dimension, so the join never sees raw posts.
    """
    per_url = channel_slice_counts(posts)
    return per_url.join(channel_ids(channels), "channel").select(
        F.col("channel_id").alias("channel"), "slice_start", "num_casts"
    )


def reply_counts(posts: DataFrame) -> DataFrame:
    """Direct replies and distinct repliers per replied-to hash, and whether it is known."""
    p = distinct_posts(posts, ["hash", "fid", "ts", "parent_hash"])
    replies = (
        p.where(F.col("parent_hash").isNotNull())
        .groupBy("parent_hash")
        .agg(
            F.count("hash").alias("n_replies"),
            F.count_distinct("fid").alias("n_repliers"),
            F.min("ts").alias("first_reply_ts"),
        )
    )
    known = p.select(F.col("hash").alias("parent_hash"), F.lit(True).alias("known"))
    return replies.join(known, "parent_hash", "left").select(
        "parent_hash",
        "n_replies",
        "n_repliers",
        "first_reply_ts",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def reactions_received(reactions: DataFrame) -> DataFrame:
    """Distinct reactions per target hash."""
    return (
        reactions.select("target_hash", "fid", "reaction_type")
        .distinct()
        .groupBy(F.col("target_hash").alias("hash"))
        .agg(F.count(F.lit(1)).alias("n_reactions"))
    )


def channel_daily_activity(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Per day and channel: posts, authors, replies, and distinct reactions received."""
    p = with_channel(distinct_posts(posts, ["hash", "fid", "ts", "parent_hash", "root_parent_url"]))
    p = p.where(F.col("channel").isNotNull())
    received = reactions_received(reactions)
    return (
        p.join(received, "hash", "left")
        .groupBy(F.to_date("ts").alias("day"), "channel")
        .agg(
            F.count("hash").alias("n_posts"),
            F.count_distinct("fid").alias("n_authors"),
            F.count("parent_hash").alias("n_replies"),
            F.coalesce(F.sum("n_reactions"), F.lit(0)).cast("bigint").alias("n_reactions"),
        )
    )


def author_activity(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Per user: posts and replies written, reactions given and received, post time range."""
    p = distinct_posts(posts, ["hash", "fid", "ts", "parent_hash"])
    written = p.groupBy("fid").agg(
        F.count("hash").alias("n_posts"),
        F.count("parent_hash").alias("n_replies"),
        F.min("ts").alias("first_post_ts"),
        F.max("ts").alias("last_post_ts"),
    )
    distinct_r = reactions.select("target_hash", "fid", "reaction_type").distinct()
    given = distinct_r.groupBy("fid").agg(F.count(F.lit(1)).alias("given"))
    received = (
        reactions_received(reactions)
        .join(p.select("hash", F.col("fid").alias("author")), "hash")
        .groupBy(F.col("author").alias("fid"))
        .agg(F.sum("n_reactions").alias("received"))
    )
    return (
        written.join(given, "fid", "full")
        .join(received, "fid", "left")
        .select(
            "fid",
            F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
            F.coalesce("n_replies", F.lit(0)).cast("bigint").alias("n_replies"),
            F.coalesce("given", F.lit(0)).cast("bigint").alias("given"),
            F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
            "first_post_ts",
            "last_post_ts",
        )
    )


def daily_active_users(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Per day: distinct posters, reactors, and users who did either."""
    posted = posts.select(F.to_date("ts").alias("day"), "fid", F.lit(1).alias("p"), F.lit(0).alias("r"))
    reacted = reactions.select(F.to_date("ts").alias("day"), "fid", F.lit(0).alias("p"), F.lit(1).alias("r"))
    per_user = posted.unionByName(reacted).groupBy("day", "fid").agg(F.max("p").alias("p"), F.max("r").alias("r"))
    return per_user.groupBy("day").agg(
        F.sum("p").cast("bigint").alias("posters"),
        F.sum("r").cast("bigint").alias("reactors"),
        F.count(F.lit(1)).alias("active"),
    )


def reaction_dedup(reactions: DataFrame) -> DataFrame:
    """One row per distinct reaction with its first/last time, row count, first arrival."""
    return distinct_reactions(reactions)


def late_row_audit(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Per table and slice: rows that arrived before the slice's run, rows after, worst delay."""

    def audit(df: DataFrame, source: str) -> DataFrame:
        on_time = F.col("ingested_at") < as_utc_instant(slice_deadline("ts"))
        return df.groupBy(slice_start("ts").alias("slice_start")).agg(
            F.count_if(on_time).alias("on_time"),
            F.count_if(~on_time).alias("late"),
            F.max(hours_between("ts", "ingested_at")).alias("max_delay_hours"),
        ).select(F.lit(source).alias("source"), "*")

    return audit(posts.select("ts", "ingested_at"), "posts").unionByName(
        audit(reactions.select("ts", "ingested_at"), "reactions")
    )


def slice_post_counts(posts: DataFrame) -> DataFrame:
    return posts.groupBy(slice_start("ts").alias("slice_start")).agg(F.count_distinct("hash").alias("n_posts"))


def slice_gate_report(posts: DataFrame, first_slice=None, last_slice=None, min_rows: int = 1000) -> DataFrame:
    """Every two-hour slice from ``first_slice`` to ``last_slice`` against the size gate.

    Empty slices are listed too: the slice range is generated with ``sequence``
    (bounded by the range, not the data), then joined to the per-slice counts.
    Bounds default to the first and last slice holding posts.
    """
    counts = slice_post_counts(posts)
    bounds = counts.agg(F.min("slice_start").alias("lo"), F.max("slice_start").alias("hi"))
    lo = F.lit(first_slice).cast("timestamp_ntz") if first_slice is not None else F.col("lo")
    hi = F.lit(last_slice).cast("timestamp_ntz") if last_slice is not None else F.col("hi")
    grid = bounds.select(
        F.explode(F.sequence(lo, hi, F.make_dt_interval(F.lit(0), F.lit(SLICE_HOURS)))).alias("slice_start")
    )
    return (
        grid.join(counts, "slice_start", "left")
        .select(
            "slice_start",
            slice_tag("slice_start").alias("tag"),
            F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
        )
        .withColumn("passed", F.col("n_posts") >= F.lit(min_rows))
    )


def embed_domain_counts(posts: DataFrame) -> DataFrame:
    """Per day and host: posts embedding a URL of that host, and such embed entries."""
    p = distinct_posts(posts, ["hash", "ts", "embeds"])
    entries = p.select("hash", F.to_date("ts").alias("day"), F.explode("embeds").alias("url")).where(
        F.col("url").contains("://")
    )
    hosts = entries.withColumn("host", F.lower(F.regexp_extract("url", r"^.*?://([^/?]*)", 1)))
    return hosts.groupBy("day", "host").agg(
        F.count_distinct("hash").alias("n_posts"), F.count(F.lit(1)).alias("n_embeds")
    )


def channel_weekly_trend(posts: DataFrame, channels: DataFrame) -> DataFrame:
    """Weekly distinct posts per known channel id, with last week's count and the change."""
    p = with_channel(distinct_posts(posts, ["hash", "ts", "root_parent_url"]))
    weekly_url = p.where(F.col("channel").isNotNull()).groupBy(
        "channel", F.to_date(F.date_trunc("week", "ts")).alias("week")
    ).agg(F.count(F.lit(1)).alias("n_posts"))
    weekly = weekly_url.join(channel_ids(channels), "channel").select("channel_id", "week", "n_posts")
    prev = weekly.select(
        "channel_id", F.date_add("week", 7).alias("week"), F.col("n_posts").alias("prev_posts")
    )
    return (
        weekly.join(prev, ["channel_id", "week"], "left")
        .withColumn("prev_posts", F.coalesce("prev_posts", F.lit(0)).cast("bigint"))
        .withColumn("change", F.col("n_posts") - F.col("prev_posts"))
        .select("channel_id", "week", "n_posts", "prev_posts", "change")
    )


def post_quarantine(posts: DataFrame, channels: DataFrame) -> DataFrame:
    """One row per post hash and broken expectation, with the hash's stored row count."""
    cols = ["hash", "ts", "parent_hash", "root_parent_url", "ingested_at"]
    raw = posts.select(*cols)
    stored = raw.groupBy("hash").agg(F.count(F.lit(1)).alias("n_rows"))
    p = with_channel(distinct_posts(raw, cols)).join(stored, "hash")
    hashes = p.select(F.col("hash").alias("parent_hash"))
    urls = channels.select(F.col("url").alias("channel")).distinct()
    dangling = p.where(F.col("parent_hash").isNotNull()).join(hashes, "parent_hash", "left_anti")
    unknown = p.where(F.col("channel").isNotNull()).join(urls, "channel", "left_anti")
    redelivered = p.where(F.col("n_rows") > 1)
    late = p.where(F.col("ingested_at") >= as_utc_instant(slice_deadline("ts")))
    out = None
    for issue, df in (
        ("dangling_parent", dangling),
        ("unknown_channel", unknown),
        ("redelivered", redelivered),
        ("late", late),
    ):
        part = df.select("hash", F.lit(issue).alias("issue"), "n_rows")
        out = part if out is None else out.unionByName(part)
    return out


def reaction_quarantine(reactions: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct reactions with an unknown target, a time before the post, or a bad type."""
    r = reactions.groupBy("target_hash", "fid", "reaction_type").agg(F.min("ts").alias("first_ts"))
    p = distinct_posts(posts, ["hash", "ts"]).select(F.col("hash").alias("target_hash"), F.col("ts").alias("post_ts"))
    joined = r.join(p, "target_hash", "left")
    issue = F.explode(
        F.array_compact(
            F.array(
                F.when(F.col("post_ts").isNull(), F.lit("unknown_target")),
                F.when(F.col("first_ts") < F.col("post_ts"), F.lit("before_post")),
                F.when(~F.col("reaction_type").isin(1, 2), F.lit("bad_type")),
            )
        )
    )
    return joined.select("target_hash", "fid", "reaction_type", issue.alias("issue"))


def bot_post_reconcile(posts: DataFrame, bot_casts: DataFrame, author_fid: int = 4242) -> DataFrame:
    """Bot posts missing from the bot's own table, and tracked hashes that are not bot posts."""
    mine = distinct_posts(posts.where(F.col("fid") == author_fid), ["hash", "ts"]).select("hash", "ts")
    tracked = bot_casts.select(F.col("cast_hash").alias("hash"), "posted_at")
    both = mine.withColumn("in_posts", F.lit(True)).join(
        tracked.withColumn("in_table", F.lit(True)), "hash", "full"
    )
    return both.where(F.col("in_posts").isNull() | F.col("in_table").isNull()).select(
        "hash",
        F.when(F.col("in_table").isNull(), F.lit("not_tracked")).otherwise(F.lit("not_found")).alias("issue"),
        "ts",
        "posted_at",
    )



def reply_edges(posts: DataFrame) -> DataFrame:
    """Who replies to whom: per (replier, replied-to author) the replies and their time span.

    Replies are distinct posts whose parent is a stored post; the parent's author is
    found by joining on the parent hash (one row per hash on that side). A popular
    author is one key among many after the join, and the aggregate combines map-side.
    """
    p = distinct_posts(posts, ["hash", "fid", "ts", "parent_hash"])
    parents = p.select(F.col("hash").alias("parent_hash"), F.col("fid").alias("parent_fid"))
    return (
        p.where(F.col("parent_hash").isNotNull())
        .join(parents, "parent_hash")
        .groupBy("fid", "parent_fid")
        .agg(
            F.count(F.lit(1)).alias("n_replies"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def early_reactions(posts: DataFrame, reactions: DataFrame, windows: tuple[int, ...] = (1, 6, 24)) -> DataFrame:
    """Distinct reactions each post received within 1, 6 and 24 hours of being posted.

    A reaction counts from its first delivery time; reactions timed before the post
    count in every window. The join is an inner join on the post hash (skewed
    partitions of a viral post can be split), and posts without reactions get zeros.
    """
    p = distinct_posts(posts, ["hash", "fid", "ts"])
    r = distinct_reactions(reactions.select("target_hash", "fid", "reaction_type", "ts", "ingested_at")).select(
        F.col("target_hash").alias("hash"), "first_ts"
    )
    counted = (
        r.join(p.select("hash", "ts"), "hash")
        .groupBy("hash")
        .agg(*[F.count_if(F.col("first_ts") < add_hours("ts", h)).alias(f"reactions_{h}h") for h in windows])
    )
    return p.join(counted, "hash", "left").select(
        "hash", "fid", "ts", *[F.coalesce(f"reactions_{h}h", F.lit(0)).cast("bigint").alias(f"reactions_{h}h") for h in windows]
    )


def weekly_retention(posts: DataFrame, reactions: DataFrame) -> DataFrame:
    """How many of the users first active in a week are active in each later week.

    Active means having written a post or given a reaction; weeks start on Monday. A user's weeks
    come from one aggregate, which reduces every task's rows to one for each user and week.
    """
    week = F.date_trunc("week", "ts").cast("date").alias("week")
    active = posts.select("fid", week).unionByName(reactions.select("fid", week)).groupBy("fid").agg(F.collect_set("week").alias("weeks"))
    per_week = active.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = per_week.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.where("week = cohort_week").select("cohort_week", F.col("active").alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"), "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("share"),
    )
