"""Profile snapshots: the current profile per user and follower growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.time import add_hours, days_between, epoch_micros
from postflow.operators.posts import distinct_posts

BOT_FID = 4242


def normalise_country(c) -> F.Column:
    code = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(code == "", F.lit(None).cast("string")).otherwise(code)


def profile_latest(profiles: DataFrame) -> DataFrame:
    """One row per fid: the latest snapshot (ties: more followers, then username)."""
    payload = F.struct("username", "display_name", "country_code", "follower_count", "following_count", "snapshot_at")
    order = F.struct(-epoch_micros("snapshot_at"), -F.col("follower_count"), F.col("username"))
    latest = profiles.groupBy("fid").agg(
        F.min_by(payload, order).alias("p"), F.count(F.lit(1)).alias("n_snapshots")
    )
    return latest.select(
        "fid",
        "p.username",
        "p.display_name",
        normalise_country("p.country_code").alias("country_code"),
        "p.follower_count",
        "p.following_count",
        "p.snapshot_at",
        "n_snapshots",
    )


def follower_growth(profiles: DataFrame) -> DataFrame:
    """Follower change between the first and last snapshot of users with two or more."""
    snap = epoch_micros("snapshot_at")
    g = profiles.groupBy("fid").agg(
        F.count_distinct("snapshot_at").alias("n"),
        F.min_by("follower_count", F.struct(snap, -F.col("follower_count"))).alias("first"),
        F.max_by("follower_count", F.struct(snap, F.col("follower_count"))).alias("last"),
        F.min("snapshot_at").alias("lo"),
        F.max("snapshot_at").alias("hi"),
    )
    return g.where(F.col("n") >= 2).select(
        "fid",
        F.col("first").cast("bigint").alias("first"),
        F.col("last").cast("bigint").alias("last"),
        (F.col("last") - F.col("first")).cast("bigint").alias("change"),
        days_between("lo", "hi").alias("days"),
    )


def country_daily_activity(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Daily distinct posts and authors per author country from current profiles."""
    country = profile_latest(profiles).select("fid", F.col("country_code").alias("country"))
    p = distinct_posts(posts, ["hash", "fid", "ts"])
    return (
        p.join(country, "fid", "left")
        .groupBy(F.to_date("ts").alias("day"), "country")
        .agg(F.count("hash").alias("n_posts"), F.count_distinct("fid").alias("authors"))
    )


def new_author_profiles(
    posts: DataFrame, profiles: DataFrame, as_of=None, window_hours: int = 24, n: int = 5, bot_fid: int = BOT_FID
) -> DataFrame:
    """The ``n`` most active authors of the last ``window_hours`` who have no profile yet.

    ``as_of`` defaults to the latest post time. Ranking is a top-n (``orderBy`` +
    ``limit``), which Spark runs as a per-task top-n followed by a merge of n rows
    per task.
    """
    if as_of is None:
        as_of = posts.agg(F.max("ts")).first()[0]
    end = F.lit(as_of).cast("timestamp_ntz")
    recent = posts.where((F.col("ts") >= add_hours(end, -window_hours)) & (F.col("ts") < end) & (F.col("fid") != bot_fid))
    counts = (
        recent.groupBy("fid")
        .agg(F.count_distinct("hash").alias("n_posts"))
        .join(profiles.select("fid").distinct(), "fid", "left_anti")
    )
    top = counts.orderBy(F.desc("n_posts"), F.asc("fid")).limit(n)
    first_seen = posts.join(top.select("fid"), "fid", "left_semi").groupBy("fid").agg(F.min("ts").alias("first_ts"))
    # the window below orders at most n rows
    return (
        top.join(first_seen, "fid")
        .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_posts"), F.asc("fid"))).cast("int"))
        .select("rank", "fid", "n_posts", "first_ts")
    )
