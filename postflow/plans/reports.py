"""Read-only reports over the post tables; each job is ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators import activity, approx, digest, engagement, features, influence, labels, profiles, threads
from postflow.operators.merge import counter_drift
from postflow.sources.stored_queries import run_stored_query
from postflow.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def channel_slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (posts,) = _t(spark, data_dir, "posts")
    return activity.channel_slice_counts(posts)


def category_slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (rows,) = _t(spark, data_dir, "feature_rows")
    return features.category_slice_counts(rows)


def post_engagement(spark: SparkSession, data_dir: str, author_fid: int = engagement.BOT_FID) -> DataFrame:
    posts, reactions = _t(spark, data_dir, "posts", "reactions")
    return engagement.post_engagement(posts, reactions, author_fid)


def reply_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (posts,) = _t(spark, data_dir, "posts")
    return activity.reply_counts(posts)


def channel_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, reactions = _t(spark, data_dir, "posts", "reactions")
    return activity.channel_daily_activity(posts, reactions)


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, reactions = _t(spark, data_dir, "posts", "reactions")
    return activity.author_activity(posts, reactions)


def engagement_curve(spark: SparkSession, data_dir: str, author_fid: int = engagement.BOT_FID) -> DataFrame:
    posts, reactions = _t(spark, data_dir, "posts", "reactions")
    return engagement.engagement_curve(posts, reactions, author_fid)


def reaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    (reactions,) = _t(spark, data_dir, "reactions")
    return activity.reaction_dedup(reactions)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, reactions = _t(spark, data_dir, "posts", "reactions")
    return activity.daily_active_users(posts, reactions)


def feature_coercion_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    (rows,) = _t(spark, data_dir, "feature_rows")
    return features.feature_coercion_errors(rows)


def profile_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    (p,) = _t(spark, data_dir, "profiles")
    return profiles.profile_latest(p)


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    (p,) = _t(spark, data_dir, "profiles")
    return profiles.follower_growth(p)


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    (posts,) = _t(spark, data_dir, "posts")
    return threads.thread_roots(posts)


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    (posts,) = _t(spark, data_dir, "posts")
    return threads.thread_sizes(posts)


def embed_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (posts,) = _t(spark, data_dir, "posts")
    return activity.embed_domain_counts(posts)


def channel_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, channels = _t(spark, data_dir, "posts", "channels")
    return activity.channel_weekly_trend(posts, channels)


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    (rows,) = _t(spark, data_dir, "feature_rows")
    return features.category_daily_trend(features.category_slice_counts(rows))


def post_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, channels = _t(spark, data_dir, "posts", "channels")
    return activity.post_quarantine(posts, channels)


def reaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    reactions, posts = _t(spark, data_dir, "reactions", "posts")
    return activity.reaction_quarantine(reactions, posts)


def approx_distinct_reactors(spark: SparkSession, data_dir: str) -> DataFrame:
    (reactions,) = _t(spark, data_dir, "reactions")
    return approx.approx_distinct_reactors(reactions)


def approx_channel_daily_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    (posts,) = _t(spark, data_dir, "posts")
    return approx.approx_channel_daily_authors(posts)


def approx_reaction_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, reactions = _t(spark, data_dir, "posts", "reactions")
    return approx.approx_reaction_delay_quantiles(posts, reactions)


def heavy_hitter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    (reactions,) = _t(spark, data_dir, "reactions")
    return approx.heavy_hitter_posts(reactions)


def trending_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    posts, reactions = _t(spark, data_dir, "posts", "reactions")
    return engagement.trending_top_k(posts, reactions, k)


def labeled_slice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, post_labels = _t(spark, data_dir, "posts", "post_labels")
    return labels.labeled_slice_summary(posts, post_labels)


def bot_post_reconcile(spark: SparkSession, data_dir: str, author_fid: int = engagement.BOT_FID) -> DataFrame:
    posts, bot_casts = _t(spark, data_dir, "posts", "bot_casts")
    return activity.bot_post_reconcile(posts, bot_casts, author_fid)


def country_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, p = _t(spark, data_dir, "posts", "profiles")
    return profiles.country_daily_activity(posts, p)


def spam_author_report(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, post_labels = _t(spark, data_dir, "posts", "post_labels")
    return labels.spam_author_report(posts, post_labels)


def new_author_profiles(spark: SparkSession, data_dir: str, as_of=None, n: int = 5) -> DataFrame:
    posts, p = _t(spark, data_dir, "posts", "profiles")
    return profiles.new_author_profiles(posts, p, as_of=as_of, n=n)


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, reactions = _t(spark, data_dir, "posts", "reactions")
    return activity.late_row_audit(posts, reactions)


def slice_gate_report(spark: SparkSession, data_dir: str, first_slice=None, last_slice=None, min_rows: int = 1000) -> DataFrame:
    (posts,) = _t(spark, data_dir, "posts")
    return activity.slice_gate_report(posts, first_slice, last_slice, min_rows)


def reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    (posts,) = _t(spark, data_dir, "posts")
    return activity.reply_edges(posts)


def early_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, reactions = _t(spark, data_dir, "posts", "reactions")
    return activity.early_reactions(posts, reactions)


def channel_counter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action's stored counter against its opening value plus all logged history."""
    return counter_drift(*_t(spark, data_dir, "scheduled_actions", "action_counters", "channel_counts", "category_counts"))


def stored_engagement_query(
    spark: SparkSession, data_dir: str, fid: int = engagement.BOT_FID,
    ts_from: str | None = None, ts_to: str | None = None, ts_limit: str | None = None,
) -> DataFrame:
    """Engagement of one author's posts by the stored query, with times as text ('yyyy-MM-dd HH:00:00').

    By default the range covers all posts, from the hour of the first to the hour after the last.
    """
    if None in (ts_from, ts_to, ts_limit):
        first, last = read_table(spark, data_dir, "posts").agg(F.min("ts"), F.max("ts")).first()
        first, last = first or dt.datetime(1970, 1, 1), last or dt.datetime(1970, 1, 1)
        end = f"{last + dt.timedelta(hours=1):%Y-%m-%d %H:00:00}"
        ts_from, ts_to, ts_limit = ts_from or f"{first:%Y-%m-%d %H:00:00}", ts_to or end, ts_limit or end
    return run_stored_query(spark, data_dir, "author_engagement", fid=fid, lo=ts_from, hi=ts_to, cutoff=ts_limit)


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    posts, reactions = _t(spark, data_dir, "posts", "reactions")
    return influence.author_influence(influence.support_weights(posts, reactions))


def action_digest(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    tables = _t(spark, data_dir, "scheduled_actions", "channels", "posts", "feature_rows", "reactions")
    return digest.action_digest(*tables, as_of=as_of)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekly_retention(*_t(spark, data_dir, "posts", "reactions"))
