"""Stored queries agree with the DataFrame operators over the same range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postflow.operators import activity, engagement
from postflow.sources.stored_queries import run_stored_query
from postflow.sources.tables import read_table
from tests.conftest import data_root


def test_channel_activity_matches_slice_counts(spark):
    data_dir = f"{data_root()}/sf0.01"
    lo = dt.datetime(2025, 11, 12, 6)
    got = run_stored_query(spark, data_dir, "channel_activity", lo=lo, hi=lo + dt.timedelta(hours=2))
    posts = read_table(spark, data_dir, "posts")
    want = activity.channel_slice_counts(posts).where(F.col("slice_start") == F.lit(lo).cast("timestamp_ntz"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("channel", "num_casts").collect()))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in got._jdf.queryExecution().executedPlan().toString()


def test_author_engagement_matches_operator(spark):
    data_dir = f"{data_root()}/odd"
    posts = read_table(spark, data_dir, "posts")
    reactions = read_table(spark, data_dir, "reactions")
    lo, hi = dt.datetime(2025, 11, 1), dt.datetime(2025, 12, 1)
    cutoff = dt.datetime(2025, 11, 20)
    got = run_stored_query(spark, data_dir, "author_engagement", fid=4242, lo=lo, hi=hi, cutoff=cutoff)
    cohort = (
        posts.where((F.col("fid") == 4242) & (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
        .select("hash", F.lit(cutoff).cast("timestamp_ntz").alias("cutoff"))
        .dropDuplicates(["hash"])
    )
    want = engagement.measure_engagement(cohort, posts, reactions)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
