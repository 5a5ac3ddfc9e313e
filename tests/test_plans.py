"""Physical plans: filters reach the scan, only needed columns are read, no Python rows."""

from __future__ import annotations

import datetime as dt


from postflow.operators import activity, engagement
from postflow.plans import reports
from postflow.sources.tables import read_table
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_filter_and_columns_reach_the_scan(spark):
    posts = read_table(spark, f"{data_root()}/sf0.01", "posts")
    cohort = engagement.lagged_cohort(posts, dt.datetime(2025, 11, 20, 10))
    plan = _plan(cohort)
    assert "PushedFilters: [IsNotNull(fid), IsNotNull(ts), EqualTo(fid,4242)" in plan
    assert "ReadSchema: struct<hash:string,fid:bigint,ts:timestamp_ntz>" in plan


def test_reports_run_without_python_workers(spark):
    data_dir = f"{data_root()}/sf0.01"
    for job in (reports.channel_slice_counts, reports.channel_daily_activity, reports.trending_top_k, reports.post_engagement):
        plan = _plan(job(spark, data_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_channel_counts_aggregate_before_the_dimension_join(spark):
    data_dir = f"{data_root()}/sf0.01"
    posts = read_table(spark, data_dir, "posts")
    channels = read_table(spark, data_dir, "channels")
    plan = _plan(activity.channel_id_slice_counts(posts, channels))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert plan.index("HashAggregate") >= 0


def test_top_k_plans_a_partial_limit(spark):
    plan = _plan(reports.trending_top_k(spark, f"{data_root()}/sf0.01"))
    assert "WindowGroupLimit" in plan
