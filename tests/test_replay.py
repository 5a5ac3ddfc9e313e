"""The replay of all runs against the single-slice jobs run one after another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postflow.functions.time import slice_start, slice_tag
from postflow.plans import slices
from postflow.plans.replay import scheduled_run_replay
from postflow.sources.tables import TABLES, read_table
from tests.conftest import scratch, spark_rows

FIRST = dt.datetime(2025, 11, 14, 0)


def latest(spark, path: str) -> list:
    versions = spark.read.parquet(path).where("version is not null")
    return spark_rows(versions.where(F.col("version") == versions.agg(F.max("version")).first()[0]).drop("version"))[1]


def written(spark, state: str) -> dict[str, list]:
    """The content of every table that a replay writes."""
    tables = ("features", "channel_counts", "category_counts", "labels")
    out = {x: spark_rows(spark.read.parquet(f"{state}/{x}"))[1] for x in tables}
    out["landed"] = sorted(r.value for r in spark.read.text(f"{state}/landed").collect())
    return out | {x: latest(spark, f"{state}/{x}") for x in ("actions", "bot_casts")}


def test_equals_runs_one_after_another(spark, sf001):
    """Seven runs, of which one has no posts and one has features that do not convert."""
    data, state, single = scratch(), scratch(), scratch()
    starts = [FIRST + dt.timedelta(hours=2 * i) for i in range(7)]
    tags = [x.strftime("%Y-%m-%d-%H") for x in starts]
    for name in TABLES:
        table = read_table(spark, sf001, name)
        if name == "posts":
            tag = slice_tag(slice_start("ts"))
            table = table.where(tag.isin(tags) & (tag != tags[2]))
        if name == "feature_rows":
            table = table.where(F.col("slice").isin(tags)).withColumn("fid", F.when(F.col("slice") == tags[4], "").otherwise(F.col("fid")))
        table.write.parquet(f"{data}/{name}.parquet")
    report = {r.slice: r for r in scheduled_run_replay(spark, data, min_rows=1, state_dir=state).collect()}
    before = written(spark, state)
    assert sorted(report) == tags
    assert {x: r.failed_step for x, r in report.items() if r.failed_step} == {tags[2]: "casts", tags[4]: "push"}
    for start, tag in zip(starts, tags):
        if not report[tag].failed_step:
            slices.slice_counter_update(spark, data, start, state_dir=single)
        assert report[tag].counter_total == sum(r[-1] or 0 for r in latest(spark, f"{single}/actions")), tag
    assert latest(spark, f"{single}/actions") == before["actions"]
    scheduled_run_replay(spark, data, min_rows=1, state_dir=state)
    assert written(spark, state) == before


def test_gate_refuses_every_small_slice(spark, sf001):
    rows = scheduled_run_replay(spark, sf001, min_rows=100_000).collect()
    opening = slices._actions(spark, sf001).agg(F.sum("count_casts")).first()[0]
    assert {(r.failed_step, r.published, r.channel_casts, r.bot_measured, r.counter_total) for r in rows} == {("casts", 0, 0, 0, opening)}
