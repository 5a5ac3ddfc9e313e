"""Written slice state after backfills, late slices and corrections."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postflow.functions.time import parse_wall_clock
from postflow.operators.features import coerce_feature_rows
from postflow.operators.threads import thread_roots
from postflow.plans import slices
from postflow.sources.tables import read_table
from tests.conftest import scratch, spark_rows

FIRST = dt.datetime(2025, 11, 20, 8)
RUNS = [FIRST + dt.timedelta(hours=2 * i) for i in range(3)]


@pytest.fixture(scope="module")
def counters(spark, sf001):
    """Final counters after running slices in a given order, with an optional backfill first."""

    def run(order, backfill=None):
        state = scratch()
        if backfill:
            slices.counter_backfill(spark, sf001, *backfill, state_dir=state)
        for start in order:
            actions = slices.slice_counter_update(spark, sf001, start, state_dir=state)
        return {r.action_id: r.count_casts for r in actions.collect()}

    return run


def test_order_replays_and_backfills_do_not_matter(spark, sf001, counters):
    expected = counters(RUNS)
    before = {r.action_id: r.count_casts for r in read_table(spark, sf001, "scheduled_actions").collect()}
    assert expected != before
    assert counters([RUNS[2], RUNS[0], RUNS[1], RUNS[0]]) == expected
    assert counters(RUNS[2:], backfill=(RUNS[0], RUNS[2])) == expected


def test_engagement_runs_may_come_late(spark, sf001):
    own = read_table(spark, sf001, "posts").where("fid = 4242").select("ts").orderBy("ts").collect()
    first = [own[i].ts.replace(hour=own[i].ts.hour // 2 * 2, minute=0, second=0, microsecond=0) for i in (0, len(own) // 2, -1)]
    runs = [x + dt.timedelta(hours=74) for x in first]

    def run(order):
        state = scratch()
        for x in order:
            found = slices.bot_engagement_update(spark, sf001, x, state_dir=state)
        return spark_rows(found)[1]

    assert run(runs) == run([runs[2], runs[0], runs[1], runs[0]]) != spark_rows(read_table(spark, sf001, "bot_casts"))[1]


def test_slice_that_starts_failing_is_withdrawn(spark, sf001):
    data, out = scratch(), scratch()
    rows = read_table(spark, sf001, "feature_rows")
    tags = [r.slice for r in slices.feature_push(spark, sf001).select("slice").distinct().orderBy("slice").limit(2).collect()]
    rows = rows.where(F.col("slice").isin(tags))
    rows.write.parquet(f"{data}/feature_rows.parquet")
    assert slices.feature_push(spark, data, out_dir=out).select("slice").distinct().count() == 2
    assert {r.slice for r in slices.feature_push(spark, data, tags[1], out_dir=out).collect()} == {tags[1]}
    broken = rows.withColumn("fid", F.when(F.col("slice") == tags[0], "").otherwise(F.col("fid")))
    broken.write.mode("overwrite").parquet(f"{data}/feature_rows.parquet")
    assert {r.slice for r in slices.feature_push(spark, data, out_dir=out).collect()} == {tags[1]}
    # The folders hold nothing but published rows and failed slices.
    assert spark.read.parquet(f"{out}/features").where("fid is null").count() == 0
    assert [str(r.slice) for r in spark.read.parquet(f"{out}/feature_errors").collect()] == [tags[0]]


def test_conversions(spark):
    texts = ["2024-01-15", "2024-01-15T10:20:30Z", "2024-01-15 10:20:30+02:00", "2024-01-15T10:20:30.5", "soon", None]
    rows = spark.createDataFrame([(x,) for x in texts], "x string").select(parse_wall_clock("x").alias("t")).collect()
    at = dt.datetime(2024, 1, 15, 10, 20, 30)
    assert [r.t for r in rows] == [dt.datetime(2024, 1, 15), at, at, at.replace(microsecond=500000), None, None]
    row = ("s", "h", "99999999999999999999", "1", "2", "en", "0.5")
    typed = coerce_feature_rows(spark.createDataFrame([row], "slice string, hash string, fid string, category string, topic string, lang string, score string"))
    assert typed.first().bad_text


def test_threads_with_long_chain_and_cycles(spark):
    """A chain of 70 posts, a self-reply with an answer, and a loop of two."""
    links = [("p0", None), *((f"p{i}", f"p{i - 1}") for i in range(1, 70)), ("s", "s"), ("t", "s"), ("a", "b"), ("b", "a"), ("x", "gone")]
    rows = {r.hash: (r.root_hash, r.depth, r.complete) for r in thread_roots(spark.createDataFrame(links, "hash string, parent_hash string")).collect()}
    assert all(rows[f"p{i}"] == ("p0", i, True) for i in range(70))
    assert rows["x"] == ("x", 0, False) and rows["s"] == ("s", 0, False) and rows["t"] == ("s", 1, False)
    assert rows["a"] == ("b", 1, False) and rows["b"] == ("a", 1, False)
