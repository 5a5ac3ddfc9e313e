"""Edge cases of the pipeline's rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postflow.functions.clean import sentinel_to_null
from postflow.functions.time import parse_wall_clock, slice_start, slice_tag
from postflow.operators import activity, engagement, features
from postflow.operators.ranking import global_row_number
from postflow.plans import slices
from postflow.sources.csv_slices import read_csv_slices
from postflow.sources.tables import read_table
from tests.conftest import data_root, scratch


def test_sentinel_matches_whole_cells_only(spark):
    df = spark.createDataFrame([("<nil>", "a<nil>", None)], "a string, b string, c string")
    assert tuple(sentinel_to_null(df).first()) == (None, "a<nil>", None)


def test_feature_coercion_modes(spark):
    rows = spark.createDataFrame(
        [
            ("s1", "h1", "3.7", "3.0", "", "en", "0.5"),
            ("s1", "h2", "-2.9", "", "12", "", ""),
            ("s2", "h3", "", "1", "1", "en", "0.1"),
            ("s3", "h4", "4", "3.7", "1", "en", "0.1"),
            ("s4", "h5", "4", "x", "1", "en", "0.1"),
        ],
        "slice string, hash string, fid string, category string, topic string, lang string, score string",
    )
    pushed = {r.hash: r for r in features.publishable_features(rows).collect()}
    assert set(pushed) == {"h1", "h2"}
    assert (pushed["h1"].fid, pushed["h1"].category, pushed["h1"].topic) == (3, 3, None)
    assert (pushed["h2"].fid, pushed["h2"].lang, pushed["h2"].score) == (-2, None, None)
    errors = {r.slice: (r.null_fid, r.fractional, r.bad_text) for r in features.feature_coercion_errors(rows).collect()}
    assert errors == {"s2": (1, 0, 0), "s3": (0, 1, 0), "s4": (0, 0, 1)}


def test_time_buckets(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 10, 10, 45),), (dt.datetime(2024, 1, 10, 11, 59, 59),)], "ts timestamp_ntz")
    got = df.select(slice_start("ts").alias("s"), slice_tag(slice_start("ts")).alias("t")).collect()
    assert [(r.s, r.t) for r in got] == [(dt.datetime(2024, 1, 10, 10), "2024-01-10-10")] * 2
    text = spark.createDataFrame([("2025-01-01T12:00:00.000+02:00",), ("2025-01-01T12:00:00Z",), ("nope",)], "t string")
    parsed = [r.p for r in text.select(parse_wall_clock(F.col("t")).alias("p")).collect()]
    assert parsed == [dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 1, 1, 12), None]


def test_lagged_cohort_bounds(spark):
    posts = spark.createDataFrame(
        [("a", 4242, dt.datetime(2024, 1, 7, 8)), ("b", 4242, dt.datetime(2024, 1, 7, 9, 59)),
         ("c", 4242, dt.datetime(2024, 1, 7, 10)), ("d", 1, dt.datetime(2024, 1, 7, 8, 30))],
        "hash string, fid long, ts timestamp_ntz",
    )
    cohort = engagement.lagged_cohort(posts, dt.datetime(2024, 1, 10, 10))
    assert {(r.hash, r.cutoff) for r in cohort.collect()} == {
        ("a", dt.datetime(2024, 1, 10, 10)), ("b", dt.datetime(2024, 1, 10, 10))
    }


def test_gate_is_strict(spark):
    base = dt.datetime(2025, 1, 1, 0)
    posts = spark.createDataFrame(
        [(f"h{i}", base + dt.timedelta(seconds=i)) for i in range(1000)]
        + [(f"g{i}", base + dt.timedelta(hours=4, seconds=i)) for i in range(999)],
        "hash string, ts timestamp_ntz",
    )
    report = {r.tag: (r.n_posts, r.passed) for r in activity.slice_gate_report(posts).collect()}
    assert report == {"2025-01-01-00": (1000, True), "2025-01-01-02": (0, False), "2025-01-01-04": (999, False)}


def test_global_row_number_is_total_and_dense(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    ranked = global_row_number(df.repartition(7), [F.desc("k"), F.asc("id")])
    rows = ranked.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 5001))
    assert [(r.k, r.id) for r in rows] == sorted(((r.k, r.id) for r in rows), key=lambda x: (-x[0], x[1]))


def test_counter_replay_does_not_count_twice(spark):
    data_dir = f"{data_root()}/sf0.01"
    state = scratch()
    start = dt.datetime(2025, 11, 20, 10)
    as_of = dt.datetime(2025, 11, 20, 12, 45, tzinfo=dt.timezone.utc)
    first = {r.action_id: r.count_casts for r in slices.slice_counter_update(spark, data_dir, start, as_of, state).collect()}
    replay = {r.action_id: r.count_casts for r in slices.slice_counter_update(spark, data_dir, start, as_of, state).collect()}
    assert first == replay
    history = spark.read.parquet(f"{state}/channel_counts")
    assert history.count() == history.select("channel", "slice").distinct().count()


def test_backfill_equals_slice_by_slice(spark):
    data_dir = f"{data_root()}/sf0.01"
    lo, hi = dt.datetime(2025, 11, 10, 0), dt.datetime(2025, 11, 10, 8)
    state = scratch()
    as_of = dt.datetime(2025, 11, 11, tzinfo=dt.timezone.utc)
    stepwise = None
    for k in range(4):
        stepwise = slices.slice_counter_update(spark, data_dir, lo + dt.timedelta(hours=2 * k), as_of, state)
    stepwise = {r.action_id: r.count_casts for r in stepwise.collect()}
    at_once = {r.action_id: r.count_casts for r in slices.counter_backfill(spark, data_dir, lo, hi, as_of, scratch()).collect()}
    assert stepwise == at_once


def test_bot_engagement_update_overwrites_only_cohort(spark):
    data_dir = f"{data_root()}/sf0.01"
    before = {r.cast_hash: tuple(r) for r in read_table(spark, data_dir, "bot_casts").collect()}
    after = {r.cast_hash: tuple(r) for r in slices.bot_engagement_update(spark, data_dir, state_dir=scratch()).collect()}
    assert set(before) == set(after)
    assert any(before[h] != after[h] for h in before)


@pytest.mark.parametrize("n_partitions", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, n_partitions):
    posts = read_table(spark, f"{data_root()}/sf0.01", "posts")
    base = sorted(tuple(r) for r in activity.channel_slice_counts(posts).collect())
    moved = sorted(tuple(r) for r in activity.channel_slice_counts(posts.repartition(n_partitions)).collect())
    assert base == moved


def test_slice_enrichment_publishes_the_slice(spark):
    data_dir = f"{data_root()}/sf0.01"
    start = dt.datetime(2025, 11, 20, 10)
    out = scratch()
    published = slices.slice_enrichment(spark, data_dir, start, min_rows=1, out_dir=out)
    posts = read_table(spark, data_dir, "posts")
    want = {
        r.hash
        for r in posts.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(start + dt.timedelta(hours=2)))).collect()
    }
    rows = published.collect()
    assert {r.hash for r in rows} == want and len(rows) == len(want)
    assert all(r.category is None or 0 <= r.category <= 11 for r in rows)
    assert all(r.lang in (None, "en", "es", "de", "fr") for r in rows)
    labels = spark.read.parquet(f"{out}/labels").where(F.col("slice") == "2025-11-20-10")
    assert {r.hash for r in labels.collect()} == want


def test_distinct_estimates_within_bounds(spark):
    from postflow.operators import approx

    data_dir = f"{data_root()}/sf0.1"
    reactions = read_table(spark, data_dir, "reactions")
    exact = reactions.groupBy("target_hash").agg(F.count_distinct("fid").alias("want"))
    got = approx.approx_distinct_reactors(reactions).join(exact, "target_hash")
    assert got.where(F.col("reactors") != F.col("want")).count() == 0
    posts = read_table(spark, data_dir, "posts")
    est = approx.approx_channel_daily_authors(posts)
    truth = activity.channel_daily_activity(posts, reactions).select("day", "channel", F.col("n_authors").alias("want"))
    joined = est.join(truth, ["day", "channel"], "full")
    assert joined.where(F.col("authors").isNull() | F.col("want").isNull()).count() == 0
    err = F.abs(F.col("authors") - F.col("want")) / F.col("want")
    within, worst = joined.agg(F.avg((err <= 0.05).cast("double")), F.max(err)).first()
    assert within >= 0.95 and worst <= 0.15


def test_delay_quantiles_rank_error(spark):
    from postflow.operators import approx

    data_dir = f"{data_root()}/sf0.01"
    posts = read_table(spark, data_dir, "posts")
    reactions = read_table(spark, data_dir, "reactions")
    got = {r.channel: r for r in approx.approx_reaction_delay_quantiles(posts, reactions).collect()}
    r = reactions.groupBy("target_hash", "fid", "reaction_type").agg(F.min("ts").alias("r_ts"))
    p = posts.select(F.col("hash").alias("target_hash"), F.col("ts").alias("p_ts"), F.col("root_parent_url").alias("channel")).dropDuplicates(["target_hash"])
    delays = r.join(p.where(F.col("channel").isNotNull() & (F.col("channel") != "<nil>")), "target_hash").select(
        "channel", ((F.unix_micros(F.col("r_ts").cast("timestamp")) - F.unix_micros(F.col("p_ts").cast("timestamp"))) / 3.6e9).alias("d")
    )
    per = {}
    for row in delays.collect():
        per.setdefault(row.channel, []).append(row.d)
    assert set(per) == set(got)
    for channel, values in per.items():
        values.sort()
        n = len(values)
        assert got[channel].n == n
        for q, v in ((0.5, got[channel].p50), (0.9, got[channel].p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1, (channel, q)


def test_thread_roots_with_cycles(spark):
    from postflow.operators.threads import thread_roots

    # made-up reply links: a chain r <- x <- y, a dangling reply, and a cycle a -> b -> a entered from c
    posts = spark.createDataFrame(
        [("r", None), ("x", "r"), ("y", "x"), ("d", "missing"), ("a", "b"), ("b", "a"), ("c", "a"), ("s", "s")],
        "hash string, parent_hash string",
    )
    got = {r.hash: (r.root_hash, r.depth, r.complete) for r in thread_roots(posts).collect()}
    assert got == {
        "r": ("r", 0, True),
        "x": ("r", 1, True),
        "y": ("r", 2, True),
        "d": ("d", 0, False),
        "a": ("b", 1, False),
        "b": ("a", 1, False),
        "c": ("b", 2, False),
        "s": ("s", 0, False),
    }


def test_slice_landing_replay_replaces_the_slice(spark):
    data_dir = f"{data_root()}/sf0.01"
    out = scratch()
    start = dt.datetime(2025, 11, 20, 10)
    first = slices.slice_extract_land(spark, data_dir, start, min_rows=1, out_dir=out).count()
    again = slices.slice_extract_land(spark, data_dir, start, min_rows=1, out_dir=out).count()
    other = slices.slice_extract_land(spark, data_dir, start + dt.timedelta(hours=2), min_rows=1, out_dir=out).count()
    landed = read_csv_slices(spark, out, slices.SLICE_POST_SCHEMA)
    assert first == again
    assert landed.where(F.col("slice") == "2025-11-20-10").count() == first
    assert landed.where(F.col("slice") == "2025-11-20-12").count() == other


def test_feature_publish_replay_replaces_partitions(spark):
    data_dir = f"{data_root()}/sf0.01"
    out = scratch()
    first = sorted(map(tuple, slices.feature_push(spark, data_dir, out_dir=out).collect()), key=str)
    again = sorted(map(tuple, slices.feature_push(spark, data_dir, out_dir=out).collect()), key=str)
    assert first == again
    errors = spark.read.parquet(f"{out}/feature_errors")
    assert errors.count() == errors.select("slice").distinct().count() > 0
    assert errors.where(F.col("reason") == "").count() == 0


def test_history_backfill_replay_keeps_one_row_per_key(spark):
    data_dir = f"{data_root()}/sf0.01"
    out = scratch()
    as_of = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    first = slices.channel_history_backfill(spark, data_dir, as_of, out).count()
    again = slices.channel_history_backfill(spark, data_dir, as_of, out)
    assert again.count() == first == again.select("channel", "slice_start").distinct().count()
    assert again.select("counted_at").distinct().count() == 1
