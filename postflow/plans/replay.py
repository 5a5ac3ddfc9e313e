"""All two-hourly runs of a period at once, with the state each of them would have left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.time import SLICE_HOURS, add_hours, slice_deadline, slice_start, slice_tag
from postflow.operators import engagement, enrich, features
from postflow.operators.posts import distinct_posts
from postflow.plans import slices
from postflow.session import run_dir
from postflow.sources.csv_slices import write_csv_slices
from postflow.sources.sinks import read_slices, save, write_slices
from postflow.sources.tables import read_table

REPORT_COLUMNS = ["slice", "n_posts", "failed_step", "published", "channel_casts", "category_casts", "bot_measured", "counter_total"]


def run_outcomes(posts: DataFrame, feature_rows: DataFrame, min_rows: int) -> DataFrame:
    """One row per run from the first to the last slice with a post, with the step at which it fails, if any.

    A run fails at ``casts`` if its slice has fewer than ``min_rows`` posts, and at ``push`` if
    its feature rows are missing or do not convert.
    """
    counts = posts.groupBy(slice_start("ts").alias("slice_start")).agg(F.count_distinct("hash").alias("n_posts"))
    span = counts.agg(F.min("slice_start").alias("low"), F.max("slice_start").alias("high")).where("low is not null")
    grid = span.select(F.explode(F.sequence("low", "high", F.make_dt_interval(F.lit(0), F.lit(SLICE_HOURS)))).alias("slice_start"))
    status = features.slice_status(features.coerce_feature_rows(feature_rows)).select("slice", "n_rows", "passed")
    runs = grid.join(counts, "slice_start", "left").withColumn("slice", slice_tag("slice_start")).join(status, "slice", "left")
    n_posts = F.coalesce("n_posts", F.lit(0))
    failed = F.when(n_posts < min_rows, "casts").when(~F.coalesce("passed", F.lit(False)), "push")
    return runs.select(
        "slice", "slice_start", n_posts.alias("n_posts"), failed.alias("failed_step"), F.when(failed.isNull(), F.col("n_rows")).alias("published")
    )


def counter_totals(runs: DataFrame, actions: DataFrame, history: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """The sum of all non-null action counters after each run (``slice``, ``counter_total``).

    ``history`` holds tables of counts by slice with their key column and the action column that
    watches it. What a slice adds depends only on how many counters watch each key, so the state
    after every run is a running sum over one row per run.
    """
    counted = actions.where("count_casts is not null")
    opening = counted.agg(F.coalesce(F.sum("count_casts"), F.lit(0))).first()[0]
    added = runs.select("slice", F.lit(0).cast("bigint").alias("added"))
    for table, key, watched in history:
        watchers = counted.where(F.col(watched).isNotNull()).groupBy(F.col(watched).alias(key)).agg(F.count(F.lit(1)).alias("n_watching"))
        added = added.unionByName(table.join(watchers, key).select("slice", (F.col("num_casts") * F.col("n_watching")).alias("added")))
    order = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each run
    per_run = added.groupBy("slice").agg(F.sum("added").alias("added"))
    return per_run.select("slice", (F.lit(opening) + F.sum("added").over(order)).cast("bigint").alias("counter_total"))


def _write_runs(spark: SparkSession, data_dir: str, runs: DataFrame, author_fid: int, state: str) -> None:
    """Every step of all runs in order; each writes only the slices of runs that got that far."""
    posts, rows, reactions = (read_table(spark, data_dir, x) for x in ("posts", "feature_rows", "reactions"))
    done = runs.where("failed_step is null").select("slice")
    tagged = posts.withColumn("slice", slice_tag(slice_start("ts")))
    landed = runs.where("failed_step is null or failed_step != 'casts'").select("slice")
    write_csv_slices(slices.cleaned_slice_rows(tagged.join(landed, "slice", "left_semi")), f"{state}/landed")

    done_posts, done_rows = (x.join(done, "slice", "left_semi") for x in (tagged, rows))
    write_slices(features.publishable_features(done_rows), f"{state}/features", scope=runs)
    logged_at = slice_deadline("slice_start").cast("timestamp")
    slices.record_channels(spark, data_dir, done_posts, runs, logged_at, state)
    slices.record_categories(done_rows, runs, logged_at, state)
    slices.write_actions(spark, data_dir, state)

    own = distinct_posts(posts.where(F.col("fid") == author_fid), ["hash", "ts"])
    cohort = own.select("hash", add_hours(slice_start("ts"), engagement.ENGAGEMENT_HOURS).alias("cutoff"))
    cohort = cohort.join(done.select(F.col("slice").alias("run")), F.col("run") == slice_tag("cutoff"), "left_semi")
    slices.record_engagement(posts, reactions, cohort, runs, state)
    slices.write_bot_casts(spark, data_dir, state)

    labels = enrich.label_posts(done_posts, read_table(spark, data_dir, "post_labels"), f"{state}/models", posts)
    write_slices(labels.join(done_posts.select("hash", "slice").distinct(), "hash"), f"{state}/labels", scope=runs)


def scheduled_run_replay(
    spark: SparkSession, data_dir: str, min_rows: int = 1000, author_fid: int = engagement.BOT_FID, state_dir: str | None = None
) -> DataFrame:
    """Replay every two-hourly run and report what each did and where it failed.

    A run lands its slice's posts as CSV, publishes the slice's features, logs channel and category
    history, updates the action counters and the bot's post table, and labels the posts. A run
    that fails writes nothing from that step on, and later runs go on from the state before it.
    All runs share one plan for each step instead of running one after another. State is
    written under ``state_dir`` by slice, so a second replay leaves it as it is.

    ``published`` counts feature rows, ``channel_casts`` and ``category_casts`` logged posts,
    ``bot_measured`` rows of the bot's table that were overwritten; they are 0 in failed runs.
    ``counter_total`` is the sum of all action counters after the run.
    """
    posts, actions = read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "scheduled_actions")
    state = state_dir or run_dir(spark, "replay")
    runs = save(run_outcomes(posts, read_table(spark, data_dir, "feature_rows"), min_rows), "runs")
    _write_runs(spark, data_dir, runs, author_fid, state)

    channels = read_slices(spark, f"{state}/channel_counts", slices.CHANNEL_HISTORY)
    categories = read_slices(spark, f"{state}/category_counts", slices.CATEGORY_HISTORY)
    measured = read_slices(spark, f"{state}/bot_engagement", slices.MEASUREMENTS).join(
        read_table(spark, data_dir, "bot_casts").select(F.col("cast_hash").alias("hash")), "hash"
    )
    report = runs.join(counter_totals(runs, actions, [(channels, "channel", "count_channel"), (categories, "category", "count_category")]), "slice", "left")
    for table, value, name in ((channels, F.sum("num_casts"), "channel_casts"), (categories, F.sum("num_casts"), "category_casts"), (measured, F.count("hash"), "bot_measured")):
        report = report.join(table.groupBy("slice").agg(value.alias(name)), "slice", "left")
    counts = [x for x in REPORT_COLUMNS if x not in ("slice", "failed_step")]
    return report.withColumns({x: F.coalesce(x, F.lit(0)).cast("bigint") for x in counts}).select(*REPORT_COLUMNS)
