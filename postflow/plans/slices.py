"""Per-slice jobs: land a slice of posts as CSV, publish feature rows, update counters.

Histories and engagement measurements are written with dynamic partition overwrite by slice.
The action counters are the original table plus the sum of all history, and the bot's post table
is the original one with all measurements put in, so slices may be run again, late or in a
backfill and never count twice or get lost.
Every job takes the folder of the input tables and, optionally, the folder for
its written state (default: a fresh folder under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from postflow.functions.time import SLICE_HOURS, add_hours, slice_start, slice_tag, tag_to_start
from postflow.functions import text as T
from postflow.operators import activity, engagement, enrich, features
from postflow.operators.merge import increment_counters, overwrite_columns
from postflow.operators.posts import distinct_posts
from postflow.session import run_dir
from postflow.sources.csv_slices import read_csv_slices, write_csv_slices
from postflow.sources.sinks import read_slices, write_slices, write_version
from postflow.sources.tables import read_table

ACTION_COLUMNS = ["action_id", "count_channel", "count_category", "count_casts"]
BOT_CAST_COLUMNS = ["cast_hash", "posted_at", *engagement.ENGAGEMENT_COLUMNS]
CHANNEL_HISTORY = "channel string, slice_start timestamp_ntz, counted_at timestamp, num_casts bigint, slice string"
CATEGORY_HISTORY = CHANNEL_HISTORY.replace("channel string", "category bigint")
FEATURES = "hash string, fid bigint, category bigint, topic bigint, lang string, score double, slice string"
MEASUREMENTS = "hash string, num_replies bigint, num_likes bigint, num_recasts bigint, slice string"
SLICE_POST_COLUMNS = ["slice", "hash", "fid", "ts", "text", "parent_hash", "parent_url", "root_parent_url"]
SLICE_POST_SCHEMA = StructType(
    [
        StructField("slice", StringType()),
        StructField("hash", StringType()),
        StructField("fid", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("text", StringType()),
        StructField("parent_hash", StringType()),
        StructField("parent_url", StringType()),
        StructField("root_parent_url", StringType()),
    ]
)


class SliceTooSmall(RuntimeError):
    """A slice has fewer posts than the gate requires; nothing was written."""


def _tag(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m-%d-%H")


def _first_tag(ts: dt.datetime) -> str:
    """The tag of the first full hour from ``ts`` on; tags sort as text, so filters on them reach the scan."""
    return _tag(ts + dt.timedelta(hours=1, microseconds=-1))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _latest_slice(posts: DataFrame) -> dt.datetime:
    """Start of the slice holding the latest post: the slice a scheduled run would take."""
    return posts.agg(slice_start(F.max("ts"))).first()[0]


def _slice_posts(posts: DataFrame, start: dt.datetime) -> DataFrame:
    lo = F.lit(start).cast("timestamp_ntz")
    return posts.where((F.col("ts") >= lo) & (F.col("ts") < add_hours(lo, SLICE_HOURS)))


def cleaned_slice_rows(posts: DataFrame) -> DataFrame:
    """One cleaned row per post with its slice tag, in the landed column order."""
    p = distinct_posts(posts, SLICE_POST_COLUMNS[1:])
    return p.select(slice_tag(slice_start("ts")).alias("slice"), *SLICE_POST_COLUMNS[1:])


def slice_extract_land(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | None = None,
    min_rows: int = 1000,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract one slice of posts, gate it on size, and land it as CSV under its tag.

    ``start`` defaults to the slice of the latest post. Below ``min_rows`` distinct
    posts the job raises :class:`SliceTooSmall` before writing anything; the count
    stops reading once ``min_rows`` posts are seen.
    """
    posts = read_table(spark, data_dir, "posts")
    start = start or _latest_slice(posts)
    rows = cleaned_slice_rows(_slice_posts(posts, start))
    if rows.limit(min_rows).count() < min_rows:
        raise SliceTooSmall(f"slice {_tag(start)} has fewer than {min_rows} posts")
    out = out_dir or run_dir(spark, "slices")
    write_csv_slices(rows, out)
    landed = read_csv_slices(spark, out, SLICE_POST_SCHEMA)
    return landed.where(F.col("slice") == _tag(start)).select(*SLICE_POST_COLUMNS)


def csv_slice_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every slice of cleaned posts as CSV and read all of them back."""
    rows = cleaned_slice_rows(read_table(spark, data_dir, "posts"))
    out = out_dir or run_dir(spark, "slices")
    write_csv_slices(rows, out)
    return read_csv_slices(spark, out, SLICE_POST_SCHEMA).select(*SLICE_POST_COLUMNS)


def feature_push(spark: SparkSession, data_dir: str, slice_tag_: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Publish feature rows of slices that convert cleanly; report the slices that do not.

    Failing slices go to ``out/feature_errors`` with their problem counts; passing
    slices are written to ``out/features`` one partition per slice. A replay of a slice
    replaces its partition in both, also by none. Returns the published rows, of the one
    slice if a tag is given.
    """
    rows = read_table(spark, data_dir, "feature_rows")
    if slice_tag_ is not None:
        rows = rows.where(F.col("slice") == slice_tag_)
    out = out_dir or run_dir(spark, "features")
    typed = features.coerce_feature_rows(rows).persist()
    try:
        status = features.slice_status(typed)
        reasons = F.concat_ws(
            ",",
            F.when(F.col("null_fid") > 0, F.lit("empty fid")),
            F.when(F.col("fractional") > 0, F.lit("fractional category or topic")),
            F.when(F.col("bad_text") > 0, F.lit("non-numeric text")),
        )
        write_slices(
            status.where(~F.col("passed")).drop("passed").withColumn("reason", reasons),
            f"{out}/feature_errors",
            scope=status,
        )
        published = typed.join(status.where("passed").select("slice"), "slice", "left_semi").select(
            *features.FEATURE_COLUMNS
        )
        write_slices(published, f"{out}/features", scope=status)
    finally:
        typed.unpersist()
    df = read_slices(spark, f"{out}/features", FEATURES)
    if slice_tag_ is not None:
        df = df.where(F.col("slice") == slice_tag_)
    return df.select(*features.FEATURE_COLUMNS)


# ---- action counters: the original table plus the history of all slices ---------


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scheduled_actions").select(*ACTION_COLUMNS)


def _one_slice(spark: SparkSession, start: dt.datetime) -> DataFrame:
    return spark.createDataFrame([(_tag(start),)], "slice string")


def record_channels(spark: SparkSession, data_dir: str, posts: DataFrame, scope: DataFrame, as_of: dt.datetime | Column, out_dir: str) -> None:
    """Write the channel history of ``posts``, replacing every slice in ``scope``; ``as_of`` may refer to ``slice_start``."""
    counts = activity.channel_id_slice_counts(posts, read_table(spark, data_dir, "channels"))
    history = counts.select(
        "channel", "slice_start", F.lit(as_of).cast("timestamp").alias("counted_at"), "num_casts", slice_tag("slice_start").alias("slice")
    )
    write_slices(history, f"{out_dir}/channel_counts", scope=scope)


def record_categories(rows: DataFrame, scope: DataFrame, as_of: dt.datetime | Column, out_dir: str) -> None:
    """Write the category history of feature ``rows``, replacing every slice in ``scope``."""
    counts = features.category_slice_counts(rows).withColumn("slice_start", tag_to_start("slice"))
    history = counts.select(
        "category", "slice_start", F.lit(as_of).cast("timestamp").alias("counted_at"), "num_casts", "slice"
    )
    write_slices(history, f"{out_dir}/category_counts", scope=scope)


def write_actions(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """Add up the action counters from all recorded history and write them as a new version.

    The sum does not depend on the order in which slices were run, run again or backfilled.
    """
    actions = _actions(spark, data_dir)
    actions = increment_counters(actions, read_slices(spark, f"{state_dir}/channel_counts", CHANNEL_HISTORY), "count_channel", "channel")
    actions = increment_counters(actions, read_slices(spark, f"{state_dir}/category_counts", CATEGORY_HISTORY), "count_category", "category")
    version = _now().strftime("%Y%m%d%H%M%S%f")
    return spark.read.parquet(write_version(actions.select(*ACTION_COLUMNS), f"{state_dir}/actions", version))


def channel_counter_update(
    spark: SparkSession, data_dir: str, start: dt.datetime | None = None, as_of: dt.datetime | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Add one slice's channel post counts to the actions watching each channel."""
    posts = read_table(spark, data_dir, "posts")
    start, state = start or _latest_slice(posts), state_dir or run_dir(spark, "counters")
    record_channels(spark, data_dir, _slice_posts(posts, start), _one_slice(spark, start), as_of or _now(), state)
    return write_actions(spark, data_dir, state)


def _slice_features(spark: SparkSession, data_dir: str, start: dt.datetime) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows").where(F.col("slice") == _tag(start))


def category_counter_update(
    spark: SparkSession, data_dir: str, start: dt.datetime | None = None, as_of: dt.datetime | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Add one slice's published category counts to the actions watching each category."""
    start = start or _latest_slice(read_table(spark, data_dir, "posts"))
    state = state_dir or run_dir(spark, "counters")
    record_categories(_slice_features(spark, data_dir, start), _one_slice(spark, start), as_of or _now(), state)
    return write_actions(spark, data_dir, state)


def _latest_due_run(posts: DataFrame, author_fid: int) -> dt.datetime | None:
    """The latest run time whose engagement cohort holds a post of the author."""
    last = posts.where(F.col("fid") == author_fid).agg(slice_start(F.max("ts"))).first()[0]
    return None if last is None else last + dt.timedelta(hours=engagement.ENGAGEMENT_HOURS)


def bot_engagement_update(
    spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None,
    author_fid: int = engagement.BOT_FID, state_dir: str | None = None,
) -> DataFrame:
    """Overwrite engagement of the bot posts due at ``run_time`` in the bot's post table.

    ``run_time`` defaults to the latest run with a non-empty cohort. An empty
    cohort leaves the table as it is and writes nothing. Each run records its own measurements,
    so runs may come late, again or in any order.
    """
    posts = read_table(spark, data_dir, "posts")
    reactions = read_table(spark, data_dir, "reactions")
    run_time = run_time or _latest_due_run(posts, author_fid)
    state = state_dir or run_dir(spark, "counters")
    if run_time is None or (cohort := engagement.lagged_cohort(posts, run_time, author_fid)).isEmpty():
        return _bot_casts(spark, data_dir, state)
    record_engagement(posts, reactions, cohort, _one_slice(spark, run_time), state)
    return write_bot_casts(spark, data_dir, state)


def record_engagement(posts: DataFrame, reactions: DataFrame, cohort: DataFrame, scope: DataFrame, state_dir: str) -> None:
    """Write the engagement of ``cohort`` (``hash``, ``cutoff``) by run time, replacing every run in ``scope``."""
    runs = cohort.select("hash", slice_tag("cutoff").alias("slice"))
    measured = engagement.measure_engagement(cohort, posts, reactions).join(runs, "hash")
    write_slices(measured, f"{state_dir}/bot_engagement", scope=scope)


def _bot_casts(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    """The bot's post table with all recorded measurements; a post is due at one run only."""
    measured = read_slices(spark, f"{state_dir}/bot_engagement", MEASUREMENTS)
    stored = read_table(spark, data_dir, "bot_casts")
    return overwrite_columns(stored, measured, "cast_hash", "hash", engagement.ENGAGEMENT_COLUMNS).select(*BOT_CAST_COLUMNS)


def write_bot_casts(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    version = _now().strftime("%Y%m%d%H%M%S%f")
    return spark.read.parquet(write_version(_bot_casts(spark, data_dir, state_dir), f"{state_dir}/bot_casts", version))


def slice_counter_update(
    spark: SparkSession, data_dir: str, start: dt.datetime | None = None, as_of: dt.datetime | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """The counter group of one slice: channel step, category step, bot engagement at ``start``."""
    posts = read_table(spark, data_dir, "posts")
    start, as_of, state = start or _latest_slice(posts), as_of or _now(), state_dir or run_dir(spark, "counters")
    scope = _one_slice(spark, start)
    record_channels(spark, data_dir, _slice_posts(posts, start), scope, as_of, state)
    record_categories(_slice_features(spark, data_dir, start), scope, as_of, state)
    actions = write_actions(spark, data_dir, state)
    bot_engagement_update(spark, data_dir, start, state_dir=state)
    return actions


def _post_slices(posts: DataFrame) -> DataFrame:
    return posts.select(slice_tag(slice_start("ts")).alias("slice")).distinct()


def channel_history_backfill(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Channel count history of every slice, written by slice (a replay replaces a slice)."""
    posts, out = read_table(spark, data_dir, "posts"), out_dir or run_dir(spark, "history")
    record_channels(spark, data_dir, posts, _post_slices(posts), as_of or _now(), out)
    return read_slices(spark, f"{out}/channel_counts", CHANNEL_HISTORY).select("channel", "slice_start", "counted_at", "num_casts")


def category_history_backfill(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Category count history of every published slice, written by slice."""
    rows, out = read_table(spark, data_dir, "feature_rows"), out_dir or run_dir(spark, "history")
    record_categories(rows, rows.select("slice"), as_of or _now(), out)
    return read_slices(spark, f"{out}/category_counts", CATEGORY_HISTORY).select("category", "slice_start", "counted_at", "num_casts")


def counter_backfill(
    spark: SparkSession, data_dir: str, start: dt.datetime | None = None, end: dt.datetime | None = None,
    as_of: dt.datetime | None = None, state_dir: str | None = None,
) -> DataFrame:
    """Channel and category increments of every slice in ``[start, end)`` applied at once.

    History is written for every slice of the range and the action state once, as the sum of
    all history, which equals running the slices one after another in any order.
    """
    posts, rows = read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "feature_rows")
    if start is not None:
        posts = posts.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
        rows = rows.where(F.col("slice") >= _first_tag(start))
    if end is not None:
        posts = posts.where(F.col("ts") < F.lit(end).cast("timestamp_ntz"))
        rows = rows.where(F.col("slice") < _first_tag(end))
    as_of, state = as_of or _now(), state_dir or run_dir(spark, "counters")
    record_channels(spark, data_dir, posts, _post_slices(posts), as_of, state)
    record_categories(rows, rows.select("slice"), as_of, state)
    return write_actions(spark, data_dir, state).select("action_id", "count_casts")


def slice_enrichment(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | None = None,
    min_rows: int = 1000,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """The post side of a slice run: land the slice, enrich it, publish features and labels.

    The slice is extracted, gated and landed as CSV (:func:`slice_extract_land`);
    the landed rows are read back and given text statistics, a vector, a language
    and a category and topic from the models in ``model_dir``, fitted on the current
    labels and saved there if it holds none (default: a folder of this run); the typed
    rows are written as the slice's partition of ``out/features`` and spam labels
    as its partition of ``out/labels`` (a replay replaces both). Returns the
    published feature rows.
    """
    posts = read_table(spark, data_dir, "posts")
    post_labels = read_table(spark, data_dir, "post_labels")
    start = start or _latest_slice(posts)
    out = out_dir or run_dir(spark, "slice_enrichment")
    models = model_dir or f"{out}/models/{_tag(start)}"
    landed = slice_extract_land(spark, data_dir, start, min_rows, f"{out}/landed")
    base = enrich.with_embedding(landed).select(
        "slice",
        "hash",
        "fid",
        T.n_chars("text").alias("n_chars"),
        T.n_words("text").alias("n_words"),
        F.col("parent_hash").isNotNull().alias("is_reply"),
        "embedding",
    )
    published = (
        base.join(enrich.detect_language(landed, post_labels, posts, models), "hash", "left")
        .join(enrich.assign_category_topic(landed, post_labels, training_posts=posts, model_dir=models), "hash", "left")
        .select("slice", "hash", "fid", "category", "topic", "lang", "n_chars", "n_words", "is_reply", "embedding")
    )
    write_slices(published, f"{out}/features")
    labels = enrich.label_posts(landed, post_labels, models, posts).withColumn(
        "slice", F.lit(_tag(start))
    )
    write_slices(labels, f"{out}/labels")
    return spark.read.parquet(f"{out}/features").where(F.col("slice") == _tag(start)).select(
        "slice", "hash", "fid", "category", "topic", "lang", "n_chars", "n_words", "is_reply", "embedding"
    )
