"""Enrichment jobs: ``(spark, data_dir) -> DataFrame`` keyed by post hash."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.time import SLICE_HOURS, slice_start, slice_tag
from postflow.operators import enrich
from postflow.session import run_dir
from postflow.sources.sinks import read_slices, write_slices
from postflow.sources.tables import read_table

SLICE_SCORES = "hash string, lang string, category bigint, spam int, slice string"


def text_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.text_embed(read_table(spark, data_dir, "posts"))


def post_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.post_text_features(read_table(spark, data_dir, "posts"))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.detect_language(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "post_labels"))


def assign_category_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.assign_category_topic(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "post_labels"))


def label_posts(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Spam labels; the fitted model is saved under ``model_dir`` (default: a run folder)."""
    return enrich.label_posts(
        read_table(spark, data_dir, "posts"),
        read_table(spark, data_dir, "post_labels"),
        model_dir or f"{run_dir(spark, 'label_posts')}/spam_model",
    )


def feature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.feature_join(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "post_labels"))


def language_share_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.language_share_by_channel(
        read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "post_labels")
    )


def train_slice_models(spark: SparkSession, data_dir: str, cutoff: dt.datetime, model_dir: str) -> None:
    """Fit language, category and spam models on the labels known before ``cutoff`` (UTC) and save them.

    A model that ``model_dir`` already holds is kept.
    """
    posts = read_table(spark, data_dir, "posts")
    past = read_table(spark, data_dir, "post_labels").where(F.col("labeled_at") < F.lit(cutoff).cast("timestamp_ntz").cast("timestamp"))
    for column in ("lang", "category", "spam"):
        enrich.fitted_model(posts, past, column, model_dir)


def score_saved_models(
    spark: SparkSession, data_dir: str, start: dt.datetime, end: dt.datetime | None, model_dir: str, out_dir: str
) -> None:
    """Score the posts of [start, end) with saved models and write the scores by slice.

    The range should cover whole slices: a slice's earlier scores are replaced by those of this run.
    """
    models = {}
    for column in ("lang", "category", "spam"):
        models[column] = enrich.load_classifier(spark, f"{model_dir}/{column}")
        if models[column] is None:
            raise FileNotFoundError(f"no complete {column} model in {model_dir}")
    posts = read_table(spark, data_dir, "posts").where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        posts = posts.where(F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    scope = posts.select(slice_tag(slice_start("ts")).alias("slice"))
    write_slices(enrich.score_slices(posts, models), out_dir, scope=scope)


def slice_model_scoring(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None, only: dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Train once on the labels known at ``cutoff``, then score every later slice from the saved models.

    ``cutoff`` defaults to midnight six days before the day of the latest post. With ``only``
    just the slice that starts then is scored. Models are kept in ``out_dir`` by cut-off and used
    again by later runs. Returns all scores written for that cut-off.
    """
    if cutoff is None:
        latest = read_table(spark, data_dir, "posts").agg(F.max("ts")).first()[0]
        if latest is None:
            return spark.createDataFrame([], SLICE_SCORES).select("slice", "hash", "lang", "category", "spam")
        cutoff = dt.datetime.combine(latest.date() - dt.timedelta(days=6), dt.time())
    out = f"{out_dir or run_dir(spark, 'slice_model_scoring')}/{cutoff:%Y-%m-%dT%H%M%S}"
    train_slice_models(spark, data_dir, cutoff, f"{out}/models")
    end = None if only is None else only + dt.timedelta(hours=SLICE_HOURS)
    score_saved_models(spark, data_dir, cutoff if only is None else max(only, cutoff), end, f"{out}/models", f"{out}/scores")
    return read_slices(spark, f"{out}/scores", SLICE_SCORES).select("slice", "hash", "lang", "category", "spam")
