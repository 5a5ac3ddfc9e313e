"""Post labels: the current label of each post and reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.time import epoch_micros, slice_start
from postflow.operators.posts import distinct_posts
from postflow.operators.ranking import global_row_number


def current_labels(post_labels: DataFrame) -> DataFrame:
    """One label per hash: the latest ``labeled_at``; on a tie a human label wins."""
    payload = F.struct("lang", "category", "topic", "spam", "labeler", "labeled_at")
    order = F.struct(-epoch_micros("labeled_at"), (F.col("labeler") != "human"), F.col("labeler"))
    return post_labels.groupBy("hash").agg(F.min_by(payload, order).alias("l")).select("hash", "l.*")


def labeled_slice_summary(posts: DataFrame, post_labels: DataFrame) -> DataFrame:
    """Per slice: posts, posts with a current human or model label, spam share among them."""
    labels = current_labels(post_labels).select("hash", "labeler", "spam")
    p = distinct_posts(posts, ["hash", "ts"]).join(labels, "hash", "left")
    human = F.col("labeler") == "human"
    model = F.col("labeler").startswith("model")
    labelled = human | model
    return p.groupBy(slice_start("ts").alias("slice_start")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(human).alias("human"),
        F.count_if(model).alias("model"),
        F.avg(F.when(labelled, (F.col("spam") == 1).cast("double"))).alias("spam_share"),
    )


def spam_author_report(posts: DataFrame, post_labels: DataFrame, min_labelled: int = 3) -> DataFrame:
    """Authors with at least ``min_labelled`` labelled posts, ranked by spam share."""
    labels = current_labels(post_labels).select("hash", "spam")
    per_author = (
        distinct_posts(posts, ["hash", "fid"])
        .join(labels, "hash")
        .groupBy("fid")
        .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("spam") == 1).alias("spam"))
        .where(F.col("labelled") >= min_labelled)
        .withColumn("share", F.col("spam") / F.col("labelled"))
    )
    ranked = global_row_number(per_author, [F.desc("share"), F.desc("labelled"), F.asc("fid")])
    return ranked.select("fid", "labelled", "spam", "share", "rank")
