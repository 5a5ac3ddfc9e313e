"""Labelled documents for fitting and checking classifiers, and a small logistic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.sources.sinks import save


def held_out() -> Column:
    """A fixed fifth of all documents, by a hash of their id; rows without an id are held out too."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of labelled documents that are not held out.

    At most ``most`` documents of each label are taken, by a hash of their id. Only their ids are
    broadcast, so no text is shuffled to find them. Equal texts count once.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(~held_out())
    known = known.withColumn("place", F.xxhash64("doc_id"))
    chosen = [known.where(F.col("label") == x).orderBy("place").limit(most).drop("place") for x in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    return save(rows.where("text is not null").groupBy("text").agg(F.max("label").alias("label")), "training_rows")


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights, intercept first, by Newton's method; without any rows all are 0, a score of 0.5."""
    x = np.c_[np.ones(len(features)), features]
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ weights))
        curve = (x.T * (chance * (1 - chance))) @ x + penalty * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, x.T @ (chance - labels) + penalty * weights)
    return weights


def logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))
