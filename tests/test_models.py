"""Enrichment stages: vector laws, text statistics, and held-out accuracy of the models."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from postflow.operators import enrich
from postflow.operators.labels import current_labels
from postflow.plans import enrich as plans
from postflow.sources.tables import read_table
from tests.conftest import data_root



def held_out():
    """A fifth of labelled hashes, chosen by hash."""
    return F.pmod(F.xxhash64("hash"), F.lit(5)) == 0


def _tables(spark, folder):
    d = f"{data_root()}/{folder}"
    return read_table(spark, d, "posts"), read_table(spark, d, "post_labels")


def test_embedding_laws(spark):
    # made-up texts: duplicates, blanks, null, punctuation only
    texts = ["hello world", "hello world", "", "   \t\n", None, "!!!", "日本語 テキスト", "a b a b"]
    posts = spark.createDataFrame([(f"h{i}", t) for i, t in enumerate(texts)], "hash string, text string")
    rows = {r.hash: r.embedding for r in enrich.text_embed(posts).collect()}
    assert all(len(v) == enrich.EMBED_DIM for v in rows.values())
    assert rows["h0"] == rows["h1"]
    for h in ("h2", "h3", "h4"):
        assert all(x == 0.0 for x in rows[h])
    for h in ("h0", "h5", "h6", "h7"):
        assert abs(math.sqrt(sum(x * x for x in rows[h])) - 1.0) < 1e-5


def _python_stats(text, parent):
    t = text or ""
    words = t.split()
    return (
        len(t), len(words), sum(w.startswith(("http://", "https://")) for w in words),
        sum(len(w) > 1 and w[0] == "@" and w[1].isalnum() for w in words),
        0 if t == "" else 1 + t.count("\n"), parent is not None,
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_features_match_python(spark, folder):
    posts, _ = _tables(spark, folder)
    raw = {r.hash: r for r in posts.collect()}
    got = {r.hash: tuple(r)[1:] for r in enrich.post_text_features(posts).collect()}

    def clean(v):
        return None if v == "<nil>" else v

    want = {h: _python_stats(clean(r.text), clean(r.parent_hash)) for h, r in raw.items()}
    assert got == want


def _hold_out(post_labels):
    return post_labels.where(~held_out()), current_labels(post_labels).where(held_out())


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_language_held_out_accuracy(spark, folder):
    posts, labels = _tables(spark, folder)
    train, truth = _hold_out(labels)
    pred = enrich.detect_language(posts, train).join(
        truth.where(F.col("lang").isNotNull()).select("hash", F.col("lang").alias("want")), "hash"
    )
    accuracy = pred.agg(F.avg((F.col("lang") == F.col("want")).cast("double"))).first()[0]
    assert accuracy >= 0.9


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_category_held_out(spark, folder):
    posts, labels = _tables(spark, folder)
    train, truth = _hold_out(labels)
    pred = enrich.assign_category_topic(posts, train).join(
        truth.where(F.col("category").isNotNull()).select("hash", F.col("category").alias("want")), "hash"
    )
    abstain, accuracy = pred.agg(
        F.avg(F.col("category").isNull().cast("double")),
        F.avg(F.when(F.col("category").isNotNull(), (F.col("category") == F.col("want")).cast("double"))),
    ).first()
    assert abstain <= 0.1 and accuracy >= 0.8


def test_spam_labels_keep_known_and_predict_rest(spark, tmp_path_factory):
    posts, labels = _tables(spark, "sf0.1")
    train, truth = _hold_out(labels)
    out = enrich.label_posts(posts, train, str(tmp_path_factory.mktemp("model")))
    known = current_labels(train).select("hash", F.col("spam").alias("known"))
    check = out.join(known, "hash")
    assert check.where((F.col("source") != "label") | (F.col("spam") != F.col("known"))).count() == 0
    assert out.count() == posts.select("hash").distinct().count()
    held = out.join(truth.select("hash", F.col("spam").alias("want")), "hash")
    assert held.where(F.col("source") == "model").count() == held.count()
    precision, recall = _spam_quality(held)
    assert precision >= 0.8 and recall >= 0.6


def _spam_quality(rows):
    """Precision and recall of ``spam`` against ``want``."""
    found, right, wanted = rows.agg(F.sum("spam"), F.count_if((F.col("spam") == 1) & (F.col("want") == 1)), F.sum("want")).first()
    return right / found, right / wanted


def test_scoring_does_not_shuffle_after_posts_are_distinct(spark):
    posts, labels = _tables(spark, "sf0.01")
    models = {c: enrich.fitted_model(posts, labels, c) for c in ("lang", "category", "spam")}
    plan = enrich.score_slices(posts, models)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_later_slices_scored_from_saved_models(spark, tmp_path_factory):
    data_dir, out = f"{data_root()}/sf0.1", str(tmp_path_factory.mktemp("scores"))
    scores = plans.slice_model_scoring(spark, data_dir, out_dir=out)
    rows = {r.hash: tuple(r) for r in scores.collect()}
    posts, labels = _tables(spark, "sf0.1")
    cutoff = dt.datetime.combine(posts.agg(F.max("ts")).first()[0].date() - dt.timedelta(days=6), dt.time())
    assert len(rows) == scores.count() == posts.where(F.col("ts") >= F.lit(cutoff)).select("hash").distinct().count()

    seen = labels.where(F.col("labeled_at") < F.lit(cutoff).cast("timestamp_ntz").cast("timestamp")).select("hash")
    truth = current_labels(labels).join(seen, "hash", "left_anti").select("hash", *[F.col(c).alias(f"want_{c}") for c in ("lang", "category", "spam")])
    judged = scores.join(truth, "hash")
    lang, abstained, category = judged.agg(
        F.avg((F.col("lang") == F.col("want_lang")).cast("double")),
        F.avg(F.when(F.col("want_category").isNotNull(), F.col("category").isNull().cast("double"))),
        F.avg((F.col("category") == F.col("want_category")).cast("double")),
    ).first()
    precision, recall = _spam_quality(judged.withColumnRenamed("want_spam", "want"))
    assert lang >= 0.9 and abstained <= 0.1 and category >= 0.8 and precision >= 0.8 and recall >= 0.45

    # One slice alone, from freshly trained models, and a replay of it over the full result.
    start = cutoff + dt.timedelta(days=1, hours=4)
    tag = f"{start:%Y-%m-%d-%H}"
    alone = plans.slice_model_scoring(spark, data_dir, only=start, out_dir=str(tmp_path_factory.mktemp("alone")))
    assert {r.hash: tuple(r) for r in alone.collect()} == {h: r for h, r in rows.items() if r[0] == tag} != {}
    again = plans.slice_model_scoring(spark, data_dir, only=start, out_dir=out)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(rows.values(), key=str)


def test_training_needs_labels(spark):
    posts, labels = _tables(spark, "sf0.01")
    with pytest.raises(ValueError, match="no labelled text"):
        enrich.fitted_model(posts, labels.limit(0), "lang")
