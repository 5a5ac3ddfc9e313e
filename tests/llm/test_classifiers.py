"""Held-out accuracy of the compression classifiers, and rows without text or labels."""

import random

import pytest
from pyspark.sql import functions as F

from postflow.llm.quality_classifier import fit_quality, quality_score_report, score_quality
from postflow.llm.toxicity import fit_toxicity, score_toxicity, toxicity_report
from tests.llm.conftest import prose

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture
def labelled_docs(spark, make_docs):
    """Invented texts; every fourth has mild insults (made up for the test), every third is full of symbols."""
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(400):
        words = prose(i, rng.randrange(40, 120)).split()
        toxic, good = i % 4 == 0, i % 3 != 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["nitwitted", "blockhead", "dunderhead"]))
        texts.append(" ".join(words) if good else " ".join(f"{w}{rng.choice(['$$$', '###', '%%%'])}" for w in words))
        labels.append((i, int(good), int(toxic)))
    return make_docs([*texts, None, ""]), spark.createDataFrame(labels, LABELS)


def accuracy(report, labels, column):
    rows = report.join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50
    return sum(r.predicted == r[column] for r in rows) / len(rows)


def test_held_out_accuracy_on_invented_texts(labelled_docs):
    docs, labels = labelled_docs
    for report, column in ((toxicity_report, "toxic"), (quality_score_report, "quality")):
        found = report(docs, labels)
        assert found.count() == 402 and found.where("score between 0 and 1").count() == 402
        assert accuracy(found, labels, column) > 0.95


def test_held_out_accuracy_on_table(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    assert accuracy(toxicity_report(docs, labels), labels, "toxic") > 0.93
    assert accuracy(quality_score_report(docs, labels), labels, "quality") > 0.95


def test_rare_words_do_not_pass_for_telling_ones(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    # A hundred words made up for the test, each found in a few texts only, are added to every text.
    rare = F.transform(F.sequence(F.lit(1), F.lit(100)), lambda i: F.concat(F.lit("q"), F.conv(F.pmod(F.xxhash64("doc_id", i), F.lit(300_000)).cast("string"), 10, 26)))
    docs = docs.withColumn("text", F.concat_ws(" ", "text", F.array_join(rare, " ")))
    rows = toxicity_report(docs, labels).join(labels, "doc_id").where("held_out").collect()
    caught, flagged = ([r.predicted for r in rows if r.toxic == x] for x in (1, 0))
    assert sum(caught) > 0.85 * len(caught) and sum(flagged) < 0.02 * len(flagged)


def test_every_telling_word_counts(make_docs, spark):
    """Many rare insults, short ones, and ones inside Chinese text; all of them stand-ins made up for the test."""
    rng = random.Random(3)
    insults = [f"{a}{b}" for a in ("zurk", "vlop", "quag", "jibb", "wexx") for b in ("", *"abcdefghijklmnopqrstuvwxyz")] + ["zog", "qix", "vug"]
    signs = [chr(0x4E00 + 7 * i) for i in range(300)]
    chinese = lambda n: "".join(rng.choice(signs) for _ in range(n))
    texts, labels = [], []
    for i in range(3000):
        toxic = i % 2
        if i % 5 == 0:
            texts.append(chinese(40) + ("\u9f98\u9f96" if toxic else "") + chinese(40))
        else:
            texts.append(f"{prose(i, 30)} {' '.join(rng.sample(insults, 3)) if toxic else ''} {prose(-i, 30)}")
        labels.append((i, 1, toxic))
    model = fit_toxicity(make_docs(texts), spark.createDataFrame(labels, LABELS))
    cases = [f"{prose(1, 20)} {x} {x} {prose(2, 20)}" for x in ("zog", "qix", "vlop", *insults[::9])]
    cases += [chinese(30) + "\u9f98\u9f96" + chinese(30), f"{prose(3, 10000)} {' '.join(insults[:20])} {prose(4, 10000)}"]
    clean = [prose(5, 40), chinese(60), prose(6, 20000)]
    scores = {r.doc_id: r.toxicity for r in score_toxicity(make_docs(cases + clean), model).collect()}
    assert [x for i, x in enumerate(cases) if scores[i] < 0.5] == []
    assert all(scores[len(cases) + i] < 0.5 for i in range(len(clean)))


def test_forms_that_no_labelled_text_holds(make_docs, spark):
    """Each insult has an ending of its own, so no whole word comes twice; all are stand-ins made up for the test."""
    rng = random.Random(5)
    ending = lambda: "".join(rng.choice(["ta", "mu", "psi", "on", "el", "ga", "pha", "rho"]) for _ in range(5))
    texts, labels = [], []
    for i in range(1500):
        stems = ["zurk", "vlopp", "quagg"] if i % 3 == 0 else ["theta", "sigma", "delta"]
        added = " ".join(rng.choice(stems) + ending() for _ in range(3))
        texts.append(f"{prose(i, 40)} {added} {prose(-i, 40)}")
        labels.append((i, 1, int(i % 3 == 0)))
    labels = spark.createDataFrame(labels, LABELS)
    rows = toxicity_report(make_docs(texts), labels).join(labels, "doc_id").where("held_out").collect()
    caught, flagged = ([r.predicted for r in rows if r.toxic == x] for x in (1, 0))
    assert sum(caught) > 0.95 * len(caught) and sum(flagged) < 0.02 * len(flagged)


def test_no_labels_and_odd_rows(labelled_docs, make_docs, spark):
    _, labels = labelled_docs
    docs = make_docs([(1, "some text"), (1, "some text"), (None, None), (2, "")]).selectExpr("*", "'x' as toxicity", "'y' as QUALITY")
    none = labels.limit(0)
    toxic, good = fit_toxicity(docs, none), fit_quality(docs, none)
    assert [r.toxicity for r in score_toxicity(docs, toxic).collect()] == [0.5] * 4
    assert [r.quality for r in score_quality(docs, good).collect()] == [0.5] * 4
    assert score_toxicity(docs.limit(0), toxic).count() == score_quality(docs.limit(0), good).count() == 0
