"""Fingerprints of improbable features: entropy levels, separation of alike and unlike texts, odd rows."""

import math
import random
from collections import Counter

import numpy as np

from postflow.llm import rare_features as rf
from tests.llm.conftest import prose


def test_entropy_levels_match_a_plain_count():
    rng = random.Random(2)
    data = bytes(rng.choice(b"aaaabbc de") for _ in range(300)) + bytes(range(60))
    levels = rf.entropy_levels(np.frombuffer(data, dtype=np.uint8))
    assert len(levels) == len(data) - rf.FEATURE_BYTES + 1
    for i, level in enumerate(levels):
        counts = Counter(data[i : i + rf.FEATURE_BYTES]).values()
        entropy = -sum(c / rf.FEATURE_BYTES * math.log2(c / rf.FEATURE_BYTES) for c in counts)
        assert abs(level - entropy / math.log2(rf.FEATURE_BYTES) * (rf.LEVELS - 1)) < 1.01


def test_alike_and_unlike_texts(spark, make_docs):
    texts = [prose(i, n) for i, n in enumerate((60, 300, 2000, 30_000))]
    cut = lambda x, y: x[: 2 * len(x) // 3] + y[: len(x) // 3]
    rows = [(i, a, cut(a, b)) for i, (a, b) in enumerate(zip(texts, texts[1:] + texts[:1]))]
    rows += [(9, texts[1], texts[1]), (10, None, ""), (11, "", "word"), (12, "-" * 500, texts[0]), (13, texts[2], texts[1]), (14, "short", "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string").selectExpr("*", "1 as fingerprint")
    ranks = rf.fit_rarity(docs)
    assert sorted(ranks) == list(range(rf.LEVELS))
    found = rf.add_fingerprints(docs, ranks, {"text": "fingerprint", "other": "other_fingerprint"})
    assert found.columns == ["doc_id", "text", "other", "fingerprint", "other_fingerprint"]
    alike = {r.doc_id: r.likeness for r in found.withColumn("likeness", rf.likeness("fingerprint", "other_fingerprint")).collect()}
    assert all(0.5 < alike[i] < 0.9 for i in range(3))
    assert alike[3] > 0.95  # all but the few words added to it stand in the longer text
    assert alike[9] == alike[10] == alike[14] == 1 and alike[11] == 0 and alike[12] < 0.2 and alike[13] < 0.2
    assert rf.fit_rarity(docs.limit(0)).shape == (rf.LEVELS,)
    assert rf.add_fingerprints(docs.limit(0), ranks).count() == 0


def test_fingerprint_does_not_depend_on_neighbouring_rows(make_docs):
    texts = [prose(i, 5 * i) for i in range(60)]
    ranks = rf.fit_rarity(make_docs(texts))
    prints = lambda x: {r.text: r.fingerprint for r in rf.add_fingerprints(make_docs(x), ranks).collect()}
    together = prints(texts)
    assert all(prints([x])[x] == together[x] for x in texts[1::20])
