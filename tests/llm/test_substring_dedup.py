"""Repeated passages against a count of every window."""

import hashlib
import random
import re
from collections import Counter

import pytest

from postflow.llm.substring_dedup import passage_report, remove_repeated_passages
from tests.llm.conftest import prose


def plain_removal(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", x or "") for x in texts]
    windows = lambda w: (tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    counts = Counter(x for w in words for x in windows(w))
    out = []
    for w in words:
        gone = {j for i, x in enumerate(windows(w)) if counts[x] > 1 for j in range(i, i + size)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("size", [3, 12, 35])
def test_matches_count_of_all_windows(make_docs, size):
    rng = random.Random(size)
    shared = [prose(i, 70).split() for i in range(5)]
    texts = [None, "", "a b", "x " * 100]
    for i in range(150):
        parts = [prose(1000 + i, rng.randrange(1, 40)).split()]
        for _ in range(rng.randrange(3)):
            start = rng.randrange(30)
            parts += [rng.choice(shared)[start : start + rng.randrange(20, 60)], prose(rng.random(), rng.randrange(5)).split()]
        texts.append(" \n".join(" ".join(x) for x in parts))
    texts += texts[10:14]
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(make_docs(texts), size).collect()}
    assert [rows[i] for i in range(len(texts))] == plain_removal(texts, size)


def test_table(make_docs, sample_texts):
    rows = {r.doc_id: tuple(r)[1:] for r in passage_report(make_docs(sample_texts)).collect()}
    expected = [(n, gone, hashlib.sha256(kept.encode()).hexdigest()) for n, gone, kept in plain_removal(sample_texts, 35)]
    assert [rows[i] for i in range(len(sample_texts))] == expected


def test_odd_rows(make_docs):
    text = prose(1, 40)
    docs = make_docs([(1, text), (1, text), (None, prose(2, 40)), (3, None)]).selectExpr("*", "'x' as n_removed", "'y' as start")
    rows = remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.start) for r in rows) == [(0, 40, 0, "y"), (1, 40, 40, "y"), (1, 40, 40, "y"), (3, 0, 0, "y")]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
