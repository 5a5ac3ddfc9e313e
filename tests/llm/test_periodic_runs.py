"""Runs of repeated words against a plain search of every period."""

import hashlib
import random

from postflow.llm.periodic_runs import add_runs, run_report
from tests.llm.conftest import prose


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((a, b, p) for (a, b), p in found.items())


def test_matches_plain_search(make_docs):
    rng = random.Random(4)
    texts = [None, "", " \n", "word", "one " * 23, "one " * 24, "one two " * 500]
    for i in range(400):
        letters = "ab" if i % 2 else "abcdefgh"
        words = []
        while len(words) < rng.randrange(10, 300):
            part = [rng.choice(letters) for _ in range(rng.choice((1, 2, 3, 5, 9, 17, 40)))]
            # A part that consists of repeats itself, so that runs lie within runs.
            if rng.random() < 0.3:
                part = (part * 30)[: rng.randrange(8, 40)] + [rng.choice(letters)]
            words += part * rng.choice((1, 1, 3, 4)) + part[: rng.randrange(len(part))]
        texts.append(" ".join(words))
    rows = add_runs(make_docs(texts)).collect()
    assert len(rows) == len(texts) and sum(len(r.runs) for r in rows) > 300
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        runs = plain_runs(words)
        assert [tuple(x) for x in r.runs] == runs, texts[r.doc_id]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(x for i, x in enumerate(words) if i not in dropped)


def test_report_and_odd_rows(make_docs):
    period = prose(1, 50)
    docs = make_docs([(1, f"{prose(2, 20)} {' '.join([period] * 3)} {prose(3, 9)} {'x ' * 24}"), (2, prose(4, 3000)), (2, None), (None, "y " * 30)]).selectExpr("*", "'z' as runs")
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    rows = {(r.doc_id, r.n_runs): r for r in run_report(docs).collect()}
    r = rows[1, 2]
    assert (r.start, r.length, r.period, r.exponent_milli, r.runs_sha256) == (179, 24, 1, 24000, digest("20,150,50\n179,24,1\n"))
    assert r.collapsed_sha256 == digest(f"{prose(2, 20)} {period} {prose(3, 9)} x")
    assert rows[2, 0].start is None and rows[2, 0].exponent_milli is None and rows[2, 0].runs_sha256 == digest("")
    assert rows[None, 1].length == 30
    assert run_report(docs.limit(0)).count() == 0
