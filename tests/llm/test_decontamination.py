"""Benchmark passages against a search for every window in every text."""

import hashlib
import random
import re

from postflow.llm.automaton import SuffixAutomaton
from postflow.llm.decontamination import contamination_report, find_benchmark_text, remove_benchmark_text
from tests.llm.conftest import prose

ITEM_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_report(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(len(w) - size + 1, 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    out = {}
    for doc, text in enumerate(docs):
        w, hit, found = split(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        out[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def report(df):
    return {r.doc_id: tuple(r)[1:] for r in df.collect()}


def test_random_sequences_match_plain_search(make_docs, spark):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choices("ab", k=n))
    items = [(i, text(rng.randint(4, 30))) for i in range(12)] + [(12, "a, B! a b a--b"), (13, None), (14, "..."), (12, "a, B! a b a--b")]
    docs = [None, "", "!!", *(text(rng.randint(1, 60)) for _ in range(200))]
    assert report(contamination_report(make_docs(docs), spark.createDataFrame(items, ITEM_SCHEMA))) == plain_report(docs, items)


def test_table_matches_plain_search(make_docs, spark, sf001, sample_texts):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    found = report(contamination_report(make_docs(sample_texts), items))
    assert found == plain_report(sample_texts, [tuple(r) for r in items.select("item_id", "text").collect()])
    assert any(x[-1] for x in found.values()) and not all(x[-1] for x in found.values())


def test_removal(make_docs, spark):
    item = prose(1, 14)
    items = spark.createDataFrame([(1, item)], ITEM_SCHEMA)
    before, after = prose(2, 30), prose(3, 30)
    docs = make_docs([f"{before}\n{item.upper()}. {after}", f"{item} yes", before, None]).selectExpr("*", "5 as n_hit", "'x' as row")
    left = remove_benchmark_text(docs, items)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {0: f"{before}\n. {after}", 2: before, 3: None}
    assert remove_benchmark_text(docs, items.limit(0)).count() == 4
    assert remove_benchmark_text(docs.limit(0), items).count() == 0


def test_search_in_parts_gives_the_same(make_docs, spark):
    rng = random.Random(10)
    text = lambda n: " ".join(rng.choices(["a", "B", "c,", "\u00e9t\u00e9", "x-y"], k=n))
    items = [(i, text(rng.randint(1, 40))) for i in range(30)] + [(30, text(600)), (31, None), (None, text(12)), (3, text(11))]
    texts = [None, "", "--", *(text(rng.randint(1, 80)) for _ in range(60)), *(items[30][1][i : i + 150] for i in range(0, 900, 90))]
    docs = make_docs(texts * 2).selectExpr("*", "5 as n_hit", "'x' as row", "1 as key", "2 as runs")
    items = spark.createDataFrame(items, ITEM_SCHEMA)
    whole, parts = find_benchmark_text(docs, items), find_benchmark_text(docs, items, part_bytes=1000)
    assert whole.columns == parts.columns
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(whole) == rows(parts)
    assert 0 < whole.where("n_hit > 0").count() < whole.count()
    assert find_benchmark_text(docs.limit(0), items, part_bytes=1000).count() == 0


def test_automaton_knows_exactly_the_runs():
    rng = random.Random(9)
    sequences = [[rng.randrange(3) for _ in range(rng.randint(0, 12))] for _ in range(8)]
    automaton = SuffixAutomaton()
    for x in sequences:
        automaton.add(x)
    runs = {tuple(x[i:j]) for x in sequences for i in range(len(x)) for j in range(i + 1, len(x) + 1)}
    text = [rng.randrange(4) for _ in range(300)]
    for end, (_, length) in enumerate(automaton.matches(text), 1):
        assert length == max(n for n in range(end + 1) if n == 0 or tuple(text[end - n : end]) in runs)
