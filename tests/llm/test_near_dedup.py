"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from postflow.llm.components import connected_components
from postflow.llm.near_dedup import SAMPLES, SKETCH_BITS, band_shape, drop_near_duplicates, duplicate_groups, sketch_limit
from tests.llm.conftest import prose


def plain_groups(texts, percent=85):
    sets = []
    for x in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_matches_all_pairs(make_docs):
    rng = random.Random(2)
    bases = [prose(i, rng.choice([6, 60, 200, 400])) for i in range(25)]
    texts = [None, "", " \n", "one two", "One TWO", "one two three", *bases]
    for _ in range(350):  # chains of edits too, whose ends are only linked through others
        texts.append(edited(rng, rng.choice(texts[6:]), rng.randrange(5)))
    rows = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in duplicate_groups(make_docs(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == plain_groups(texts)


def test_odd_rows(make_docs):
    docs = make_docs([(4, prose(1, 30)), (4, prose(1, 30)), (None, prose(1, 30)), (2, prose(1, 30)), (7, None)]).selectExpr("*", "'x' as kept", "1 as component")
    rows = duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (2, 2, True), (4, 2, False), (4, 2, False), (7, 7, True)]
    left = drop_near_duplicates(docs)
    assert sorted(left.columns) == sorted(docs.columns) and sorted(r.doc_id or 0 for r in left.collect()) == [0, 2, 7]
    assert duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (101, 100), (7, 7), (None, 3), (50, 49), (50, 49)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100, 50: 49}


def test_sketch_limit_loosens_with_lower_similarity():
    assert sketch_limit(95) < sketch_limit(85) < sketch_limit(70) < SKETCH_BITS / 2


def test_bands_find_pairs_at_any_threshold():
    for percent in range(2, 101):
        bands, rows = band_shape(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 0.0001 and bands * rows <= SAMPLES
