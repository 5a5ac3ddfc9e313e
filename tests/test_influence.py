"""Author influence against a plain solver, on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from postflow.operators.influence import author_influence, support_weights
from postflow.plans import reports
from tests.conftest import data_root, duck

WEIGHTS = """
SELECT r.fid AS u, p.fid AS v, count(*) AS w
FROM (SELECT DISTINCT target_hash, fid, reaction_type FROM reactions) r
JOIN (SELECT DISTINCT hash, fid FROM posts) p ON p.hash = r.target_hash
WHERE r.fid <> p.fid GROUP BY ALL
"""


def solve(links: list[tuple[int, int, int]]) -> dict[int, float]:
    """Influence as the solution of the linear equations that define it."""
    people = sorted({x for u, v, _ in links for x in (u, v)})
    at, n = {x: i for i, x in enumerate(people)}, len(people)
    share = np.zeros((n, n))
    for u, v, w in links:
        share[at[v], at[u]] += w
    given = share.sum(axis=0)
    share = np.where(given > 0, share / np.maximum(given, 1), 1 / n)
    return dict(zip(people, np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_matches_plain_solver(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    links = duck(data_dir).sql(WEIGHTS).fetchall()
    expected, found = solve(links), {r.fid: r for r in reports.author_influence(spark, data_dir).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[x].influence / expected[x] - 1) < 0.001 for x in expected)
    assert abs(sum(r.influence for r in found.values()) - 1) < 0.001
    assert all(r.supporters == len({u for u, v, _ in links if v == r.fid}) for r in list(found.values())[:50])


def test_chain_loop_and_no_reactions(spark):
    """A loop of two that a third supports, and an author who supports nobody: slow to settle."""
    links = [(1, 2, 5), (2, 1, 5), (3, 1, 1), (3, 4, 9), (5, 4, 1)]
    table = spark.createDataFrame(links, "supporter long, author long, weight long")
    found = {r.fid: r.influence for r in author_influence(table).collect()}
    assert found == pytest.approx(solve(links), rel=0.001)
    assert author_influence(table.limit(0)).count() == 0


def test_own_posts_and_repeats_do_not_count(spark):
    posts = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "hash string, fid long")
    reactions = spark.createDataFrame([("a", 2, 1), ("a", 2, 1), ("a", 2, 2), ("a", 1, 1), ("gone", 2, 1), ("b", 2, 1)], "target_hash string, fid long, reaction_type int")
    assert [tuple(r) for r in support_weights(posts, reactions).collect()] == [(2, 1, 2)]
