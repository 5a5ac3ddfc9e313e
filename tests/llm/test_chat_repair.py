"""Conversation repair against an exhaustive shortest-path search; all turns are made up for the test."""

import heapq
import random
import re

from postflow.llm.chat_repair import apply_edits, cheapest_edits, repair_conversations


def plain_repair(initials: str, faults: str) -> tuple[int, str]:
    """Dijkstra's search over (cost, edits): the first complete path is the least of all cheapest."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, written = heapq.heappop(heap)
        if at == len(initials) and re.fullmatch("(s?(ua)+)?", written):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", written):
            continue
        heapq.heappush(heap, (cost + 5, edits + "I", at, written + "u"))
        heapq.heappush(heap, (cost + 5, edits + "I", at, written + "a"))
        if at < len(initials):
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, written))
            if faults[at] not in "bd":
                extra = 5 * (faults[at] == "t")
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, written + initials[at]))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 1, edits + "R", at + 1, written + role))


def test_matches_exhaustive_search():
    rng = random.Random(5)
    for _ in range(400):
        n = rng.randrange(0, 8)
        case = "".join(rng.choice("suuaa ") for _ in range(n)), "".join(rng.choice("    bdt") for _ in range(n))
        assert cheapest_edits(*case) == plain_repair(*case), case


def test_long_conversations_take_linear_time():
    rng = random.Random(6)
    n = 20_000
    initials = "".join(rng.choice("uas") for _ in range(n))
    faults = "".join(rng.choice("      bdt") for _ in range(n))
    cost, edits = cheapest_edits(initials, faults)
    roles = {"u": "user", "a": "assistant", "s": "system"}
    written = "".join(role[0] for role, _ in apply_edits([(roles[x], "") for x in initials], edits))
    assert re.fullmatch("(s?(ua)+)?", written)
    assert cost >= 2 * sum(x != " " for x in faults) and len(edits) - edits.count("I") == n


def test_blocks_do_not_change_the_result(monkeypatch):
    rng = random.Random(8)
    from postflow.llm import chat_repair

    for _ in range(100):
        case = "".join(rng.choice("suuaa") for _ in range(12)), "".join(rng.choice("    bdt") for _ in range(12))
        whole = chat_repair.Repair(*case).solve()
        with monkeypatch.context() as m:
            m.setattr(chat_repair, "BLOCK_TURNS", 3)
            assert chat_repair.Repair(*case).solve() == whole


def test_repaired_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 4, "user", "Bye."), (1, 5, "user", "See you."),
        (2, None, "assistant", "Well."), (2, 3, None, "What?"), (3, 0, "user", None), (4, None, None, None), (None, 1, "user", "A question without end"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'x' as audit")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    r = found[1]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (1, 0, 1, 0, 2, 3, "KKKDKR")
    assert [(x.role, x.text) for x in r.turns][-2:] == [("user", "Bye."), ("assistant", "See you.")]
    assert (found[2].cost, found[2].audit, found[2].gaps) == (2, "RR", 0)
    assert (found[3].blank, found[3].audit, found[3].turns) == (1, "D", [])
    assert (found[4].audit, found[None].audit, found[None].truncated) == ("D", "D", 1)
    assert repair_conversations(turns.limit(0)).count() == 0
