"""Snapshot collapse against a comparison of all pairs of conversations. All turns are made up."""

import random
from collections import defaultdict

from postflow.llm.chat_format import format_chats

SCHEMA = "conv_id long, turn int, role string, text string, extra string"


def plain_collapse(rows):
    chats = defaultdict(set)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            chats[conv].add((turn, role, text))
    order = lambda t: tuple((x is not None, x) for x in t)
    chats = {k: [t[1:] for t in sorted(v, key=order)] for k, v in chats.items()}
    out = {}
    for k, turns in chats.items():
        longer = any(len(x) > len(turns) and x[: len(turns)] == turns for x in chats.values())
        same = [j for j, x in chats.items() if x == turns]
        if not longer and k == min(same):
            text = "".join(f"<|im_start|>{role if role is not None else 'unknown'}\n{text or ''}<|im_end|>\n" for role, text in turns)
            out[k] = (len(turns), len(same), text)
    return out


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for conv in range(300):  # few different texts, so that many logs continue or repeat others
        for turn in range(rng.randint(1, 5)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["hello", "hi there"]), "x"))
    rows += [(900, 0, None, None, None), (900, 0, None, None, None), (901, None, "user", "a", None), (901, 1, "user", "", None), (None, 0, "user", "lost", None), (902, 0, "user", None, None), (903, 0, "user", "", None)]
    found = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == plain_collapse(rows)
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
