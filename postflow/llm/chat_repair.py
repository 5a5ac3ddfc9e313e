"""Repair the structure of logged conversations with the fewest edits.

A well-formed conversation is an optional system turn, then pairs of a user and an assistant turn.
Iterative-deepening A* looks for the cheapest edits: a depth-first search tries edits in ASCII
order under a cost bound that rises until a path is accepted, so the first one found is the least
of all cheapest. States that failed keep the bound they failed under and are not searched again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: What has been written so far, and the state that a turn of each role leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: Turns to insert at the end so that the conversation is complete.
MISSING_AT_END = [0, 2, 1, 0]
#: Turns searched at once; the costs of all that follows them are known by then.
BLOCK_TURNS = 64
LEGAL_PAIRS = {"su", "ua", "au"}

COLUMNS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<role string, text string>>"


class Repair:
    """Edits of one conversation, given as role initials and faults (b, d, t or a space) of its turns."""

    def __init__(self, initials: str, faults: str):
        self.initials, self.faults = initials, faults
        self.bounds = [*range(0, len(initials), BLOCK_TURNS), len(initials)]
        # after[i][state]: the least cost of all edits from the i-th bound on.
        self.after = [[0] * 4 for _ in self.bounds[:-1]] + [[INSERT * x for x in MISSING_AT_END]]

    def _search(self, at: int, state: int, budget: int, block: int, path: list[str]) -> int | None:
        """Write the first edits within the budget to ``path``; returns the state they lead to."""
        if at == self.bounds[block + 1]:
            return state if self.after[block + 1][state] <= budget else None
        if self.least[at, state] > budget:
            return None
        expected = "a" if state == USER else "u"
        moves = [("D", DELETE, 1, state), ("I", INSERT, 0, NEXT[state][expected])]
        if self.faults[at] not in "bd":
            extra = TRUNCATED if self.faults[at] == "t" else 0
            if self.initials[at] in NEXT[state]:
                moves.append(("K", extra, 1, NEXT[state][self.initials[at]]))
            moves.append(("R", REROLE + extra, 1, NEXT[state][expected]))
        for edit, cost, step, to in moves:
            if cost <= budget:
                path.append(edit)
                if (end := self._search(at + step, to, budget - cost, block, path)) is not None:
                    return end
                path.pop()
        self.least[at, state] = budget + 1
        return None

    def _estimate(self, block: int) -> None:
        """Lower bounds of the cost from each turn on: a faulty turn costs at least its deletion."""
        low, high = self.bounds[block : block + 2]
        rest, self.least = min(self.after[block + 1]), {}
        for at in range(high - 1, low - 1, -1):
            rest += DELETE if self.faults[at] != " " else 0
            self.least.update(((at, state), rest) for state in range(4))

    def solve(self) -> tuple[int, str]:
        """The least cost, and the initials of the edits."""
        for block in range(len(self.bounds) - 2, -1, -1):
            self._estimate(block)
            low = self.bounds[block]
            for state in range(4) if block else (START,):
                while low < self.bounds[block + 1] and self._search(low, state, self.least[low, state], block, []) is None:
                    pass  # the failed search has raised the bound
                self.after[block][state] = self.least.get((low, state), self.after[block + 1][state])
        edits: list[str] = []
        state, budget = START, self.after[0][START]
        for block in range(len(self.bounds) - 1):
            self._estimate(block)
            state = self._search(self.bounds[block], state, self.after[block][state], block, edits)
        return budget, "".join(edits) + "I" * MISSING_AT_END[state]


@lru_cache(maxsize=100_000)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    return Repair(initials, faults).solve()


def find_faults(turns: list[tuple[str, str]]) -> str:
    """The first fault of each turn: b for blank, d for duplicate, t for truncated, else a space."""
    seen, out = set(), []
    for role, text in turns:
        body = text.rstrip(SPACES)
        out.append("b" if not body else "d" if (role, text) in seen else " " if body[-1] in ".!?" else "t")
        seen.add((role, text))
    return "".join(out)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    out, state, rest = [], START, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit in "IR":
            role = "assistant" if state == USER else "user"
        state = NEXT[state][role[0]]
        out.append((role, text))
    return out


def _repair(rows: list[dict]) -> tuple:
    turns = [(x["role"], x["text"]) for x in rows]
    numbers = {x["turn"] for x in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials, faults = "".join(role[:1] or " " for role, _ in turns), find_faults(turns)
    cost, edits = cheapest_edits(initials, faults)
    illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
    repaired = [{"role": role, "text": text} for role, text in apply_edits(turns, edits)]
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, edits, repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its repair.

    Turns are taken by number, those without one first; equal numbers by role and text. The first
    fault of each turn is counted: ``blank`` text, a ``duplicate`` of an earlier turn, or a text
    ``truncated`` before its full stop. ``gaps`` counts missing turn numbers and ``illegal`` the
    neighbours whose roles don't follow one another. ``audit`` spells the cheapest edits: Delete
    (2; blank and duplicate turns must go), Insert an empty turn (5), Keep, Rerole to user or
    assistant (1); a truncated turn that stays costs 5 more. ``turns`` is the repaired conversation.

    A null role or text counts as one space. Rows without a conversation id are one conversation.
    A conversation has to fit into one row; other columns of ``turns`` are ignored.
    """
    filled = [F.coalesce(F.col(x), F.lit(" ")).alias(x) for x in ("role", "text")]
    rows = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), *filled).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    schema = T.StructType([whole.schema["conv_id"], *T.StructType.fromDDL(COLUMNS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = zip(*(_repair(x.as_py()) for x in part.column("rows")))
                arrays = [pa.array(x, kind) for x, kind in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *arrays], names=schema.names)

    return whole.mapInArrow(run, schema)
