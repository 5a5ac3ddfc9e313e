"""Runs of repeated words: stretches that repeat a period three times or more, and texts without the repeats.

Internal pattern matching finds them. A block whose length is a power of two lies at every multiple
of that length. A wavelet tree over the suffix array gives the next and the previous places where a
block's words stand again, within the windows beside it. Their distances, which form arithmetic
progressions, are the candidate periods; each is extended to both sides as far as it holds.
Only words in windows that occur twice in their text can be in a run, so all others are left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm import words

LEAST_WORDS = 24
LEAST_REPEATS = 3
#: A run has at least 24 words, so each of its windows of 8 words stands in it once more.
WINDOW = 8
RUNS = "array<struct<start long, length long, period long>>"


class WaveletTree:
    """Values below 2 ** depth, with counts and order statistics of any range in one step a bit."""

    def __init__(self, values: np.ndarray):
        self.depth = max(1, int(values.max(initial=0)).bit_length())
        self.zeros = np.empty((self.depth, len(values) + 1), dtype=np.int32)  # zeros[d][i]: zero bits before i
        for level in range(self.depth):
            bit = (values >> (self.depth - 1 - level)) & 1
            self.zeros[level] = np.concatenate([[0], np.cumsum(bit == 0)])
            values = np.concatenate([values[bit == 0], values[bit == 1]])

    def _step(self, level: int, low: np.ndarray, high: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zeros = self.zeros[level]
        return tuple(np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (low, high))

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range [low, high) are less than ``limit``."""
        found = np.where(limit >> self.depth > 0, high - low, 0)
        inside = limit >> self.depth == 0
        for level in range(self.depth):
            one = (limit >> (self.depth - 1 - level)) & 1 == 1
            found += np.where(inside & one, self.zeros[level][high] - self.zeros[level][low], 0)
            low, high = self._step(level, low, high, one)
        return found

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The n-th smallest value of each range, counted from 0."""
        out = np.zeros(len(n), dtype=np.int64)
        for level in range(self.depth):
            count = self.zeros[level][high] - self.zeros[level][low]
            one = n >= count
            n = np.where(one, n - count, n)
            low, high = self._step(level, low, high, one)
            out = 2 * out + one
        return out


class PatternIndex:
    """Places of all blocks of 2 ** k words in one sequence that ends with a value found nowhere else."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        #: ranks[k][i]: the order of the 2 ** k words from i on; equal for equal words.
        self.ranks = [np.unique(values, return_inverse=True)[1].astype(np.int64)]
        while self.ranks[-1].max() < self.size - 1:
            last, step = self.ranks[-1], 1 << (len(self.ranks) - 1)
            after = np.append(last[step:], np.full(min(step, self.size), -1)) + 1
            self.ranks.append(np.unique(last * (self.size + 1) + after, return_inverse=True)[1].astype(np.int64))
        suffixes = np.argsort(self.ranks[-1])
        self.sorted_ranks = [x[suffixes] for x in self.ranks]
        self.tree = WaveletTree(suffixes)

    def neighbours(self, level: int, at: np.ndarray, reach: int, most: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place, distance) for the next places of each block up to ``reach`` after it, and before it."""
        rank = self.ranks[level][at]
        low, high = (np.searchsorted(self.sorted_ranks[level], rank, side=x) for x in ("left", "right"))
        own = self.tree.count_below(low, high, at)
        places, distances = [], []
        for step in (1, -1):
            active = np.arange(len(at))
            for i in range(1, most + 1):
                n = own[active] + step * i
                active = active[(n >= 0) & (n < (high - low)[active])]
                found = self.tree.nth(low[active], high[active], own[active] + step * i)
                near = np.abs(found - at[active]) <= reach
                active, found = active[near], found[near]
                places.append(np.minimum(at[active], found))
                distances.append(np.abs(found - at[active]))
        return np.concatenate(places), np.concatenate(distances)

    def extend(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words agree from a and b (a < b) on, and before them."""
        ahead, behind = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            rank, size = self.ranks[level], 1 << level
            for _ in range(2 if level == len(self.ranks) - 1 else 1):
                inside = b + ahead < self.size
                same = inside & (rank[np.where(inside, a + ahead, 0)] == rank[np.where(inside, b + ahead, 0)])
                ahead += size * same
                inside = a - behind - size >= 0
                same = inside & (rank[np.where(inside, a - behind - size, 0)] == rank[np.where(inside, b - behind - size, 0)])
                behind += size * same
        return ahead, behind


def find_runs(values: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in one sequence that ends with a value found nowhere else.

    In a run some block of at most a period's length stands again one period further on. If such
    a block has a small period of its own, that ends within the run, and a block across its
    end stands again one period away. So both kinds of blocks are looked up.
    """
    index, found = PatternIndex(values), []
    level = WINDOW.bit_length() - 1
    while level < len(index.ranks) and 1 << level <= len(values):
        size = 1 << level
        at = np.arange(0, len(values) - size + 1, size)
        places, distances = index.neighbours(level, at, 2 * size)
        periodic = distances <= size // 2
        ahead, behind = index.extend(places[periodic], places[periodic] + distances[periodic])
        ends = places[periodic] + distances[periodic] + ahead
        across = np.unique(np.concatenate([ends - size + 1, places[periodic] - behind - 1]))
        across = across[(across >= 0) & (across + size <= len(values))]
        found += [(places, distances), index.neighbours(level, across, 2 * size)]
        level += 1
    if not found:
        return np.zeros((0, 3), dtype=np.int64)
    places, periods = (np.concatenate(x) for x in zip(*found))
    places, periods = np.unique(np.stack([places, periods]), axis=1)
    ahead, behind = index.extend(places, places + periods)
    runs = np.stack([places - behind, behind + periods + ahead, periods], axis=1)
    runs = np.unique(runs[(runs[:, 1] >= LEAST_WORDS) & (runs[:, 1] >= LEAST_REPEATS * periods)], axis=0)
    # Multiples of a period give the same stretch; the rows are in order, so the first has the smallest.
    return runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)])[: len(runs)]]


def text_runs(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the (start, length, period) of every run in the texts, by text and start."""
    hashes = found.hashes()
    windows, rows = words.window_hashes(hashes, found.rows, WINDOW)
    twice = pd.Series(words.by_row(windows, rows)).duplicated(keep=False).to_numpy()
    steps = np.zeros(len(hashes) + 1, dtype=np.int64)
    starts = np.flatnonzero(twice)
    starts += (found.rows[:-1] - rows[:-1])[np.searchsorted(rows, starts, side="right") - 1]
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + WINDOW, -1)
    inside = np.flatnonzero(np.cumsum(steps[:-1]) > 0)
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    text = np.searchsorted(found.rows, inside, side="right") - 1
    # A value of its own after every stretch keeps runs from reaching over its end.
    last = np.append((np.diff(inside) > 1) | (np.diff(text) > 0), True)
    place = np.arange(len(inside)) + np.concatenate([[0], np.cumsum(last)[:-1]])
    values = np.empty(len(inside) + last.sum(), dtype=np.int64)
    values[place] = pd.factorize(hashes[inside])[0]
    values[place[last] + 1] = len(inside) + np.arange(last.sum())
    runs = find_runs(values)
    at = np.searchsorted(place, runs[:, 0])
    runs[:, 0] = inside[at] - found.rows[text[at]]
    order = np.lexsort([runs[:, 2], runs[:, 0], text[at]])
    return text[at][order], runs[order]


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    found = words.find_words(data, offsets)
    text, runs = text_runs(found)
    steps = np.zeros(len(found.starts) + 1, dtype=np.int64)
    first = found.rows[text] + runs[:, 0]
    np.add.at(steps, first + runs[:, 2], 1)
    np.add.at(steps, first + runs[:, 1], -1)
    fields = [pa.array(np.ascontiguousarray(x)) for x in runs.T]
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    )
    return [lists, words.join_words(found, np.cumsum(steps[:-1]) == 0)]


def add_runs(docs: DataFrame) -> DataFrame:
    """Add the runs of each text, and the text without the repeats.

    A run is a stretch of words in which the words one ``period`` apart are the same; the period is
    the smallest such, the stretch has 24 words and three periods at least, and no word beside it
    continues it. ``runs`` lists them by start and period. ``collapsed`` has all words but those of
    a run after its first period, joined by one space. Columns with these names are replaced.

    Whole texts are searched, a slice of rows at a time; one text's repeated part has to fit in a
    task's memory at about 200 bytes a word. Null, empty and blank texts have no words and no runs.
    """
    return words.add_text_columns(docs, f"runs {RUNS}, collapsed string", lambda: _measure, words.BLOCK)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with most repeats, and digests of all runs and of the collapsed text."""
    found = add_runs(docs.select("doc_id", "text"))
    # More repeats first, then the smaller start and period.
    best = F.array_max(F.transform("runs", lambda x: F.struct((x.length / x.period).alias("repeats"), (-x.start).alias("start"), (-x.period).alias("period"), x.length.alias("length"))))
    listed = F.array_join(F.transform("runs", lambda x: F.concat(F.concat_ws(",", x.start, x.length, x.period), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.coalesce("collapsed", F.lit("")).cast("binary"), 256).alias("collapsed_sha256"),
    )
