"""Find and remove passages of benchmark items in training text.

A suffix automaton of all items follows the words of each document. Wherever the longest
match reaches a window's length, the document repeats that part of an item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.llm import words
from postflow.llm.automaton import SuffixAutomaton
from postflow.sources.sinks import save

COLUMNS = "n_words long, n_hit long, item_ids array<string>, clean_text string"
#: Item text in one automaton, which takes about 70 times as much memory in every Python worker.
PART_BYTES = 4 << 20


def _find_words(data: np.ndarray, offsets: np.ndarray) -> words.Words:
    """Letters and digits in lower case; everything else in ASCII only separates words."""
    return words.find_words(words.LOWER[data], offsets, words.ALPHANUMERIC)


@dataclass
class Hits:
    marks: np.ndarray  # for each word of all texts
    items: list[set[int]]  # for each text


class BenchmarkIndex:
    """The automaton of all items, with the items that each run of words comes from."""

    def __init__(self, texts: list[str | None], window: int):
        self.window = window
        found = _find_words(*words.text_buffer(pa.array(texts, pa.string())))
        hashes = found.hashes()
        self.vocabulary = np.unique(hashes)
        ids = np.searchsorted(self.vocabulary, hashes)
        items = [ids[a:b] for a, b in zip(found.rows[:-1], found.rows[1:])]
        self.shortest = min([window, *(len(x) for x in items if len(x))])
        pairs = [x[:-1] * len(self.vocabulary) + x[1:] for x in items]
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))
        self.automaton = SuffixAutomaton()
        paths = [self.automaton.add(x.tolist()) for x in items]
        self._attach_items(paths)

    def _attach_items(self, paths: list[list[int]]) -> None:
        """``full``: items with a window in a state; ``short``: whole short items that end in it."""
        link, length = self.automaton.link, self.automaton.length
        self.full: dict[int, set[int]] = {}
        ends: dict[int, list[tuple[int, int]]] = {}
        for item, path in enumerate(paths):
            if 0 < len(path) < self.window:
                ends.setdefault(path[-1], []).append((len(path), item))
            for state in path:
                while length[state] >= self.window and item not in self.full.setdefault(state, set()):
                    self.full[state].add(item)
                    state = link[state]
        self.short: dict[int, list[tuple[int, int]]] = {}
        for state in sorted(range(1, len(link)), key=length.__getitem__) if ends else []:
            if own := [*self.short.get(link[state], ()), *ends.get(state, ())]:
                self.short[state] = own

    def _candidates(self, found: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word ids, and the runs (start, end) in which every pair of neighbours is in some item."""
        hashes = found.hashes()
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        ids = np.where(self.vocabulary[at] == hashes, at, -1)
        linked = np.zeros(len(ids) + 1, dtype=bool)  # linked[i]: words i - 1 and i can match together
        both = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        if len(self.pairs) and len(both):
            pairs = ids[both] * len(self.vocabulary) + ids[both + 1]
            near = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            linked[both[self.pairs[near] == pairs] + 1] = True
        linked[found.rows] = False
        starts = np.flatnonzero((ids >= 0) & ~linked[:-1])
        broken = np.flatnonzero(~linked)
        ends = broken[np.searchsorted(broken, starts, side="right")]
        long = ends - starts >= self.shortest
        return ids, starts[long], ends[long]

    def search(self, found: words.Words) -> Hits:
        items: list[set[int]] = [set() for _ in range(len(found.rows) - 1)]
        steps = np.zeros(len(found.starts) + 1, dtype=np.int64)
        if not len(self.vocabulary) or not len(found.starts):
            return Hits(steps[:-1] > 0, items)
        ids, starts, ends = self._candidates(found)
        link, length = self.automaton.link, self.automaton.length
        rows = np.searchsorted(found.rows, starts, side="right") - 1
        for start, end, row in zip(starts.tolist(), ends.tolist(), rows.tolist()):
            for at, (state, match) in enumerate(self.automaton.matches(ids[start:end].tolist()), start + 1):
                for size, item in self.short.get(state, ()):
                    if size <= match:
                        items[row].add(item)
                        steps[at - size] += 1
                        steps[at] -= 1
                if match >= self.window:
                    while length[link[state]] >= self.window:
                        state = link[state]
                    items[row] |= self.full[state]
                    steps[at - self.window] += 1
                    steps[at] -= 1
        return Hits(np.cumsum(steps[:-1]) > 0, items)


def _without(data: np.ndarray, found: words.Words, low: int, high: int, marks: np.ndarray, start: int, end: int) -> str:
    """The text data[start:end] without its marked words and what stands between them."""
    at = np.flatnonzero(marks[low:high]) + low
    first = at[np.concatenate([[True], np.diff(at) > 1])]
    last = at[np.concatenate([np.diff(at) > 1, [True]])]
    edges = [start, *np.stack([found.starts[first], found.ends[last]], axis=1).ravel().tolist(), end]
    return b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "replace")


def _describe(data: np.ndarray, offsets: np.ndarray, found: words.Words, marks: np.ndarray, ids: list[list[str]]) -> list:
    """The new columns of texts with these marked words and found items."""
    counts = words.count_by_row(marks, found.rows)
    clean = [None] * len(counts)
    for i in np.flatnonzero(counts):
        clean[i] = _without(data, found, found.rows[i], found.rows[i + 1], marks, int(offsets[i]), int(offsets[i + 1]))
    return [pa.array(found.counts()), pa.array(counts), pa.array(ids, pa.list_(pa.string())), pa.array(clean, pa.string())]


def _item_pieces(items: DataFrame, window: int, most_bytes: int) -> DataFrame:
    """Distinct ``item_id`` and ``text``, with texts over ``most_bytes`` in overlapping pieces that hold the same windows."""
    found = F.regexp_extract_all("text", F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"))
    step = F.greatest(F.lit(window), F.floor(F.size("words") * most_bytes / F.octet_length("text"))).cast("int")
    piece = lambda at: F.array_join(F.slice("words", at + 1, F.col("step") + window - 1), " ")
    long = (F.octet_length("text") > most_bytes) & (F.size("words") > window)
    cut = F.when(long, F.transform(F.sequence(F.lit(0), F.size("words") - window, F.col("step")), piece)).otherwise(F.array("text"))
    listed = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return listed.withColumn("words", found).withColumn("step", step).select("item_id", F.explode(cut).alias("text")).distinct()


def _broadcast_index(items: DataFrame, window: int) -> tuple[Broadcast, list[str]]:
    rows = items.collect()
    return items.sparkSession.sparkContext.broadcast(BenchmarkIndex([r.text for r in rows], window)), [r.item_id for r in rows]


def _names(hits: Hits, names: list[str]) -> list[list[str]]:
    return [sorted({names[x] for x in found}) for found in hits.items]


def _text_key() -> Column:
    return F.sha2(F.col("text").cast("binary"), 256)


def _part_hits(docs: DataFrame, part: DataFrame, window: int) -> DataFrame:
    """For each distinct text with passages of ``part``: its key, the marked runs of words and the items."""
    shared, names = _broadcast_index(part, window)

    def prepare() -> words.Measure:
        index = shared.value

        def measure(data: np.ndarray, offsets: np.ndarray) -> list:
            found = _find_words(data, offsets)
            hits = index.search(found)
            runs = []
            for low, high in zip(found.rows[:-1], found.rows[1:]):
                edges = np.diff(np.concatenate([[0], hits.marks[low:high], [0]]).astype(np.int8))
                runs.append(np.flatnonzero(edges))
            return [pa.array(runs, pa.list_(pa.int64())), pa.array(_names(hits, names), pa.list_(pa.string()))]

        return measure

    found = words.add_text_columns(docs.select("text"), "runs array<long>, item_ids array<string>", prepare)
    keyed = found.where("size(runs) > 0").groupBy(_text_key().alias("key")).agg(F.first("runs").alias("runs"), F.first("item_ids").alias("item_ids"))
    hits = save(keyed, "benchmark_hits")
    shared.destroy()
    return hits


def _find_in_parts(docs: DataFrame, items: DataFrame, window: int, parts: int) -> DataFrame:
    """Search for the items of one part after another, then put each text's passages together."""
    numbered = save(items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))), "benchmark_parts")
    hits = _part_hits(docs, numbered.where("part = 0"), window)
    for part in range(1, parts):
        hits = hits.union(_part_hits(docs, numbered.where(F.col("part") == part), window))
    merged = hits.groupBy("key").agg(
        F.flatten(F.collect_list("runs")).alias("runs"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("ids")
    )
    added = T.StructType.fromDDL(COLUMNS)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added.names]).alias("row"), "text", _text_key().alias("key"))
    packed = packed.join(merged, "key", "left").select("row", "text", "runs", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch, "text"):
                data, offsets = words.text_buffer(part.column("text"))
                found = _find_words(data, offsets)
                steps = np.zeros(len(found.starts) + 1, dtype=np.int64)
                for first, runs in zip(found.rows.tolist(), part.column("runs").to_pylist()):
                    np.add.at(steps, first + np.array(runs[::2] if runs else [], dtype=np.int64), 1)
                    np.add.at(steps, first + np.array(runs[1::2] if runs else [], dtype=np.int64), -1)
                ids = [x or [] for x in part.column("ids").to_pylist()]
                columns = _describe(data, offsets, found, np.cumsum(steps[:-1]) > 0, ids)
                yield pa.RecordBatch.from_arrays([part.column("row"), *columns], names=["row", *added.names])

    return packed.mapInArrow(run, T.StructType([packed.schema["row"], *added.fields])).select("row.*", *added.names)


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """Add to each document the benchmark passages that it repeats.

    A passage is ``window`` consecutive words of an item, or a whole item of fewer words.
    New columns (existing ones with these names are replaced): ``n_words``, ``n_hit`` (words
    inside passages), ``item_ids`` (distinct, sorted as strings) and ``clean_text`` (the text
    without the passages; null if it holds none). Null and empty texts hold no words. Items
    without words match nothing, an item without an id is found under the empty id, and
    repeated items count once. Rows of ``docs`` are treated one by one.

    The automaton of all items is broadcast. Items with more than ``part_bytes`` of text are
    searched for in parts of about that size, each in a pass over ``docs``, with the same result.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    pieces = _item_pieces(items, window, max(part_bytes // 16, 1))
    if size > part_bytes:
        return _find_in_parts(docs, pieces, window, -(-size // part_bytes))
    shared, names = _broadcast_index(pieces, window)

    def prepare() -> words.Measure:
        index = shared.value

        def measure(data: np.ndarray, offsets: np.ndarray) -> list:
            found = _find_words(data, offsets)
            hits = index.search(found)
            return _describe(data, offsets, found, hits.marks, _names(hits, names))

        return measure

    return words.add_text_columns(docs, COLUMNS, prepare)


def remove_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of all texts; documents made of them for the greater part go.

    ``max_coverage`` is the largest share of a document's words that may lie in passages.
    The columns are those of ``docs``.
    """
    found = find_benchmark_text(docs.select(F.struct("*").alias("row"), "text"), items, window)
    kept = found.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return kept.select(F.col("row").withField("text", F.coalesce("clean_text", "text")).alias("row")).select("row.*")


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words in benchmark passages, and the items found, as a digest of their ids."""
    found = find_benchmark_text(docs.select("doc_id", "text"), items)
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
