"""Remove every passage of many words that also stands elsewhere in the corpus.

All windows of a corpus are too many to shuffle. Each window is therefore filed under its
anchor, the least hash of its short word groups, which equal windows share. Consecutive
windows mostly have the same anchor and form one segment, so a text has a segment for about
every dozen words. Only anchors found more than once go on; there, segments found more than
once repeat as a whole, and just the windows of the remaining ones, where passages begin and
end, are counted one by one. Counts are aggregated before they are shuffled, so passages that
a large part of the corpus shares are no heavier than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm import words
from postflow.sources.sinks import save

ANCHOR_WORDS = 10
ROW = ["row_a", "row_b"]
SEGMENTS = "row_a long, row_b int, start int, n int, anchor long, content long"


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def find_segments(found: words.Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first word in it, number of windows, anchor and content hash."""
    counts = np.maximum(found.counts() - window + 1, 0)
    total = int(counts.sum())
    if not total:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = found.hashes()
    group = min(ANCHOR_WORDS, window)
    groups, _ = words.window_hashes(hashes, np.array([0, len(hashes)]), group)
    # The upper half orders by hash, the lower half gives the place and lets the first of equals win.
    ranked = (groups & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(groups), dtype=np.uint64)
    least = _sliding_min(ranked, window - group + 1) & np.uint64(0xFFFFFFFF)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(total) + np.repeat(found.rows[:-1] - offsets[:-1], counts)
    anchors = least[starts].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(rows) != 0)]))
    sizes = np.diff(np.append(first, total))
    begins = starts[first]
    content = words.run_hashes(hashes, begins, begins + sizes + window - 1)
    return rows[first], begins - found.rows[rows[first]], sizes, groups[anchors[first]], content


def corpus_segments(texts: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch, "text"):
                row, start, n, anchor, content = find_segments(words.find_words(*words.text_buffer(part.column("text"))), window)
                ids = [part.column(x).take(pa.array(row)) for x in ROW]
                values = [pa.array(x.astype(np.int32)) for x in (start, n)] + [pa.array(x.view(np.int64)) for x in (anchor, content)]
                yield pa.RecordBatch.from_arrays([*ids, *values], names=[*ROW, "start", "n", "anchor", "content"])

    return texts.mapInArrow(run, SEGMENTS)


def _flat_lists(part: pa.RecordBatch, names: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The rows that the entries of equally long list columns belong to, and the entries."""
    lengths = np.diff(part.column(names[0]).offsets.to_numpy())
    return np.repeat(np.arange(part.num_rows), lengths), [part.column(x).flatten().to_numpy().astype(np.int64) for x in names]


def segment_windows(texts: DataFrame, window: int) -> DataFrame:
    """Every window of the listed segments (``starts``, ``sizes``) of each text, with its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch, "text"):
                found = words.find_words(*words.text_buffer(part.column("text")))
                rows, (starts, sizes) = _flat_lists(part, ["starts", "sizes"])
                order = np.lexsort((starts, rows))
                rows, starts, sizes = rows[order], starts[order], sizes[order]
                inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                row, start = np.repeat(rows, sizes), np.repeat(starts, sizes) + inner
                begins = start + found.rows[row]
                hashes = words.run_hashes(found.hashes(), begins, begins + window)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(x).take(pa.array(row)) for x in ROW), pa.array(start.astype(np.int32)), pa.array(hashes.view(np.int64))],
                    names=[*ROW, "start", "window"],
                )

    return texts.mapInArrow(run, "row_a long, row_b int, start int, window long")


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Word ranges (``start``, ``end``) of each text that repeated windows cover; they may overlap."""
    segments = save(corpus_segments(texts, window), "segments")
    shared = segments.groupBy("anchor").agg(F.count("*").alias("copies"), F.min("content").alias("low"), F.max("content").alias("high"))
    # Written first: the joins with such counts can then split the rows of a very frequent anchor.
    shared = save(shared.where("copies > 1").select("anchor", (F.col("low") < F.col("high")).alias("varied")), "shared_anchors")
    segments = save(segments.join(shared, "anchor"), "shared_segments")
    # One occurrence stands for all segments of equal content; n is the same for all of them.
    kinds = segments.groupBy("anchor", "content", "varied").agg(
        F.count("*").alias("copies"), F.min("row_a").alias("row_a"), F.min_by("row_b", "row_a").alias("row_b"),
        F.min_by("start", "row_a").alias("start"), F.min("n").alias("n"),
    )
    kinds = save(kinds, "segment_kinds")
    whole = segments.join(kinds.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
    open_ = kinds.where("varied").groupBy(*ROW).agg(F.collect_list(F.struct("start", "n")).alias("open"))
    open_ = open_.select(*ROW, F.col("open.start").alias("starts"), F.col("open.n").alias("sizes"))
    windows = save(segment_windows(texts.join(open_, ROW), window), "windows")
    again = windows.groupBy("window").agg(F.count("*").alias("copies")).where("copies > 1").select("window")
    again = save(again, "repeated_windows")
    single = windows.join(again, "window")
    return whole.select(*ROW, "start", (F.col("start") + F.col("n") + window - 1).alias("end")).union(
        single.select(*ROW, "start", (F.col("start") + window).alias("end"))
    )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts anywhere else.

    Adds ``n_words``, ``n_removed`` (long) and ``kept_text``, the words left joined by one space;
    columns with these names are replaced. All occurrences go, within one text too, and
    windows are judged on the texts as they come. Every row gives one row; repeated rows repeat
    each other's passages. Null, empty and short texts lose nothing; a null text has no words.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_a"), F.hash("text").alias("row_b"), "text")
    spans = repeated_spans(keyed.select(*ROW, "text"), window).groupBy(*ROW).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = keyed.join(spans, ROW, "left").select(
        "row", "text", *[F.coalesce(f"spans.{x}", F.array().cast("array<int>")).alias(f"{x}s") for x in ("start", "end")]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch, "text"):
                found = words.find_words(*words.text_buffer(part.column("text")))
                rows, (starts, ends) = _flat_lists(part, ["starts", "ends"])
                steps = np.zeros(len(found.starts) + 1, dtype=np.int64)
                np.add.at(steps, starts + found.rows[rows], 1)
                np.add.at(steps, ends + found.rows[rows], -1)
                left = np.cumsum(steps[:-1]) == 0
                kept = words.join_words(found, left)
                counts = found.counts()
                removed = counts - words.count_by_row(left, found.rows)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(counts), pa.array(removed), kept], names=["row", "n_words", "n_removed", "kept_text"])

    schema = joined.select("row").schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return joined.mapInArrow(cut, schema).select("row.*", "n_words", "n_removed", "kept_text")


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: words, words removed because they repeat elsewhere, and a digest of the rest."""
    found = remove_repeated_passages(docs.select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
