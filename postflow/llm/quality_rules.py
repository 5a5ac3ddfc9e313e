"""Rule-based text quality: word and line counts, and compression-ratio bands.

Ordinary prose compresses within a narrow band that rises slowly with its length. Templates,
loops and boilerplate compress far better, and encoded or random data hardly at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm import words

#: Bytes from which a band holds, and the lowest and highest ratio of raw to compressed size.
#: Texts below the first length are too short for a ratio to tell anything. The lower limits lie
#: between ordinary prose (at least 1.14 at 200 bytes, 1.38 at 500, 1.64 at 1,000, 1.8 at 2,000
#: and 2.0 at 4,000) and Base64 or random characters (at most 1.06, 1.19, 1.28, 1.34 and 1.36).
RATIO_BANDS = (
    (200, 1.11, 2.5),
    (300, 1.2, 2.5),
    (500, 1.3, 2.7),
    (1_000, 1.4, 2.9),
    (2_000, 1.45, 3.1),
    (4_000, 1.5, 3.4),
    (8_000, 1.5, 3.8),
    (32_000, 1.5, 4.5),
)
#: A text is measured in up to 16 chunks of at least the first size; long ones in more chunks of the second.
CHUNK_BYTES = (512, 4096)
MAX_BAD_CHUNKS = 0.25
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "zstd_ratio double, bad_chunk_share double"
)


def repeated_words(found: words.Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Marks the words inside windows of ``size`` words that occur twice or more in their text."""
    hashes, rows = words.window_hashes(found.hashes(), found.rows, size)
    twice = pd.Series(words.by_row(hashes, rows)).duplicated(keep=False).to_numpy()
    starts = np.arange(len(hashes)) + np.repeat(found.rows[:-1] - rows[:-1], np.diff(rows))
    steps = np.zeros(len(found.starts) + 1, dtype=np.int32)
    np.add.at(steps, starts[twice], 1)
    np.add.at(steps, starts[twice] + size, -1)
    return np.cumsum(steps[:-1]) > 0


def repeated_lines(data: np.ndarray, offsets: np.ndarray, found: words.Words) -> np.ndarray:
    """For each text, how many lines with a word equal an earlier line of the text."""
    breaks = np.flatnonzero(data == 0x0A)
    edges = np.unique(np.concatenate([offsets, breaks, breaks + 1]))
    starts, ends = edges[:-1], edges[1:]
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[filled], ends[filled]
    rows = np.searchsorted(starts, offsets)
    again = pd.Series(words.by_row(words.span_hashes(data, starts, ends), rows)).duplicated().to_numpy()
    return words.count_by_row(again, rows)


class RatioBands:
    def __init__(self, bands=RATIO_BANDS):
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.from_, self.low, self.high = map(np.array, zip(*bands))

    def ratio(self, text: memoryview) -> float:
        return len(text) / len(self.compress(text)) if len(text) else 0.0

    def inside(self, size: int, ratio: float) -> bool:
        band = int(np.searchsorted(self.from_, size, side="right")) - 1
        return band < 0 or bool(self.low[band] <= ratio <= self.high[band])

    def measure(self, text: memoryview) -> tuple[float, float]:
        """The whole text's ratio, and the share of its chunks that lie outside their band."""
        ratio = self.ratio(text)
        size = len(text)
        parts = size // min(max(size // 16, CHUNK_BYTES[0]), CHUNK_BYTES[1])
        if parts < 2:
            return ratio, float(not self.inside(size, ratio))
        chunks = [text[size * i // parts : size * (i + 1) // parts] for i in range(parts)]
        return ratio, float(np.mean([not self.inside(len(x), self.ratio(x)) for x in chunks]))


def measure_quality(docs: DataFrame, bands=RATIO_BANDS) -> DataFrame:
    """Add counts, compression ratios and the verdict to every document.

    ``base_failed``: fewer than 20 words, or over 30% of the words lie in repeated 8-word
    windows. ``kept``: not so, the whole text's ratio is inside the band of its length, and at
    most a quarter of the equal chunks that make up the text are outside theirs. A null or empty text has no words and
    fails. Rows are judged one by one, so repeated rows all stay or all go. Columns of ``docs``
    with the names of the new ones are replaced.
    """

    def prepare() -> words.Measure:
        ratios = RatioBands(bands)

        def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
            found = words.find_words(data, offsets)
            letters = words.NOT_SPACE[data] & ((data & 0xC0) != 0x80)
            text = memoryview(data)
            sizes = [ratios.measure(text[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            return [
                found.counts(),
                words.count_by_row(letters, offsets),
                words.count_by_row(SYMBOLS[data], offsets),
                repeated_lines(data, offsets, found),
                words.count_by_row(repeated_words(found), found.rows),
                *np.array(sizes).T,
            ]

        return measure

    found = words.add_text_columns(docs.drop("base_failed", "kept", "ratio_ok"), COLUMNS, prepare)
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    in_band = F.lit(True)
    for start, low, high in bands:
        in_band = F.when(size >= start, F.col("zstd_ratio").between(low, high)).otherwise(in_band)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & in_band & (F.col("bad_chunk_share") <= MAX_BAD_CHUNKS))


def quality_report(docs: DataFrame) -> DataFrame:
    """Every document's counts, ratios and verdict, without its text."""
    return measure_quality(docs.select("doc_id", "text")).drop("text")


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return measure_quality(docs.select(F.struct("*").alias("row"), "text")).where("kept").select("row.*")
