"""Text quality scores from compression with dictionaries of good and of bad text.

A text that resembles the bad examples compresses better with their dictionary than with the
good one. The difference in size, as a share of the text's plain compressed size, and how well
the text compresses at all are calibrated into a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm import labelled, words

#: Labelled texts of each class that dictionaries and calibration are made from.
MAX_TRAINING_ROWS = 3_000
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 1024
#: Samples for the dictionaries from one text, spread evenly over it.
MAX_TEXT_SAMPLES = 16
GOOD_FROM = 0.3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary of the samples' most useful parts; of too few to train on, an even share of each."""
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        share = min(1.0, size / max(sum(map(len, samples)), 1))
        return b"\n".join(x[: int(len(x) * share) + 1] for x in samples)[:size].rjust(8, b" ")


def _dictionary_samples(rows: DataFrame) -> dict[int, list[bytes]]:
    """Samples of every text by label: a bounded number of bytes for each text, however long it is."""

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        text, out = memoryview(data), []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            step = max(SAMPLE_BYTES, -(-(end - start) // MAX_TEXT_SAMPLES))
            out.append([bytes(text[i : min(i + SAMPLE_BYTES, end)]) for i in range(start, end, step)])
        return [pa.array(out, pa.list_(pa.binary()))]

    cut = words.add_text_columns(rows, "samples array<binary>", lambda: measure).select("label", "place", "samples")
    found: dict[int, list[bytes]] = {0: [], 1: []}
    for row in cut.orderBy("place").collect():
        found[row.label] += map(bytes, row.samples)
    return found


class SizeMeter:
    """Compressed sizes of whole texts, plain and with each dictionary."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = [zstandard.ZstdCompressor(level=3).compress, *map(self._with, (good, bad))]

    @staticmethod
    def _with(content: bytes):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=3)
        return zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text = memoryview(data)
        sizes = np.array([[len(f(text[a:b])) for f in self.compressors] for a, b in zip(offsets[:-1], offsets[1:])], dtype=float)
        plain, good, bad = sizes.T
        length = np.diff(offsets) + 1.0
        return np.stack([10 * (good - bad) / plain, np.log(length / plain), np.log(length) / 10], axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn from ``labels.quality`` of at most ``most`` documents of each label that are not held out.

    Half of them, by a hash, make the dictionaries and the other half calibrate the score, as a
    text that is in a dictionary compresses too well. Only samples of bounded size and the compressed
    sizes of texts leave the executors. Without labels every score is 0.5.
    """
    rows = labelled.training_rows(docs, labels, "quality", most).withColumn("place", F.xxhash64("text"))
    samples = _dictionary_samples(rows.where("place % 2 = 0"))
    model = QualityModel(train_dictionary(samples[1]), train_dictionary(samples[0]), np.zeros(4))

    def prepare() -> words.Measure:
        meter = SizeMeter(model.good, model.bad)
        return lambda data, offsets: list(meter.features(data, offsets).T.copy())

    sizes = words.add_text_columns(rows.where("place % 2 != 0"), "a double, b double, c double", prepare)
    known = sizes.select("place", "label", "a", "b", "c").orderBy("place").toPandas()
    if len(known):
        model.weights = labelled.fit_logistic(known[["a", "b", "c"]].to_numpy(float), known["label"].to_numpy(float), penalty=0.1)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, the chance from 0 to 1 that a text is good, to every row.

    Whole texts are compressed, however long. A null or empty text is scored by its length
    alone. A column of that name is replaced.
    """

    def prepare() -> words.Measure:
        meter = SizeMeter(model.good, model.bad)
        return lambda data, offsets: [labelled.logistic(meter.features(data, offsets), model.weights)]

    return words.add_text_columns(docs, "quality double", prepare)


def quality_score_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's score and prediction by a model learnt from the labels, and whether it was held out."""
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select("doc_id", labelled.held_out().alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted"))
