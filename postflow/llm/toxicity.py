"""Toxicity scores from compression with a toxic and an ordinary zstandard dictionary.

Every text is cut into overlapping windows, and each window is compressed with both dictionaries.
They share a part trained on ordinary text; beside it, each holds the strings that set its class
apart. So ordinary words take the same space with both, and a window is toxic if the toxic
dictionary saves bytes. As strings are shorter than most words, they also find forms of a word
that no labelled text holds. The share of toxic windows in the whole text and their number in its
worst stretch give the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm import labelled, words
from postflow.llm.quality_classifier import train_dictionary
from postflow.sources.sinks import save

#: Bytes of the strings that are counted, and of the shortest match in a dictionary.
STRING_BYTES = 6
#: A string is telling if it is this many times as frequent in one class as in the other, and the
#: likelihood ratio of its counts would come about by chance for this many of all strings.
LEAST_RATIO = 4
CHANCE_STRINGS = 20
#: Each window begins in the middle of the one before.
WINDOW_BYTES = 64
#: Bytes that the toxic dictionary must save in a window; each gives two features.
THRESHOLDS = (1, 3, 5)
#: Consecutive windows of which the worst stretch of a text consists.
STRETCH_WINDOWS = 32
FEATURES = 2 * len(THRESHOLDS)
#: Labelled documents of each class to learn from.
MAX_TRAINING_ROWS = 20_000
#: The part that both dictionaries share, and the ordinary texts whose beginnings it is trained on.
SHARED_BYTES = 8 << 10
SHARED_TEXTS = 3_000
SAMPLE_BYTES = 1024
#: Stands between the strings of a dictionary; no normalised text holds it.
_GAP = b"\x01"
#: Ends both dictionaries and begins every window, so that the window is compressed in any case
#: and even one short match more shows in its size.
_LEAD = bytes(range(2, 32))
_FRAME = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}


def normalise(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text, A-Z in lower case, each with a space before and after it.

    So two spaces part words, and even a short word makes a string of its own.
    """
    found = words.find_words(words.LOWER[data], offsets, words.ALPHANUMERIC)
    sizes = found.ends - found.starts
    ends = np.concatenate([[0], np.cumsum(sizes + 2)])
    out = np.full(ends[-1], 0x20, dtype=np.uint8)
    letters = found.data[words.ALPHANUMERIC[found.data]]
    out[np.arange(len(letters)) + np.repeat(2 * np.arange(len(sizes)) + 1, sizes)] = letters
    return out, ends[found.rows]


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each kind of text, how many texts hold each string; a string's bytes make up one number."""
    for batch in batches:
        for part in words.text_slices(batch, "text", 16 * words.BLOCK):
            data, offsets = normalise(*words.text_buffer(part.column("text")))
            last = max(0, len(data) - STRING_BYTES + 1)
            codes = np.zeros(last, dtype=np.int64)
            for i in range(STRING_BYTES):
                codes = codes << 8 | data[i : last + i]
            kinds = part.column("kind").to_numpy()
            for kind in np.unique(kinds):
                texts = np.flatnonzero(kinds == kind)
                held = [np.unique(codes[offsets[i] : max(offsets[i], offsets[i + 1] - STRING_BYTES + 1)]) for i in texts]
                strings, counts = np.unique(np.concatenate(held), return_counts=True)
                yield pa.RecordBatch.from_pydict({"string": strings, "kind": np.full(len(strings), kind, np.int64), "texts": counts})


def telling_strings(counts: DataFrame, toxic: int, ordinary: int) -> tuple[list[bytes], list[bytes]]:
    """All strings that set toxic and ordinary texts apart, most telling first.

    ``counts`` has the number of toxic texts ``n`` and of ordinary texts ``m`` that hold each ``string``.
    """
    if not toxic or not ordinary:
        return [], []
    counts = counts.where("n + m > 0")
    ratio = (F.col("n") + 0.5) / (toxic + 1) / ((F.col("m") + 0.5) / (ordinary + 1))
    both = (F.col("n") + F.col("m")) / (toxic + ordinary)
    part = lambda count, size: F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / (both * size))).otherwise(0.0)
    likelihood = 2 * (part("n", toxic) + part("m", ordinary))
    # The more strings there are, the more of them differ by chance, so the limit rises with their number.
    chance = CHANCE_STRINGS / max(2, counts.count())
    least_likelihood = NormalDist().inv_cdf(1 - min(0.5, chance) / 2) ** 2
    typical = counts.select("string", ratio.alias("ratio"), likelihood.alias("likelihood")).where(
        (F.col("likelihood") > least_likelihood) & ((F.col("ratio") > LEAST_RATIO) | (F.col("ratio") < 1 / LEAST_RATIO))
    )
    found = sorted(typical.collect(), key=lambda r: (-r.likelihood, r.string))
    return tuple([r.string.to_bytes(STRING_BYTES, "big") for r in found if (r.ratio > 1) == x] for x in (True, False))


def chain_strings(strings: list[bytes]) -> bytes:
    """All strings, those that overlap by all but one byte joined, so that longer matches save more."""
    after: dict[bytes, list[bytes]] = {}
    for x in strings:
        after.setdefault(x[:-1], []).append(x)
    # A chain begins where no string leads; what is left then are rings.
    led_to = {x[1:] for x in strings}
    used: set[bytes] = set()
    chains = []
    for first in sorted(strings, key=lambda x: x[:-1] in led_to):
        if first in used:
            continue
        chain, at = bytearray(first), first
        used.add(first)
        while at := next((x for x in after.get(at[1:], ()) if x not in used), None):
            used.add(at)
            chain += at[-1:]
        chains.append(bytes(chain))
    return _GAP + _GAP.join(chains) + _GAP


def worst_stretch(marks: np.ndarray, rows: np.ndarray, size: int = STRETCH_WINDOWS) -> np.ndarray:
    """The most marks that ``size`` consecutive windows of each text hold."""
    total = np.concatenate([[0], np.cumsum(marks)])
    ends = np.minimum(np.arange(len(marks)) + size, np.repeat(rows[1:], np.diff(rows)))
    out = np.zeros(len(rows) - 1)
    filled = np.diff(rows) > 0
    out[filled] = np.maximum.reduceat(total[ends] - total[:-1], rows[:-1][filled])
    return out


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


class WindowMeter:
    """How many bytes of each window the toxic dictionary saves over the ordinary one."""

    def __init__(self, model: ToxicityModel):
        self.ordinary, self.toxic = map(self._compressor, (model.ordinary, model.toxic))

    @staticmethod
    def _compressor(content: bytes):
        # Tables with a place for every byte of the dictionary, so that none of its strings is lost.
        log = max(14, len(content).bit_length() + 1)
        settings = zstandard.ZstdCompressionParameters(
            window_log=log, hash_log=log, chain_log=log, search_log=4, min_match=STRING_BYTES, strategy=zstandard.STRATEGY_LAZY2, **_FRAME
        )
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        data, offsets = normalise(data, offsets)
        step = WINDOW_BYTES // 2
        lengths = np.diff(offsets)
        counts = np.maximum(-(-lengths // step) - 1, lengths > 0)
        rows = np.concatenate([[0], np.cumsum(counts)])
        if not rows[-1]:
            return np.zeros((len(counts), FEATURES))
        starts = np.repeat(offsets[:-1] - step * rows[:-1], counts) + step * np.arange(rows[-1])
        ends = np.minimum(starts + WINDOW_BYTES, np.repeat(offsets[1:], counts))
        text, ordinary, toxic = memoryview(data), self.ordinary, self.toxic
        windows = (_LEAD + text[a:b] for a, b in zip(starts.tolist(), ends.tolist()))
        saved = np.fromiter((len(ordinary(x)) - len(toxic(x)) for x in windows), np.int64, len(starts))
        marks = [saved >= x for x in THRESHOLDS]
        whole = [words.count_by_row(x, rows) / (counts + 10) for x in marks]
        worst = [worst_stretch(x, rows) / (np.minimum(counts, STRETCH_WINDOWS) + 10) for x in marks]
        return np.log1p(50 * np.stack(whole + worst, axis=1))


def _add_features(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    def prepare() -> words.Measure:
        meter = WindowMeter(model)
        return lambda data, offsets: list(meter.features(data, offsets).T)

    return words.add_text_columns(docs, ", ".join(f"feature_{i} double" for i in range(FEATURES)), prepare)


def _shared_part(rows: DataFrame) -> bytes:
    """A dictionary trained on the normalised beginnings of ordinary texts, chosen by a hash."""

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        data, offsets = normalise(data, offsets)
        return [pa.array([data[a : min(a + SAMPLE_BYTES, b)].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())]

    chosen = rows.where("label = 0").select(F.xxhash64("text").alias("place"), F.substring("text", 1, SAMPLE_BYTES).alias("text"))
    samples = words.add_text_columns(chosen.orderBy("place").limit(SHARED_TEXTS), "sample binary", lambda: measure)
    return train_dictionary([bytes(r.sample) for r in samples.orderBy("place").select("sample").collect()], SHARED_BYTES)


def _make_model(telling: tuple[list[bytes], list[bytes]], shared: bytes, weights: np.ndarray) -> ToxicityModel:
    # The shared part stands last and so at the same distance from a window in both dictionaries.
    toxic, ordinary = map(chain_strings, telling)
    size = max(len(toxic), len(ordinary))
    return ToxicityModel(*(x.rjust(size, _GAP) + shared + _LEAD for x in (toxic, ordinary)), weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels.toxic`` of documents that are not held out.

    At most ``MAX_TRAINING_ROWS`` of each label are used. Strings look more telling in the texts that
    chose them, so the score is calibrated on a fifth of the texts with the strings of the others.
    The model's own strings come from all. Without labels every score is 0.5.
    """
    rows = labelled.training_rows(docs, labels, "toxic", MAX_TRAINING_ROWS)
    # Kinds 0 and 1 are the ordinary and toxic texts that calibrate, 2 and 3 those that choose.
    # Edited copies of a text mostly begin alike; they stay together, as they share many strings.
    chooses = F.pmod(F.xxhash64(F.substring("text", 1, 100)), F.lit(5)) != 0
    rows = rows.withColumn("kind", F.col("label") + F.when(chooses, 2).otherwise(0))
    sizes = {r.kind: r["count"] for r in rows.groupBy("kind").count().collect()}
    held = rows.select("text", "kind").mapInArrow(_count_strings, "string long, kind long, texts long")
    total = lambda *kinds: F.sum(F.when(F.col("kind").isin(*kinds), F.col("texts")).otherwise(0))
    counts = held.groupBy("string").agg(total(1, 3).alias("n"), total(0, 2).alias("m"), total(3).alias("n_choose"), total(2).alias("m_choose"))
    counts = save(counts, "string_counts")
    choosing = telling_strings(counts.selectExpr("string", "n_choose as n", "m_choose as m"), sizes.get(3, 0), sizes.get(2, 0))
    telling = telling_strings(counts, sizes.get(1, 0) + sizes.get(3, 0), sizes.get(0, 0) + sizes.get(2, 0))

    shared = _shared_part(rows)
    model = _make_model(choosing, shared, np.zeros(FEATURES + 1))
    measured = _add_features(rows.where("kind < 2"), model).drop("text", "kind").toPandas()
    weights = labelled.fit_logistic(measured.drop(columns="label").to_numpy(float), measured["label"].to_numpy(float))
    return _make_model(telling, shared, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the chance from 0 to 1 that a text is toxic, to every row.

    A null or empty text gets the score of a text without toxic strings. A column of that name
    is replaced.
    """

    def prepare() -> words.Measure:
        meter = WindowMeter(model)
        return lambda data, offsets: [labelled.logistic(meter.features(data, offsets), model.weights)]

    return words.add_text_columns(docs, "toxicity double", prepare)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's score and prediction by a model learnt from the labels, and whether it was held out."""
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", labelled.held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
