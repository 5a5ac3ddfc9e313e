"""Fingerprints of texts from their improbable features, in chains of Bloom filters.

Every window of bytes is a feature. How common its entropy is among all windows of the corpus ranks
it: the rarer, the better it tells texts apart. Features that are the rarest of many of their
neighbourhoods go into Bloom filters of fixed size, a new one when the last is full. The normalised
overlap of the filters' bits shows how much two texts share, wherever in them it stands.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.llm import words

FEATURE_BYTES = 16
#: Neighbouring features compared with one another, and how many comparisons a chosen one wins.
NEIGHBOURHOOD = 16
LEAST_WINS = 6
#: Size of a filter, features it takes, and bits that a feature sets.
FILTER_BITS = 2048
FILTER_FEATURES = 128
FEATURE_BITS = 5
#: Steps of the entropy scale. Windows below the lowest quarter are runs and rules; they come last.
LEVELS = 256
_GAP = FEATURE_BYTES + NEIGHBOURHOOD
_UNIT = 1 << 20
_counts = np.arange(FEATURE_BYTES + 1)
#: c * log2(c) in fixed point; its sum over a window's byte counts falls as the entropy rises.
_ORDER = np.round(_counts * np.log2(np.maximum(_counts, 1)) * _UNIT).astype(np.int64)


def _spread(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with a gap of zeros around each, where each starts, and its number of features."""
    lengths = np.diff(offsets)
    starts = _GAP + np.concatenate([[0], np.cumsum(lengths + _GAP)])
    out = np.zeros(int(starts[-1]) + _GAP, dtype=np.uint8)
    out[np.arange(len(data)) + np.repeat(starts[:-1] - offsets[:-1], lengths)] = data
    return out, starts[:-1], np.where(lengths > 0, np.maximum(1, lengths - FEATURE_BYTES + 1), 0)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of FEATURE_BYTES, as a level from 0 (all bytes equal) on."""
    ahead, behind = (np.zeros(len(data), dtype=np.uint8) for _ in range(2))
    for step in range(1, FEATURE_BYTES):
        same = (data[step:] == data[:-step]).view(np.uint8)
        ahead[:-step] += same
        behind[step:] += same
    # As the window moves on, the count of the byte it leaves falls and that of the one it meets rises.
    leaves, meets = ahead[:-FEATURE_BYTES], behind[FEATURE_BYTES:]
    change = (_ORDER[:-1] - _ORDER[1:])[leaves] + (_ORDER[1:] - _ORDER[:-1])[meets]
    first = _ORDER[np.bincount(data[:FEATURE_BYTES])].sum()
    order = np.concatenate([[first], first + np.cumsum(change)])
    return ((_ORDER[-1] - order) * (LEVELS - 1) // _ORDER[-1]).astype(np.int64)


def _marked(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions starts[i], ..., starts[i] + counts[i] - 1 for each i."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def fit_rarity(docs: DataFrame) -> np.ndarray:
    """The rank of each entropy level, from 0 for the rarest among all windows of all texts."""

    def measure(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        spread, starts, counts = _spread(data, offsets)
        found = np.bincount(entropy_levels(spread)[_marked(starts, counts)], minlength=LEVELS)
        rows = np.zeros((len(counts), LEVELS), dtype=np.int64)
        rows[0] = found  # one histogram for all texts of the slice
        ends = np.full(len(offsets), LEVELS, dtype=np.int32)
        ends[0] = 0
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(rows[0]))]

    levels = words.add_text_columns(docs.select("text"), "windows array<long>", lambda: measure, words.BLOCK)
    sums = levels.where(F.size("windows") > 0).select(F.posexplode("windows")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    total = np.zeros(LEVELS, dtype=np.int64)
    total[[r.pos for r in sums]] = [r.n for r in sums]
    # Levels that no window has would be the rarest, but say nothing; they come after all others.
    order = np.lexsort([total, total == 0, np.arange(LEVELS) < LEVELS // 4])
    ranks = np.empty(LEVELS, dtype=np.int64)
    ranks[order] = np.arange(LEVELS)
    return ranks


def choose_features(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct chosen features in order, and the texts' offsets in them."""
    spread, starts, counts = _spread(data, offsets)
    at = _marked(starts, counts)
    none = np.int64(LEVELS) << 40
    keys = np.full(len(spread), none)
    keys[at] = (ranks[entropy_levels(spread)[at]] << 40) + at  # equal ranks: the leftmost wins
    width = 1
    while width < NEIGHBOURHOOD:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    wins = np.bincount(keys[keys < none] & ((1 << 40) - 1), minlength=len(spread))
    chosen = np.flatnonzero(wins >= LEAST_WINS)
    rows = np.searchsorted(chosen, np.append(starts, len(spread)))
    hashes = words.span_hashes(spread, chosen, chosen + FEATURE_BYTES)
    new = ~pd.Series(words.by_row(hashes, rows)).duplicated().to_numpy()
    return hashes[new], np.concatenate([[0], np.cumsum(words.count_by_row(new, rows))])


def build_filters(features: np.ndarray, rows: np.ndarray) -> list[str]:
    """Each text's chain of Bloom filters in base 64."""
    counts = np.diff(rows)
    chains = -(-counts // FILTER_FEATURES)
    first = np.concatenate([[0], np.cumsum(chains)])
    place = np.arange(len(features)) - np.repeat(rows[:-1], counts)
    filters = np.repeat(first[:-1], counts) + place // FILTER_FEATURES
    bits = np.zeros((int(first[-1]), FILTER_BITS), dtype=bool)
    for i in range(FEATURE_BITS):
        bits[filters, (features >> np.uint64(11 * i)).astype(np.int64) % FILTER_BITS] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:b].tobytes()).decode() for a, b in zip(first[:-1], first[1:])]


def add_fingerprints(docs: DataFrame, ranks: np.ndarray, names: dict[str, str] | None = None) -> DataFrame:
    """Add the fingerprints of whole texts; ``names`` maps text columns to new ones (default: ``text`` to ``fingerprint``).

    Equal texts have equal fingerprints under the same ``ranks``. That of a null or empty text is
    empty. A text shorter than a feature is one feature. Existing columns with the new names are replaced.
    """
    names = names or {"text": "fingerprint"}
    docs = docs.drop(*names.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch, next(iter(names)), words.BLOCK):
                found = [build_filters(*choose_features(*words.text_buffer(part.column(x)), ranks)) for x in names]
                arrays = [*part.columns, *(pa.array(x, pa.string()) for x in found)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*part.schema.names, *names.values()])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *(T.StructField(x, T.StringType()) for x in names.values())]))


def _filters(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint), dtype=np.uint8).reshape(-1, FILTER_BITS // 8)
    return np.unpackbits(raw, axis=1).astype(np.float32)


def overlap(a: str, b: str) -> float:
    """How much of the shorter of two fingerprints is in the other, from 0 to 1, beyond what chance gives."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    short, long = (_filters(x) for x in sorted((a, b), key=lambda x: (len(x), x)))
    sizes, others = short.sum(axis=1), long.sum(axis=1)
    best = np.zeros(len(short), dtype=np.float32)
    for at in range(0, len(long), 1024):
        part = others[at : at + 1024]
        chance = np.outer(sizes, part) / FILTER_BITS
        most = np.minimum(sizes[:, None], part)
        best = np.maximum(best, ((short @ long[at : at + 1024].T - chance) / np.maximum(most - chance, 1)).max(axis=1))
    return float(np.clip((best * sizes).sum() / sizes.sum(), 0, 1))


def likeness(a: str, b: str) -> Column:
    """The overlap of two columns of fingerprints; a null one counts as empty."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([overlap(x, y) for x, y in zip(left, right)], dtype=float)

    return compare(*(F.coalesce(F.col(x), F.lit("")) for x in (a, b)))
