"""Words and word windows of whole Arrow text columns, as numpy arrays.

A text column is one buffer of UTF-8 bytes, so its words, their hashes and the hashes of
all windows of consecutive words come from a few array operations over the buffer instead
of a Python loop over words. Work is done in blocks, so memory does not grow with a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_codes = np.arange(256, dtype=np.uint8)
SPACES = np.isin(_codes, [0x20, *range(0x09, 0x0E)])
#: Bytes of `[^\x20\x09-\x0D]+` words.
NOT_SPACE = ~SPACES
#: Bytes of words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = ((_codes >= 0x30) & (_codes <= 0x39)) | ((_codes | 0x20) >= 0x61) & ((_codes | 0x20) <= 0x7A) & (_codes < 0x80) | (_codes >= 0x80)
#: Lower-cases A-Z and nothing else.
LOWER = np.where((_codes >= 0x41) & (_codes <= 0x5A), _codes + 32, _codes).astype(np.uint8)
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span; spans are in order of start and of end."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK, side="right")))
        high = int(ends[to - 1])
        if high - low > BLOCK:  # one span longer than a block
            out[at] = _long_hash(values, low, high)
        else:
            total = np.zeros(high - low + 1, dtype=np.uint64)
            np.cumsum(values[low:high] * _UP[: high - low], out=total[1:])
            first = starts[at:to] - low
            out[at:to] = (total[ends[at:to] - low] - total[first]) * _DOWN[first]
        at = to
    return mix(out)


def _long_hash(values: np.ndarray, low: int, high: int) -> int:
    total, scale = 0, 1
    for i in range(low, high, BLOCK):
        part = values[i : min(i + BLOCK, high)]
        total = (total + scale * int((part * _UP[: len(part)]).sum(dtype=np.uint64))) & _MASK
        scale = scale * pow(_BASE, BLOCK, 1 << 64) & _MASK
    return total


@dataclass
class Words:
    """Words of consecutive texts: byte spans in ``data``, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # rows[i]:rows[i + 1] are the words of text i

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes ``data[start:end]`` of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK, side="right")))
        part = _BYTE_VALUE[data[low : int(ends[to - 1])]]
        out[at:to] = run_hashes(part, starts[at:to] - low, ends[at:to] - low)
        at = to
    return out


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their row offsets; a null text has no bytes."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_SPACE) -> Words:
    """The maximal runs of bytes marked in ``is_word``, within each text."""
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    begins[offsets[filled]] = inside[offsets[filled]]
    stops[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, rows: np.ndarray, size: int, whole_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words within a text, and the texts' offsets in them.

    With ``whole_short``, a text of fewer words, but not none, is one window.
    """
    lengths = np.diff(rows)
    counts = np.maximum(lengths - size + 1, (lengths > 0) if whole_short else 0)
    out = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(out[-1]) + np.repeat(rows[:-1] - out[:-1], counts)
    return run_hashes(hashes, starts, starts + np.repeat(np.minimum(lengths, size), counts)), out


def by_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The hashes changed so that they are only equal within a row."""
    number = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows))
    return mix(hashes + number * np.uint64(_BASE))


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices whose texts hold about ``most_bytes`` (one row at least)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def join_words(found: Words, chosen: np.ndarray) -> pa.Array:
    """Each text's chosen words, joined by one space."""
    picks = np.flatnonzero(chosen)
    rows = np.searchsorted(picks, found.rows)
    sizes = found.ends[picks] - found.starts[picks]
    # Each word takes a place more for the space before it, but for the first of a text.
    gaps = np.ones(len(picks), dtype=np.int64)
    gaps[rows[:-1][np.diff(rows) > 0]] = 0
    ends = np.cumsum(sizes + gaps)
    out = np.full(int(ends[-1]) if len(picks) else 0, 0x20, dtype=np.uint8)
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(ends - sizes, sizes) + inner] = found.data[np.repeat(found.starts[picks], sizes) + inner]
    offsets = np.concatenate([[0], ends])[rows]
    return pa.Array.from_buffers(pa.large_string(), len(rows) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())


def count_by_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of each row's ``marks[offsets[i]:offsets[i + 1]]`` are set."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[offsets[1:]] - total[offsets[:-1]]


Measure = Callable[[np.ndarray, np.ndarray], list]


def add_text_columns(docs: DataFrame, columns: str, prepare: Callable[[], Measure], most_bytes: int = 4 * BLOCK) -> DataFrame:
    """Add ``columns`` (a DDL schema), computed from ``text`` in slices of rows.

    ``prepare`` runs once in each task and returns the function from a slice's text buffer and
    row offsets to one array per new column. Columns of ``docs`` with those names are replaced.
    """
    added = T.StructType.fromDDL(columns)
    docs = docs.drop(*added.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = prepare()
        for batch in batches:
            for part in text_slices(batch, "text", most_bytes):
                found = measure(*text_buffer(part.column("text")))
                arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in found]
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names=[*part.schema.names, *added.names])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added.fields]))


_LETTER = ((_codes | 0x20) >= 0x61) & ((_codes | 0x20) <= 0x7A) & (_codes < 0x80)
_ASCII_OTHER = ~_LETTER & (_codes < 0x80)
_PRINTABLE = (_codes > 0x20) & (_codes < 0x7F)


def find_pieces(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cut each text where letters end at an ASCII character, and before white space.

    The split patterns of common tokenizers end a match at each such place whatever stands
    around it, so the pieces can be tokenised one by one and repeated pieces only once.
    Letters are those of ASCII and Latin-1; other places are left uncut, which is safe.
    """
    letter = _LETTER[data]
    # Letters from U+00C0 to U+00FF are the byte C3 and one more; of these, 97 and B7 are signs.
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cuts = np.zeros(len(data) + 1, dtype=bool)
    cuts[1:-1] = letter[:-1] & _ASCII_OTHER[data[1:]] | _PRINTABLE[data[:-1]] & SPACES[data[1:]]
    cuts[offsets] = True
    at = np.flatnonzero(cuts)
    starts = at[:-1] if len(data) else at[:0]
    return Words(data, starts, at[1:], np.searchsorted(starts, offsets))


def distinct_pieces(pieces: Words) -> tuple[np.ndarray, list[bytes]]:
    """For each piece its number among the distinct ones, and those pieces' bytes."""
    codes, keys = pd.factorize(pieces.hashes())
    first = np.empty(len(keys), dtype=np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    raw = pieces.data.tobytes()
    return codes, [raw[a:b] for a, b in zip(pieces.starts[first].tolist(), pieces.ends[first].tolist())]


def gather(values: np.ndarray, bounds: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[bounds[p]:bounds[p + 1]]`` for p in ``picks``; also the runs' offsets."""
    lengths = np.diff(bounds)[picks]
    out = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(out[-1]) + np.repeat(bounds[picks] - out[:-1], lengths)], out


class PieceCache:
    """Token ids of pieces, remembered from one batch to the next in about ``most_bytes`` of memory.

    Pieces live in two generations: found ones move to the newer, and once that is full it takes
    the place of the older. So frequent pieces stay and rare ones go. ``encode`` turns a list of
    pieces into a list of little-endian 32-bit ids as bytes.
    """

    #: Memory of two byte strings and their place in a dict, beyond the bytes themselves.
    ENTRY_BYTES = 170

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], most_bytes: int = 64 << 20):
        self.encode, self.most_bytes = encode, most_bytes
        self.newer: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.size = 0

    def _lookup(self, pieces: list[bytes]) -> list[bytes]:
        missing = [x for x in pieces if x not in self.newer]
        unknown = [x for x in missing if x not in self.older]
        found = dict(zip(unknown, self.encode(unknown)))
        found.update((x, self.older[x]) for x in missing if x not in found)
        out = [self.newer[x] if x in self.newer else found[x] for x in pieces]
        self.newer.update(found)
        self.size += sum(len(x) + len(y) + self.ENTRY_BYTES for x, y in found.items())
        if 2 * self.size > self.most_bytes:
            self.older, self.newer, self.size = self.newer, {}, 0
        return out

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and each text's offsets in it."""
        pieces = find_pieces(data, offsets)
        if not len(pieces.starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        codes, distinct = distinct_pieces(pieces)
        found = self._lookup(distinct)
        bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])])
        ids, out = gather(np.frombuffer(b"".join(found), dtype="<i4"), bounds, codes)
        return ids, out[pieces.rows]


def id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32()))
