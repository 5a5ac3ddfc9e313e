"""Byte-level BPE: text to token ids by a public rank file, and ids back to bytes.

The distinct pieces of a batch are grouped by length and padded into matrices. In each
round every row merges its leftmost pair of lowest rank, found in a hashed table of pairs,
and the matrix closes up by one column; finished rows leave it.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm import words

#: How the published rank files split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Widths of the padded matrices; longer pieces are merged one by one with a heap.
WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128)
NONE = np.iinfo(np.int32).max


class BytePairs:
    """A vocabulary of ranked byte strings; a token's id is its rank."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if b}
        self.pattern = regex.compile(pattern)
        self.size = max(self.ranks.values()) + 1
        by_id = [b""] * self.size
        for token, rank in self.ranks.items():
            by_id[rank] = token
        self.bytes = np.frombuffer(b"".join(by_id), dtype=np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(x) for x in by_id])])
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        self._hash_pairs()
        self.cache = words.PieceCache(self._encode_pieces)

    def _hash_pairs(self) -> None:
        """An open-addressing table from (left id, right id) to the id of the two joined."""
        get = self.ranks.get
        found = [
            (left * self.size + right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := get(token[:cut])) is not None and (right := get(token[cut:])) is not None
        ]
        keys, joined = np.array(found, dtype=np.int64).reshape(-1, 2).T
        self.shift = np.uint64(64 - max(4, int(len(keys) * 4).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, dtype=np.int64)
        self.joined = np.full(len(self.keys), NONE, dtype=np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.joined[slots[placed]] = joined[placed]
            keys, joined, slots = keys[~placed], joined[~placed], (slots[~placed] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair joined, NONE where it is no token; an id of -1 is padding."""
        keys = left.astype(np.int64) * self.size + right
        slots = self._slots(keys)
        out = np.full(keys.shape, NONE, dtype=np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        while len(open_):
            at = slots.flat[open_]
            there = self.keys[at]
            hit = there == keys.flat[open_]
            out.flat[open_[hit]] = self.joined[at[hit]]
            open_ = open_[~hit & (there != -1)]
            slots.flat[open_] = (slots.flat[open_] + 1) % len(self.keys)
        return out

    def merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row of a matrix of byte ids, padded with -1 at the end, as far as it goes."""
        out = np.full(ids.shape, -1, dtype=np.int32)
        rows = np.arange(len(ids))
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), dtype=np.int64)
            rank = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NONE, np.int32)
            going = rank != NONE
            if not going.all():
                out[rows[~going], : ids.shape[1]] = ids[~going]
                rows, ids, ranks, best, rank = rows[going], ids[going], ranks[going], best[going], rank[going]
                if not len(rows):
                    break
            every, width = np.arange(len(rows)), ids.shape[1] - 1
            ids[every, best] = rank
            keep = np.ones(ids.shape, dtype=bool)
            keep[every, best + 1] = False
            ids = ids[keep].reshape(-1, width)
            keep = np.ones(ranks.shape, dtype=bool)
            keep[every, best] = False
            ranks = ranks[keep].reshape(-1, width - 1)
            for pair, has in ((best - 1, best > 0), (best, best < width - 1)):
                row, col = every[has], pair[has]
                ranks[row, col] = self.pair_ranks(ids[row, col], ids[row, col + 1])
        return out

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, with a heap of pairs and a linked list of its parts."""
        get, size = self.ranks.get, len(piece)
        ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
        alive = [True] * size

        def pair(at: int) -> tuple[int, int, int] | None:
            right = ends[at]
            rank = get(piece[at : ends[right]]) if right < size else None
            return None if rank is None else (rank, at, ends[right])

        heap = [x for x in map(pair, range(size)) if x]
        heapq.heapify(heap)
        while heap:
            _, at, end = heapq.heappop(heap)
            right = ends[at]
            if not alive[at] or right >= size or ends[right] != end:
                continue  # one of its parts has been merged meanwhile
            alive[right], ends[at] = False, end
            if end < size:
                before[end] = at
            for x in (at, before[at]):
                if x >= 0 and (found := pair(x)):
                    heapq.heappush(heap, found)
        return [get(piece[i : ends[i]]) for i in range(size) if alive[i]]

    def merge(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Each distinct piece's ids as 32-bit little-endian bytes."""
        out, rest = {}, []
        for x in pieces:
            if (rank := self.ranks.get(x)) is not None:
                out[x] = rank.to_bytes(4, "little")
            elif len(x) > WIDTHS[-1]:
                out[x] = np.array(self.merge_long(x), dtype="<i4").tobytes()
            else:
                rest.append(x)
        lengths = np.array([len(x) for x in rest], dtype=np.int64)
        low = 0
        for width in WIDTHS:
            chosen = [rest[i] for i in np.flatnonzero((lengths > low) & (lengths <= width))]
            low = width
            for at in range(0, len(chosen), 1 << 16):
                part = chosen[at : at + (1 << 16)]
                flat = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in part), dtype=np.uint8).reshape(-1, width)
                ids = self.byte_ids[flat]
                ids[np.arange(width) >= np.array([[len(x)] for x in part])] = -1
                ids = self.merge_matrix(ids)
                ends = np.cumsum((ids >= 0).sum(axis=1)) * 4
                raw = ids[ids >= 0].astype("<i4").tobytes()
                out.update(zip(part, (raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()))))
        return out

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        split = lambda x: [y.encode() for y in self.pattern.findall(x.decode("utf-8", "replace"))]
        # ASCII letters after at most one space are one match of the pattern.
        matches = [[x] if x.removeprefix(b" ").isalpha() else split(x) for x in pieces]
        ids = self.merge(list(dict.fromkeys(chain.from_iterable(matches))))
        return [b"".join([ids[y] for y in x]) for x in matches]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as one buffer of UTF-8 bytes with offsets; also the texts' offsets in them."""
        return self.cache.ids(data, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the ids of many texts, and the texts' offsets in them."""
        data, bounds = words.gather(self.bytes, self.bounds, ids)
        return data, bounds[offsets]


@lru_cache(maxsize=2)
def _load(rank_file: bytes, pattern: str) -> BytePairs:
    return BytePairs(rank_file, pattern)


def encode_texts(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` (the whole text's ids) and ``decoded`` (the bytes these ids stand for).

    Every row of ``docs`` gives one row, whatever its other columns hold; a null or empty
    text has no ids and no bytes. Columns of ``docs`` with the names of the two new ones
    are replaced. ``rank_path`` is a file of base64 tokens and ranks that the driver reads;
    its content (under a megabyte) is broadcast.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def prepare() -> words.Measure:
        pairs = _load(ranks.value, pattern)

        def tokenize(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            ids, ends = pairs.encode(data, offsets)
            decoded, bounds = pairs.decode(ids, ends)
            raw = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(decoded)])
            return [words.id_lists(ids, ends), raw.cast(pa.binary())]

        return tokenize

    return words.add_text_columns(docs, "token_ids array<int>, decoded binary", prepare, 2 << 20)


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document: number of tokens and SHA-256 digests of its ids and of the decoded bytes.

    Two runs, or two implementations, agree on a corpus if these rows are equal; a document
    whose ``decoded_sha256`` is that of its text came through the round trip unharmed.
    """
    return encode_texts(docs.select("doc_id", "text"), rank_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
