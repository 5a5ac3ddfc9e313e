"""Token ids of a corpus in ORC files, in document order, and the way back.

Each shard file holds one range of document ids. ORC stores the ids with integer run-length
encoding; its stripes are read in parallel, and row indexes and Bloom filters on ``doc_id``
let a reader of a few documents skip all other stripes.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postflow.llm import words
from postflow.session import run_dir

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
}
FILE_SCHEMA = "doc_id long, shard int, start_in_shard long, ids array<int>"

_PLAIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


def _byte_alphabet() -> dict[int, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as they are and the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {b: 0x100 + i for i, b in enumerate(x for x in range(256) if x not in printable)}


class WordTokenizer:
    """The ids a tokenizer file gives for texts, with each distinct piece of text tokenised once.

    It serves tokenizers that lower-case, drop white space and split at punctuation.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.alphabet = _byte_alphabet()
        self.cache = words.PieceCache(self._encode_pieces)

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        stripped = [x.strip() for x in pieces]
        ids, rest = {}, []
        for x in dict.fromkeys(stripped):
            if _PLAIN_WORD.fullmatch(x):  # normalised already, and one word: only the merges are left to do
                ids[x] = [t.id for t in self.model.tokenize(x.decode("latin-1").translate(self.alphabet))]
            else:
                rest.append(x)
        encoded = self.tokenizer.encode_batch([x.decode("utf-8", "replace") for x in rest], add_special_tokens=False)
        ids.update(zip(rest, (x.ids for x in encoded)))
        raw = {x: np.array(y, dtype="<i4").tobytes() for x, y in ids.items()}
        return [raw[x] for x in stripped]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.cache.ids(words.LOWER[data], offsets)


@lru_cache(maxsize=2)
def _load(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _add_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, offsets[1:], end_id).astype(np.int32), offsets + np.arange(len(offsets))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1) -> None:
    """Write every document's ids, each followed by ``end_id``, to ORC files under ``path``.

    Documents are ranged by ``doc_id`` over the shards and ordered by it within each; rows
    with equal ids are ordered by their text and all written, a null id comes first. A null
    or empty text is ``end_id`` alone. ``start_in_shard`` counts the ids before a document
    in its shard. Only ``doc_id`` and ``text`` of ``docs`` are read. The driver reads the
    tokenizer file and broadcasts it (under two megabytes).
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, before, shard = _load(definition.value), 0, TaskContext.get().partitionId()
        for batch in batches:
            for part in words.text_slices(batch, "text", 2 << 20):
                ids, offsets = _add_end(*tokenizer.encode(*words.text_buffer(part.column("text"))), end_id)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(part.num_rows, shard, np.int32)), pa.array(offsets[:-1] + before), words.id_lists(ids, offsets)],
                    names=["doc_id", "shard", "start_in_shard", "ids"],
                )
                before += len(ids)

    ranged = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ranged.mapInArrow(encode, FILE_SCHEMA).write.mode("error").options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path`` with ``start``, the number of ids before each in the whole corpus.

    A filter on ``doc_id`` reaches the ORC reader. The shards' sizes, one row for each file
    that the writer's tasks made, are the only data that is broadcast.
    """
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    sizes = files.groupBy("shard").agg(F.sum(F.size("ids").cast("long")).alias("shard_size"))
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("shard_size").over(order), F.lit(0)).alias("shard_start"))
    return files.join(F.broadcast(starts), "shard").select("doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "ids")


def _map_ids(docs: DataFrame, digest: Callable[[memoryview], int], name: str) -> DataFrame:
    """Replace ``ids`` by a digest of each row's ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            raw = memoryview(np.ascontiguousarray(lists.flatten().to_numpy(zero_copy_only=False).astype("<i4")).tobytes())
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]) * 4
            found = pa.array([digest(raw[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), found], names=["doc_id", "start", "n_tokens", name])

    return docs.mapInArrow(run, f"doc_id long, start long, n_tokens long, {name} long")


def token_file_index(docs: DataFrame, tokenizer_path: str, path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files and describe what a reader finds in them.

    Returns one row per document: where its ids start in the corpus, how many there are with
    the end id, and their CRC-32, for checking copies of the files. Without ``path``, the
    files go to a fresh folder under the shared checkpoint folder.
    """
    spark = docs.sparkSession
    path = path or run_dir(spark, "token_files")
    write_token_files(docs, path, tokenizer_path)
    found = read_token_files(spark, path).select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), "ids")
    return _map_ids(found, zlib.crc32, "ids_crc32")
