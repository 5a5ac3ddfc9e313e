"""Groups of near-duplicate documents by MinHash bands, odd sketches and an exact check.

Documents with equal shingle sets are one class from the start. Classes that share a MinHash
band are candidates; an odd sketch, the parity bitmap of all MinHash samples, estimates their
similarity from the bits in which two bitmaps differ, and only promising pairs are compared
on their full sets. A few times, every class is compared with the nearest of its buckets'
leaders, which joins groups of any size with one comparison a class and turn. Afterwards only
buckets that still hold several groups need pairs between these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm import words
from postflow.llm.components import connected_components
from postflow.sources.sinks import save

SHINGLE_WORDS = 5
#: Chance that a pair just similar enough shares none of the bands.
MOST_MISSED = 0.0001
#: Samples in a band, and bands from which on fewer samples in each are preferred.
MAX_BAND_ROWS, MANY_BANDS = 5, 40
#: Samples in the odd sketch; the first of them make the bands.
SAMPLES = 512
SKETCH_BITS = 1024
#: Times that every bucket gets a new leader before the remaining groups are compared in full.
TURNS = 3

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_BAND_FACTORS = _rng.integers(0, 1 << 63, MAX_BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands of how many samples find pairs of this similarity but for ``MOST_MISSED`` of them."""
    if not 2 <= percent <= 100:
        raise ValueError(f"percent must be from 2 to 100, not {percent}")
    for rows in range(MAX_BAND_ROWS, 0, -1):
        missed = 1 - (percent / 100) ** rows
        bands = math.ceil(math.log(MOST_MISSED) / math.log(missed)) if missed else 1
        if bands <= MANY_BANDS:
            break
    return bands, rows


def sketch_limit(percent: int, sigmas: float = 4.0) -> int:
    """Most differing sketch bits of pairs with at least this similarity, but for rare accidents.

    Each sample that differs flips two bits, some of which fall on each other.
    """
    share = 1 - percent / 100
    flips, spread = 2 * SAMPLES * share, 2 * math.sqrt(SAMPLES * share * (1 - share))
    left = math.exp(-2 * flips / SKETCH_BITS)
    falls = SKETCH_BITS / 4 * (1 - left**2) - flips * left**2
    return math.ceil(SKETCH_BITS / 2 * (1 - left) + sigmas * math.sqrt((left * spread) ** 2 + max(0.0, falls)))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as hashes, and the texts' offsets in them."""
    found = words.find_words(words.LOWER[data], offsets)
    hashes, rows = words.window_hashes(found.hashes(), found.rows, SHINGLE_WORDS, whole_short=True)
    new = ~pd.Series(words.by_row(hashes, rows)).duplicated().to_numpy()
    return hashes[new], np.concatenate([[0], np.cumsum(words.count_by_row(new, rows))])


def min_hashes(shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """SAMPLES minima for each text that has shingles, in rows of 32-bit values."""
    filled = rows[:-1][np.diff(rows) > 0]
    out = np.empty((len(filled), SAMPLES), dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    if len(filled):
        for i in range(SAMPLES):
            out[:, i] = np.minimum.reduceat(values * _FACTORS[i] + _SHIFTS[i], filled)
    return out


def band_keys(samples: np.ndarray, bands: int, rows: int) -> np.ndarray:
    parts = samples[:, : bands * rows].reshape(-1, bands, rows).astype(np.uint64)
    return words.mix((parts * _BAND_FACTORS[:rows]).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64) * _BAND_FACTORS[0])


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Every sample flips one bit of its text's bitmap."""
    out = np.zeros((len(samples), SKETCH_BITS // 64), dtype=np.uint64)
    bits = words.mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    every = np.arange(len(samples))
    for i in range(SAMPLES):
        out[every, (bits[:, i] >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bits[:, i] & np.uint64(63))
    return out


def _lists(values: np.ndarray, filled: np.ndarray) -> pa.Array:
    """Rows of a matrix as lists; texts that are not ``filled`` get empty ones."""
    ends = np.concatenate([[0], np.cumsum(filled * values.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel().view(np.int64)))


def signatures(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, set size, a 128-bit hash of the set, band keys and odd sketch of every text."""
    shape = band_shape(percent)

    def prepare() -> words.Measure:
        def measure(data: np.ndarray, offsets: np.ndarray) -> list:
            shingles, rows = shingle_sets(data, offsets)
            counts = np.diff(rows)
            samples = min_hashes(shingles, rows)
            sums = [np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]).astype(np.uint64) for x in (shingles, words.mix(shingles))]
            sets = [(x[rows[1:]] - x[rows[:-1]]).view(np.int64) for x in sums]
            return [counts, *sets, _lists(band_keys(samples, *shape), counts > 0), _lists(odd_sketches(samples), counts > 0)]

        return measure

    added = "n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"
    return words.add_text_columns(docs.select("doc_id", "text"), added, prepare).drop("text")


def sketch_distance(a: str, b: str) -> Column:
    """Bits in which two odd sketches differ."""
    parts = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)]
    return sum(parts[1:], parts[0])


def confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = (
        pairs.select("a", "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch, "text_a", words.BLOCK):
                sets = [shingle_sets(*words.text_buffer(part.column(x))) for x in ("text_a", "text_b")]
                sizes = [np.diff(rows) for _, rows in sets]
                joined = np.concatenate([words.by_row(*x) for x in sets])
                shared = words.count_by_row(pd.Series(joined).duplicated().to_numpy()[len(sets[0][0]) :], sets[1][1])
                good = (100 * shared >= percent * (sizes[0] + sizes[1] - shared)) & (shared > 0)
                yield part.select(["a", "b"]).filter(pa.array(good))

    return both.mapInArrow(compare, "a long, b long")


def _nearest_leaders(members: DataFrame, sketches: DataFrame, turn: int, limit: int) -> DataFrame:
    """For each class, the most similar leader of its buckets, if that is in another group.

    A bucket's leader changes with the turn, and buckets choose theirs by different orders, so
    that a class in several buckets meets several leaders.
    """
    order = F.xxhash64("key", F.lit(turn))
    leaders = members.groupBy("key").agg(
        F.min(F.col("doc_id").bitwiseXOR(order)).alias("first"), F.min_by("component", F.col("doc_id").bitwiseXOR(order)).alias("leader_component")
    )
    leaders = leaders.select("key", F.col("first").bitwiseXOR(order).alias("b"), "leader_component")
    led = members.join(leaders, "key").where("component != leader_component").select(F.col("doc_id").alias("a"), "b").distinct()
    near = (
        led.join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .select("a", "b", sketch_distance("sketch_a", "sketch_b").alias("distance"))
    )
    return near.where(F.col("distance") <= limit).groupBy("a").agg(F.min_by("b", "distance").alias("b"))


def _open_buckets(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of buckets that still hold several groups, with their groups so far."""
    groups = connected_components(links)
    placed = members.join(groups, members.doc_id == groups.node, "left").select("key", "doc_id", F.coalesce(groups.component, "doc_id").alias("component"))
    placed = save(placed, "placed")
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    return save(placed.join(split, "key"), "open_buckets")


def find_links(classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all classes which similar pairs connect; not every pair is listed.

    ``classes``: ``doc_id``, ``bands`` and ``sketch`` of one document for each distinct set.
    """
    limit = sketch_limit(percent)
    keyed = classes.select("doc_id", F.explode("bands").alias("key"))
    shared = save(keyed.groupBy("key").count().where("count > 1").select("key"), "shared_keys")
    members = save(keyed.join(shared, "key").withColumn("component", F.col("doc_id")), "shared_buckets")
    ids = members.select("doc_id").distinct()
    sketches = save(classes.select("doc_id", "bands", "sketch").join(ids, "doc_id", "left_semi"), "sketches")
    texts = save(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"), "candidate_texts")

    links = docs.sparkSession.createDataFrame([], "a long, b long")
    for turn in range(TURNS):
        links = links.union(save(confirm(_nearest_leaders(members, sketches, turn, limit), texts, percent), "links"))
        members = _open_buckets(members, links)
    described = members.join(sketches, "doc_id")
    side = lambda x: described.select("key", *[F.col(c).alias(f"{c}_{x}") for c in ("doc_id", "component", "bands", "sketch")])
    # Similar texts share many buckets; only the first of these makes the pair.
    first_shared = F.array_intersect("bands_a", "bands_b")[0] == F.col("key")
    across = (
        side("a").join(side("b"), "key")
        .where((F.col("component_a") < F.col("component_b")) & (sketch_distance("sketch_a", "sketch_b") <= limit) & first_shared)
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
    )
    return links.union(confirm(across, texts, percent))


def duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Texts are compared by their sets of five-word shingles (A-Z in lower case; a shorter text is
    one shingle). Two are linked if their sets' intersection is at least ``percent`` hundredths
    of the union. Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to) and ``kept`` (true for that document).

    Null, empty and blank texts are linked with nothing. Rows with equal ids are one document,
    linked by any of its texts, and all kept or all dropped. A row without an id is kept and
    has no group. Other columns are ignored.
    """
    marked = save(signatures(docs, percent), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = marked.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    classes = save(classes, "classes")
    first = marked.join(classes.withColumnRenamed("class_id", "doc_id"), ["doc_id", *same_set]).select("doc_id", "bands", "sketch")
    groups = connected_components(find_links(save(first, "class_sketches"), docs, percent))
    named = classes.join(groups, classes.class_id == groups.node, "left").select(*same_set, F.coalesce("component", "class_id").alias("component_id"))
    return marked.join(named, same_set, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        (F.col("doc_id").isNull() | (F.coalesce("component_id", "doc_id") == F.col("doc_id"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The documents without those that are not the first of their group."""
    dropped = duplicate_groups(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
