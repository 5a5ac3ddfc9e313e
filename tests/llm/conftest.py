"""Helpers of the tests of text operators: rows built in the test, and odd rows of every kind."""

from __future__ import annotations

import os

import pytest

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega".split()


def prose(seed: int, n_words: int) -> str:
    """Invented text of ``n_words`` words that hardly repeats itself."""
    import random

    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(1000)) for _ in range(n_words))


@pytest.fixture
def make_docs(spark):
    """A documents table from texts (ids count up) or from (id, text) pairs."""

    def make(rows):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(rows)]
        return spark.createDataFrame([(i, x, None, None, None) for i, x in rows], DOC_SCHEMA).repartition(3)

    return make


@pytest.fixture
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def sample_texts(sf001) -> list[str]:
    """Texts of the small test table."""
    import pyarrow.parquet as pq

    return pq.read_table(f"{sf001}/documents.parquet", columns=["text"]).column("text").to_pylist()
