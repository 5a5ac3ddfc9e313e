"""From raw documents to token ids: filter, deduplicate, decontaminate, tokenise.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns the
documents it keeps, with the columns of the documents table; the last one returns token ids.
``run`` writes every step's result to the shared checkpoint folder, so a lost executor costs
no more than the step at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm import byte_pairs, decontamination, line_dedup, near_dedup, quality_rules
from postflow.llm.queries import tokenizer_file
from postflow.sources.sinks import save


def _recount(docs: DataFrame) -> DataFrame:
    """Keep ``n_chars`` true to the text where the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality_rules.keep_good_texts(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that an earlier document holds go, and with them documents of which nothing is left."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    left = cleaned.where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(line_dedup.WHITE_SPACE)) != ""))
    return _recount(left.select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of documents of similarity 0.8 or more, the one with the smallest id stays."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` items are cut out; documents made of them for the greater part go."""
    items = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return _recount(decontamination.remove_benchmark_text(docs, items))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    tokens = byte_pairs.encode_texts(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name)
    return docs
