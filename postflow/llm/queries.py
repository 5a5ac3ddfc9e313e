"""The operators over whole tables: each function reads ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postflow.llm import (
    byte_pairs,
    chat_format,
    decontamination,
    line_dedup,
    near_dedup,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_files,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line and compression figures of every document, and whether it is kept."""
    return quality_rules.quality_report(_table(spark, data_dir, "documents"))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document because an earlier one holds them."""
    return line_dedup.line_report(_table(spark, data_dir, "documents"))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as ORC token files and read back: where each document lies in it."""
    return token_files.token_file_index(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts of all logged conversations that no longer log continues."""
    return chat_format.format_chats(_table(spark, data_dir, "conversations"))


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes they decode to, as digests."""
    return byte_pairs.token_digests(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, and the items they come from."""
    return decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one document kept of each."""
    return near_dedup.duplicate_groups(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity.toxicity_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return quality_classifier.quality_score_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because they lie in passages found elsewhere too."""
    return substring_dedup.passage_report(_table(spark, data_dir, "documents"))
