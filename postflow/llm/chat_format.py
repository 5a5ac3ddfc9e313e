"""Chat logs to training texts, with DataFrame operations only.

Chat services often log a conversation anew after every turn. Of such snapshots only the
longest says anything new; it is found by hashes of turn prefixes before any text is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _turn_hash(seed: int) -> Column:
    """Differs by a turn's place, role and text, so that the XOR of a prefix stands for the prefix."""
    missing = F.col("role").isNull().cast("int") + 2 * F.col("text").isNull().cast("int")
    return F.xxhash64(F.lit(seed), "place", missing, F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with ``place`` (1, 2, ...) and ``prefix``, the rolling hash up to there.

    The second hash is over other bits of the same turns; both are of 64 bits.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct().withColumn("place", F.row_number().over(order))
    hashed = placed.withColumns({"a": _turn_hash(1), "b": _turn_hash(2)})
    return hashed.select(
        "conv_id", "place", "role", "text",
        F.struct(F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b")).alias("prefix"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_copies`` of the conversations that no other one continues.

    Of equal conversations the smallest id stands for all; ``n_copies`` counts them.
    """
    ends = turns.groupBy("conv_id").agg(F.max("place").alias("n_turns"), F.max_by("prefix", "place").alias("prefix"))
    distinct = ends.groupBy("n_turns", "prefix").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    # Every prefix that some conversation goes beyond: those of its turns but the last.
    lengths = ends.select("conv_id", "n_turns")
    continued = turns.join(lengths, "conv_id").where("place < n_turns").select(F.col("place").alias("n_turns"), "prefix").distinct()
    return distinct.join(continued, ["n_turns", "prefix"], "left_anti").select("conv_id", "n_turns", "n_copies")


def format_chats(turns: DataFrame) -> DataFrame:
    """One training text for each maximal conversation of a table of turns.

    Returns ``conv_id``, ``n_turns``, ``n_copies`` (equal logs it stands for) and ``text``:
    the turns in order, each as its role and text between the turn marks. Repeated rows count
    once. Turns with the same number are ordered by role and text, a missing number comes
    first. A missing role is written as ``unknown``, a missing text as an empty one. Rows
    without ``conv_id`` belong to no conversation and are left out. Other columns are ignored.
    """
    placed = numbered_turns(turns)
    chosen = maximal_conversations(placed)
    turn = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(TURN_END))
    texts = (
        placed.join(chosen.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("place", turn.alias("turn")))).alias("turns"))
    )
    return chosen.join(texts, "conv_id").select("conv_id", "n_turns", "n_copies", F.array_join("turns.turn", "").alias("text"))
