"""Ranks over a whole table without funnelling it through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number in ``order`` over the whole DataFrame.

    A window without ``partitionBy`` would move every row into one task. Instead
    the rows are range-partitioned and sorted by ``order`` (which must be a total
    order), checkpointed so both passes below see the same partitions, counted per
    partition (one small row per partition reaches the driver), and numbered as
    partition offset + position inside the partition.
    """
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_pid").count().orderBy("_pid").collect()
    offsets, running = {}, 0
    for row in counts:
        offsets[row["_pid"]] = running
        running += row["count"]
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) if offsets else None
    if offset_map is None:
        return sorted_df.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("int"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return sorted_df.withColumn(name, (offset_map[F.col("_pid")] + position + 1).cast("int")).drop("_pid", "_mid")


def top_k_by_group(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group (``row_number``; Spark plans a partial top-k)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))
