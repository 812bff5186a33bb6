"""Ranking: global top-k, top-k per group and exact ranks over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order``; the whole table sorted when k is None.

    A sort followed by a limit plans as TakeOrderedAndProject: each task keeps
    its best k rows and only those reach the final merge.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k.

    Numbering happens after the limit, over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    A row_number filter is planned with a partial WindowGroupLimit before the
    shuffle, so each task forwards at most k rows per group and a group with
    many members never lands whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ``order`` over the whole table.

    A window with no partition would pull the table into one task. Instead the
    rows are range-partitioned and sorted on ``order``; each row's position is
    its offset inside its partition plus the sizes of all earlier partitions.
    The per-partition sizes form a table of one row per partition, which is the
    only thing broadcast. The sorted partitions are checkpointed first, so the
    sizes and the positions are both read from the same fixed partitions.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    placed = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's position within the partition in the lower 33.
    local = placed.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_pos") + 1)
        .drop("_part", "_mono", "_pos", "_offset")
    )
