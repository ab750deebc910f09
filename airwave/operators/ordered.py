"""Carrying a value forward along a total order without a single-task window.

A window with no partition key moves every row into one task.  Instead rows
are windowed in fixed blocks of consecutive positions; a tiny per-block
summary (one row per block) supplies the value carried in from earlier
blocks.  Blocks come from the position alone, so every branch of the plan
sees the same blocks, with no sampled range bounds to keep in step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Consecutive positions windowed together: the most rows one task holds.
BLOCK_ROWS = 1 << 16


def carry_forward(df: DataFrame, pos_col: str, value_col: str, out_col: str,
                  block_rows: int | None = None) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` at or before each row by ``pos_col``.

    ``pos_col`` is an integer position that should identify a row; rows that
    tie on it are taken in no fixed order.
    """
    size = block_rows or BLOCK_ROWS
    blocked = df.withColumn("_blk", F.floor(F.col(pos_col) / size).cast("long"))
    in_block = Window.partitionBy("_blk").orderBy(pos_col).rowsBetween(Window.unboundedPreceding, 0)
    local = blocked.withColumn("_local", F.last(value_col, ignorenulls=True).over(in_block))
    summary = blocked.groupBy("_blk").agg(
        F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), F.col(pos_col)))
        .alias("_blk_last"))
    # One row per block: a single task reads rows / block_rows summary rows.
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_carry", F.last("_blk_last", ignorenulls=True).over(earlier))
    out = local.join(carried.select("_blk", "_carry"), "_blk", "left")
    return out.withColumn(out_col, F.coalesce(F.col("_local"), F.col("_carry"))) \
        .drop("_blk", "_local", "_carry")
