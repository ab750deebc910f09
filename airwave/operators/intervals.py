"""Intervals on the broadcast clock: cutting an interval into broadcast-day pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwave.functions.clock import DAY, DAY_START, broadcast_date

LAST_SECOND = DAY + DAY_START - 1   # 25:59:59, the last second of a broadcast day


def day_pieces(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """One row per broadcast day an interval touches.

    Adds ``piece`` (from 1), ``bdate``, ``piece_start_s`` and ``piece_end_s``
    (seconds since midnight of ``bdate``).  A start lies in [02:00, 26:00) and
    an end in (02:00, 26:00]; the first piece starts at the interval's start,
    later ones at 02:00:00; the last ends at the interval's end, earlier ones at
    25:59:59.  The last day is taken from one second before the end.
    """
    first_day = broadcast_date(F.col(start_col), "start")
    last_day = broadcast_date(F.col(end_col), "end")
    last_day = F.greatest(first_day, last_day)
    days = F.sequence(first_day, last_day)
    out = df.select("*", F.posexplode(days).alias("_i", "bdate"))
    midnight = F.col("bdate").cast("timestamp_ntz")
    n_days = F.datediff(last_day, first_day)
    start_s = F.when(F.col("_i") == 0,
                     F.timestamp_diff("SECOND", midnight, F.col(start_col))).otherwise(F.lit(DAY_START))
    end_s = F.when(F.col("_i") == n_days,
                   F.timestamp_diff("SECOND", midnight, F.col(end_col))).otherwise(F.lit(LAST_SECOND))
    return (out.withColumn("piece", (F.col("_i") + 1).cast("int"))
            .withColumn("piece_start_s", start_s.cast("int"))
            .withColumn("piece_end_s", end_s.cast("int"))
            .drop("_i"))
