"""Programmes cut at 02:00, joined into whole ones as their airings arrive.

An airing that ends at 26:00:00 is the first part of a cut programme, and one that starts at
02:00:00 the remainder of a programme of the night before; an airing can be both.  Parts of one
league, market, channel, title and night meet in a streaming aggregation, in which null matches
null and repeated airings change nothing.  The watermark drops a night's state ``WAIT`` after the
newest night seen, since its remainder is due the next day, so state does not grow with the season.

Every micro-batch stores the programmes it changed under its own number.  A batch that is run
again replaces its own rows, and the newest row of a programme counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwave.operators.spans import CHAIN_KEYS, DAY_END_TEXT, DAY_START_TEXT

AIRINGS = ("league string, market string, channel string, title string, date date, start string, "
           "end string, start_ts timestamp_ntz, end_ts timestamp_ntz")
WAIT = "3 days"
KEY = [*CHAIN_KEYS, "date"]


def programme_parts(airings: DataFrame) -> DataFrame:
    """First parts and remainders, each under the night it belongs to."""
    none = F.lit(None).cast("timestamp_ntz")
    parts = F.filter(F.array(
        F.struct((F.col("end") == DAY_END_TEXT).alias("is_part"), F.lit(True).alias("is_first"),
                 F.col("date").alias("night"), F.col("start_ts").alias("from_ts"), none.alias("to_ts")),
        F.struct((F.col("start") == DAY_START_TEXT).alias("is_part"), F.lit(False).alias("is_first"),
                 F.date_sub("date", 1).alias("night"), none.alias("from_ts"), F.col("end_ts").alias("to_ts"))),
        lambda part: part["is_part"])
    return airings.select(*CHAIN_KEYS, F.inline(parts))


def joined_parts(airings: DataFrame) -> DataFrame:
    """One row per night's programme, stream or batch; remainders alone have ``has_first`` false."""
    return programme_parts(airings).withColumn("night", F.col("night").cast("timestamp")) \
        .withWatermark("night", WAIT).groupBy(*CHAIN_KEYS, "night").agg(
            F.max("is_first").alias("has_first"), F.min("from_ts").alias("start_ts"), F.max("to_ts").alias("end_ts"))


def run_cut_programmes(spark: SparkSession, folder: str, out: str, checkpoint: str) -> int:
    """Take in the airings that arrived in ``folder`` since the last run, then stop.

    Returns the number of programmes whose state is still kept, 0 if nothing arrived.
    """
    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (joined_parts(spark.readStream.schema(AIRINGS).parquet(folder))
             .writeStream.outputMode("update").foreachBatch(store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return sum(state.numRowsTotal for state in query.lastProgress.stateOperators) if query.lastProgress else 0


def cut_programmes(spark: SparkSession, out: str) -> DataFrame:
    """The programmes cut so far; ``end_ts`` is null while the remainder has not come."""
    stored = spark.read.parquet(out).groupBy(*CHAIN_KEYS, "night").agg(
        F.max_by(F.struct("has_first", "start_ts", "end_ts"), "batch").alias("newest"))
    return stored.filter("newest.has_first").select(
        *CHAIN_KEYS, F.to_date("night").alias("date"), "newest.start_ts", "newest.end_ts")
