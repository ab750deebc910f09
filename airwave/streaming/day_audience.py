"""Audience per broadcast day and channel, summed as rated airings arrive.

The input stream carries rated airings with their real start timestamp and
metric block.  Each airing belongs to the broadcast day of its start (the
calendar date of ``start_ts`` minus two hours), so programmes after midnight
count for the day before.  The running totals are a streaming aggregation
keyed by (broadcast day, channel); its state holds one row per key, which
grows with the calendar and the channel list, not with the number of
airings, and the partial aggregation runs before the shuffle of each
micro-batch.

Each micro-batch writes the complete current totals over the previous ones,
so the stored table is always whole, a replayed batch rewrites the same
rows, and the state store in the checkpoint folder lets a restarted stream
continue where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwave.functions.clock import broadcast_date
from airwave.functions.metrics import TVR, metric_value
from airwave.schemas import MEASURE, METRICS

AIRING_STREAM_SCHEMA = ("file string, row_no int, channel string, start_ts timestamp_ntz, "
                        f"metrics {METRICS.simpleString()}")


def airing_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """Rated airings (``file, row_no, channel, start_ts, metrics``) streamed from a folder's Parquet files."""
    reader = spark.readStream.schema(AIRING_STREAM_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def day_audience(airings: DataFrame) -> DataFrame:
    """Rows and summed All 4 years + TVR(000) per broadcast day and channel (stream or batch)."""
    rows = airings.filter(F.col("start_ts").isNotNull()).select(
        broadcast_date(F.col("start_ts"), "start").alias("bdate"), "channel",
        metric_value(F.col("metrics"), name=TVR).alias("tvr"))
    return rows.groupBy("bdate", "channel").agg(
        F.count(F.lit(1)).alias("nn"),
        F.coalesce(F.sum("tvr"), F.lit(0)).cast(MEASURE).alias("cul_tvr"))


def _overwrite(out: str):
    def store(totals: DataFrame, batch_id: int) -> None:
        totals.write.mode("overwrite").parquet(out)
    return store


def run_day_audience(airings: DataFrame, out: str, checkpoint: str) -> None:
    """Run the running totals over everything the source holds now, then stop."""
    query = (day_audience(airings).writeStream.outputMode("complete")
             .foreachBatch(_overwrite(out))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stored_day_audience(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("bdate", "channel", "nn", "cul_tvr")
