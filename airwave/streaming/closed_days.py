"""Guide entries delivered once per day, as soon as that day is closed.

Only fetches made on a guide day or later count, since a listing may change until then.  They
meet in a streaming aggregation whose event time is the guide day, so repeated entries become
one.  A day closes when a page of a day ``WAIT`` later has come: its entries are then written and
leave the state, and a fetch of it that arrives afterwards is dropped.  The state therefore holds
the open days only, however long the season.  Pages fetched ahead never move the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwave.sources.pages import url_day
from airwave.streaming.guide_ingest import ENTRY_COLUMNS, guide_entries

WAIT = "1 day"


def closed_day_entries(pages: DataFrame) -> DataFrame:
    """Distinct entries per guide day of a stream of ``web_pages`` rows, with their number of fetches."""
    shown = pages.filter(url_day("url") <= F.to_date("fetched_at"))
    return guide_entries(shown).withColumn("day", F.col("date").cast("timestamp")) \
        .withWatermark("day", WAIT).groupBy("day", "time", "title").agg(F.count("*").alias("n_fetched"))


def run_closed_days(pages: DataFrame, out: str, checkpoint: str) -> int:
    """Take in the pages that arrived since the last run, then stop.

    Returns the number of entries whose day is still open, 0 if nothing arrived.
    """
    query = (closed_day_entries(pages).writeStream.outputMode("append").format("parquet")
             .option("path", out).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sum(state.numRowsTotal for state in query.lastProgress.stateOperators) if query.lastProgress else 0


def closed_days(spark: SparkSession, out: str) -> DataFrame:
    """Entries of all days closed so far."""
    stored = spark.read.schema("day timestamp, time string, title string, n_fetched long").parquet(out)
    return stored.withColumn("date", F.to_date("day")).select(*ENTRY_COLUMNS, "n_fetched")
