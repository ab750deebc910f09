"""Guide page fetches ingested as a stream, keeping distinct entries of closed days.

Fetches of the guide site land as Parquet files of ``web_pages`` rows.  Each
micro-batch extracts the programme entries of its pages, drops placeholder
titles, and appends only entries that no earlier batch stored.  A broadcast
day counts as closed once a fetch dated at least one day later has been seen,
so the result is the stored entries dated before the latest fetch date.

Restart safety: every micro-batch writes its own folder, keyed by its batch
id, in overwrite mode, and compares only against folders of earlier batches.
A batch that is replayed after a failure therefore rewrites exactly the same
rows, and the stream's checkpoint (in the shared checkpoint folder) records
which source files were consumed.  The state that grows is the entry table
itself, a few dozen rows per guide day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwave.functions.text import NO_SCHEDULE, trim_all
from airwave.operators.guide import GUIDE_HOST
from airwave.schemas import WEB_PAGES
from airwave.sources.pages import extract, url_day
from airwave.sources.sinks import read_if_written

ENTRY_COLUMNS = ["date", "time", "title"]


def page_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """``web_pages`` rows read as a stream from one Parquet file or from a folder of them."""
    folder, name = os.path.split(path.rstrip("/"))
    stored = spark.read.schema(WEB_PAGES).parquet(path).inputFiles()
    # A stream reads folders only, so a single file is picked out of its own.
    alone = len(stored) == 1 and os.path.basename(stored[0]) == name
    reader = spark.readStream.schema(WEB_PAGES).option("pathGlobFilter", name if alone else "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder if alone else path)


def guide_entries(pages: DataFrame) -> DataFrame:
    """Dated guide entries of pages, stream or batch, placeholders dropped, titles trimmed."""
    rows = extract(pages.filter(F.col("url").contains(GUIDE_HOST)), "guide")
    rows = rows.select(url_day("url").alias("date"), "time",
                       trim_all(F.col("title")).alias("title"))
    keep = F.col("date").isNotNull() & ~F.coalesce(F.col("title").contains(NO_SCHEDULE), F.lit(False))
    return rows.filter(keep)


ENTRY_SCHEMA = "date date, time string, title string, batch long"
PROGRESS_SCHEMA = "latest_fetch date, batch long"


def _store_batch(out: str):
    entries_dir = os.path.join(out, "entries")
    progress_dir = os.path.join(out, "progress")

    def store(pages: DataFrame, batch_id: int) -> None:
        spark = pages.sparkSession
        pages = pages.persist()
        earlier = read_if_written(spark, entries_dir, ENTRY_SCHEMA).filter(F.col("batch") < batch_id)
        new = guide_entries(pages).distinct().join(earlier.select(*ENTRY_COLUMNS), ENTRY_COLUMNS, "left_anti")
        new.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(entries_dir)
        pages.agg(F.max(F.to_date("fetched_at")).alias("latest_fetch")) \
            .withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(progress_dir)
        pages.unpersist()

    return store


def run_guide_ingest(pages: DataFrame, out: str, checkpoint: str) -> None:
    """Run the ingest over everything the source holds now, then stop.

    ``pages`` is a streaming DataFrame of ``web_pages`` rows; ``out`` and
    ``checkpoint`` must be on storage every executor can reach.  Running again
    later picks up only files that arrived since.
    """
    query = (pages.writeStream.foreachBatch(_store_batch(out))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def closed_entries(spark: SparkSession, out: str) -> DataFrame:
    """Stored entries of closed days: dated at least one day before the latest fetch seen."""
    entries = read_if_written(spark, os.path.join(out, "entries"), ENTRY_SCHEMA)
    progress = read_if_written(spark, os.path.join(out, "progress"), PROGRESS_SCHEMA)
    latest = progress.agg(F.max("latest_fetch")).first()[0]
    if latest is None:
        return entries.select(*ENTRY_COLUMNS).limit(0)
    return entries.filter(F.col("date") <= F.date_sub(F.lit(latest), 1)) \
        .select(*ENTRY_COLUMNS).distinct()
