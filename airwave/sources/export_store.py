"""One store of cleaned ratings exports, kept up to date from stored workbook files.

Each run cleans only the workbooks that the store does not know yet.  It writes their rows as
a new batch and then names the batch in the list of files; rows of a batch that is not listed
are never read, so a run that stops half-way leaves the store as it was.  A workbook that can't
be read is listed as such and gives no rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwave.operators import exports
from airwave.schemas import METRICS
from airwave.sources.sinks import read_if_written
from airwave.sources.workbooks import workbook_cells

EXPORT_FOLDER = "exports/"
# How each layout names the columns of the store; what a layout lacks is null.
LABELS = {exports.PROGRAMME: "title", exports.CROSSTAB: "span_key", exports.SLOT: "slot_key"}
COLUMNS = {"file_id": "bigint", "sheet": "string", "row_no": "int", "market": "string", "label": "string",
           "description": "string", "channel": "string", "date": "date", "weekday": "string",
           "start": "string", "end": "string", "dur": "string", "metrics": METRICS.simpleString()}
ROWS_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items()) + ", batch string"
FILES_SCHEMA = "file_id bigint, path string, readable boolean, batch string"


def cleaned_sheets(grid: DataFrame) -> DataFrame:
    """Rows of every export sheet in one shape; ``grid`` names each workbook by its ``file_id``."""
    cleaners = {exports.PROGRAMME: exports.clean_programme_export,
                exports.CROSSTAB: exports.clean_crosstab_export, exports.SLOT: exports.clean_slot_export}
    cells = grid.select(F.col("file_id").cast("string").alias("file"), "sheet", "row_no", "cells")
    out = None
    for layout, clean in cleaners.items():
        rows = clean(cells).withColumnRenamed(LABELS[layout], "label") \
            .withColumn("file_id", F.col("file")).withColumn("sheet", F.lit(layout.sheet))
        rows = rows.select(*[(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name)
                             for name, kind in COLUMNS.items()])
        out = rows if out is None else out.unionByName(rows)
    return out


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_if_written(spark, os.path.join(folder, "files"), FILES_SCHEMA)


def update_export_store(workbooks: DataFrame, folder: str) -> int:
    """Clean the export workbooks that the store in ``folder`` lacks; returns how many there were."""
    spark = workbooks.sparkSession
    new = workbooks.filter(F.col("path").startswith(EXPORT_FOLDER)) \
        .join(_files(spark, folder).select("file_id"), "file_id", "left_anti")
    count = new.count()
    if count:
        batch = uuid.uuid4().hex
        unpacked = os.path.join(folder, "cells", batch)
        workbook_cells(new.select("path", "content", "file_id"),
                       [layout.sheet for layout in LABELS]).write.parquet(unpacked)
        cells = spark.read.parquet(unpacked)
        cleaned_sheets(cells.filter(F.col("sheet").isNotNull())).withColumn("batch", F.lit(batch)) \
            .write.mode("append").partitionBy("batch").parquet(os.path.join(folder, "rows"))
        broken = cells.filter(F.col("sheet").isNull()).select("file_id", F.lit(False).alias("readable"))
        new.select("file_id", "path").join(broken, "file_id", "left").select(
            "file_id", "path", F.coalesce("readable", F.lit(True)).alias("readable"), F.lit(batch).alias("batch")) \
            .coalesce(1).write.mode("append").parquet(os.path.join(folder, "files"))
    return count


def stored_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned row of the listed files."""
    rows = read_if_written(spark, os.path.join(folder, "rows"), ROWS_SCHEMA)
    return rows.join(_files(spark, folder).select("batch").distinct(), "batch", "left_semi").select(*COLUMNS)


def unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    return _files(spark, folder).filter(~F.col("readable")).select("file_id", "path")
