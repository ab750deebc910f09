"""Spark session settings and the shared work folder.

Times of day in this domain run on a 26-hour broadcast clock and are kept as
TIMESTAMP_NTZ values, so the session time zone is pinned to UTC to keep every
conversion explicit.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Web pages and workbooks travel to Python in Arrow batches; a bounded number
    # of documents per batch bounds a Python worker's memory by document size.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "airwave",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.  Only
    a local-mode session without the setting gets a fresh folder under the
    system temporary directory, which is then registered as the setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="airwave-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return os.path.join(checkpoint_root(spark).rstrip("/"),
                        f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where several outputs consume one result: the lineage is cut, so a
    lost executor re-reads the checkpoint instead of recomputing the inputs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_once(df, name: str):
    """``df`` as a table written to the shared folder, for results that several steps read.

    Unlike a checkpoint it is columnar, so later steps read only the columns they use.
    Zstandard keeps metric values, most of an airing, much smaller than the default codec.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
