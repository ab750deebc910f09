"""Connected components of an undirected graph given as edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwave.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges(a, b)``.

    Each pass gives a node the smallest label among its neighbours and then that label's own
    label, so paths shorten quickly.  Grouped minimums are combined before their shuffle, so a
    node with very many neighbours does not gather them in one task.
    """
    both = materialize(edges.select("a", "b").unionAll(edges.select(
        F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component"))
    labels = materialize(labels)
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select(
            "node", "component", F.least("component", "near").alias("lower"))
        root = labels.select(F.col("node").alias("lower"), F.col("component").alias("root"))
        moved = materialize(lower.join(root, "lower", "left").select(
            "node", F.least("lower", F.coalesce("root", "lower")).alias("component"),
            (F.least("lower", F.coalesce("root", "lower")) != F.col("component")).alias("moved")))
        labels = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return labels
