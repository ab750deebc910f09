"""Labelled samples and held-out folds shared by the trained text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int = 5) -> Column:
    """True for the fold that is never trained on: a checksum of the id, so every run agrees."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds == 0


def training_labels(labels: DataFrame, label_col: str, id_col: str = "doc_id") -> DataFrame:
    """``labelled`` and ``label`` of each labelled id outside the held-out fold; null labels are left out."""
    return labels.filter(F.col(label_col).isin(0, 1) & ~held_out(id_col)) \
        .select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label")) \
        .dropDuplicates(["labelled"])


def all_training_texts(documents: DataFrame, labels: DataFrame, label_col: str,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of every labelled document outside the held-out fold.

    Labels grow with the documents, so they are merged at every size and never broadcast.
    """
    texts = documents.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text"))
    return texts.join(training_labels(labels, label_col, id_col).hint("merge"), "labelled").select("text", "label")


def training_texts(documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents outside the held-out fold.

    Rows are taken in the order of a hash of their id.  Rows with a null label are left out.
    """
    chosen = training_labels(labels, label_col, id_col).orderBy(F.xxhash64("labelled"), "labelled").limit(max_rows)
    texts = documents.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text"))
    return texts.join(chosen, "labelled").orderBy(F.xxhash64("labelled"), "labelled") \
        .select("text", "label")
