"""Clean a document corpus for training, in five stages.

Each stage takes the documents the one before it kept and returns a DataFrame; ``run``
writes every result as Parquet below the shared checkpoint folder and reads it back, so a
lost executor never repeats an earlier stage.  All stages but the last return the columns of
``documents``; the last adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwave.llm import bpe, decontaminate, near_duplicates, repeated_lines, toxicity
from airwave.llm.queries import rank_file
from airwave.session import run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    network = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, network)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of line runs; those with nothing left go."""
    cleaned = repeated_lines.delete_repeated_lines(docs)
    kept = cleaned.filter((F.col("n_deleted") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.when(F.col("n_deleted") == 0, F.col("n_chars"))
                           .otherwise(F.char_length("text").cast("long"))).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.keep_first_of_each(docs).select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.drop_contaminated(docs, benchmark).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their packed token ids and the number of tokens."""
    return bpe.encode(docs, rank_file()).withColumn("n_tokens", bpe.token_count())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
