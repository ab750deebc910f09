"""The text operators applied to whole stored tables: ``query(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airwave.llm import (
    bpe, chat, decontaminate, fill_in_middle, licenses, near_duplicates, neighbours, packing,
    periodic_runs, quality, repeated_bytes, repeated_lines, toxicity)
from airwave.llm.labelled import held_out


RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ENGLISH_RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_file(name: str = RANK_FILE) -> str:
    """A vocabulary in the folder of public tokenizers, $TOKENIZER_DIR; the multilingual one at first."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that also stand in benchmark items, and the items concerned."""
    found = decontaminate.contamination(_table(spark, folder, "documents"),
                                        _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document, with the places that name a licence family."""
    found = licenses.license_places(_table(spark, folder, "documents").select("doc_id", "text"))
    families = [n.label for n in licenses.FAMILIES]
    named = found.withColumn("base", F.filter("places", lambda p: p["label"].isin(families)))

    def labels(places: str):
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform("base", lambda p: p["start"])
    return named.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0))
        .alias("score"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and trained text, read back from its examples."""
    examples = chat.reply_examples(conversations)
    trained = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length"))
    read = examples.select("conv_id", "example", "formatted",
                           F.char_length("formatted").alias("chars"),
                           chat.unescape(trained).alias("trained"))
    whole = read.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("formatted"), F.sum("chars").alias("chars"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "trained"))),
                                 lambda x: x["trained"]), "").alias("loss"))
    turns = whole.withColumn("turns", chat.read_turns(F.col("formatted")))
    line = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(line, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.col("chars").alias("formatted_chars"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, rank_file()).drop("text")
    back = bpe.decode(encoded, rank_file())
    return back.select("doc_id", bpe.token_count().alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; those of the held-out fold were never trained on."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    trees = quality.train(docs, _table(spark, folder, "labels"))
    return _judged(quality.score(docs, trees), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; those of the held-out fold were never trained on."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    network = toxicity.train(docs, _table(spark, folder, "labels"))
    return _judged(toxicity.score(docs, network), 0.5)


def _judged(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, searched among all vectors."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its number of links."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def lines_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs, with line counts."""
    return repeated_lines.delete_repeated_lines(
        _table(spark, folder, "documents").select("doc_id", "text"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur again anywhere."""
    found = repeated_bytes.without_repeated_bytes(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The sequence and place there of every piece of every tokenized document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, rank_file(ENGLISH_RANK_FILE))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Every document's most repeated word run, with digests of all runs and of the text without them."""
    found = periodic_runs.periodic_runs(docs.select("doc_id", "text"))
    none = F.lit(None).cast(periodic_runs.RUNS.elementType)
    # Compared as exact fractions; the runs come in order of start and period, so ties keep the first.
    best = F.aggregate("runs", none, lambda kept, run: F.when(
        kept.isNull() | (run["length"] * kept["period"] > kept["length"] * run["period"]), run)
        .otherwise(kept))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[
        r[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The arrangement of every document for fill-in-the-middle training, and the text read back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    back = fill_in_middle.restore(fill_in_middle.fill_in_middle(docs))
    return back.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.col("formatted_sha256").alias("output_sha256"),
                       F.col("text_sha256").alias("restored_sha256"))
