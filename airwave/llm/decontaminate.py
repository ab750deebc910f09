"""Find benchmark passages inside documents by winnowed fingerprints.

A benchmark item is cut into windows of ``WINDOW`` consecutive words (a shorter
item is one window).  Of the ``GRAM``-word hashes inside a window only the
smallest is its fingerprint.  Documents keep the smallest hash of each of their
windows in the same way, so a window shared by both always shares its
fingerprint: no shared span of ``WINDOW`` words can be missed.  Fingerprints
meet in a join, and each hit is extended to the whole window by comparing the
words themselves, so hash collisions never count.

Defined results: a null or empty text has no words and is clean; a document
that repeats another row's id and text gives one row for each repetition; items
that share a passage are all counted; an item without an id still marks words but
is not listed; an empty benchmark leaves every document clean.  Other columns
are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwave.llm.words import joined_to_small, words_of
from airwave.session import materialize

WINDOW = 10
GRAM = 4
# Benchmark windows (about 100 bytes each) that may be copied to every executor.
MAX_BROADCAST_WINDOWS = 100_000
# Benchmark fingerprints up to this number are also tested before rows are made for the join.
MAX_TESTED_FINGERPRINTS = 20_000


def _gram_hashes(words: Column, size: int) -> Column:
    """Hash of the ``size`` words from each position on; null where fewer are left."""
    return F.transform(words, lambda w, i: F.when(
        F.get(words, i + size - 1).isNotNull(),
        F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)])))


def _window_minimum(hashes: Column) -> Column:
    """Smallest hash among the grams of the window that starts at each position."""
    grams = WINDOW - GRAM + 1
    return F.transform(hashes, lambda h, i: F.when(
        F.get(hashes, i + grams - 1).isNotNull(),
        F.least(h, *[F.get(hashes, i + k) for k in range(1, grams)])))


def _text_at(words: Column, start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def _every_span(words: Column, n: int) -> Column:
    """A mark for the ``n`` words from each position on."""
    return F.array_compact(F.transform(words, lambda w, i: F.when(
        F.get(words, i + n - 1).isNotNull(),
        F.struct(F.xxhash64(_text_at(words, i, n)).alias("fp"), i.alias("at"),
                 _text_at(words, i, n).alias("near")))))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct windows of all items: ``fp``, ``span`` (its words), ``n`` and the ``items`` with it."""
    items = benchmark.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("words")) \
        .filter(F.size("words") > 0)
    n = F.least(F.size("words"), F.lit(WINDOW))
    spans = items.select("item", n.alias("n"), F.explode(F.transform(
        F.sequence(F.lit(0), F.size("words") - n),
        lambda s: F.slice("words", s + 1, n))).alias("w"))
    return spans.groupBy("n", F.array_join("w", " ").alias("span")) \
        .agg(F.collect_set("item").alias("items"), F.first("w").alias("w")) \
        .select("n", "span", "items", F.when(
            F.col("n") < WINDOW, F.xxhash64("span")).otherwise(
            F.array_min(_gram_hashes(F.col("w"), GRAM))).alias("fp"))


def contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``text_key``, ``n_words``, ``n_hit``, ``items``.

    ``n_hit`` counts the words that lie inside any benchmark window and
    ``items`` lists the items concerned, sorted as strings.
    """
    windows = materialize(benchmark_windows(benchmark, item_col, item_text_col))
    known = [r.fp for r in windows.filter(F.col("n") == WINDOW).select("fp").distinct()
             .limit(MAX_TESTED_FINGERPRINTS + 1).collect()]
    wanted = (lambda fp: fp.isin(known)) if len(known) <= MAX_TESTED_FINGERPRINTS \
        else (lambda fp: fp.isNotNull())
    short = [r.n for r in windows.filter(F.col("n") < WINDOW).select("n").distinct().collect()]
    grams = WINDOW - GRAM + 1
    docs = documents.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_key"),
                            words_of(F.col(text_col)).alias("words"))
    docs = docs.withColumn("hashes", _gram_hashes(F.col("words"), GRAM))
    docs = docs.withColumn("least", _window_minimum(F.col("hashes")))
    low = F.col("least")
    # One mark for each run of windows with the same smallest hash; a mark holds the words of
    # at most ``grams`` windows, so runs that equal hashes prolong are marked again.
    marks = F.transform(low, lambda x, i: F.when(
        wanted(x) & (~x.eqNullSafe(F.get(low, i - 1)) | x.eqNullSafe(F.get(low, i - grams))),
        F.struct(x.alias("fp"), i.alias("at"),
                 _text_at(F.col("words"), i, WINDOW + grams - 1).alias("near"))))
    parts = [F.array(F.struct(F.lit(None).cast("long").alias("fp"), F.size("words").alias("at"),
                              F.lit(None).cast("string").alias("near"))),
             F.array_compact(marks)]
    # Items shorter than a window have no guaranteed fingerprint: every position is looked up.
    parts += [_every_span(F.col("words"), n) for n in short]
    # Outer, so that no filter on the array's size computes the marks a second time.
    marked = docs.select("doc", "text_key", F.inline_outer(F.concat(*parts)))
    found = joined_to_small(marked, windows, "fp", "left", MAX_BROADCAST_WINDOWS) \
        .filter(F.col("fp").isNull() | F.col("n").isNotNull())
    near = F.split("near", " ")
    starts = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(grams - 1)),
                 lambda s: _text_at(near, s, F.col("n")) == F.col("span")),
        lambda s: s + F.col("at"))
    # The row without a fingerprint carries the word count; one per copy of the document.
    total = F.col("fp").isNull()
    found = found.select("doc", "text_key", F.when(total, F.col("at")).alias("n_words"),
                         F.when(~total, starts).alias("starts"), "n", "items") \
        .filter(F.col("starts").isNull() | (F.size("starts") > 0))
    hit = found.groupBy("doc", "text_key").agg(
        F.max("n_words").alias("n_words"), F.count("n_words").alias("copies"),
        F.flatten(F.collect_set(F.transform("starts", lambda s: F.struct(
            s.alias("s"), F.col("n").alias("n"))))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda x: F.sequence(x.s, x.s + x.n - 1))))
    return hit.select(
        F.col("doc").alias(id_col), "text_key", F.col("n_words").cast("long").alias("n_words"),
        F.size(covered).cast("long").alias("n_hit"),
        F.array_sort(F.transform("items", lambda x: x.cast("string"))).alias("items"),
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      max_share: float = 0.0, **columns) -> DataFrame:
    """Documents of which at most ``max_share`` of the words lie in benchmark passages.

    Texts are judged, not ids, so every copy of a contaminated text goes.
    """
    bad = contamination(documents.select(F.lit(0).alias("doc_id"), F.col(text_col).alias("text")),
                        benchmark, **columns) \
        .filter(F.col("n_hit") > max_share * F.col("n_words")).select("text_key").distinct()
    kept = documents.withColumn("_text_key", F.xxhash64(text_col))
    return kept.join(bad, kept["_text_key"] == bad["text_key"], "left_anti").drop("_text_key")
