"""Delete later copies of runs of lines that occur more than once in a corpus.

A run starts and ends with a line that has words, and has at least ``MIN_WORDS`` of them; blank
lines between its lines belong to it and match whatever white space they hold.  Every line of a run goes if an equal run stands earlier, in
order of document id and line.

The corpus is a sequence of line names.  Prefix doubling names its suffixes by their first one, two
and four lines with words, each name made of two names of half the length.  Suffixes of one name
share a common prefix and form an interval of the suffix array; only membership and its first
position count, so names stand for ranks.  Doubling can stop there: the shortest runs that have
enough words begin or end at every line, hold ``MIN_WORDS`` such lines at most, and two overlapping
names tell each apart.  Every maximal repeated run is the union of the short ones in it.

Defined results: a null text stays null and an empty one empty; documents whose
every line is deleted get an empty text; rows that repeat another row's id and
text keep the same lines as that row; an empty table gives an empty result;
other columns pass through, and those named like an added column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwave.session import stored_once

MIN_WORDS = 5       # two names of four lines tell apart runs of up to eight
DOCUMENT = ["doc", "text_key"]
NAME = ["name", "name2"]


def _named(*parts: Column) -> list[Column]:
    """A 128-bit name as two longs."""
    return [F.xxhash64(*parts).alias("name"), F.xxhash64(F.lit(1), *parts).alias("name2")]


def _keys(id_col: str, text_col: str) -> list[Column]:
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias("doc"),
            F.xxhash64(text_col).alias("text_key")]


def _doubled(names: str, size: int) -> Column:
    """Names of twice ``size`` lines from each line on, with the blank lines between the halves."""
    def double(own: Column, i: Column) -> Column:
        after = F.get(names, i + size)
        gap = F.get("lines", i + size)["line"] - F.get("lines", i + size - 1)["line"]
        return F.when(after.isNotNull(), F.struct(*_named(own["name"], own["name2"], gap,
                                                          after["name"], after["name2"])))
    return F.transform(names, double)


def _shortest_runs(min_words: int, backward: bool) -> Column:
    """For each line the shortest run from it, or up to it, that has enough words."""
    def run(own: Column, i: Column) -> Column:
        words, length = own["words"], F.when(own["words"] >= min_words, 1)
        for n in range(1, min_words):
            other = i - n if backward else i + n
            words = words + F.when(other >= 0, F.get("lines", other)["words"])
            length = F.coalesce(length, F.when(words >= min_words, n + 1))
        return F.struct((i - length + 1 if backward else i).alias("first"), length.alias("length"))
    return F.filter(F.transform("lines", run), lambda r: r["length"].isNotNull())


def short_runs(documents: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """``doc``, ``text_key``, ``line``, ``last`` and name of the shortest runs at every line."""
    # Words are counted up to the number that decides.
    def described(text: Column, i: Column) -> Column:
        words = F.size(F.array_remove(F.split(text, r"\s+", min_words + 2), ""))
        return F.struct(i.alias("line"), F.least(words, F.lit(min_words)).alias("words"), *_named(text))

    lines = F.filter(F.transform(F.split(text_col, "\n"), described), lambda line: line["words"] > 0)
    rows = documents.filter(F.col(text_col).isNotNull()).select(*_keys(id_col, text_col), lines.alias("lines"))
    rows = rows.withColumn("pairs", _doubled("lines", 1)).withColumn("fours", _doubled("pairs", 2))
    runs = rows.select(*DOCUMENT, "lines", "pairs", "fours", F.explode(F.array_distinct(F.concat(
        _shortest_runs(min_words, False), _shortest_runs(min_words, True)))).alias("run"))
    first, length = F.col("run.first"), F.col("run.length")
    parts = []
    for size, names in ((1, "lines"), (2, "pairs"), (4, "fours")):
        # The last name of the size that lies inside the run; the same one if the run is no longer.
        both = [F.get(names, at)[name] for at in (first, first + length - size) for name in NAME]
        parts.append(F.when(length.between(size, 2 * size - 1), F.struct(*_named(length, *both))))
    return runs.select(*DOCUMENT, F.get("lines", first)["line"].alias("line"),
                       F.get("lines", first + length - 1)["line"].alias("last"),
                       F.inline(F.array(F.coalesce(*parts))))


def repeated_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """``doc``, ``text_key``, ``line`` and ``last`` (from 0) of runs that stand earlier as well."""
    runs = stored_once(short_runs(documents, id_col, text_col, min_words), "line-runs")
    place = F.struct(*DOCUMENT, "line")
    intervals = runs.groupBy(*NAME).agg(F.count("*").alias("members"), F.min(place).alias("first")) \
        .filter("members > 1").drop("members")
    return runs.join(intervals.hint("merge"), NAME).filter(place > F.col("first")) \
        .select(*DOCUMENT, "line", "last").distinct()


def delete_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_words: int = MIN_WORDS) -> DataFrame:
    """Documents with ``text_col`` cleaned, and ``n_lines`` and ``n_deleted`` added."""
    deleted = repeated_runs(documents, id_col, text_col, min_words).groupBy(*DOCUMENT).agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("line", "last")))).alias("_deleted"))
    keys = _keys(id_col, text_col)
    whole = documents.withColumns({"_doc": keys[0], "_key": keys[1]})
    joined = whole.join(deleted, (whole["_doc"] == deleted["doc"])
                        & (whole["_key"] == deleted["text_key"]), "left")
    lines = F.split(text_col, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_deleted"))
    cleaned = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    return joined.withColumn("_lines", lines).select(
        *[F.when(F.col("_deleted").isNull(), F.col(c)).otherwise(cleaned).alias(c)
          if c == text_col else whole[c] for c in documents.columns if c not in ("n_lines", "n_deleted")],
        F.greatest(F.size("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_deleted"), F.lit(0)).cast("long").alias("n_deleted"))
