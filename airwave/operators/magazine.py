"""The weekly magazine show: episodes and their league segments.

The magazine log lists, in ``row_no`` order, a whole episode (league
``Total Soccer``) followed by its segments, each tagged with the league it
covers.  Request lines ask the ratings tool for every episode and segment;
the slot export returns their ratings, and each league gets its own segments
plus every whole episode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwave.functions.clock import BARE_CLOCK_PIVOT, clock_to_seconds
from airwave.functions.metrics import round_metrics
from airwave.functions.requests import request_line, slot_key
from airwave.functions.text import trim_all
from airwave.operators.ordered import carry_forward
from airwave.operators.report import precision_digits
from airwave.operators.season import market_name

EPISODE = "Total Soccer"


def logged_rows(log: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Log rows with a league, dated in ``(first_day, last_day]`` when a period is given."""
    rows = log.filter(F.col("league").isNotNull() & (trim_all(F.col("league")) != ""))
    if first_day is not None:
        rows = rows.filter((F.col("date") > F.lit(first_day).cast("date"))
                           & (F.col("date") <= F.lit(last_day).cast("date")))
    return rows


def segment_duration() -> F.Column:
    """End minus start in seconds; bare clocks below 02:05:00 belong after midnight."""
    return (clock_to_seconds("end", BARE_CLOCK_PIVOT) - clock_to_seconds("start", BARE_CLOCK_PIVOT)) \
        .cast("int")


def magazine_requests(log: DataFrame, channels: DataFrame, channel: str, first_day: str,
                      last_day: str) -> DataFrame:
    """Request lines for the episodes and segments of a period (its first day excluded)."""
    rows = logged_rows(log, first_day, last_day).withColumn("channel", F.lit(channel))
    rows = rows.join(channels.select("channel", "code"), "channel", "inner")
    key = slot_key("channel", "date", clock_to_seconds("start"))
    line = request_line(F.col("date"), F.col("code"), clock_to_seconds("start"),
                        clock_to_seconds("end"), key)
    return rows.select(line.alias("line"), segment_duration().alias("dur_s")) \
        .filter(F.col("line").isNotNull()).distinct()


def fan_out_segments(log: DataFrame, codes: tuple[str, ...]) -> DataFrame:
    """For each league code: its own segments plus every whole-episode row."""
    rows = logged_rows(log)
    targets = F.when(F.col("league") == EPISODE, F.array(*[F.lit(c) for c in codes])) \
        .otherwise(F.array(F.col("league")))
    return rows.withColumn("code", F.explode(targets)).filter(F.col("code").isin(*codes))


def first_slot_metrics(slot_export: DataFrame) -> DataFrame:
    """One slot-export row per slot key: the first by (file, row_no)."""
    return slot_export.groupBy("slot_key").agg(
        F.min_by("metrics", F.struct("file", "row_no")).alias("metrics"))


def magazine_report(log: DataFrame, slot_export: DataFrame, dictionary: DataFrame, channel: str,
                    codes: tuple[str, ...], first_day: str, last_day: str) -> DataFrame:
    """Each league's episodes and segments of a period, with English titles and ratings."""
    rows = fan_out_segments(logged_rows(log, first_day, last_day), codes)
    rows = rows.withColumn("channel", F.lit(channel)) \
        .withColumn("slot_key", slot_key("channel", "date", clock_to_seconds("start")))
    rows = rows.join(first_slot_metrics(slot_export), "slot_key", "left")
    rows = rows.join(dictionary.select("title", "title_eng"), "title", "left")
    return rows.select(F.col("code").alias("league"), "row_no", "date", "start", "end",
                       segment_duration().alias("dur_s"), "title", "title_eng", "channel", "metrics")


def rated_magazine(log: DataFrame, slot_export: DataFrame, dictionary: DataFrame, spec: DataFrame,
                   channel: str, codes: tuple[str, ...]) -> DataFrame:
    """Each league's episodes and segments of the whole log, rated at the show's report precision."""
    key = F.concat(F.lit(f"{channel} "), F.date_format("date", "yyyy-MM-dd"), F.lit(" "), F.col("start"))
    rows = fan_out_segments(log, codes).withColumn("slot_key", key) \
        .join(first_slot_metrics(slot_export), "slot_key", "left") \
        .join(dictionary.select("title", "title_eng"), "title", "left") \
        .withColumn("_report", F.lit(EPISODE)) \
        .join(precision_digits(spec).withColumnRenamed("report", "_report"), "_report", "left")
    return rows.select(F.col("code").alias("league"), "row_no", market_name(F.lit("National")).alias("market"),
                       "date", "start", "end", segment_duration().alias("dur_s"), "title", "title_eng",
                       round_metrics("metrics", "digits").alias("metrics"))


def unrated_rows(report: DataFrame) -> DataFrame:
    """Log rows for which no rating came back."""
    return report.filter(F.col("metrics").isNull()).select("row_no", "date", "start", "end", "title").distinct()


def untranslated_titles(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Log titles with no English translation, with the rows carrying each."""
    return log.join(dictionary.select("title"), "title", "left_anti") \
        .groupBy("title").agg(F.count(F.lit(1)).alias("n"))


def drop_empty_episodes(log: DataFrame, league: str) -> DataFrame:
    """Drop episode rows whose block (rows up to the next episode) has no segment of ``league``."""
    is_episode = F.col("league") == EPISODE
    blocks = carry_forward(log.withColumn("_ep", F.when(is_episode, F.col("row_no"))),
                           "row_no", "_ep", "_block")
    covered = blocks.filter(F.col("league") == league).select(F.col("_block").alias("row_no")) \
        .filter(F.col("row_no").isNotNull()).distinct()
    episodes_kept = covered.withColumn("_covered", F.lit(True))
    out = log.join(episodes_kept, "row_no", "left")
    keep = ~F.coalesce(F.col("league") == EPISODE, F.lit(False)) | F.col("_covered").isNotNull()
    return out.filter(keep).select("row_no", "league")
