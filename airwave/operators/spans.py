"""Programmes cut by the 02:00 broadcast-day boundary.

A ratings export lists a programme that runs past 26:00:00 as two rows: one
ending 26:00:00 and one starting 02:00:00 on the next date.  These operators
find such chains, stitch them into one airing, take the re-measured metrics
for the whole airing from the crosstab export (halves are never summed), and
write the request lines that ask for those re-measurements.

Plan shape: exact repeats are found with one aggregate over the row's own
fields, run over boundary rows only (rows ending 26:00:00 or starting
02:00:00); chains are linked with windows partitioned by (league, market,
channel, title) and ordered by date, so only boundary rows of one programme
title on one channel share a task.  Season airings are stored once, so the
export is cleaned once for all steps.  Only boundary rows can be halves, so only
they are looked up among the halves, which are listed by blocks of row numbers:
a small table, so neither these rows nor other airings are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airwave.functions.clock import (DAY, at_seconds, clock_to_seconds, is_hms,
                                     seconds_to_clock)
from airwave.functions.requests import request_line, span_key
from airwave.functions.text import SEASON, has_season
from airwave.operators.exports import row_block
from airwave.session import materialize, stored_once

DAY_END_TEXT = "26:00:00"
DAY_START_TEXT = "02:00:00"
# Rows of a file that are equal in these are repeats of one airing.
AIRING_FIELDS = ["league", "market", "title", "description", "channel", "date", "weekday",
                 "start", "dur", "end", "metrics_print"]
CHAIN_KEYS = ["league", "market", "channel", "title"]


def season_airings(airings: DataFrame, season: str = SEASON) -> DataFrame:
    """Airings whose title names the season."""
    return airings.filter(has_season(F.col("title"), season))


def is_boundary() -> F.Column:
    """Row ends at 26:00:00 or starts at 02:00:00."""
    return F.coalesce((F.col("end") == DAY_END_TEXT) | (F.col("start") == DAY_START_TEXT),
                      F.lit(False))


def boundary_rows(airings: DataFrame, season: str = SEASON) -> DataFrame:
    """Season boundary rows: only these can be halves of a cut programme."""
    return season_airings(airings, season).filter(is_boundary())


def with_print(rows: DataFrame) -> DataFrame:
    """Rows with ``metrics_print`` in place of the metric block, which is most of a row.

    It is the hash of the block's text, so rows are compared without moving their metrics.
    """
    return rows.withColumn("metrics_print", F.xxhash64(F.to_json(F.struct("metrics")))).drop("metrics")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per distinct row of a file, keeping the smallest ``row_no``.

    An aggregate, combined map-side before its shuffle, so copies of one row
    never gather in one task.
    """
    return with_print(rows).groupBy("file", *AIRING_FIELDS).agg(F.min("row_no").alias("row_no"))


def _matched(ends: DataFrame, group: list[str], flag: str) -> DataFrame:
    """Number the two sides of each group in order; a number that both sides have is a match."""
    order = Window.partitionBy(*group, "side").orderBy("start_s", "file", "row_no")
    both = Window.partitionBy(*group)
    ends = ends.withColumn("nth", F.row_number().over(order))
    fewer = F.least(F.count_if(F.col("side") == "first").over(both),
                    F.count_if(F.col("side") == "second").over(both))
    ends = ends.withColumn(flag, F.col("nth") <= fewer)
    pair = Window.partitionBy(*group, "nth")
    partner = F.max(F.when(F.col("side") == "first", F.struct("file", "row_no"))).over(pair)
    return ends.withColumn("previous", F.coalesce(F.col("previous"), F.when(F.col(flag), partner))) \
        .drop("nth")


def link_halves(rows: DataFrame) -> DataFrame:
    """``(file, row_no)`` of each second half and of the first half ``previous`` to it.

    Within league, market, channel, title and night, halves are matched one to
    one: those with equal descriptions first, then what is left, both in order of
    start, file and row number.
    """
    sides = F.filter(F.array(
        F.struct(F.lit("first").alias("side"), F.col("date").alias("night"),
                 (F.col("end") == DAY_END_TEXT).alias("cut")),
        F.struct(F.lit("second").alias("side"), F.date_sub("date", 1).alias("night"),
                 (F.col("start") == DAY_START_TEXT).alias("cut"))), lambda s: s["cut"])
    ends = rows.select(*CHAIN_KEYS, "description", "start_s", "file", "row_no", F.inline(sides)) \
        .withColumn("previous", F.lit(None).cast("struct<file:string,row_no:int>"))
    night = [*CHAIN_KEYS, "night"]
    ends = _matched(ends, [*night, "description"], "same_text")
    ends = _matched(ends, [*night, "same_text"], "same_night")
    return ends.filter((F.col("side") == "second") & F.col("previous").isNotNull()) \
        .select("file", "row_no", "previous")


def link_chains(boundary: DataFrame) -> DataFrame:
    """Chain boundary rows; one row per distinct boundary row.

    ``boundary`` is the output of ``boundary_rows``.  Adds ``chain_file``,
    ``chain_row_no`` (first row of the chain), ``chain_pos`` (from 1),
    ``chain_len``, ``first_date``, ``last_end`` and ``total_dur_s``.
    """
    boundary = stored_once(distinct_rows(boundary).withColumn("start_s", clock_to_seconds("start")), "boundary-rows")
    links = materialize(link_halves(boundary))
    heads = links.withColumnRenamed("previous", "head")
    step = links.select(F.struct("file", "row_no").alias("head"), F.col("previous").alias("earlier"))
    # A programme that fills a whole broadcast day is a second and a first half at once.
    while not heads.join(step, "head", "left_semi").isEmpty():
        heads = materialize(heads.join(step, "head", "left").select(
            "file", "row_no", F.coalesce("earlier", "head").alias("head")))
    boundary = boundary.join(heads, ["file", "row_no"], "left") \
        .withColumn("chain_file", F.coalesce(F.col("head.file"), F.col("file"))) \
        .withColumn("chain_row_no", F.coalesce(F.col("head.row_no"), F.col("row_no"))).drop("head")
    chain = Window.partitionBy("chain_file", "chain_row_no").orderBy("date")
    whole = chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (boundary
            .withColumn("chain_pos", F.row_number().over(chain))
            .withColumn("chain_len", F.count(F.lit(1)).over(whole))
            .withColumn("first_date", F.first("date").over(whole))
            .withColumn("last_end", F.last("end").over(whole))
            .withColumn("total_dur_s", F.sum(clock_to_seconds("dur")).over(whole)))


def find_day_spans(airings: DataFrame, season: str = SEASON) -> DataFrame:
    """Pair rows cut at 26:00:00 with their 02:00:00 continuation on the next date.

    One row per distinct boundary row of the season airings; lone boundary
    rows have ``paired`` false and a null chain.
    """
    chains = link_chains(boundary_rows(airings, season))
    paired = F.col("chain_len") > 1
    return chains.select(
        "file", "row_no", paired.alias("paired"),
        F.when(paired, F.col("chain_file")).alias("chain_file"),
        F.when(paired, F.col("chain_row_no")).alias("chain_row_no"),
        F.when(paired, F.col("chain_pos")).cast("int").alias("chain_pos"))


def paired_rows(boundary: DataFrame) -> DataFrame:
    """Chain members (chains of two or more rows) with their chain columns."""
    return link_chains(boundary).filter(F.col("chain_len") > 1)


def absorbed_rows(boundary: DataFrame, members: DataFrame) -> DataFrame:
    """``(file, row_no)`` of chain members and of their exact repeats.

    A semi-join of the boundary rows against the chain members, a small set,
    on every field with nulls matching nulls.
    """
    keys = ["file", *AIRING_FIELDS]
    same = None
    for k in keys:
        cond = F.col(f"b.{k}").eqNullSafe(F.col(f"m.{k}"))
        same = cond if same is None else same & cond
    return with_print(boundary).alias("b").join(members.select(*keys).alias("m"), same, "left_semi") \
        .select("file", "row_no")


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows whose ``(file, row_no)`` is not in ``dropped``.

    The dropped row numbers are stored as one list per block of a file, a few bytes for each, so
    the planner can send them to the rows instead of shuffling the rows with their metrics.
    """
    lists = dropped.groupBy(F.col("file").alias("_file"), row_block().alias("_block")).agg(
        F.collect_set("row_no").alias("_dropped"))
    at = (F.col("file") == F.col("_file")) & (row_block() == F.col("_block"))
    listed = F.coalesce(F.array_contains("_dropped", F.col("row_no")), F.lit(False))
    return rows.join(stored_once(lists, "dropped-rows"), at, "left").filter(~listed).select(*rows.columns)


def _whole_and_members(airings: DataFrame, season: str) -> tuple[DataFrame, DataFrame]:
    """Season airings that are not halves of a cut programme (nor repeats of one), and the chain members."""
    airings = stored_once(season_airings(airings, season), "season-airings")
    boundary = airings.filter(is_boundary())
    members = stored_once(paired_rows(boundary), "chain-members")
    lone = without_rows(boundary, absorbed_rows(boundary, members))
    return airings.filter(~is_boundary()).unionByName(lone), members


def unpaired_airings(airings: DataFrame, season: str = SEASON) -> DataFrame:
    """Season airings that are not halves of a cut programme (nor repeats of one)."""
    return _whole_and_members(airings, season)[0].select("file", "row_no")


def first_crosstab_metrics(crosstab: DataFrame) -> DataFrame:
    """One crosstab row per (league, span_key): the first by (file, row_no)."""
    return crosstab.groupBy("league", "span_key").agg(
        F.min_by("metrics", F.struct("file", "row_no")).alias("metrics"))


def override_span_metrics(airings: DataFrame, crosstab: DataFrame, season: str = SEASON) -> DataFrame:
    """Re-measured metrics for each chain, keyed by ``<first date> <channel>``."""
    heads = paired_rows(boundary_rows(airings, season)).filter(F.col("chain_pos") == 1).select(
        "chain_file", "chain_row_no", "league", span_key("first_date", "channel").alias("span_key"))
    return heads.join(first_crosstab_metrics(crosstab), ["league", "span_key"], "left").select(
        "chain_file", "chain_row_no", "span_key", "metrics")


def rated_airings(airings: DataFrame, crosstab: DataFrame, season: str = SEASON) -> DataFrame:
    """Stitched season airings of rated channels.

    A chain becomes one row: its first airing's fields, its last airing's end,
    the summed duration and the crosstab's re-measured metrics (null when the
    crosstab lacks the span).  Other airings pass unchanged, repeats included.
    """
    whole, members = _whole_and_members(airings, season)
    passing = whole.select(
        "file", "row_no", "league", "market", "title", "description", "channel", "date",
        "start", "end", "dur", F.lit(False).alias("is_stitched"), "metrics")
    heads = members.filter(F.col("chain_pos") == 1).withColumn(
        "span_key", span_key("date", "channel"))
    stitched = heads.join(first_crosstab_metrics(crosstab).withColumnRenamed("metrics", "new_metrics"),
                          ["league", "span_key"], "left").select(
        "file", "row_no", "league", "market", "title", "description", "channel", "date",
        "start", F.col("last_end").alias("end"), seconds_to_clock("total_dur_s").alias("dur"),
        F.lit(True).alias("is_stitched"), F.col("new_metrics").alias("metrics"))
    return passing.unionByName(stitched)


def span_requests(airings: DataFrame, channels: DataFrame, season: str = SEASON) -> DataFrame:
    """Re-measurement request lines, one per chain member, distinct per league."""
    members = paired_rows(boundary_rows(airings, season)).join(channels, "channel", "inner")
    line = request_line(F.col("date"), F.col("code"), clock_to_seconds("start"),
                        clock_to_seconds("end"), span_key("first_date", "channel"))
    return members.select("league", line.alias("line")).filter(F.col("line").isNotNull()).distinct()


def drop_lead_in_day(airings: DataFrame) -> DataFrame:
    """Drop each league's non-boundary rows on its earliest non-boundary date."""
    firsts = airings.filter(~is_boundary()).groupBy("league").agg(F.min("date").alias("first_day"))
    joined = airings.join(firsts, "league", "left")
    keep = is_boundary() | F.col("first_day").isNull() | ~F.col("date").eqNullSafe(F.col("first_day"))
    return joined.filter(keep).select("file", "row_no", "league", "date")


def airing_intervals(airings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Real start and end timestamps of each airing from its date and 26-hour clocks.

    ``keep`` names columns of the airings to return as well.
    """
    ok = is_hms("start") & is_hms("end") & is_hms("dur")
    start_ts = at_seconds("date", clock_to_seconds("start"))
    end_ts = at_seconds("date", clock_to_seconds("end"))
    end_ts = F.when(end_ts < start_ts, F.timestamp_add("SECOND", F.lit(DAY), end_ts)).otherwise(end_ts)
    return airings.select(
        "file", "row_no",
        F.when(ok, start_ts).alias("start_ts"), F.when(ok, end_ts).alias("end_ts"),
        clock_to_seconds("dur").alias("dur_s"), (~ok).alias("bad_clock"), *keep)
