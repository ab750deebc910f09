"""The guide channel: programme slots from stored guide pages and hand-entered rows.

The guide channel is not rated directly.  Its web guide lists a start time and
a raw title per programme; days the site lacked show a placeholder and are
typed in by hand.  Slots are tagged with competition and season by keyword
rules, given an assumed 80-minute length, written as request lines for the
ratings tool, and finally joined to the tool's slot export.

Plan shape: pages are filtered by URL before Python extraction; deduplication
and the gap-date list are the only shuffles before the slot table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwave.functions.clock import (at_seconds, broadcast_date, broadcast_seconds,
                                     hm_to_seconds, seconds_to_clock)
from airwave.functions.requests import request_line, slot_key
from airwave.functions.text import (LIVE_MARKER, NO_SCHEDULE, extract_matchup, split_title,
                                    trim_all)
from airwave.operators.intervals import day_pieces
from airwave.operators.lookups import keyword_values
from airwave.sources.pages import extract, url_day

GUIDE_HOST = "tvguide.example.test/epg/"
FOOTBALL_GUIDE = "tvguide.example.test/epg/football/"
SLOT_MINUTES = 80          # a guide slot is assumed to last 80 minutes
LIVE_EXTRA_MINUTES = 50    # a live match runs 50 minutes longer (2:10:00 in all)


def extract_guide_entries(pages: DataFrame) -> DataFrame:
    """Raw programme entries of every stored guide page fetch, in document order."""
    rows = extract(pages.filter(F.col("url").contains(GUIDE_HOST)), "guide")
    return rows.select("page_id", "position", "title_attr", "time", "title")


def _dated_entries(pages: DataFrame) -> DataFrame:
    """Football guide entries with the page's date (from its URL)."""
    rows = extract(pages.filter(F.col("url").contains(FOOTBALL_GUIDE)), "guide")
    return rows.withColumn("date", url_day("url"))


def guide_gap_dates(pages: DataFrame, manual: DataFrame) -> DataFrame:
    """Dates whose stored guide page shows the no-schedule placeholder, and whether hand rows exist."""
    entries = extract(pages.filter(F.col("url").contains(GUIDE_HOST)), "guide") \
        .withColumn("date", url_day("url"))
    gaps = entries.filter(F.coalesce(F.col("title").contains(NO_SCHEDULE), F.lit(False))) \
        .select("date").filter(F.col("date").isNotNull()).distinct()
    typed = manual.select("date").distinct().withColumn("has_manual", F.lit(True))
    return gaps.join(typed, "date", "left").select(
        "date", F.coalesce(F.col("has_manual"), F.lit(False)).alias("has_manual"))


def select_backfill(gaps: DataFrame, manual: DataFrame) -> DataFrame:
    """Hand-entered rows whose date is a gap date (repeated rows kept)."""
    return manual.join(gaps.select("date"), "date", "left_semi").select("date", "time", "title")


def unfilled_gaps(gaps: DataFrame) -> DataFrame:
    """Gap dates that no hand-entered row fills."""
    return gaps.filter(~F.col("has_manual")).select("date")


def guide_coverage(pages: DataFrame, manual: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Whether each day's programme is ``listed``, typed in ``by hand``, ``missing`` or ``unknown``.

    ``n_entries`` counts the distinct entries of the source that covers the day.
    """
    entry = F.struct(F.col("time"), trim_all(F.col("title")).alias("title"))
    empty = F.coalesce(F.col("title").contains(NO_SCHEDULE), F.lit(False))
    # Distinct rows first, so that a page fetched many times is combined before the count.
    listed = _dated_entries(pages).select("date", entry.alias("entry"), empty.alias("empty")).distinct() \
        .groupBy("date").agg(F.count_if(~F.col("empty")).alias("n_listed"))
    typed = manual.select("date", entry.alias("entry")).distinct() \
        .groupBy("date").agg(F.count("*").alias("n_typed"))
    days = pages.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("date"))
    status = F.when(F.col("n_listed") > 0, "listed").when(F.col("n_listed").isNull(), "unknown") \
        .when(F.col("n_typed") > 0, "by hand").otherwise("missing")
    count = F.when(F.col("status") == "listed", F.col("n_listed")) \
        .when(F.col("status") == "by hand", F.col("n_typed")).otherwise(F.lit(0))
    return days.join(listed, "date", "left").join(typed, "date", "left").withColumn("status", status) \
        .select("date", "status", count.cast("long").alias("n_entries"))


def build_guide_slots(pages: DataFrame, manual: DataFrame, rules: DataFrame, as_of: str,
                      channel: str = "CCTV Football Channel") -> DataFrame:
    """Deduplicated, tagged, timed programme slots of the guide channel."""
    entries = _dated_entries(pages)
    listed = entries.filter(~F.coalesce(F.col("title").contains(NO_SCHEDULE), F.lit(False))) \
        .select("date", "time", "title")
    # Another channel's placeholder says nothing about this channel's day.
    gaps = guide_gap_dates(pages.filter(F.col("url").contains(FOOTBALL_GUIDE)), manual)
    rows = listed.unionByName(select_backfill(gaps, manual))
    rows = rows.withColumn("title", trim_all(F.col("title"))) \
        .withColumn("start_ts", at_seconds(F.col("date"), hm_to_seconds(trim_all(F.col("time")))))
    rows = rows.filter(F.col("start_ts").isNotNull()
                       & (F.col("start_ts") < F.lit(as_of).cast("timestamp_ntz")))
    rows = rows.select("start_ts", "title").distinct()
    rows = keyword_values(rows, "title", rules).filter(F.col("competition").isNotNull())
    parts = split_title(F.col("title"))
    return rows.select(
        "start_ts",
        F.timestamp_add("MINUTE", F.lit(SLOT_MINUTES), F.col("start_ts")).alias("end_ts"),
        "title", parts["programme"].alias("programme"), parts["description"].alias("description"),
        "competition", "season", F.lit(channel).alias("channel"))


def parse_guide_titles(entries: DataFrame) -> DataFrame:
    """Programme and normalised 'VS' matchup of each distinct raw guide title."""
    titles = entries.select("title").filter(F.col("title").isNotNull()).distinct()
    parts = split_title(F.col("title"))
    split = titles.select("title", parts["programme"].alias("p"), parts["description"].alias("d"))
    matchup = extract_matchup(F.col("p"), F.col("d"))
    return split.select("title", matchup["programme"].alias("programme"),
                        matchup["description"].alias("description"))


def split_at_day_boundary(slots: DataFrame) -> DataFrame:
    """One piece per (slot, broadcast day it touches), with broadcast clocks."""
    pieces = day_pieces(slots, "start_ts", "end_ts")
    return pieces.select("start_ts", "title", "piece", "bdate",
                         seconds_to_clock("piece_start_s").alias("start_clock"),
                         seconds_to_clock("piece_end_s").alias("end_clock"))


def period_slots(slots: DataFrame, league: str, season: str, first_day: str,
                 last_day: str) -> DataFrame:
    """A league's slots of one period (by broadcast date), live slots extended, with slot keys."""
    bdate = broadcast_date(F.col("start_ts"), "start")
    rows = slots.filter((F.col("competition") == league) & (F.col("season") == season)
                        & bdate.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return timed_slots(rows)


def timed_slots(slots: DataFrame) -> DataFrame:
    """Distinct slots of each competition, live ones extended, with their slot keys."""
    rows = slots.select("competition", "start_ts", "end_ts", "programme", "description", "channel").distinct()
    live = F.coalesce(F.col("description").contains(LIVE_MARKER), F.lit(False))
    rows = rows.withColumn("end_ts", F.when(live, F.timestamp_add(
        "MINUTE", F.lit(LIVE_EXTRA_MINUTES), F.col("end_ts"))).otherwise(F.col("end_ts")))
    return rows.withColumn("slot_key", slot_key("channel", broadcast_date("start_ts", "start"),
                                                broadcast_seconds("start_ts", "start")))


def guide_requests(slots: DataFrame, channels: DataFrame, league: str, season: str,
                   first_day: str, last_day: str) -> DataFrame:
    """Request lines of a league's guide slots in a period, split at the day boundary."""
    rows = period_slots(slots, league, season, first_day, last_day)
    rows = rows.join(channels.select("channel", "code"), "channel", "inner")
    pieces = day_pieces(rows, "start_ts", "end_ts")
    line = request_line(F.col("bdate"), F.col("code"), F.col("piece_start_s"),
                        F.col("piece_end_s"), F.col("slot_key"))
    return pieces.select(line.alias("line"), "slot_key").filter(F.col("line").isNotNull()).distinct()


def guide_airings(slots: DataFrame, slot_export: DataFrame, league_code: str, league: str,
                  season: str, first_day: str, last_day: str) -> DataFrame:
    """Slot-export ratings attached to the guide slots of one league and period."""
    rows = period_slots(slots, league, season, first_day, last_day)
    length = F.timestamp_diff("SECOND", F.col("start_ts"), F.col("end_ts"))
    per_key = rows.groupBy("slot_key").agg(F.min_by(F.struct(
        F.col("programme").alias("title"), "description", seconds_to_clock(length).alias("dur")),
        F.struct("programme", "description")).alias("slot"))
    export = slot_export.filter(F.col("league") == league_code)
    return export.join(per_key, "slot_key", "inner").select(
        "file", "row_no", "slot_key", "market", "slot.title", "slot.description", "channel", "date",
        "weekday", "start", "end", "slot.dur", "metrics")
