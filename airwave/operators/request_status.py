"""Which of the season's rating requests have been answered.

The ratings tool echoes each request's key in its export, so a request is rated once an export
row of its kind carries the key.  Requests without an answer are open, unless their channel has
no code, in which case no line can ask for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwave.functions.clock import broadcast_date, clock_to_seconds
from airwave.functions.requests import request_line, slot_key, span_key
from airwave.operators.guide import timed_slots
from airwave.operators.intervals import day_pieces
from airwave.operators.magazine import EPISODE, logged_rows
from airwave.operators.spans import boundary_rows, paired_rows

CUT, GUIDE, MAGAZINE = "cut programme", "guide slot", "magazine"
KEY = ["kind", "league", "request_key"]
# One row per request line: the key with its channel and date, then what the line asks for.
REQUEST = [*KEY, "channel", "date", "line_date", "from_s", "to_s"]


def _requests(rows: DataFrame, kind: str, league, key, date, line_date, from_s, to_s) -> DataFrame:
    return rows.select(F.lit(kind).alias("kind"), league.alias("league"), key.alias("request_key"), "channel",
                       date.alias("date"), line_date.alias("line_date"), from_s.alias("from_s"), to_s.alias("to_s"))


def season_requests(airings: DataFrame, slots: DataFrame, log: DataFrame, leagues: tuple[str, ...], season: str,
                    magazine_channel: str) -> DataFrame:
    """Everything the season asks the ratings tool for, of all three kinds and all dates."""
    start, end = clock_to_seconds("start"), clock_to_seconds("end")
    cut = _requests(paired_rows(boundary_rows(airings, season)), CUT, F.col("league"),
                    span_key("first_date", "channel"), F.col("first_date"), F.col("date"), start, end)
    listed = timed_slots(slots.filter(F.col("competition").isin(*leagues) & (F.col("season") == season)))
    guide = _requests(day_pieces(listed, "start_ts", "end_ts"), GUIDE, F.col("competition"), F.col("slot_key"),
                      broadcast_date("start_ts", "start"), F.col("bdate"), F.col("piece_start_s"), F.col("piece_end_s"))
    shown = logged_rows(log).withColumn("channel", F.lit(magazine_channel))
    magazine = _requests(shown, MAGAZINE, F.lit(EPISODE), slot_key("channel", "date", start), F.col("date"),
                         F.col("date"), start, end)
    return reduce(DataFrame.unionByName, [cut, guide, magazine]).filter(F.col("request_key").isNotNull()).distinct()


def answered_keys(crosstab: DataFrame, slot_export: DataFrame) -> DataFrame:
    """The keys that export rows carry, under the kind and league of request they answer."""
    kinds = [(crosstab, CUT, F.col("league"), "span_key"), (slot_export, GUIDE, F.col("league"), "slot_key"),
             (slot_export, MAGAZINE, F.lit(EPISODE), "slot_key")]
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(kind).alias("kind"), league.alias("league"), F.col(key).alias("request_key"))
        for rows, kind, league, key in kinds]).distinct()


def request_status(requests: DataFrame, answers: DataFrame, channels: DataFrame) -> DataFrame:
    """Every request line with ``status``: ``rated``, ``no code`` or ``open``."""
    given = answers.select(*[F.col(c).alias(f"_{c}") for c in KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY]
    status = (F.when(F.col("_kind").isNotNull(), "rated").when(F.col("code").isNull(), "no code").otherwise("open"))
    line = request_line(F.col("line_date"), F.col("code"), F.col("from_s"), F.col("to_s"),
                        F.col("request_key"))
    return requests.join(given, same, "left").join(channels.select("channel", "code"), "channel", "left") \
        .select(*KEY, "channel", "date", status.alias("status"), line.alias("line"))
