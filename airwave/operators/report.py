"""The per-airing match report and what it sets aside.

Each rated airing is read for its round and teams, matched to its fixture by
league, round, home and away, and labelled Live when it overlaps the two-hour
match window (touching counts), else Non-Live.  Airings without a round or a
fixture go to the rejects with a reason; a league with any reject is held back.

Plan shape: fixtures are a small dimension (hundreds per league and season).
They and the team names are stored before the join, so the planner knows how
small they are and never shuffles the airings for the match; the report and its
rejects come from one left join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airwave.functions.clock import (DAY, at_seconds, broadcast_clock, broadcast_date,
                                     broadcast_seconds, clock_to_seconds, day_fraction)
from airwave.functions.metrics import round_metrics
from airwave.functions.requests import request_line, slot_key
from airwave.functions.text import (is_live_text, parse_round, round_label, split_teams,
                                    trim_all)
from airwave.operators.intervals import day_pieces
from airwave.operators.lookups import keyword_values, resolve_team, team_directory
from airwave.session import checkpoint_root, stored_once

LIVE, NON_LIVE = "Live", "Non-Live"
MATCH_SECONDS = 2 * 3600
REPORT_COLUMNS = ["file", "row_no", "league", "round", "match_in_season", "dur_s", "air", "detail",
                  "market", "title", "description", "channel", "date", "timeslot", "start_ts",
                  "end_ts", "metrics"]


def parse_airing_titles(airings: DataFrame, rules: DataFrame) -> DataFrame:
    """Round, competition, season, team texts and live marker of each airing."""
    teams = split_teams(F.col("description"))
    out = airings.select("file", "row_no", "title", "description",
                         parse_round(F.col("title")).alias("round"),
                         teams["home"].alias("home"), teams["away"].alias("away"),
                         is_live_text(F.col("description")).alias("live_marker"))
    out = keyword_values(out, "title", rules)
    return out.select("file", "row_no", "round", "competition", "season", "home", "away",
                      "live_marker")


def _unique_fixtures(fixtures: DataFrame) -> DataFrame:
    """One fixture per (league, round, home, away): the first in the season."""
    keys = ["league", "round", "home_team", "away_team"]
    return fixtures.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull()) \
        .groupBy(*keys).agg(F.min_by(F.struct("match_in_season", "kickoff", "detail", "live_timeslot"),
                                     F.col("match_in_season")).alias("fx")) \
        .select(*keys, "fx.*")


def matched_airings(rated: DataFrame, fixtures: DataFrame, aliases: DataFrame,
                    teams: DataFrame) -> DataFrame:
    """Rated airings with round, resolved teams, timestamps and their fixture (if any)."""
    split = split_teams(F.col("description"))
    df = rated.withColumn("round", parse_round(F.col("title"))) \
        .withColumn("home_text", split["home"]).withColumn("away_text", split["away"])
    directory = stored_once(team_directory(aliases, teams), "team-directory")
    df = resolve_team(df, directory, "home_text", "home_team")
    df = resolve_team(df, directory, "away_text", "away_team")
    start_ts = at_seconds("date", clock_to_seconds("start"))
    end_ts = at_seconds("date", clock_to_seconds("end"))
    df = df.withColumn("start_ts", start_ts).withColumn(
        "end_ts", F.when(end_ts < start_ts, F.timestamp_add("SECOND", F.lit(DAY), end_ts))
        .otherwise(end_ts))
    df = df.join(stored_once(_unique_fixtures(fixtures), "unique-fixtures"), ["league", "round", "home_team", "away_team"], "left")
    live = ((F.col("kickoff") <= F.col("end_ts"))
            & (F.timestamp_add("SECOND", F.lit(MATCH_SECONDS), F.col("kickoff")) >= F.col("start_ts")))
    return (df.withColumn("air", F.when(F.coalesce(live, F.lit(False)), F.lit(LIVE))
                          .otherwise(F.lit(NON_LIVE)))
            .withColumn("timeslot", F.when(F.col("air") == LIVE, F.col("live_timeslot")))
            .withColumn("dur_s", clock_to_seconds("dur"))
            .withColumn("matched", F.col("round").isNotNull() & F.col("match_in_season").isNotNull()))


def match_report(matched: DataFrame) -> DataFrame:
    """Airings placed against their fixture, labelled Live or Non-Live."""
    return matched.filter("matched").select(*REPORT_COLUMNS)


def reject_reason() -> F.Column:
    """Why an airing has no fixture: its title names no round, or no fixture matches."""
    return F.when(F.col("round").isNull(), F.lit("no round")).otherwise(F.lit("no fixture"))


def match_rejects(matched: DataFrame) -> DataFrame:
    """Airings the report cannot place, with the reason ('no round' or 'no fixture')."""
    reason = reject_reason()
    return matched.filter(~F.col("matched")).select(
        "file", "row_no", "league", "title", "description", "channel", reason.alias("reason"))


def withheld_leagues(rejects: DataFrame) -> DataFrame:
    """Leagues whose report must be held back, with their reject count."""
    return rejects.groupBy("league").agg(F.count(F.lit(1)).alias("n_rejects"))


def precision_digits(spec: DataFrame) -> DataFrame:
    """``(report, digits ARRAY<INT>)``: the first spec row by ord per report.

    The digit list is JSON, either ``[{"Digit": d}, ...]`` or ``{"Digit": [d, ...]}``.
    """
    first = spec.groupBy("report").agg(F.min_by("digits", F.col("ord")).alias("digits"))
    as_list = F.transform(F.from_json(F.col("digits"), "array<struct<Digit:int>>"),
                          lambda x: x["Digit"])
    as_obj = F.from_json(F.col("digits"), "struct<Digit:array<int>>")["Digit"]
    text = F.ltrim(F.col("digits"))
    digits = F.when(text.startswith("["), as_list).otherwise(as_obj)
    return first.select("report", digits.alias("digits"))


def round_report_metrics(report: DataFrame, spec: DataFrame, suffix: str = "-Match") -> DataFrame:
    """Round each metric to the digits the precision lookup sets for the league's report."""
    digits = precision_digits(spec).withColumnRenamed("report", "_report")
    df = report.withColumn("_report", F.concat(F.col("league"), F.lit(suffix)))
    df = df.join(digits, "_report", "left")
    return df.withColumn("metrics", round_metrics(F.col("metrics"), F.col("digits"))).drop(
        "_report", "digits")


def format_report(report: DataFrame, metric_names: list[tuple[str, str]]) -> DataFrame:
    """Delivery layout: fixed columns, clock texts, day fractions, '*' for every null.

    ``metric_names`` lists the (target, name) pairs to lay out as columns named
    ``"<target> <name>"``.  A metric without a target or name is not laid out; of
    repeated ones the first counts.
    """
    def show(c):
        return F.coalesce(c.cast("string"), F.lit("*"))

    report = report.withColumn("_labels", F.transform(
        F.col("metrics"), lambda m: F.concat(m["target"], F.lit(" "), m["name"])))
    firsts = F.filter(
        F.transform(F.col("metrics"), lambda m, i: F.struct(
            F.get("_labels", i).alias("label"), m["value"].alias("value"), i.alias("at"))),
        lambda m: F.array_position("_labels", m["label"]) == m["at"] + 1)
    report = report.withColumn("_values", F.map_from_entries(
        F.transform(firsts, lambda m: F.struct(m["label"], m["value"]))))
    metric_cols = [show(F.try_element_at("_values", F.lit(f"{t} {n}"))).alias(f"{t} {n}")
                   for t, n in metric_names]
    return report.select(
        "file", "row_no",
        show(round_label(F.col("round"))).alias("round"),
        show(F.col("match_in_season")).alias("match_in_season"),
        show(F.col("dur_s")).alias("dur_s"),
        show(day_fraction(F.col("dur_s"))).alias("dur"),
        show(F.col("air")).alias("air"), show(F.col("detail")).alias("detail"),
        F.lit("").alias("no"),
        show(F.col("market")).alias("market"), show(F.col("title")).alias("title"),
        show(F.col("description")).alias("description"), show(F.col("channel")).alias("channel"),
        show(F.date_format(F.col("date"), "yyyy-MM-dd")).alias("date"),
        show(F.date_format(F.col("date"), "EEEE")).alias("weekday"),
        show(F.col("timeslot")).alias("timeslot"),
        show(broadcast_clock(F.col("start_ts"), "start")).alias("start"),
        show(broadcast_clock(F.col("end_ts"), "end")).alias("end"),
        *metric_cols)


def global_position(df: DataFrame, order_cols: list, pos_col: str = "pos",
                    partitions: int | None = None) -> DataFrame:
    """1-based dense position of each row in a total order, without a single-task window.

    Rows are range-partitioned and sorted within partitions; each partition's
    row count is a tiny table whose running sum gives its offset.  The sorted
    rows are checkpointed first so both passes see the same partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ordered = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return ordered.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid") \
        .withColumn(pos_col, (F.col("_offset") + local + 1).cast("long")) \
        .drop("_pid", "_mid", "_offset")


def sort_report(report: DataFrame) -> DataFrame:
    """Position of each report row ordered by channel, date, start, file and row_no (nulls last)."""
    order = [F.col(c).asc_nulls_last() for c in ("channel", "date", "start_ts", "file", "row_no")]
    return global_position(report.select("file", "row_no", "channel", "date", "start_ts"), order) \
        .select("file", "row_no", "pos")


def unmapped_teams(fixture_rows: DataFrame, rated: DataFrame, aliases: DataFrame) -> DataFrame:
    """Team names in fixtures or airings that no alias resolves, with their counts."""
    fx = fixture_rows.select(F.lit("fixtures").alias("source"),
                             F.explode(F.array("home", "away")).alias("name"))
    split = split_teams(F.col("description"))
    air = rated.select(F.lit("airings").alias("source"),
                       F.explode(F.array(split["home"], split["away"])).alias("name"))
    names = fx.unionByName(air).withColumn("name", trim_all(F.col("name"))) \
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
    known = aliases.select(F.col("alias").alias("name")).distinct()
    return names.join(known, "name", "left_anti").groupBy("source", "name").agg(
        F.count(F.lit(1)).alias("n"))


def unknown_channels(programme: DataFrame, slots: DataFrame, channels: DataFrame) -> DataFrame:
    """Channels of the cleaned exports that have no code, with the rows carrying each."""
    used = programme.select("channel").unionByName(slots.select("channel")) \
        .filter(F.col("channel").isNotNull())
    return used.join(channels.select("channel"), "channel", "left_anti") \
        .groupBy("channel").agg(F.count(F.lit(1)).alias("n"))


def reach_requests(report: DataFrame, channels: DataFrame, league: str, first_day: str,
                   last_day: str) -> DataFrame:
    """Request lines for every slot of one league's season so far, split per broadcast day."""
    rows = report.filter((F.col("league") == league)
                         & F.col("date").between(F.lit(first_day).cast("date"),
                                                 F.lit(last_day).cast("date")))
    rows = rows.join(channels.select("channel", "code"), "channel", "inner")
    rows = rows.withColumn("key", slot_key("channel", broadcast_date("start_ts", "start"),
                                            broadcast_seconds("start_ts", "start")))
    pieces = day_pieces(rows, "start_ts", "end_ts")
    line = request_line(F.col("bdate"), F.col("code"), F.col("piece_start_s"), F.col("piece_end_s"),
                        F.col("key"))
    return pieces.select(line.alias("line")).filter(F.col("line").isNotNull()).distinct()
