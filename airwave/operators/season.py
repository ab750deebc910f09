"""The season report: rated and guide-channel airings together, and which leagues may go out.

Guide-channel airings get their title from the guide and their ratings from the slot exports,
then take the shape of rated airings, so both are placed against the fixtures by the same rules.
One airing without a fixture holds back the report of its whole league.

Plan shape: both sources are placed in one pass over their union; the leagues with a reject are
a table of a few rows joined back.  Counts per fixture are grouped by channel first, so no
fixture's airings gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airwave.functions.clock import broadcast_date, broadcast_seconds
from airwave.functions.metrics import metric_value
from airwave.functions.requests import slot_key
from airwave.functions.text import extract_matchup, split_title
from airwave.operators.report import LIVE, matched_airings, reject_reason
from airwave.schemas import MEASURE

RATED, GUIDE = "rated", "guide"
# Market names as the delivered reports show them.
MARKET_NAMES = {"National": "China National", "Guangdong": "Guangdong Prov.",
                "Tianjin": "Tianjin Muni.", "Beijing": "Beijing Muni."}
AIRING = ["source", "file", "row_no", "league", "market", "title", "description", "channel", "date",
          "start", "end", "dur", "metrics"]
REPORT_COLUMNS = ["source", "file", "row_no", "league", "released", "reason", "round", "match_in_season",
                  "air", "detail", "market", "title", "description", "channel", "date", "timeslot",
                  "start_ts", "end_ts", "metrics"]


def market_name(market) -> F.Column:
    """The market as delivered reports name it; others stay as they are."""
    names = F.create_map(*[F.lit(part) for pair in MARKET_NAMES.items() for part in pair])
    return F.coalesce(F.try_element_at(names, market), market)


def guide_channel_airings(slots: DataFrame, slot_export: DataFrame, leagues: tuple[str, ...], season: str,
                          first_day: str, last_day: str) -> DataFrame:
    """Exported slots of the guide channel under their guide titles, in the shape of rated airings.

    A slot exported again counts once, first by file and row number.  Of several programmes
    listed for one slot the smallest title counts.
    """
    day = broadcast_date("start_ts", "start")
    key = slot_key("channel", day, broadcast_seconds("start_ts", "start"))
    listed = slots.filter(F.col("competition").isin(*leagues) & (F.col("season") == season)
                          & day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))) \
        .groupBy(F.col("competition").alias("league"), key.alias("slot_key")).agg(F.min("title").alias("raw"))
    fields = ["file", "row_no", "market", "channel", "date", "end", "metrics"]
    pieces = slot_export.groupBy("league", "slot_key", "start").agg(
        F.min_by(F.struct(*fields), F.struct("file", "row_no")).alias("piece"))
    parts = split_title(F.col("raw"))
    matchup = extract_matchup(parts["programme"], parts["description"])
    return pieces.join(listed, ["league", "slot_key"]).select(
        "league", "start", "piece.*", matchup["programme"].alias("title"),
        matchup["description"].alias("description")) \
        .withColumn("source", F.lit(GUIDE)).withColumn("dur", F.lit(None).cast("string")).select(*AIRING)


def season_report(rated: DataFrame, guide: DataFrame, fixtures: DataFrame, aliases: DataFrame,
                  teams: DataFrame) -> DataFrame:
    """Every airing with its fixture or the ``reason`` why it has none.

    Fixture columns are null for airings that could not be placed.
    """
    airings = rated.withColumn("source", F.lit(RATED)).select(*AIRING).unionByName(guide)
    matched = matched_airings(airings, fixtures, aliases, teams).withColumn(
        "reason", F.when(~F.col("matched"), reject_reason()))
    placed = {c: F.when(F.col("matched"), F.col(c)) for c in ("match_in_season", "air", "detail", "timeslot")}
    return matched.withColumns(placed).withColumn("market", market_name(F.col("market"))) \
        .select(*[c for c in REPORT_COLUMNS if c != "released"])


def with_release(report: DataFrame) -> DataFrame:
    """Add ``released``: whether the league has no airing with a reason.

    The held leagues are a few rows at any size of the report, so they are broadcast: a join by
    league would bring a whole league into one task.
    """
    held = report.filter(F.col("reason").isNotNull()).select(F.col("league").alias("_held")) \
        .distinct().withColumn("_is_held", F.lit(True))
    return report.join(F.broadcast(held), F.col("league").eqNullSafe(F.col("_held")), "left") \
        .withColumn("released", F.col("_is_held").isNull()).select(*REPORT_COLUMNS)


def write_season_report(report: DataFrame, folder: str) -> None:
    """Write the released leagues' reports, one partition each, and all rejects with their reason."""
    report.filter("released").write.partitionBy("league").parquet(f"{folder}/released")
    report.filter(F.col("reason").isNotNull()).write.parquet(f"{folder}/rejects")


def match_coverage(fixtures: DataFrame, report: DataFrame, leagues: tuple[str, ...]) -> DataFrame:
    """For every fixture whether it was shown live, later or not at all, where and to what audience."""
    match = ["league", "match_in_season"]
    live = F.col("air") == LIVE
    by_channel = report.filter(F.col("reason").isNull()).groupBy(*match, "channel").agg(
        F.max(live).alias("live"), F.min("start_ts").alias("first_start"),
        F.sum(metric_value("metrics")).alias("tvr"))
    shown = by_channel.groupBy(*match).agg(
        F.count("channel").alias("channels"), F.count(F.when(F.col("live"), F.col("channel"))).alias("live_channels"),
        F.max("live").alias("live"), F.min("first_start").alias("first_start"),
        F.coalesce(F.sum("tvr"), F.lit(0)).cast(MEASURE).alias("cul_tvr"))
    status = (F.when(F.col("live"), "live").when(F.col("live").isNotNull(), "delayed")
              .when(F.col("home_team").isNull() | F.col("away_team").isNull(), "unknown").otherwise("not shown"))
    return fixtures.filter(F.col("league").isin(*leagues)).join(shown, match, "left").select(
        "league", "match_in_season", "round", "detail", "kickoff", status.alias("status"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("channels", "live_channels")],
        "first_start", "cul_tvr")
