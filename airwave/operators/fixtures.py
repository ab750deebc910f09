"""Fixture lists from stored fixture pages.

Fixture pages (``fixtures.example.test/<code>-2024-2025/round-N``) hold a table
of date, time, home and away.  A blank date repeats the row above on the same
page; times are in the site's zone, seven hours behind report time.

Plan shape: only the latest fetch of each URL is parsed (a partial aggregate
per URL, then a semi-join); the fill-down is a window per page, and the
season numbering a window per league over the fixtures, which are few
(hundreds per league and season).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airwave.functions.clock import at_seconds, fixture_date, hm_to_seconds, live_timeslot
from airwave.functions.text import trim_all
from airwave.operators.lookups import resolve_team, team_directory
from airwave.sources.pages import extract, latest_fetch_ids, latest_pages

FIXTURE_HOST = "fixtures.example.test/"
# URL league codes of the fixture site and the league each names.
LEAGUE_CODES = [("epl", "EPL"), ("esp", "La Liga"), ("ger", "Bundesliga"), ("fra", "Ligue 1"),
                ("ita", "Serie A")]
SITE_TO_REPORT_HOURS = 7   # report (Shanghai) time is seven hours ahead of the site
MATCH_SECONDS = 2 * 3600


def league_of_code(code_col) -> F.Column:
    out = None
    for code, league in LEAGUE_CODES:
        cond = code_col == code
        out = F.when(cond, F.lit(league)) if out is None else out.when(cond, F.lit(league))
    return out


def fixture_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("url").contains(FIXTURE_HOST))


def extract_fixture_rows(pages: DataFrame) -> DataFrame:
    """Raw fixture rows of every stored fixture page, with their position on the page."""
    rows = extract(fixture_pages(pages), "fixtures")
    code = F.regexp_extract(F.col("url"), r"fixtures\.example\.test/([a-z]+)-", 1)
    rnd = F.regexp_extract(F.col("url"), r"/round-([0-9]+)", 1)
    return rows.select("page_id", "row_no", league_of_code(code).alias("league"),
                       F.when(rnd != "", rnd.cast("int")).alias("round"),
                       "date", "time", "home", "away")


def fill_fixture_dates(rows: DataFrame) -> DataFrame:
    """Fill blank dates from the nearest earlier row of the same page and parse dd/mm/yyyy."""
    page = Window.partitionBy("page_id").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    own = F.nullif(F.col("date"), F.lit(""))
    filled = F.last(own, ignorenulls=True).over(page)
    out = rows.withColumn("date_text", filled)
    return out.withColumn("date", F.try_to_date(F.col("date_text"), "dd/MM/yyyy"))


def build_fixtures(pages: DataFrame, aliases: DataFrame, teams: DataFrame,
                   season: str = "2024-2025") -> DataFrame:
    """Numbered, team-resolved fixtures of one league season in report time.

    ``season`` is the season as written in the page URLs; only that season's
    round pages are read, so the numbering runs within one league season.
    """
    season_pages = fixture_pages(pages).filter(F.col("url").contains(f"-{season}/round-"))
    rows = fill_fixture_dates(extract_fixture_rows(latest_pages(season_pages)))
    rows = rows.filter(F.col("time").isNotNull() & (trim_all(F.col("time")) != ""))
    site = at_seconds(F.col("date"), hm_to_seconds(trim_all(F.col("time"))))
    rows = rows.withColumn("kickoff", F.timestamp_add("HOUR", F.lit(SITE_TO_REPORT_HOURS), site))
    directory = team_directory(aliases, teams)
    rows = resolve_team(rows, directory, "home", "home_team")
    rows = resolve_team(rows, directory, "away", "away_team")
    order = Window.partitionBy("league").orderBy(F.col("kickoff").asc_nulls_last(), "round",
                                                 "row_no", "page_id")
    return rows.select(
        "league", "round", F.row_number().over(order).cast("int").alias("match_in_season"),
        "home_team", "away_team", "kickoff", fixture_date("kickoff").alias("date"),
        F.concat(F.col("home_team"), F.lit(" vs. "), F.col("away_team")).alias("detail"),
        live_timeslot("kickoff", MATCH_SECONDS).alias("live_timeslot"))


def fixture_timeslot(fixtures: DataFrame) -> DataFrame:
    """Broadcast date and two-hour live timeslot on the 26-hour clock per fixture."""
    return fixtures.select("league", "match_in_season", fixture_date("kickoff").alias("date"),
                           live_timeslot("kickoff", MATCH_SECONDS).alias("timeslot"))


def page_manifest(pages: DataFrame, codes: list[str], season: str, first_round: int,
                  last_round: int) -> DataFrame:
    """Fixture pages a run needs (code × inclusive round range) and the stored fetch of each."""
    spark = pages.sparkSession
    wanted = (spark.createDataFrame([(c,) for c in codes], "code string")
              .withColumn("round", F.explode(F.sequence(F.lit(first_round), F.lit(last_round)))))
    wanted = wanted.withColumn("url", F.format_string(
        f"https://{FIXTURE_HOST}%s-{season}/round-%d", F.col("code"), F.col("round")))
    stored = latest_fetch_ids(pages.filter(F.col("url").contains(FIXTURE_HOST))).select("url", "page_id")
    return wanted.join(stored, "url", "left").select(
        "code", "round", "url", "page_id", F.col("page_id").isNotNull().alias("stored"))
