"""What jobs write beside their result, read back from the shared folder."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from airwave.functions.text import SEASON
from airwave.operators import request_status
from airwave.plans import jobs
from airwave.schemas import MAGAZINE_LOG
from airwave.session import checkpoint_root

CHANNEL = "CCTV-5"


def written(spark, name):
    """The newest folder that a job has written under a name."""
    root = checkpoint_root(spark)
    found = [os.path.join(root, f) for f in os.listdir(root) if f.startswith(f"{name}-")]
    return max(found, key=os.path.getmtime)


@pytest.mark.parametrize("job", ["span_requests", "guide_requests", "magazine_requests", "reach_requests"])
def test_requests_are_written_as_headerless_sheets(spark, small_tables, job):
    lines = {r.line for r in getattr(jobs, job)(spark, small_tables).collect()}
    assert {r.value for r in spark.read.text(written(spark, "request-sheets")).collect()} == lines


def test_match_report_is_written_by_league_with_its_rejects(spark, small_tables):
    rows = jobs.match_report(spark, small_tables)
    folder = written(spark, "match-report")
    leagues = {name[len("league="):] for name in os.listdir(folder) if name.startswith("league=")}
    assert leagues == {r.league for r in rows.select("league").distinct().collect()}
    rejects = spark.read.parquet(written(spark, "match-rejects"))
    assert rejects.select("file", "row_no", "reason").exceptAll(
        jobs.match_rejects(spark, small_tables).select("file", "row_no", "reason")).isEmpty()
    assert rejects.count() + rows.count() == jobs.rated_airings(spark, small_tables).count()


def test_lists_of_what_is_still_missing(spark, small_tables):
    jobs.build_guide_slots(spark, small_tables)
    missing = {r.date for r in jobs.guide_gap_dates(spark, small_tables).filter("not has_manual").collect()}
    assert {r.date for r in spark.read.parquet(written(spark, "guide-dates-to-type-in")).collect()} <= missing
    jobs.magazine_report(spark, small_tables)
    assert spark.read.parquet(written(spark, "titles-to-translate")).count() == \
        jobs.untranslated_titles(spark, small_tables).count()


def test_status_of_requests(spark):
    day = dt.date(2024, 10, 5)
    log = spark.createDataFrame([(i, day, f"2{i}:00:00", f"2{i}:30:00", "x", "EPL") for i in range(3)]
                                + [(9, day, "22:00:00", "22:30:00", "x", None)], MAGAZINE_LOG)
    slots = spark.createDataFrame(
        [(dt.datetime(2024, 10, 6, 1), dt.datetime(2024, 10, 6, 2, 20), "p", "d", league, season, channel)
         for league, season, channel in (("EPL", SEASON, CHANNEL), ("La Liga", SEASON, CHANNEL), ("EPL", "old", "other"),
                                         ("EPL", SEASON, "no code"))],
        "start_ts timestamp_ntz, end_ts timestamp_ntz, programme string, description string, competition string, "
        "season string, channel string")
    airing = ("f", "EPL", "National", "2024/2025", "d", "other", "x", None)
    airings = spark.createDataFrame(
        [(*airing, 1, day, "23:00:00", "26:00:00", "03:00:00"), (*airing, 2, dt.date(2024, 10, 6), "02:00:00", "02:30:00", "00:30:00")],
        "file string, league string, market string, title string, description string, channel string, weekday string, "
        "metrics string, row_no int, date date, start string, end string, dur string")
    asked = request_status.season_requests(airings, slots, log, ("EPL", "La Liga"), SEASON, CHANNEL)
    crosstab = spark.createDataFrame([("La Liga", "2024-10-05 other")], "league string, span_key string")
    export = spark.createDataFrame([("EPL", f"{CHANNEL} 2024-10-05 25:00:00"), ("GER", f"{CHANNEL} 2024-10-05 21:00:00"),
                                    ("GER", f"{CHANNEL} 2024-10-05 21:00:00")], "league string, slot_key string")
    codes = spark.createDataFrame([(CHANNEL, 5), ("other", 7)], "channel string, code int")
    rows = request_status.request_status(asked, request_status.answered_keys(crosstab, export), codes).collect()
    assert {(r.kind, r.league, r.request_key): r.status for r in rows} == {
        ("cut programme", "EPL", "2024-10-05 other"): "open",
        ("guide slot", "EPL", f"{CHANNEL} 2024-10-05 25:00:00"): "rated",
        ("guide slot", "La Liga", f"{CHANNEL} 2024-10-05 25:00:00"): "open",
        ("guide slot", "EPL", "no code 2024-10-05 25:00:00"): "no code",
        **{("magazine", "Total Soccer", f"{CHANNEL} 2024-10-05 2{i}:00:00"): "rated" if i == 1 else "open" for i in range(3)}}
    assert sorted(r.line for r in rows if r.status == "open" and r.kind != "magazine") == [
        "20241005 0005 250000 255959 CCTV-5 2024-10-05 25:00:00", "20241005 0007 230000 255959 2024-10-05 other",
        "20241006 0005 020000 022000 CCTV-5 2024-10-05 25:00:00", "20241006 0007 020000 023000 2024-10-05 other"]
    assert {r.date for r in rows} == {day}
