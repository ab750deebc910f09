"""The season report over both sources, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from airwave.operators import exports, season, summary
from airwave.operators.report import matched_airings
from airwave.schemas import EXPORT_GRID
from tests.builders import metrics, rated_rows

SLOTS = "start_ts timestamp_ntz, title string, competition string, season string, channel string"
FIXTURES = ("league string, round int, match_in_season int, home_team string, away_team string, "
            "kickoff timestamp_ntz, date date, detail string, live_timeslot string")
CHANNEL = "CCTV Football Channel"


def at(day, hour, minute=0):
    return dt.datetime(2024, 10, day, hour, minute)


def slot_export(spark, file, slots):
    """A slot export; ``slots`` are (market, key day, key clock, piece date, start, end, tvr)."""
    rows = [["Export"], [None] * 7 + ["All 4 years +"],
            ["地区", "Vehicles", "Channel", "Date", "Weekday", "Start Time", "End Time", "TVR(000)"]]
    rows += [[market, f"{CHANNEL} 2024-10-{day:02} {clock}", CHANNEL, f"2024-10-{date:02}", "x", start, end, tvr]
             for market, day, clock, date, start, end, tvr in slots]
    return spark.createDataFrame([(file, "载体", i, cells) for i, cells in enumerate(rows)], EXPORT_GRID)


def fixtures(spark):
    return spark.createDataFrame([
        ("EPL", 9, 1, "Alpha", "Beta", at(5, 20), at(5, 0).date(), "Alpha vs. Beta", "20:00-22:00"),
        ("EPL", 9, 2, "Beta", "Alpha", at(6, 20), at(6, 0).date(), "Beta vs. Alpha", "20:00-22:00"),
        ("EPL", 9, 3, None, "Alpha", at(7, 20), at(7, 0).date(), None, "20:00-22:00"),
        ("La Liga", 9, 1, "Alpha", "Beta", at(5, 20), at(5, 0).date(), "Alpha vs. Beta", "20:00-22:00"),
        ("Serie A", 9, 1, "Alpha", "Beta", at(5, 20), at(5, 0).date(), "Alpha vs. Beta", "20:00-22:00")], FIXTURES)


def guide(spark):
    slots = spark.createDataFrame([
        (at(5, 20), "英超?第9轮?甲队-乙队", "EPL", "2024/2025", CHANNEL),
        (at(5, 20), "英超?第9轮?丙队-乙队", "EPL", "2024/2025", CHANNEL),
        (at(6, 1), "英超?第9轮?甲队-乙队(直播)", "EPL", "2024/2025", CHANNEL),
        (at(7, 20), "英超?第9轮?甲队-乙队", "EPL", "2023/2024", CHANNEL),
        (at(8, 20), "西甲?第9轮?甲队-乙队", "La Liga", "2024/2025", CHANNEL)], SLOTS)
    first = slot_export(spark, "EPL_guide_a.xlsx", [
        ("NATIONAL(all)", 5, "20:00:00", 5, "20:00:00", "21:20:00", "3"),
        (None, 5, "25:00:00", 5, "25:00:00", "25:59:59", "4"), (None, 5, "25:00:00", 6, "02:00:00", "03:10:00", "5"),
        (None, 7, "20:00:00", 7, "20:00:00", "21:20:00", "6"), (None, 8, "20:00:00", 8, "20:00:00", "21:20:00", "7")])
    again = slot_export(spark, "EPL_guide_b.xlsx", [("NATIONAL(all)", 5, "20:00:00", 5, "20:00:00", "21:20:00", "9")])
    return season.guide_channel_airings(slots, exports.clean_slot_export(first.unionByName(again)),
                                        ("EPL", "La Liga"), "2024/2025", "2024-08-16", "2025-05-27")


def test_guide_slots_take_their_title_and_count_once(spark):
    got = {(r.file[10], r.row_no): (r.title, r.description, r.date.day, r.start, r.metrics[0].value)
           for r in guide(spark).collect()}
    # Of two programmes in one slot the smaller title counts; a slot cut at the day's end has two pieces.
    assert got == {("a", 3): ("英超第9轮", "丙队VS乙队", 5, "20:00:00", 3),
                   ("a", 4): ("英超第9轮", "甲队VS乙队(直播)", 5, "25:00:00", 4),
                   ("a", 5): ("英超第9轮", "甲队VS乙队(直播)", 6, "02:00:00", 5)}


def report(spark):
    rated = rated_rows(spark, [
        {"date": at(5, 0).date(), "market": "Guangdong", "metrics": metrics("2")},
        {"date": at(9, 0).date(), "metrics": metrics(None), "channel": "CCTV-1"},
        {"league": "La Liga", "date": at(5, 0).date(), "market": "Hubei"}])
    aliases = spark.createDataFrame([("甲队", "A"), ("乙队", "B")], "alias string, team_code string")
    teams = spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], "team_code string, name string")
    return season.season_report(rated, guide(spark), fixtures(spark), aliases, teams)


def test_one_reject_holds_back_its_league(spark, tmp_path):
    rows = season.with_release(report(spark)).cache()
    got = {(r.source, r.row_no): (r.league, r.released, r.reason, r.match_in_season, r.air, r.timeslot, r.market)
           for r in rows.collect()}
    assert got == {
        ("rated", 1): ("EPL", False, None, 1, "Live", "20:00-22:00", "Guangdong Prov."),
        ("rated", 2): ("EPL", False, None, 1, "Non-Live", None, "China National"),
        ("rated", 3): ("La Liga", True, None, 1, "Live", "20:00-22:00", "Hubei"),
        ("guide", 3): ("EPL", False, "no fixture", None, None, None, "China National"),
        ("guide", 4): ("EPL", False, None, 1, "Non-Live", None, "China National"),
        ("guide", 5): ("EPL", False, None, 1, "Non-Live", None, "China National")}
    season.write_season_report(rows, str(tmp_path / "out"))
    assert [(r.league, r.row_no) for r in spark.read.parquet(str(tmp_path / "out/released")).collect()] == [("La Liga", 3)]
    assert [(r.reason, r.row_no) for r in spark.read.parquet(str(tmp_path / "out/rejects")).collect()] == [("no fixture", 3)]


def test_coverage_of_every_fixture(spark):
    found = season.match_coverage(fixtures(spark), report(spark), ("EPL", "La Liga"))
    assert {(r.league, r.match_in_season): (r.status, r.channels, r.live_channels, r.first_start, r.cul_tvr)
            for r in found.collect()} == {
        ("EPL", 1): ("live", 3, 1, at(5, 20), Decimal(11)), ("EPL", 2): ("not shown", 0, 0, None, None),
        ("EPL", 3): ("unknown", 0, 0, None, None), ("La Liga", 1): ("live", 1, 1, at(5, 20), Decimal(1))}


def test_leagues_are_released_without_moving_the_report(spark, capsys):
    row = "league string, reason string, " + ", ".join(
        f"{c} string" for c in season.REPORT_COLUMNS if c not in ("league", "reason", "released"))
    empty = [None] * (len(season.REPORT_COLUMNS) - 3)
    report = spark.createDataFrame([("EPL", None, *empty), ("EPL", "no round", *empty), ("La Liga", None, *empty)], row)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        released = season.with_release(report)
        released.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(tuple(r) for r in released.select("league", "released").collect()) == [
            ("EPL", False), ("EPL", False), ("La Liga", True)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_airings_stay_in_place_when_matched_to_fixtures(spark, capsys):
    aliases = spark.createDataFrame([("Alpha", "A")], "alias string, team_code string")
    teams = spark.createDataFrame([("A", "Alpha")], "team_code string, name string")
    matched_airings(rated_rows(spark, [{}]), fixtures(spark), aliases, teams).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


def test_summaries_carry_only_the_metrics_they_add_up(spark):
    block = metrics("5", "7") + metrics("1", "2", target="Women")
    row = rated_rows(spark, [{"metrics": block}]).withColumn("dur_s", F.lit(86400))
    slim = summary.headline_metrics(row)
    assert {m["target"] for m in slim.first()["metrics"]} == {"All 4 years +"}
    assert summary.league_summary(slim).collect() == summary.league_summary(row).collect()


def test_an_airing_counts_once_for_each_audience_group(spark):
    block = metrics("5", "7") + metrics("1", "2", target="Women") + metrics("3", "4", target="Women")
    rows = rated_rows(spark, [{"metrics": block}]).withColumn("air", F.lit("Live"))
    found = {r["target"]: (r["nn"], r["tvr"], r["rch"], r["share"]) for r in summary.audience_profile(rows).collect()}
    assert found == {"All 4 years +": (1, Decimal(5), Decimal(7), 1.0), "Women": (1, Decimal(4), Decimal(6), 0.8)}
