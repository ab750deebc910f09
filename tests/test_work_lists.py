"""Lists for people who keep lookups complete, and report layouts, worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from airwave.operators import exports, fixtures, guide, magazine, report, spans, summary
from airwave.schemas import EXPORT_GRID
from tests.builders import airing_cells, metrics, pages, programme_grid, rated_rows
from tests.test_report import matched

SLOTS = ("competition string, season string, start_ts timestamp_ntz, end_ts timestamp_ntz, programme string, "
         "description string, channel string")


def slot_export(spark, rows, file="EPL_s.xlsx"):
    head = [["Export"], [None] * 7 + ["All 4 years +", None],
            ["地区", "Vehicles", "Channel", "Date", "Weekday", "Start Time", "End Time", "TVR(000)", "Rch(000)"]]
    return exports.clean_slot_export(spark.createDataFrame(
        [(file, "载体", i, r) for i, r in enumerate(head + rows)], EXPORT_GRID))


def slot_row(market, channel, start, tvr="3"):
    return [market, f"{channel} 2024-10-26 {start}", channel, "2024-10-26", "Saturday", start, "21:00:00", tvr, "*"]


def values(row):
    return [(m.target, m.name, m.value) for m in row.metrics]


def test_slot_rows_stay_in_their_own_market(spark):
    listed = [("NATIONAL(all)", "CCTV-5", "20:00:00"), (None, "Qinghai TV", "20:00:00"), (None, "Hunan TV", "20:00:00"),
              ("DUMMY", "CCTV-5", "20:00:00"), ("HUNAN(all)", "Hunan TV", "bad")]
    cells = [slot_row(*x) for x in listed]
    rows = slot_export(spark, [*cells[:4], [None, "摘要"], cells[4]]).orderBy("row_no").collect()
    assert [(r.row_no, r.league, r.market, r.slot_key, r.start) for r in rows] == [
        (3, "EPL", "National", "CCTV-5 2024-10-26 20:00:00", "20:00:00"),
        (4, "EPL", "National", "Qinghai TV 2024-10-26 20:00:00", "20:00:00"),
        (8, "EPL", "Hunan", "Hunan TV 2024-10-26 bad", "bad")]
    assert values(rows[0])[0] == ("All 4 years +", "TVR(000)", Decimal(3))


def test_metrics_and_times_of_each_airing(spark):
    airings = exports.clean_programme_export(programme_grid(spark, "EPL_a.xlsx", [
        airing_cells("NATIONAL(all)", "t", "d", "CCTV-5", "2024-10-26", "25:30:00", "01:00:00", "02:30:00", "1.5", "7"),
        airing_cells(None, "t", "d", "CCTV-5", "2024-10-26", "20:00:00", None, "21:00:00")]))
    long = exports.metrics_long(airings.filter("row_no = 3")).collect()
    assert [(r.league, r.target, r.metric, r.value) for r in long] == [
        ("EPL", "All 4 years +", "TVR(000)", Decimal("1.5")), ("EPL", "All 4 years +", "Rch(000)", Decimal(7))]
    first, second = spans.airing_intervals(airings).orderBy("row_no").collect()
    # An end before its start is on the clock of the following day.
    assert (first.start_ts, first.end_ts, first.dur_s, first.bad_clock) == (
        dt.datetime(2024, 10, 27, 1, 30), dt.datetime(2024, 10, 27, 2, 30), 3600, False)
    assert (second.start_ts, second.end_ts, second.dur_s, second.bad_clock) == (None, None, None, True)


def test_names_that_lookups_lack(spark):
    airings = exports.clean_programme_export(programme_grid(spark, "EPL_a.xlsx", [
        airing_cells("NATIONAL(all)", "t", "甲队VS丁队", c, "2024-10-26", "20:00:00", "01:00:00", "21:00:00")
        for c in ("CCTV-5", "CCTV-9", "CCTV-9")]))
    slots = slot_export(spark, [slot_row("NATIONAL(all)", "CCTV-9", "20:00:00")])
    codes = spark.createDataFrame([("CCTV-5", 5)], "channel string, code int")
    assert [tuple(r) for r in report.unknown_channels(airings, slots, codes).collect()] == [("CCTV-9", 3)]
    played = spark.createDataFrame([("Home A", " Away B "), ("Home A", None), ("", "Away B")],
                                   "home string, away string")
    known = spark.createDataFrame([("Home A", "A"), ("甲队", "A"), ("甲队", "B")],
                                  "alias string, team_code string")
    assert {tuple(r) for r in report.unmapped_teams(played, airings, known).collect()} == {
        ("fixtures", "Away B", 2), ("airings", "丁队", 3)}
    log = spark.createDataFrame([(1, "new"), (2, "old"), (3, "new")], "row_no int, title string")
    titles = spark.createDataFrame([("old", "Old")], "title string, title_eng string")
    assert [tuple(r) for r in magazine.untranslated_titles(log, titles).collect()] == [("new", 2)]


def test_pages_to_fetch(spark):
    url = "https://fixtures.example.test/epl-2024-2025/round-"
    stored = pages(spark, [(4, url + "2", ""), (6, url + "2", ""), (7, url + "9", "")])
    rows = fixtures.page_manifest(stored, ["epl"], "2024-2025", 1, 2).orderBy("round").collect()
    assert [tuple(r) for r in rows] == [("epl", 1, url + "1", None, False), ("epl", 2, url + "2", 6, True)]


def test_guide_slots_take_their_ratings(spark):
    at = dt.datetime(2024, 10, 26, 20)
    slots = spark.createDataFrame([
        ("EPL", "2024/2025", at, at + dt.timedelta(hours=1), "英超第9轮", "甲队VS乙队", "CCTV-5"),
        ("EPL", "2023/2024", at + dt.timedelta(hours=1), None, "old", None, "CCTV-5"),
        ("La Liga", "2024/2025", at + dt.timedelta(hours=2), None, "other", None, "CCTV-5")], SLOTS)
    rated = slot_export(spark, [slot_row("NATIONAL(all)", "CCTV-5", f"{h}:00:00") for h in (19, 20, 21, 22)])
    rows = guide.guide_airings(slots, rated, "EPL", "EPL", "2024/2025", "2024-10-26", "2024-10-26").collect()
    assert [(r.row_no, r.title, r.description, r.dur, values(r)[0][2]) for r in rows] == [
        (4, "英超第9轮", "甲队VS乙队", "01:00:00", Decimal(3))]


def test_delivered_layout_and_order(spark):
    rows = report.match_report(matched(spark, [
        {"metrics": metrics("1.5", None)}, {"start": "25:00:00", "end": "26:00:00", "dur": "01:00:00", "metrics": None},
        {"channel": "CCTV-1"}]))
    laid_out = report.format_report(rows, [("All 4 years +", "TVR(000)"), ("All 4 years +", "Rch(000)")])
    live, late, _ = laid_out.orderBy("row_no").collect()
    assert (live.air, live.match_in_season, live.detail, live.no, live.date, live.weekday, live.timeslot) == (
        "Live", "1", "Alpha vs. Beta", "", "2024-10-26", "Saturday", "20:00-22:00")
    assert (live.start, live.end, live.dur_s) == ("20:00:00", "21:50:00", "6600")
    assert abs(float(live.dur) - 110 / 1440) < 1e-12
    assert (Decimal(live["All 4 years + TVR(000)"]), live["All 4 years + Rch(000)"]) == (Decimal("1.5"), "*")
    assert (late.air, late.timeslot, late.start, late.end, late["All 4 years + TVR(000)"]) == (
        "Non-Live", "*", "25:00:00", "26:00:00", "*")
    assert {r.row_no: r.pos for r in report.sort_report(rows).collect()} == {3: 1, 1: 2, 2: 3}


def test_summary_labels_and_missing_leagues(spark):
    rows = spark.createDataFrame([(1, "EPL", "Live"), (2, "EPL", "Live"), (3, "EPL", "Delay"), (4, "La Liga", "Delay")],
                                 "ord int, league string, air_type string")
    assert [tuple(r) for r in summary.blank_repeated_labels(rows).orderBy("ord").collect()] == [
        (1, "EPL", "Live"), (2, None, None), (3, None, "Delay"), (4, "La Liga", "Delay")]
    counts = spark.createDataFrame([("EPL", 3), ("Cup", 1)], "league string, nn int")
    assert {tuple(r) for r in summary.complete_league_summary(counts, ["EPL", "Serie A"]).collect()} == {
        ("EPL", 3), ("Cup", 1), ("Serie A", None)}
