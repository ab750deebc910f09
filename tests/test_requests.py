"""Request lines for the external ratings tool: guide slots, magazine rows and reach slots."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from airwave.operators import guide, magazine, report
from tests.builders import metrics

SLOT_SCHEMA = ("start_ts timestamp_ntz, end_ts timestamp_ntz, title string, programme string, "
               "description string, competition string, season string, channel string")
CHANNEL = "CCTV Football Channel"


def slot(start, description="甲队-乙队", minutes=80):
    return (start, start + dt.timedelta(minutes=minutes), "t", "英超第9轮", description, "EPL",
            "2024/2025", CHANNEL)


def test_guide_request_lines_split_at_the_day_boundary(spark):
    slots = spark.createDataFrame([
        slot(dt.datetime(2024, 10, 22, 9, 45)),
        slot(dt.datetime(2024, 10, 28, 0, 35)),
        slot(dt.datetime(2024, 10, 27, 22, 25), description="甲队-乙队(直播)"),
        slot(dt.datetime(2024, 10, 28, 1, 55)),
        slot(dt.datetime(2024, 9, 30, 12, 0)),             # outside the period
    ], SLOT_SCHEMA)
    codes = spark.createDataFrame([(CHANNEL, 3505)], "channel string, code int")
    out = {(r.line, r.slot_key) for r in guide.guide_requests(
        slots, codes, "EPL", "2024/2025", "2024-10-01", "2024-10-31").collect()}
    assert {line[:27] for line, _ in out} == {
        "20241022 3505 094500 110500", "20241027 3505 243500 255500", "20241027 3505 222500 243500",
        "20241027 3505 255500 255959", "20241028 3505 020000 031500"}
    keys = {line[:27]: key for line, key in out}
    assert keys["20241028 3505 020000 031500"] == f"{CHANNEL} 2024-10-27 25:55:00"
    assert keys["20241027 3505 243500 255500"] == f"{CHANNEL} 2024-10-27 24:35:00"


def test_magazine_request_line_and_duration(spark):
    log = spark.createDataFrame([
        (1, dt.date(2024, 10, 28), "18:35:02", "19:25:01", "Total Soccer 1", "Total Soccer"),
        (2, dt.date(2024, 10, 28), "18:35:02", "19:25:01", "Total Soccer 1", "Total Soccer"),
        (3, dt.date(2024, 10, 28), "25:50:00", "02:04:00", "Late", "EPL"),
        (4, dt.date(2024, 10, 28), "19:00:00", "19:10:00", "Blank", " "),
        (5, dt.date(2024, 10, 1), "19:00:00", "19:10:00", "First day", "EPL"),
    ], "row_no long, date date, start string, end string, title string, league string")
    codes = spark.createDataFrame([("CCTV Sports Plus", 5)], "channel string, code int")
    out = {(r.line, r.dur_s) for r in magazine.magazine_requests(
        log, codes, "CCTV Sports Plus", "2024-10-01", "2024-10-31").collect()}
    assert out == {("20241028 0005 183502 192501 CCTV Sports Plus 2024-10-28 18:35:02", 2999),
                   ("20241028 0005 255000 020400 CCTV Sports Plus 2024-10-28 25:50:00", 840)}


def test_magazine_fan_out_and_empty_episodes(spark):
    log = spark.createDataFrame([
        (1, "x", "GER"), (2, "ep1", "Total Soccer"), (3, "a", "EPL"), (4, "ep2", "Total Soccer"),
        (5, "b", "GER"), (6, "c", "FRA"), (7, "d", None)],
        "row_no long, title string, league string")
    fan = {(r.code, r.row_no) for r in magazine.fan_out_segments(log, ("GER", "ESP", "EPL")).collect()}
    assert fan == {("GER", 1), ("GER", 2), ("GER", 4), ("GER", 5), ("ESP", 2), ("ESP", 4),
                   ("EPL", 2), ("EPL", 3), ("EPL", 4)}
    kept = sorted(r.row_no for r in magazine.drop_empty_episodes(log, "GER").collect())
    assert kept == [1, 3, 4, 5, 6, 7]


def test_reach_request_splits_into_next_broadcast_day(spark):
    rep = spark.createDataFrame(
        [("Ligue 1", "CCTV5+ Sports Competition Channel", dt.date(2024, 9, 27),
          dt.datetime(2024, 9, 28, 1, 0), dt.datetime(2024, 9, 28, 2, 24), metrics("1"))],
        "league string, channel string, date date, start_ts timestamp_ntz, end_ts timestamp_ntz, "
        "metrics array<struct<target:string,name:string,value:decimal(18,6)>>")
    codes = spark.createDataFrame([("CCTV5+ Sports Competition Channel", 3680)], "channel string, code int")
    out = sorted(r.line for r in report.reach_requests(rep, codes, "Ligue 1", "2024-08-16",
                                                        "2024-10-31").collect())
    key = "CCTV5+ Sports Competition Channel 2024-09-27 25:00:00"
    assert out == [f"20240927 3680 250000 255959 {key}", f"20240928 3680 020000 022400 {key}"]
    assert Decimal("1") == rep.first().metrics[0].value
