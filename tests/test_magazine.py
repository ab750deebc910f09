"""The rated magazine show and the audience profile, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from airwave.operators import magazine, summary
from airwave.schemas import MAGAZINE_LOG, METRICS, PRECISION_SPEC

SLOTS = f"file string, row_no int, slot_key string, metrics {METRICS.simpleString()}"
DAY = dt.date(2024, 10, 5)
CHANNEL = "CCTV Sports Plus"


def rated(spark, spec):
    log = spark.createDataFrame([
        (1, DAY, "20:00:00", "21:00:00", "show", "Total Soccer"), (2, DAY, "20:10:00", "20:20:00", "goals", "EPL"),
        (3, DAY, "25:50:00", "02:04:00", "show", "GER"), (4, DAY, "20:30:00", "20:40:00", "x", " "),
        (5, DAY, "20:40:00", "20:50:00", "x", "FRA")], MAGAZINE_LOG)

    def values(*numbers):
        return [("All 4 years +", name, None if v is None else Decimal(v))
                for name, v in zip(("TVR(000)", "Rch(000)"), numbers)]

    slots = spark.createDataFrame([
        ("b", 1, f"{CHANNEL} 2024-10-05 20:00:00", values("9", "9")),
        ("a", 7, f"{CHANNEL} 2024-10-05 20:00:00", values("1.225", "2.5")),
        ("a", 8, f"{CHANNEL} 2024-10-05 25:50:00", values(None, "3.5"))], SLOTS)
    titles = spark.createDataFrame([("show", "Show")], "title string, title_eng string")
    return magazine.rated_magazine(log, slots, titles, spark.createDataFrame(spec, PRECISION_SPEC), CHANNEL,
                                   ("GER", "ESP", "EPL"))


def test_magazine_ratings_are_rounded_and_unrated_rows_listed(spark):
    report = rated(spark, [(2, "Total Soccer", "[]", '[{"Digit": 9}]'),
                           (1, "Total Soccer", "[]", '[{"Digit": 2}, {"Digit": 0}]')]).cache()
    got = {(r.league, r.row_no): (r.dur_s, r.title_eng, r.metrics and [m.value for m in r.metrics]) for r in report.collect()}
    episode = (3600, "Show", [Decimal("1.22"), 2])
    assert got == {("GER", 1): episode, ("ESP", 1): episode, ("EPL", 1): episode,
                   ("EPL", 2): (600, None, None), ("GER", 3): (2 * 3600 + 4 * 60 + 86400 - 25 * 3600 - 3000, "Show", [None, 4])}
    assert {r.market for r in report.collect()} == {"China National"}
    assert [r.row_no for r in magazine.unrated_rows(report).collect()] == [2]


def test_magazine_without_precision_stays_unrounded(spark):
    assert rated(spark, []).filter("row_no = 1").first().metrics[0].value == Decimal("1.225")


def test_audience_profile_by_group(spark):
    def block(*cells):
        return [(target, name, None if v is None else Decimal(v)) for target, name, v in cells]

    every, men = "All 4 years +", "Male 4+"
    rows = [("EPL", "Live", block((every, "TVR(000)", 4), (every, "Rch(000)", 8), (men, "TVR(000)", 1), (men, "TVR%", 7))),
            ("EPL", "Live", block((every, "TVR(000)", None), (men, "TVR(000)", 2), (None, "TVR(000)", 5))),
            ("EPL", "Non-Live", block((men, "TVR(000)", 3))), ("La Liga", "Live", None),
            ("La Liga", "Live", block((every, "TVR(000)", 0), (men, "Rch(000)", 3)))]
    report = spark.createDataFrame(rows, f"league string, air string, metrics {METRICS.simpleString()}")
    assert {(r.league, r.air, r.target): (r.nn, r.tvr, r.rch, r.share) for r in summary.audience_profile(report).collect()} == {
        ("EPL", "Live", every): (2, 4, 8, 1.0), ("EPL", "Live", men): (2, 3, 0, 0.75),
        ("EPL", "Non-Live", men): (1, 3, 0, None),
        ("La Liga", "Live", every): (1, 0, 0, None), ("La Liga", "Live", men): (1, 0, 3, None)}
