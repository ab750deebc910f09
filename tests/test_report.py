"""Matching airings to fixtures, the Live rule, rejects and metric rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from airwave.operators import report, summary
from tests.builders import metrics, rated_rows

FIXTURE_SCHEMA = ("league string, round int, match_in_season int, home_team string, "
                  "away_team string, kickoff timestamp_ntz, date date, detail string, "
                  "live_timeslot string")


def lookups(spark):
    aliases = spark.createDataFrame([("甲队", "T1"), ("乙队", "T2"), ("乙队", "T9")],
                                    "alias string, team_code string")
    teams = spark.createDataFrame([("T1", "Alpha"), ("T2", "Beta"), ("T9", "Omega")],
                                  "team_code string, name string")
    fixtures = spark.createDataFrame(
        [("EPL", 9, 1, "Alpha", "Beta", dt.datetime(2024, 10, 26, 20, 0), dt.date(2024, 10, 26),
          "Alpha vs. Beta", "20:00-22:00")], FIXTURE_SCHEMA)
    return fixtures, aliases, teams


def matched(spark, rows):
    fixtures, aliases, teams = lookups(spark)
    return report.matched_airings(rated_rows(spark, rows), fixtures, aliases, teams)


def test_live_window_touching_counts(spark):
    m = matched(spark, [
        {"start": "22:00:00", "end": "23:00:00"},
        {"start": "22:00:01", "end": "23:00:00"},
        {"start": "18:00:00", "end": "20:00:00"},
    ])
    got = {r.row_no: (r.air, r.timeslot) for r in report.match_report(m).collect()}
    assert got == {1: ("Live", "20:00-22:00"), 2: ("Non-Live", None), 3: ("Live", "20:00-22:00")}


def test_rejects_hold_every_airing_once_with_reason(spark):
    m = matched(spark, [
        {"description": "甲队 VS 乙队(直播)"},
        {"title": "2024/2025赛季英超集锦"},
        {"description": "乙队VS甲队"},          # swapped teams do not match
        {"description": "甲队VS丙队"},          # unknown team
        {"title": "2024/2025赛季英超第十轮"},    # no such fixture in round 10
    ])
    kept = {r.row_no for r in report.match_report(m).collect()}
    rejects = {r.row_no: r.reason for r in report.match_rejects(m).collect()}
    assert kept == {1}
    assert rejects == {2: "no round", 3: "no fixture", 4: "no fixture", 5: "no fixture"}
    held = [(r.league, r.n_rejects) for r in report.withheld_leagues(report.match_rejects(m)).collect()]
    assert held == [("EPL", 4)]


def test_alias_with_two_codes_takes_the_smallest(spark):
    m = matched(spark, [{}])
    assert [r.detail for r in report.match_report(m).collect()] == ["Alpha vs. Beta"]


def test_half_even_rounding_per_metric(spark):
    rep = rated_rows(spark, [{"metrics": metrics("2.665", "2.675")}])
    spec = spark.createDataFrame(
        [(1, "EPL-Match", '["All 4 years +"]', '[{"Digit": 2}, {"Digit": 2}]'),
         (2, "EPL-Match", '["All 4 years +"]', '[{"Digit": 0}, {"Digit": 0}]'),
         (3, "Ligue 1-Match", '["All 4 years +"]', '{"Digit": [1, 0]}')],
        "ord int, report string, targets string, digits string")
    out = report.round_report_metrics(rep, spec).first()
    assert [m.value for m in out.metrics] == [Decimal("2.66"), Decimal("2.68")]
    fra = rated_rows(spark, [{"league": "Ligue 1", "metrics": metrics("2.65", "2.5")}])
    assert [m.value for m in report.round_report_metrics(fra, spec).first().metrics] == [
        Decimal("2.6"), Decimal("2")]
    other = rated_rows(spark, [{"league": "Serie A", "metrics": metrics("2.665", None)}])
    assert [m.value for m in report.round_report_metrics(other, spec).first().metrics] == [
        Decimal("2.665"), None]


def test_keep_live_or_first_showing(spark):
    def run(airs):
        rows = [{"start": f"{10 + i}:00:00", "end": f"{10 + i}:30:00"} for i in range(len(airs))]
        rep = report.match_report(matched(spark, rows))
        rep = rep.withColumn("air", rep["air"])
        labelled = rep.collect()
        data = [dict(r.asDict(), air=a) for r, a in zip(sorted(labelled, key=lambda r: r.row_no), airs)]
        df = spark.createDataFrame(data, rep.schema)
        return sorted(r.row_no for r in summary.keep_live_or_first(df).collect())

    assert run(["Live", "Non-Live"]) == [1]
    assert run(["Non-Live", "Non-Live"]) == [1]
    assert run(["Non-Live", "Live", "Live"]) == [1, 2, 3]


def test_top_match_ties_go_to_smallest_detail(spark):
    first_run = spark.createDataFrame(
        [("EPL", 9, "C vs. D", 1, Decimal(5)), ("EPL", 9, "A vs. B", 2, Decimal(5)),
         ("EPL", 10, "E vs. F", 1, Decimal(7))],
        "league string, round int, detail string, nn long, cul_tvr decimal(28,6)")
    winners = summary.top_first_run_match_per_round(first_run)
    assert {(r.round, r.detail) for r in winners.collect()} == {(9, "A vs. B"), (10, "E vs. F")}
    top = summary.top_match_per_league(winners).collect()
    assert [(r.round, r.detail) for r in top] == [(10, "E vs. F")]
