"""Column expressions of the broadcast clock and the text rules, on hand-made values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airwave.functions import clock, text


def one(spark, expr, **cols):
    """Evaluate ``expr`` over a single row holding ``cols``."""
    row = spark.createDataFrame([tuple(cols.values())], list(cols)) if cols else spark.range(1)
    return row.select(expr.alias("v")).first()["v"]


def test_bare_clock_pivot_places_early_clocks_after_midnight(spark):
    assert one(spark, clock.clock_to_seconds("c", clock.BARE_CLOCK_PIVOT), c="02:04:59") == 93899
    assert one(spark, clock.clock_to_seconds("c", clock.BARE_CLOCK_PIVOT), c="02:05:00") == 7500


def test_clock_text_that_does_not_parse_is_null(spark):
    assert one(spark, clock.clock_to_seconds("c"), c="25:30") is None
    assert one(spark, clock.clock_to_seconds("c"), c="ab:00:00") is None
    assert one(spark, clock.clock_to_seconds("c"), c="25:30:00") == 91800


def test_broadcast_date_of_a_start_and_an_end_at_two(spark):
    ts = dt.datetime(2024, 10, 28, 2, 0, 0)
    assert one(spark, clock.broadcast_date("t", "start"), t=ts) == dt.date(2024, 10, 28)
    assert one(spark, clock.broadcast_clock("t", "start"), t=ts) == "02:00:00"
    assert one(spark, clock.broadcast_date("t", "end"), t=ts) == dt.date(2024, 10, 27)
    assert one(spark, clock.broadcast_clock("t", "end"), t=ts) == "26:00:00"


def test_clock_past_midnight_carries_into_next_day(spark):
    expr = clock.at_seconds("d", clock.clock_to_seconds("c"))
    assert one(spark, expr, d=dt.date(2024, 12, 31), c="25:30:00") == dt.datetime(2025, 1, 1, 1, 30)


def test_live_timeslot_and_fixture_date(spark):
    for kickoff, slot, date in [
        (dt.datetime(2024, 10, 27, 23, 0), "23:00-25:00", dt.date(2024, 10, 27)),
        (dt.datetime(2024, 10, 28, 0, 30), "24:30-2:30", dt.date(2024, 10, 27)),
        (dt.datetime(2024, 10, 28, 3, 0), "3:00-5:00", dt.date(2024, 10, 28)),
    ]:
        assert one(spark, clock.live_timeslot(F.col("k")), k=kickoff) == slot
        assert one(spark, clock.fixture_date(F.col("k")), k=kickoff) == date


def test_day_fraction_may_exceed_one(spark):
    assert one(spark, clock.day_fraction(clock.clock_to_seconds("c")), c="25:30:00") == 1.0625


def test_market_normalisation_keeps_only_first_letter_upper(spark):
    assert one(spark, text.normalize_market("m"), m="GUANGDONG(all)") == "Guangdong"
    assert one(spark, text.normalize_market("m"), m="NATIONAL(all) ") == "National"


def test_home_market_rule(spark):
    rule = text.home_market_ok("m", "t", ("Qinghai",))
    assert one(spark, rule, m="Guangdong", t="Guangdong TV Sports Channel") is True
    assert one(spark, rule, m="National", t="Guangdong TV Sports Channel") is False
    assert one(spark, rule, m="National", t="CCTV-5") is True
    assert one(spark, rule, m="National", t="Qinghai Sports") is True
    assert one(spark, rule, m="Fujian", t="FJ Sports Live") is True
    row = spark.createDataFrame([("Sichuan", None)], "m string, t string")
    assert row.select(text.home_market_ok("m", "t").alias("v")).first()["v"] is False


def test_round_numbers_in_digits_and_chinese_numerals(spark):
    cases = {"2024/2025赛季英超第9轮": 9, "英超第十轮": 10, "英超第十一轮": 11, "英超第二十轮": 20,
             "英超第二十六轮集锦": 26, "英超第三轮": 3, "英超集锦": None, "第轮": None, "第一百轮": None}
    for title, want in cases.items():
        assert one(spark, text.parse_round("t"), t=title) == want, title
    assert one(spark, text.round_label(F.lit(9))) == "Round 09"


def test_guide_title_split(spark):
    parts = text.split_title("t")
    got = one(spark, parts, t="英超?第9轮?甲队-乙队")
    assert (got["programme"], got["description"]) == ("英超第9轮", "甲队-乙队")
    got = one(spark, parts, t="英超")
    assert (got["programme"], got["description"]) == ("英超", None)


def test_matchup_from_brackets_and_dashes(spark):
    m = text.extract_matchup("p", "d")
    got = spark.createDataFrame([("英超第9轮(甲队—乙队)", None)], "p string, d string") \
        .select(m.alias("v")).first()["v"]
    assert (got["programme"], got["description"]) == ("英超第9轮", "甲队VS乙队")
    got = one(spark, m, p="英超", d="甲队-乙队(直播)")
    assert (got["programme"], got["description"]) == ("英超", "甲队VS乙队(直播)")


def test_team_split_trims_all_space_and_live_suffix(spark):
    got = one(spark, text.split_teams("d"), d="　甲队 VS 乙队(直播)")
    assert (got["home"], got["away"]) == ("甲队", "乙队")
    got = one(spark, text.split_teams("d"), d="集锦")
    assert (got["home"], got["away"]) == ("集锦", None)
    got = one(spark, text.split_teams("d"), d="甲队 vs 乙队")
    assert got["away"] is None
