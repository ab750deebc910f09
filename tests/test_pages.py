"""Rows extracted from stored web pages: guide, fixtures, ski and curling.

Every page here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from airwave.operators import fixtures, guide
from airwave.sources import pages as page_src
from tests.builders import pages

GUIDE_URL = "https://tvguide.example.test/epg/football/20241022"
GUIDE_HTML = ('<html><body><div id="liveepg">'
              '<p class="normal" title="10月22日 星期二"><span class="epgtime">09:45</span>'
              '<span> 英超?第9轮?甲队-乙队 </span></p>'
              '<p class="normal" title="10月22日 星期二"><span class="epgtime">25:10</span>'
              '<span>西甲第9轮(丙队—丁队)</span></p>'
              '<p class="other"><span class="epgtime">11:00</span><span>not an entry</span></p>'
              '</div></body></html>')
GAP_URL = "https://tvguide.example.test/epg/football/20241023"
GAP_HTML = ('<html><body><div id="liveepg"><p class="normal" title="10月23日 星期三">'
            '<span class="epgtime"></span><span>当前没有节目安排</span></p></div></body></html>')
FIXTURE_URL = "https://fixtures.example.test/epl-2024-2025/round-9"
FIXTURE_HTML = ("<html><body><table class='nav'><tr><td>a</td><td>b</td><td>c</td><td>d</td><td>e</td></tr>"
                "</table><table class='standard_tabelle'><tr><th>Date</th><th>Time</th></tr>"
                "<tr><td>26/10/2024</td><td>13:00</td><td><a>Home A</a></td><td>-:-</td><td>Away B</td></tr>"
                "<tr><td></td><td>17:30</td><td> Home C </td><td>-:-</td><td>Away D</td></tr>"
                "<tr><td>27/10/2024</td><td></td><td>Home E</td><td>-:-</td><td>Away F</td></tr>"
                "<tr><td>27/10/2024</td><td>18:30</td><td>Home G</td><td>-:-</td><td>Unknown</td></tr>"
                "</table><table class='standard_tabelle'><tr><td>01/01/2025</td><td>1</td><td>X</td>"
                "<td>-</td><td>Y</td></tr></table></body></html>")


def test_guide_entries_in_document_order(spark):
    df = pages(spark, [(1, GUIDE_URL, GUIDE_HTML), (2, "https://other.example.test/x", GUIDE_HTML)])
    out = guide.extract_guide_entries(df).orderBy("position").collect()
    assert [(r.page_id, r.position, r.title_attr, r.time, r.title) for r in out] == [
        (1, 1, "10月22日 星期二", "09:45", " 英超?第9轮?甲队-乙队 "),
        (1, 2, "10月22日 星期二", "25:10", "西甲第9轮(丙队—丁队)")]


def test_gap_dates_and_backfill(spark):
    df = pages(spark, [(1, GUIDE_URL, GUIDE_HTML), (2, GAP_URL, GAP_HTML)])
    manual = spark.createDataFrame(
        [(dt.date(2024, 10, 23), "9:45", "英超?第9轮?戊队-己队"),
         (dt.date(2024, 10, 23), "9:45", "英超?第9轮?戊队-己队"),
         (dt.date(2024, 10, 22), "10:00", "英超?第9轮?甲队-乙队")],
        "date date, time string, title string")
    gaps = guide.guide_gap_dates(df, manual).collect()
    assert [(r.date, r.has_manual) for r in gaps] == [(dt.date(2024, 10, 23), True)]
    back = guide.select_backfill(guide.guide_gap_dates(df, manual), manual)
    assert back.count() == 2


def test_guide_slots_trim_tag_and_dedupe(spark):
    df = pages(spark, [(1, GUIDE_URL, GUIDE_HTML), (2, GUIDE_URL, GUIDE_HTML), (3, GAP_URL, GAP_HTML)])
    manual = spark.createDataFrame([(dt.date(2024, 10, 23), "9:05", "英超?第9轮?戊队-己队")],
                                   "date date, time string, title string")
    rules = spark.createDataFrame(
        [("competition", 1, "英超", "EPL"), ("competition", 2, "西甲", "La Liga"),
         ("season", 1, "2024/2025", "2024/2025")], "kind string, ord int, keyword string, value string")
    out = guide.build_guide_slots(df, manual, rules, "2025-06-01 02:00:00").orderBy("start_ts").collect()
    assert [(r.start_ts, r.title, r.programme, r.description, r.competition) for r in out] == [
        (dt.datetime(2024, 10, 22, 9, 45), "英超?第9轮?甲队-乙队", "英超第9轮", "甲队-乙队", "EPL"),
        (dt.datetime(2024, 10, 23, 1, 10), "西甲第9轮(丙队—丁队)", "西甲第9轮(丙队—丁队)", None, "La Liga"),
        (dt.datetime(2024, 10, 23, 9, 5), "英超?第9轮?戊队-己队", "英超第9轮", "戊队-己队", "EPL")]
    assert out[0].end_ts == dt.datetime(2024, 10, 22, 11, 5)


def test_fixture_rows_first_table_fill_down_and_kickoff(spark):
    df = pages(spark, [(7, FIXTURE_URL, FIXTURE_HTML)])
    rows = fixtures.extract_fixture_rows(df).orderBy("row_no").collect()
    assert [(r.row_no, r.league, r.round, r.date, r.time, r.home, r.away) for r in rows] == [
        (1, "EPL", 9, "26/10/2024", "13:00", "Home A", "Away B"),
        (2, "EPL", 9, "", "17:30", "Home C", "Away D"),
        (3, "EPL", 9, "27/10/2024", "", "Home E", "Away F"),
        (4, "EPL", 9, "27/10/2024", "18:30", "Home G", "Unknown")]
    filled = fixtures.fill_fixture_dates(fixtures.extract_fixture_rows(df)).orderBy("row_no").collect()
    assert [r.date_text for r in filled] == ["26/10/2024", "26/10/2024", "27/10/2024", "27/10/2024"]
    aliases = spark.createDataFrame([("Home A", "A"), ("Away B", "B"), ("Home C", "C"), ("Away D", "D"),
                                     ("Home G", "G")], "alias string, team_code string")
    names = spark.createDataFrame([("A", "Alpha"), ("B", "Beta"), ("C", "Gamma"), ("D", "Delta"),
                                   ("G", "Eta")], "team_code string, name string")
    built = fixtures.build_fixtures(df, aliases, names).orderBy("match_in_season").collect()
    assert [(r.match_in_season, r.kickoff, r.date, r.detail, r.live_timeslot) for r in built] == [
        (1, dt.datetime(2024, 10, 26, 20, 0), dt.date(2024, 10, 26), "Alpha vs. Beta", "20:00-22:00"),
        (2, dt.datetime(2024, 10, 27, 0, 30), dt.date(2024, 10, 26), "Gamma vs. Delta", "24:30-2:30"),
        (3, dt.datetime(2024, 10, 28, 1, 30), dt.date(2024, 10, 27), None, "25:30-3:30")]


def test_latest_fetch_wins_ties_by_page_id(spark):
    t = dt.datetime(2024, 10, 30, 12, 0)
    df = spark.createDataFrame([(1, "u", t, ""), (3, "u", t, ""), (2, "u", t - dt.timedelta(hours=1), ""),
                                (4, "v", t, "")], "page_id long, url string, fetched_at timestamp_ntz, html string")
    out = {(r.url, r.page_id, r.n_fetches) for r in page_src.latest_page_fetch(df).collect()}
    assert out == {("u", 3, 3), ("v", 4, 1)}


def test_guide_coverage_names_the_source_of_each_day(spark):
    def page(*titles):
        return '<div id="liveepg">' + "".join(
            f'<p class="normal" title="x"><span class="epgtime">10:00</span><span>{t}</span></p>'
            for t in titles) + "</div>"

    site = "https://tvguide.example.test/epg/football/2024100"
    gap = page("当前没有节目安排")
    df = pages(spark, [(1, site + "1", page("甲-乙", "丙-丁")), (2, site + "1", page("甲-乙 ")),
                       (3, site + "1", gap), (4, site + "2", gap), (5, site + "3", gap)])
    manual = spark.createDataFrame(
        [(dt.date(2024, 10, 2), "9:00", " a"), (dt.date(2024, 10, 2), "9:00", "a"),
         (dt.date(2024, 10, 2), None, "a"), (dt.date(2024, 10, 4), "9:00", "a")],
        "date date, time string, title string")
    out = guide.guide_coverage(df, manual, "2024-10-01", "2024-10-04").orderBy("date").collect()
    assert [(r.status, r.n_entries) for r in out] == [
        ("listed", 2), ("by hand", 2), ("missing", 0), ("unknown", 0)]
