"""Jobs run for the season that their settings name.  The tables are made up for the test."""

from __future__ import annotations

import datetime as dt

from airwave.functions.text import has_season
from airwave.plans import jobs
from airwave.plans.config import RunConfig
from tests.builders import airing_cells, pages, programme_grid
from tests.test_pages import FIXTURE_HTML, FIXTURE_URL

NEXT = RunConfig(season="2025/2026")


def test_title_forms_of_a_season(spark):
    titles = ["2025/2026赛季英超", "英超25/26", "英超25-26赛季", "2024/2025赛季英超", "英超", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, title string")
    assert [r.i for r in df.filter(has_season("title", NEXT.season)).orderBy("i").collect()] == [0, 1, 2]
    assert [r.i for r in df.filter(has_season("title")).collect()] == [3]


def test_match_report_of_another_season(spark, tmp_path):
    titles = ["2025/2026赛季英超第9轮", "2024/2025赛季英超第9轮"]
    grid = programme_grid(spark, "EPL_w1.xlsx", [
        airing_cells("NATIONAL(all)", title, "甲队VS乙队", "CCTV-5", "2025-10-26", "20:00:00", "01:50:00", "21:50:00")
        for title in titles])
    tables = {
        "export_grid": grid,
        "web_pages": pages(spark, [
            (1, FIXTURE_URL, FIXTURE_HTML),
            (2, FIXTURE_URL.replace("2024-2025", "2025-2026"), FIXTURE_HTML.replace("/2024", "/2025"))]),
        "team_aliases": spark.createDataFrame([("Home A", "A"), ("甲队", "A"), ("Away B", "B"), ("乙队", "B")],
                                              "alias string, team_code string"),
        "team_names": spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], "team_code string, name string")}
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    for cfg, row_no, year in ((NEXT, 3, 2025), (RunConfig(), 4, 2024)):
        fixture = jobs.build_fixtures(spark, str(tmp_path), cfg).filter("match_in_season = 1").first()
        assert fixture.date == dt.date(year, 10, 26)
        rows = jobs.match_report(spark, str(tmp_path), cfg).collect()
        assert [(r.row_no, r.detail) for r in rows] == [(row_no, "Alpha vs. Beta")]
