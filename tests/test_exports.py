"""Cleaning of export grids: fill-down, noise rows, the home-market rule and metric decoding."""

from __future__ import annotations

from decimal import Decimal

from airwave.operators import exports
from airwave.schemas import EXPORT_GRID
from tests.builders import airing_cells, programme_grid


def crosstab_grid(spark):
    """The invented crosstab sheet: one kept row, a subtotal, a wrong market and a DUMMY row."""
    rows = [
        ["Export", None, None, None, None],
        [None, None, None, None, None],
        [None, None, None, "All 4 years +", None],
        ["地区", "Title", "摘要", "TVR(000)", "Rch(000)"],
        ["GUANGDONG(all)", "2024-10-23 Guangdong TV Sports Channel", None, "12.5", "."],
        [None, "摘要", None, "12.5", "0"],
        ["NATIONAL(all)", "2024-10-23 Guangdong TV Sports Channel", None, "14", "40"],
        ["DUMMY", "x", None, "0", "0"],
    ]
    return spark.createDataFrame([("GER_span.xlsx", "交互分析", i, r) for i, r in enumerate(rows)],
                                 EXPORT_GRID)


def test_crosstab_keeps_only_home_market_rows(spark):
    out = exports.clean_crosstab_export(crosstab_grid(spark)).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.row_no, row.league, row.market, row.span_key) == (
        4, "Bundesliga", "Guangdong", "2024-10-23 Guangdong TV Sports Channel")
    assert [(m.target, m.name, m.value) for m in row.metrics] == [
        ("All 4 years +", "TVR(000)", Decimal("12.5")), ("All 4 years +", "Rch(000)", Decimal(0))]


def test_market_rejects_counts_wrong_market_rows(spark):
    out = exports.market_rejects(crosstab_grid(spark)).collect()
    assert [(r.file, r.market, r.n) for r in out] == [("GER_span.xlsx", "National", 1)]


def test_programme_fill_down_noise_and_repeats(spark):
    ch = "Guangdong TV Sports Channel"
    data = [
        airing_cells("GUANGDONG(all) ", "2024/2025赛季德甲第9轮", "甲队VS乙队", ch, "2024-10-23",
                     "20:00:00", "01:50:00", "21:50:00", tvr="*", rch="."),
        airing_cells(None, "2024/2025赛季德甲第9轮", "甲队VS乙队", ch, "2024-10-23",
                     "20:00:00", "01:50:00", "21:50:00", tvr="3.5", rch="n/a"),
        # the same row repeated on the next row: both stay
        airing_cells(None, "2024/2025赛季德甲第9轮", "甲队VS乙队", ch, "2024-10-23",
                     "20:00:00", "01:50:00", "21:50:00", tvr="3.5", rch="n/a"),
        airing_cells(None, "摘要", None, None, None, None, None, None),
        # a channel listed under another market
        airing_cells("NATIONAL(all)", "2024/2025赛季德甲第9轮", "甲队VS乙队", ch, "2024-10-23",
                     "20:00:00", "01:50:00", "21:50:00"),
        airing_cells(None, "2024/2025赛季德甲第9轮", "甲队VS乙队", "CCTV-5", "2024-10-24",
                     "20:00:00", "01:50:00", "21:50:00"),
        # a header row inside the data is not an airing
        list(airing_cells("地区", "Title", "Description", "Channel", "Date", "Program Start time",
                          "Duration", "Program End Time", "TVR(000)", "Rch(000)")),
        airing_cells("DUMMY", "x", "y", "DUMMY", "2024-10-24", "20:00:00", "01:50:00", "21:50:00"),
    ]
    out = exports.clean_programme_export(programme_grid(spark, "GER_w1.xlsx", data)) \
        .orderBy("row_no").collect()
    assert [(r.row_no, r.market, r.channel) for r in out] == [
        (3, "Guangdong", ch), (4, "Guangdong", ch), (5, "Guangdong", ch), (8, "National", "CCTV-5")]
    assert {r.league for r in out} == {"Bundesliga"}
    assert [m.value for m in out[0].metrics] == [None, Decimal(0)]
    assert [m.value for m in out[1].metrics] == [Decimal("3.5"), None]
    assert [(m.target, m.name) for m in out[0].metrics] == [
        ("All 4 years +", "TVR(000)"), ("All 4 years +", "Rch(000)")]
    assert str(out[3].date) == "2024-10-24"


def test_header_detection_without_layout(spark):
    out = exports.detect_header_rows(crosstab_grid(spark)).collect()
    assert [(r.header_row, r.metric_from) for r in out] == [(None, None)]
    grid = programme_grid(spark, "EPL_w1.xlsx", [])
    out = exports.detect_header_rows(grid).collect()
    assert [(r.header_row, r.metric_from) for r in out] == [(2, 9)]


def test_tag_report_files_by_prefix_and_sheet(spark):
    grid = programme_grid(spark, "epl_lower.xlsx", []).unionByName(crosstab_grid(spark))
    out = {(r.file, r.league, r.layout, r.n_rows) for r in exports.tag_report_files(grid).collect()}
    assert out == {("epl_lower.xlsx", None, "programme", 3), ("GER_span.xlsx", "Bundesliga", "crosstab", 8)}


def test_export_rows_are_cleaned_where_they_are_read(spark, capsys):
    exports.clean_crosstab_export(crosstab_grid(spark)).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "hashpartitioning" not in plan


def test_fill_down_across_row_blocks_matches_one_block(spark, small_tables, monkeypatch):
    """Markets carried across many small row blocks equal those of one block per file."""
    import os

    from airwave.sources.tables import Tables
    odd = os.path.join(os.path.dirname(small_tables), "odd")
    cols = ["file", "row_no", "raw_market", "names"]
    for folder in (small_tables, odd):
        grid = Tables(spark, folder).export_grid

        def rows():
            out = exports.layout_rows(grid, exports.PROGRAMME).select(*cols).collect()
            return sorted(map(tuple, out), key=repr)

        one_block = rows()
        monkeypatch.setattr(exports, "FILL_BLOCK_ROWS", 2)
        many_blocks = rows()
        monkeypatch.undo()
        assert many_blocks == one_block
        assert any(r[1] >= 6 and r[2] is not None for r in many_blocks)
