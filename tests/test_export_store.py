"""The store of cleaned exports, filled in steps.  The workbooks are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from airwave.sources import export_store
from tests.builders import PROGRAMME_HEADER, TARGETS, workbook

SLOT_HEADER = ["地区", "Vehicles", "Channel", "Date", "Weekday", "Start Time", "End Time", "TVR(000)"]
CROSSTAB_HEADER = ["地区", "Title", "摘要", "TVR(000)"]


def programme(title):
    return [["Export"], TARGETS, PROGRAMME_HEADER,
            ["NATIONAL(all)", title, "甲队VS乙队", "CCTV-5", "2024-10-26", "Saturday", "20:00:00", "01:00:00",
             "21:00:00", 12.5, "."],
            [None, "摘要"], [None, title, None, "CCTV-1", "bad", None, None, None, None, "*", "x"],
            ["DUMMY", title, None, "CCTV-1"]]


def files(spark, rows):
    return spark.createDataFrame(rows, "file_id long, path string, content binary")


def rows(spark, folder):
    return sorted((r.file_id, r.sheet, r.row_no, r.label) for r in export_store.stored_exports(spark, folder).collect())


def test_each_workbook_is_cleaned_once(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    whole = workbook({
        "载体": [["Export"], [None] * 7 + ["All 4 years +"], SLOT_HEADER,
               ["NATIONAL(all)", "CCTV-5 2024-10-26 20:00:00", "CCTV-5", "2024-10-26", "Saturday", "20:00:00", "21:00:00", "3"]],
        "节目": programme("a"),
        "交互分析": [["Export"], [], [None] * 3 + ["All 4 years +"], CROSSTAB_HEADER,
                 ["NATIONAL(all)", "2024-10-26 CCTV-5", None, "4"]], "Notes": [["x"]]})
    first = [(1, "exports/a.xlsx", whole), (2, "exports/cut.xlsx", whole[:500]), (3, "reports/x.xlsx", whole)]
    assert export_store.update_export_store(files(spark, first), store) == 2
    expected = [(1, "交互分析", 4, "2024-10-26 CCTV-5"), (1, "节目", 3, "a"), (1, "节目", 5, "a"),
                (1, "载体", 3, "CCTV-5 2024-10-26 20:00:00")]
    assert rows(spark, store) == expected
    row = export_store.stored_exports(spark, store).filter("sheet = '节目' and row_no = 3").first()
    assert (row.market, row.description, row.channel, row.date, row.start, row.end, row.dur) == (
        "National", "甲队VS乙队", "CCTV-5", dt.date(2024, 10, 26), "20:00:00", "21:00:00", "01:00:00")
    assert [m.value for m in row.metrics] == [Decimal("12.5"), 0]
    assert [tuple(r) for r in export_store.unreadable_files(spark, store).collect()] == [(2, "exports/cut.xlsx")]

    more = first + [(4, "exports/b.xlsx", workbook({"节目": programme("b")}))]
    with monkeypatch.context() as stopped, pytest.raises(OSError):
        # The run stops after its rows are written and before its files are listed.
        stopped.setattr(export_store.F, "coalesce", lambda *_: (_ for _ in ()).throw(OSError()))
        export_store.update_export_store(files(spark, more), store)
    assert rows(spark, store) == expected
    assert export_store.update_export_store(files(spark, more), store) == 1
    assert rows(spark, store) == expected + [(4, "节目", 3, "b"), (4, "节目", 5, "b")]
    assert export_store.update_export_store(files(spark, more), store) == 0
    assert rows(spark, store) == expected + [(4, "节目", 3, "b"), (4, "节目", 5, "b")]


def test_an_empty_store(spark, tmp_path):
    assert export_store.update_export_store(files(spark, []), str(tmp_path)) == 0
    assert rows(spark, str(tmp_path / "none")) == []
