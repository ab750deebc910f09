"""Edited report editions: read by header, compared and summarised.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from airwave.operators import edited
from airwave.plans import jobs
from airwave.sources.workbooks import workbook_rows
from tests.builders import workbook

HEADER = ["Round", "Dur.(sec)", "Dur.", "Air type", "Teams Detail(Eng)", "Regions", "Title", "Description",
          "Channel", "Date", "Day", "Live Timeslot", "Start", "End", "TVR(000)", "Rch(000)"]
WORKBOOKS = "file_id long, path string, content binary"
DAY = dt.date(1899, 12, 30)


def report(rows, header=HEADER, sheet="TV Audience Report") -> bytes:
    """A workbook whose report rows are dicts of header text to value."""
    lines = [["Last update", "2024-10-20"], [], [*[None] * (len(header) - 3), "Targets", "All 4 years +"], header]
    lines += [[row.get(name) for name in header] for row in rows] + [[None, None, "Total"]]
    return workbook({sheet: lines})


def airing(day, tvr, start=0.75, **more):
    number = None if day is None else (dt.date(2024, 10, day) - DAY).days
    return {"Round": "Round 09", "Dur.(sec)": 3600, "Air type": "Live", "Teams Detail(Eng)": "A vs. B",
            "Channel": "CCTV-5", "Date": number, "Start": start, "End": start + 1 / 24,
            "TVR(000)": tvr, "Rch(000)": "*", **more}


def test_rows_are_found_by_their_headers(spark):
    moved = HEADER[4:14] + HEADER[:4] + HEADER[14:]
    moved = moved[:-3] + [moved[-3]] + moved[-2:]
    files = [(1, "reports/20241020/La Liga/c.xlsx", report([airing(3, 1.5, 1.0520833333333333), airing(None, 9)], moved)),
             (2, "reports/20241020/La Liga/d.xlsx", report([airing(4, "*", **{"Air type": None})])),
             (3, "exports/reports/20241020/EPL/c.xlsx", report([airing(3, 1)])),
             (4, "reports/20241320/EPL/c.xlsx", report([airing(3, 1)])),
             (5, "reports/20241020/EPL/cut.xlsx", report([airing(3, 1)])[:300]),
             (6, "reports/20241020/EPL/other.xlsx", report([airing(3, 1)], sheet="Notes"))]
    got = edited.edited_rows(spark.createDataFrame(files, WORKBOOKS)).orderBy("file_id").collect()
    assert [(r.file_id, r.row_no, r.league, r.client, r.edition, r.round, r.dur_s, r.air_type, r.detail, r.channel,
             r.date, r.start_s, r.end_s, r.tvr, r.rch) for r in got] == [
        (1, 4, "La Liga", "c", dt.date(2024, 10, 20), 9, 3600, "Live", "A vs. B", "CCTV-5", dt.date(2024, 10, 3),
         25 * 3600 + 900, 26 * 3600 + 900, Decimal("1.5"), None),
        (2, 4, "La Liga", "d", dt.date(2024, 10, 20), 9, 3600, None, "A vs. B", "CCTV-5", dt.date(2024, 10, 4),
         64800, 68400, None, None)]
    assert [(m.target, m.name) for m in got[0].metrics] == [("All 4 years +", "TVR(000)"), ("All 4 years +", "Rch(000)")]


def changes(spark, files):
    found = edited.edition_changes(edited.edited_rows(spark.createDataFrame(files, WORKBOOKS)))
    return sorted((r.client, r.edition.day, r.date.day, r.change, r.old_tvr, r.new_tvr, r.old_air_type, r.new_air_type)
                  for r in found.collect())


def test_changes_between_successive_editions(spark):
    nameless = {"Channel": None, "Teams Detail(Eng)": None}
    first = [airing(3, 1), airing(4, 2), airing(5, 3), airing(6, 4, **nameless), airing(7, 5), airing(7, 6)]
    second = [airing(3, 1), airing(4, 2.5), airing(6, 4, **nameless), airing(9, 7), airing(21, 8), airing(7, 5)]
    files = [(1, "reports/20241020/EPL/c.xlsx", report(first)), (2, "reports/20241027/EPL/c.xlsx", report(second)),
             # No readable rows, so the next edition is compared with the one before.
             (3, "reports/20241028/EPL/c.xlsx", report([])),
             (4, "reports/20241103/EPL/c.xlsx", report(second[:-1] + [airing(7, 5, **{"Air type": "Non-Live"})])),
             (5, "reports/20241027/EPL/only.xlsx", report(first)), (6, "reports/20241027/La Liga/c.xlsx", report(first))]
    assert changes(spark, files) == [
        ("c", 3, 7, "changed", 5, 5, "Live", "Non-Live"), ("c", 27, 4, "changed", 2, Decimal("2.5"), "Live", "Live"),
        ("c", 27, 5, "removed", 3, None, "Live", None), ("c", 27, 9, "late", None, 7, None, "Live")]


def test_summaries_of_editions(spark):
    rows = [airing(3, 1), airing(14, 2), airing(20, "*"), airing(25, 9), airing(19, 4, Channel="Local Sports")]
    files = [(2, "reports/20241020/Bundesliga/c.xlsx", report(rows)), (1, "reports/20241020/Bundesliga/c.xlsx", report([])),
             (3, "reports/20241020/Bundesliga/c.xlsx", report(rows)),
             (4, "reports/20241020/EPL/e.xlsx", report([airing(1, "*")])),
             (5, "reports/20241020/EPL/none.xlsx", report([airing(25, 1)]))]
    found = edited.client_summaries(edited.edited_rows(spark.createDataFrame(files, WORKBOOKS)))
    got = {(r.client, r.period, r.label): (r.nn, r.total_time and round(r.total_time * 24, 9), r.cul_tvr, r.cul_rch)
           for r in found.collect()}
    assert got == {("c", "overall", "Bundesliga"): (4, 4, 7, 0), ("c", "overall", "Bundesliga only CCTVs"): (3, 3, 3, 0),
                   ("c", "update", "Bundesliga"): (3, 3, 6, 0), ("c", "update", "Bundesliga only CCTVs"): (2, 2, 2, 0),
                   ("e", "overall", "EPL"): (1, 1, 0, 0), ("e", "update", "EPL"): (None,) * 4}


def test_stored_reports_are_read_whole(spark, small_tables):
    """Counted with a plain loop over the stored workbooks' cells."""
    want = Counter()
    for row in spark.read.parquet(f"{small_tables}/workbooks.parquet").collect():
        if row.path.startswith("reports/"):
            header = None
            for sheet, _, cells in workbook_rows(row.content):
                if "Date" in cells and "Start" in cells:
                    header = cells
                elif header and sheet != "Notes" and cells and (cells[header.index("Date"):] or [None])[0]:
                    number = cells[header.index("Date")]
                    if number.isdecimal():
                        want[row.path, DAY + dt.timedelta(int(number)), cells[header.index("TVR(000)")]] += 1
    found = edited.edited_rows(spark.read.parquet(f"{small_tables}/workbooks.parquet")).collect()
    got = Counter((r.path, r.date, r.tvr) for r in found)
    assert sum(got.values()) > 300
    assert got == Counter({(p, d, None if v == "*" else Decimal(v)): n for (p, d, v), n in want.items()})
    newest = jobs.read_edited_report(spark, small_tables).collect()
    assert newest and {r.league for r in newest} == {"EPL"} and {r.date.month for r in newest} == {10}
    assert {r.edition for r in newest} == {max(r.edition for r in found if r.league == "EPL")}
