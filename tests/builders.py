"""Small hand-made inputs for the operator tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape

from airwave.schemas import EXPORT_GRID, METRICS, WEB_PAGES

PROGRAMME_HEADER = ["地区", "Title", "Description", "Channel", "Date", "Weekday",
                    "Program Start time", "Duration", "Program End Time", "TVR(000)", "Rch(000)"]
TARGETS = [None] * 9 + ["All 4 years +", None]


def programme_grid(spark, file: str, data_rows: list[list]):
    """A programme-export sheet: title row, target row, header row, then ``data_rows``."""
    rows = [["Export"] + [None] * 10, TARGETS, PROGRAMME_HEADER] + data_rows
    return spark.createDataFrame([(file, "节目", i, r) for i, r in enumerate(rows)], EXPORT_GRID)


def airing_cells(market, title, description, channel, date, start, dur, end, tvr="1", rch="2",
                 weekday="Monday"):
    return [market, title, description, channel, date, weekday, start, dur, end, tvr, rch]


def metrics(tvr, rch="0", target="All 4 years +"):
    return [(target, "TVR(000)", None if tvr is None else Decimal(tvr)),
            (target, "Rch(000)", None if rch is None else Decimal(rch))]


RATED_SCHEMA = ("file string, row_no int, league string, market string, title string, "
                "description string, channel string, date date, start string, end string, "
                "dur string, is_stitched boolean, metrics " + METRICS.simpleString())


def rated_rows(spark, rows: list[dict]):
    """Rated airings from dicts; unnamed fields take plain defaults."""
    base = {"file": "EPL_x.xlsx", "league": "EPL", "market": "National", "title": "2024/2025赛季英超第9轮",
            "description": "甲队VS乙队", "channel": "CCTV-5", "date": dt.date(2024, 10, 26),
            "start": "20:00:00", "end": "21:50:00", "dur": "01:50:00", "is_stitched": False,
            "metrics": metrics("1")}
    out = []
    for i, r in enumerate(rows, start=1):
        v = dict(base, row_no=i, **r)
        out.append(tuple(v[k] for k in ["file", "row_no", "league", "market", "title", "description",
                                         "channel", "date", "start", "end", "dur", "is_stitched",
                                         "metrics"]))
    return spark.createDataFrame(out, RATED_SCHEMA)


def pages(spark, docs: list[tuple[int, str, str]], fetched: dt.datetime | None = None):
    """Stored pages ``(page_id, url, html)``; every fetch at the same instant unless given."""
    at = fetched or dt.datetime(2024, 10, 30, 12, 0)
    return spark.createDataFrame([(pid, url, at, html) for pid, url, html in docs], WEB_PAGES)


NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(sheets: dict[str, list[list]]) -> bytes:
    """A workbook of named sheets; texts become inline strings, other values numbers."""
    def cell(value) -> str:
        if value is None:
            return "<c/>"
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return f"<c><v>{value}</v></c>"

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        names = "".join(f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{names}</sheets></workbook>")
        parts = "".join(f'<Relationship Id="r{i}" Target="worksheets/{i}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                   f'package/2006/relationships">{parts}</Relationships>')
        for i, rows in enumerate(sheets.values()):
            xml = "".join(f'<row r="{n}">{"".join(map(cell, row))}</row>' for n, row in enumerate(rows, start=1))
            z.writestr(f"xl/worksheets/{i}.xml", f"<worksheet {NS}><sheetData>{xml}</sheetData></worksheet>")
    return buf.getvalue()
