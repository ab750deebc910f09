"""Workbook files read as cell grids.  The workbooks here are made up for the test."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

from airwave.sources.workbooks import (
    column_index, ingest_workbooks, unpack_workbooks, workbook_cells, workbook_rows)
from tests.builders import NS, RNS


def tiny_workbook() -> bytes:
    """Two sheets; shared strings, a number, an inline string and gaps between cells."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>'
                   '<sheet name="节目" sheetId="1" r:id="rId1"/><sheet name="other" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="w"/>'
                   '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml" Type="w"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}><si><t>地区</t></si><si><r><t>GUANG</t></r>'
                   '<r><t>DONG(all)</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {NS}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>Title</t></is></c></row>'
                   '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="B3"><v>12.5</v></c><c r="D3"/></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {NS}><sheetData><row r="1">'
                   '<c r="AA1"><v>1</v></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_column_letters():
    assert [column_index(x) for x in ["A", "Z", "AA", "AZ", "BA"]] == [0, 25, 26, 51, 52]


def test_workbook_rows_keep_positions_and_gaps():
    rows = list(workbook_rows(tiny_workbook(), {"节目"}))
    assert rows == [("节目", 0, ["地区", None, "Title"]),
                    ("节目", 2, ["GUANGDONG(all)", "12.5", None, None])]
    assert list(workbook_rows(tiny_workbook(), {"other"})) == [("other", 0, [None] * 26 + ["1"])]


def test_ingest_workbooks_from_a_folder(spark, tmp_path):
    (tmp_path / "EPL_a.xlsx").write_bytes(tiny_workbook())
    (tmp_path / "notes.txt").write_text("not a workbook")
    out = ingest_workbooks(spark, str(tmp_path), sheets=["节目"]).orderBy("row_no").collect()
    assert [(r.file, r.sheet, r.row_no, list(r.cells)) for r in out] == [
        ("EPL_a.xlsx", "节目", 0, ["地区", None, "Title"]),
        ("EPL_a.xlsx", "节目", 2, ["GUANGDONG(all)", "12.5", None, None])]


def test_workbooks_of_a_table_with_a_damaged_file(spark):
    # The second file is cut off on purpose.
    files = spark.createDataFrame([("exports/a.xlsx", tiny_workbook()),
                                   ("exports/b.xlsx", tiny_workbook()[:200]),
                                   ("more/a.xlsx", tiny_workbook())], "path string, content binary")
    out = unpack_workbooks(files, ["节目"]).orderBy("file", "row_no").collect()
    assert [(r.file, r.row_no, r.cells[0]) for r in out] == [
        (f, n, t) for f in ("exports/a.xlsx", "more/a.xlsx") for n, t in ((0, "地区"), (2, "GUANGDONG(all)"))]


def test_rows_without_numbers_and_unreadable_texts():
    buf = io.BytesIO(tiny_workbook())
    with zipfile.ZipFile(buf, "a") as z:
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {NS}><sheetData><row r="4"><c><v>1</v></c></row>'
                   '<row><c t="s"><v>99</v></c><c t="s"><v>0</v></c></row></sheetData></worksheet>')
    assert list(workbook_rows(buf.getvalue(), {"节目"})) == [("节目", 3, ["1"]), ("节目", 4, [None, "地区"])]


def test_damage_at_the_end_of_a_sheet_gives_no_rows(spark):
    # The sheet breaks off after more rows than one batch holds.
    buf = io.BytesIO(tiny_workbook())
    with zipfile.ZipFile(buf, "a") as z:
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {NS}><sheetData>'
                   + '<row><c><v>1</v></c></row>' * 12_000 + "<row>")
    files = spark.createDataFrame([("a.xlsx", buf.getvalue(), 7)], "path string, content binary, file_id long")
    assert [tuple(r) for r in workbook_cells(files, ["节目"]).collect()] == [("a.xlsx", None, None, None, 7)]
    assert unpack_workbooks(files, ["节目"]).count() == 0


def test_memory_stays_level_as_a_sheet_grows():
    def peak(rows: int) -> int:
        buf = io.BytesIO(tiny_workbook())
        with zipfile.ZipFile(buf, "a", zipfile.ZIP_DEFLATED) as z:
            z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {NS}><sheetData>'
                       + '<row><c><v>12.5</v></c><c><v>7</v></c></row>' * rows + "</sheetData></worksheet>")
        content = buf.getvalue()
        tracemalloc.start()
        assert sum(1 for _ in workbook_rows(content, {"节目"})) == rows
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return top

    assert peak(60_000) < 2 * peak(3_000)
