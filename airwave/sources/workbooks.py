"""Stored spreadsheet workbooks (.xlsx) read as headerless cell grids.

Ratings exports and hand-edited reports arrive as workbooks, in a folder or as rows of a
table.  Spark reads them and each task unpacks its workbooks with the
standard library: an .xlsx file is a zip of XML parts, and only the sheet
parts, the workbook's sheet list and the shared-string table are needed.
Each sheet row becomes ``(file, sheet, row_no, cells)`` with ``row_no``
counting from 0 and absent cells as nulls, the same grid the export cleaners
read.

Sheets are parsed as a stream of rows, so a task holds the packed workbook, its
shared texts and one batch of rows, however long a sheet is.  A first pass
checks that a workbook is whole; a damaged one gives no rows and does not stop
the others.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airwave.schemas import EXPORT_GRID

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_SHARED_TEXTS = "xl/sharedStrings.xml"
# What a cut, damaged or locked file raises, or one that lacks a part it names.
_DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, ElementTree.ParseError, expat.ExpatError,
            KeyError, RuntimeError)
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
ROWS_TOGETHER = 10_000


def column_index(letters: str) -> int:
    """Spreadsheet column letters to a 0-based position (A → 0, Z → 25, AA → 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def _sheet_parts(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(sheet name, part path)`` in workbook order."""
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    out = []
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")].lstrip("/")
        out.append((sheet.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


def _elements(book: zipfile.ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """The elements of one tag, each dropped from memory once it has been used."""
    with book.open(part) as xml:
        events = ElementTree.iterparse(xml, events=("start", "end"))
        _, root = next(events)
        holder = root
        for event, el in events:
            if event == "start":
                if el.tag == f"{_MAIN}sheetData":
                    holder = el
            elif el.tag == f"{_MAIN}{tag}":
                yield el
                holder.clear()


def _row_cells(row: ElementTree.Element, shared: list[str]) -> list:
    cells: list = []
    for pos, c in enumerate(row.iter(f"{_MAIN}c")):
        ref = _CELL_REF.match(c.get("r") or "")
        col = column_index(ref.group(1)) if ref else pos
        kind = c.get("t")
        value_el = c.find(f"{_MAIN}v")
        if kind == "inlineStr":
            value = _text(c)
        elif value_el is None or value_el.text is None:
            value = None
        elif kind == "s":
            number = value_el.text.strip()
            value = shared[int(number)] if number.isdecimal() and int(number) < len(shared) else None
        else:
            value = value_el.text
        cells.extend([None] * (col + 1 - len(cells)))
        cells[col] = value
    return cells


def workbook_rows(content: bytes, sheets: set[str] | None = None) -> Iterator[tuple[str, int, list]]:
    """``(sheet, row_no, cells)`` of every row of the named sheets (all sheets when None).

    A row without a number of its own follows the one before it.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    wanted = [(name, part) for name, part in _sheet_parts(book) if sheets is None or name in sheets]
    texts = [_SHARED_TEXTS] if _SHARED_TEXTS in book.namelist() else []
    for part in texts + [part for _, part in wanted]:
        with book.open(part) as xml:        # read through once, so that no damage turns up half-way
            expat.ParserCreate().ParseFile(xml)
    shared = [_text(si) for part in texts for si in _elements(book, part, "si")]
    for name, part in wanted:
        number = 0
        for row in _elements(book, part, "row"):
            own = row.get("r") or ""
            number = int(own) if own.isdecimal() else number + 1
            yield name, number - 1, _row_cells(row, shared)


def workbook_cells(files: DataFrame, sheets: list[str] | None = None) -> DataFrame:
    """Named sheets of the workbooks ``(path, content, ...)``, and a mark for each unreadable one.

    ``file`` is the path; further columns pass through.  A workbook that can't be read gives
    one row with null ``sheet``, ``row_no`` and ``cells``.  Without ``sheets`` every sheet is read.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    wanted = set(sheets) if sheets is not None else None
    further = [c for c in files.columns if c not in ("path", "content")]
    source = files.select("path", "content", *further)
    cell_type = pa.list_(pa.string())

    def batch_of(batch, row: int, rows: list[tuple]):
        names, numbers, cells = zip(*rows)
        owner = pa.array([row] * len(rows), pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(owner), pa.array(names, pa.string()), pa.array(numbers, pa.int32()),
             pa.array(cells, cell_type), *[column.take(owner) for column in batch.columns[2:]]],
            ["file", "sheet", "row_no", "cells", *further])

    def run(batches):
        for batch in batches:
            for row, content in enumerate(batch.column(1)):
                rows = []
                try:
                    for found in workbook_rows(content.as_py(), wanted):
                        rows.append(found)
                        if len(rows) == ROWS_TOGETHER:
                            yield batch_of(batch, row, rows)
                            rows = []
                except _DAMAGED:
                    rows = [(None, None, None)]
                if rows:
                    yield batch_of(batch, row, rows)

    return source.mapInArrow(run, T.StructType([*EXPORT_GRID.fields, *source.schema.fields[2:]]))


def unpack_workbooks(files: DataFrame, sheets: list[str] | None = None) -> DataFrame:
    """Named sheets of the readable workbooks ``(path, content, ...)`` as a cell grid.

    ``file`` is the path; further columns pass through.
    """
    return workbook_cells(files, sheets).filter(F.col("sheet").isNotNull())


def ingest_workbooks(spark: SparkSession, folder: str, sheets: list[str] | None = None,
                     pattern: str = "*.xlsx") -> DataFrame:
    """Named sheets of every workbook below ``folder``; ``file`` is the workbook's file name."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern) \
        .option("recursiveFileLookup", "true").load(folder)
    return unpack_workbooks(files.select(F.substring_index("path", "/", -1).alias("path"), "content"), sheets)
