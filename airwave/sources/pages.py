"""Extraction of rows from stored web pages.

Pages are stored as ``(page_id, url, fetched_at, html)``.  Turning one HTML
document into many rows is the only step that needs Python: a small tree
builder on the standard library's ``html.parser`` runs inside ``mapInArrow``
so documents travel to Python in Arrow batches, and every page-kind
extractor below is a short function over that tree.  Filter pages by URL
before calling these, since predicates do not pass through ``mapInArrow``.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def elements(self):
        """Descendant elements in document order."""
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.elements()

    def child_elements(self):
        return [c for c in self.children if isinstance(c, Node)]

    def text(self) -> str:
        parts = []
        for child in self.children:
            parts.append(child.text() if isinstance(child, Node) else child)
        return "".join(parts)

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()

    def find_all(self, tag: str, cls: str | None = None, **attrs):
        for el in self.elements():
            if el.tag != tag or (cls is not None and not el.has_class(cls)):
                continue
            if all(el.attrs.get(k) == v for k, v in attrs.items()):
                yield el

    def find(self, tag: str, cls: str | None = None, **attrs):
        return next(self.find_all(tag, cls, **attrs), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


# ---- per-kind extractors: html text -> list of tuples ----------------------

def guide_entries(html: str) -> list[tuple]:
    """``(position, title_attr, time, title)`` per ``p.normal`` inside ``div#liveepg``."""
    root = parse_html(html)
    epg = root.find("div", id="liveepg")
    if epg is None:
        return []
    out = []
    for pos, p in enumerate(epg.find_all("p", "normal"), start=1):
        spans = [el for el in p.child_elements() if el.tag == "span"]
        time_span = next((s for s in spans if s.has_class("epgtime")), None)
        title = None
        if time_span is not None:
            idx = spans.index(time_span)
            if idx + 1 < len(spans):
                title = spans[idx + 1].text()
        out.append((pos, p.attrs.get("title"), time_span.text() if time_span else None, title))
    return out


def fixture_rows(html: str) -> list[tuple]:
    """``(row_no, date, time, home, away)`` per row of 5+ cells of the first fixture table."""
    root = parse_html(html)
    table = root.find("table", "standard_tabelle")
    if table is None:
        return []
    out = []
    rows = [el for el in table.elements() if el.tag == "tr"]
    for tr in rows:
        cells = [c for c in tr.child_elements() if c.tag in ("td", "th")]
        if len(cells) < 5:
            continue
        texts = [c.text().strip() for c in cells]
        out.append((len(out) + 1, texts[0], texts[1], texts[2], texts[4]))
    return out


def event_links(html: str) -> list[tuple]:
    """``(href,)`` of the first link in each ``div.table-row`` that has one."""
    root = parse_html(html)
    out = []
    for row in root.find_all("div", "table-row"):
        link = next((a for a in row.find_all("a") if "href" in a.attrs), None)
        if link is not None:
            out.append((link.attrs["href"],))
    return out


def race_rows(html: str) -> list[tuple]:
    """``(page_title, data_date, data_time, iso, discipline, gender, status_text)`` per race row."""
    root = parse_html(html)
    title_el = root.find("title")
    page_title = title_el.text() if title_el is not None else None
    out = []
    for row in root.find_all("div", "table-row"):
        tz = row.find("div", "timezone-date")
        clip = row.find("div", "clip")
        gender = row.find("div", "gender__inner")
        status = row.find("div", "g-row")
        out.append((page_title,
                    tz.attrs.get("data-date") if tz is not None else None,
                    tz.attrs.get("data-time") if tz is not None else None,
                    tz.attrs.get("data-iso-date") if tz is not None else None,
                    clip.text() if clip is not None else None,
                    gender.text() if gender is not None else None,
                    status.text() if status is not None else None))
    return out


def draw_rows(html: str) -> list[tuple]:
    """``(place, stage, time, game_no, cell)`` per game of each ``tr[valign=top]``."""
    root = parse_html(html)
    place_el = root.find("span", id="LabelPlace")
    place = place_el.text() if place_el is not None else None
    out = []
    for tr in root.find_all("tr", valign="top"):
        cells = [c.text() for c in tr.child_elements() if c.tag == "td"]
        if len(cells) < 2:
            continue
        for game in range(1, (len(cells) - 1) // 3 + 1):
            out.append((place, cells[0], cells[1], game, cells[3 * game - 1]))
    return out


_KINDS = {
    "guide": (guide_entries, T.StructType([
        T.StructField("position", T.IntegerType()), T.StructField("title_attr", T.StringType()),
        T.StructField("time", T.StringType()), T.StructField("title", T.StringType())])),
    "fixtures": (fixture_rows, T.StructType([
        T.StructField("row_no", T.IntegerType()), T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()), T.StructField("home", T.StringType()),
        T.StructField("away", T.StringType())])),
    "links": (event_links, T.StructType([T.StructField("href", T.StringType())])),
    "races": (race_rows, T.StructType([
        T.StructField("page_title", T.StringType()), T.StructField("data_date", T.StringType()),
        T.StructField("data_time", T.StringType()), T.StructField("iso", T.StringType()),
        T.StructField("discipline", T.StringType()), T.StructField("gender_code", T.StringType()),
        T.StructField("status_text", T.StringType())])),
    "draws": (draw_rows, T.StructType([
        T.StructField("place", T.StringType()), T.StructField("stage", T.StringType()),
        T.StructField("time_text", T.StringType()), T.StructField("game_no", T.IntegerType()),
        T.StructField("game", T.StringType())])),
}


def extract(pages: DataFrame, kind: str) -> DataFrame:
    """Run one extractor over ``pages(page_id, url, html, ...)``.

    Returns ``page_id``, ``url`` and the extractor's columns, one row per
    extracted item.  Runs per Arrow batch on the executors.
    """
    # Ship this module's extractors with the task, so executors need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    fn, item_schema = _KINDS[kind]
    out_schema = T.StructType([T.StructField("page_id", T.LongType()),
                               T.StructField("url", T.StringType())] + list(item_schema.fields))
    arrow_schema = pa.schema([
        pa.field("page_id", pa.int64()), pa.field("url", pa.string())] + [
        pa.field(f.name, pa.int32() if isinstance(f.dataType, T.IntegerType) else pa.string())
        for f in item_schema.fields])
    names = [f.name for f in item_schema.fields]

    def run(batches):
        for batch in batches:
            ids = batch.column("page_id").to_pylist()
            urls = batch.column("url").to_pylist()
            docs = batch.column("html").to_pylist()
            cols = {n: [] for n in ["page_id", "url"] + names}
            for pid, url, doc in zip(ids, urls, docs):
                for item in fn(doc):
                    cols["page_id"].append(pid)
                    cols["url"].append(url)
                    for n, v in zip(names, item):
                        cols[n].append(v)
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return pages.select("page_id", "url", "html").mapInArrow(run, out_schema)


def latest_fetch_ids(pages: DataFrame) -> DataFrame:
    """Per url: the latest fetch (greatest fetched_at, then page_id) and the fetch count."""
    return pages.groupBy("url").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"),
        F.max("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("n_fetches"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """Only the latest fetch of each url."""
    latest = latest_fetch_ids(pages).select("page_id")
    return pages.join(latest, "page_id", "left_semi")


def latest_page_fetch(pages: DataFrame) -> DataFrame:
    """One row per url: its latest fetch and how often it was fetched."""
    return latest_fetch_ids(pages).select("url", "page_id", "fetched_at", "n_fetches")


def url_day(url_col) -> F.Column:
    """The ``YYYYMMDD`` day at the end of a guide page url, as a date."""
    c = F.col(url_col) if isinstance(url_col, str) else url_col
    return F.try_to_date(F.nullif(F.regexp_extract(c, r"/([0-9]{8})(?:$|[/?#])", 1), F.lit("")),
                         "yyyyMMdd")
