"""Cleaning of ratings exports stored as cell grids.

An export sheet arrives as ``(file, sheet, row_no, cells)``.  A target row names
each audience group above its first metric only, the header row names the
metrics, and the data rows follow.  Markets are written only on the first row
of a block; subtotal rows (摘要), a DUMMY row per file and rows listed under a
market other than the channel's own are noise.

Plan shape: no operator keys a whole file to one task, since one file may
hold a large share of all rows.  The markets written in a file are listed by
fixed blocks of row numbers, and each file's metric names come from an
aggregate over its two header rows.  Both are small tables that are joined to
the data rows, so the wide rows stay where they were read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airwave.functions.metrics import metric_block
from airwave.functions.text import (DUMMY_MARKET, SUBTOTAL, home_market_ok,
                                    normalize_market)
from airwave.session import stored_once

# File-name prefixes of the report files and the league each one holds.
LEAGUE_PREFIXES = [("EPL_", "EPL"), ("ESP_", "La Liga"), ("GER_", "Bundesliga"), ("FRA_", "Ligue 1")]


@dataclass(frozen=True)
class Layout:
    """Where things sit in one export layout (positions count from 0)."""
    name: str
    sheet: str
    target_row: int
    header_row: int
    first_metric: int
    text_cell: int                 # cell tested by the home-market rule
    drop_null_title: bool = False
    extra_national: tuple[str, ...] = ()


PROGRAMME = Layout("programme", "节目", 1, 2, 9, text_cell=3)
CROSSTAB = Layout("crosstab", "交互分析", 2, 3, 3, text_cell=1, drop_null_title=True)
SLOT = Layout("slot", "载体", 1, 2, 7, text_cell=1, extra_national=("Qinghai",))
LAYOUTS = {layout.name: layout for layout in (PROGRAMME, CROSSTAB, SLOT)}


def league_of_file(file_col) -> F.Column:
    """League from the report file-name prefix (case-sensitive), else null."""
    f = F.col(file_col) if isinstance(file_col, str) else file_col
    out = None
    for prefix, league in LEAGUE_PREFIXES:
        cond = f.startswith(prefix)
        out = F.when(cond, F.lit(league)) if out is None else out.when(cond, F.lit(league))
    return out


def target_marks(cells) -> F.Column:
    """Positions and names of the non-null cells of a target row."""
    marked = F.transform(cells, lambda x, i: F.struct(i.alias("pos"), x.alias("target")))
    return F.filter(marked, lambda m: m["target"].isNotNull())


NAMES_TYPE = "array<struct<target:string,name:string>>"


def metric_names(marks, header, first_metric: int) -> F.Column:
    """``ARRAY<STRUCT<target, name>>`` of the metric cells of a header row.

    ``marks`` are the target row's ``target_marks``.  A target is written
    above its first metric only, so each metric takes the last target at or
    left of its position.
    """
    def target_at(pos):
        hit = F.filter(marks, lambda m: m["pos"] <= pos)
        return F.try_element_at(hit, F.lit(-1))["target"]

    names = F.transform(
        F.slice(header, first_metric + 1, 1 << 30),
        lambda h, i: F.struct(target_at(i + first_metric).alias("target"), h.alias("name")))
    return F.coalesce(names, F.array().cast(NAMES_TYPE))


def metric_headers(grid: DataFrame, layout: Layout) -> DataFrame:
    """One row per file: ``names ARRAY<STRUCT<target, name>>`` of its metric cells."""
    rows = grid.filter(F.col("row_no").isin(layout.target_row, layout.header_row))
    per_file = rows.groupBy("file").agg(
        F.max(F.when(F.col("row_no") == layout.target_row, target_marks(F.col("cells")))).alias("marks"),
        F.max(F.when(F.col("row_no") == layout.header_row, F.col("cells"))).alias("header"))
    return per_file.select("file", metric_names(F.col("marks"), F.col("header"), layout.first_metric)
                           .alias("names"))


def _cell(i: int) -> F.Column:
    return F.get(F.col("cells"), i)


# Consecutive row numbers that share one entry in the small tables joined to the rows of a file.
FILL_BLOCK_ROWS = 1 << 8


def written_markets(sheet: DataFrame, layout: Layout) -> DataFrame:
    """Markets written in each block of ``FILL_BLOCK_ROWS`` row numbers of a file.

    ``markets`` lists them by row number, after the one that holds when the block begins.
    """
    cells = sheet.filter(F.col("row_no") > layout.header_row).select(
        "file", row_block().alias("block"), F.when(_cell(0).isNotNull(), F.struct("row_no", _cell(0).alias("market"))).alias("written"))
    blocks = cells.groupBy("file", "block").agg(F.array_sort(F.collect_list("written")).alias("written"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.try_element_at("written", F.lit(-1)), ignorenulls=True).over(earlier)
    return blocks.select("file", "block", F.array_compact(F.concat(F.array(before), "written")).alias("markets"))


def row_block() -> F.Column:
    """The block of ``FILL_BLOCK_ROWS`` row numbers that a row of a file lies in."""
    return F.floor(F.col("row_no") / FILL_BLOCK_ROWS).cast("int")


def layout_rows(grid: DataFrame, layout: Layout) -> DataFrame:
    """Data rows of one layout after fill-down and removal of subtotal and DUMMY rows.

    Adds ``names`` (the file's metric names), ``raw_market`` (filled down),
    ``market`` (normalised), ``league`` and ``home_ok`` (the home-market rule
    on the layout's channel text).

    The written markets and the metric names are stored before they are joined to
    the data rows, so the planner knows how small they are and need not shuffle the
    rows.  Files with equal metric names share one entry.
    """
    sheet = grid.filter(F.col("sheet") == layout.sheet)
    headers = metric_headers(sheet, layout).withColumn("header", F.xxhash64("names"))
    headers = stored_once(headers, "export-headers")
    blocks = stored_once(written_markets(sheet, layout).join(headers.select("file", "header"), "file", "left"),
                         "export-markets")
    names = stored_once(headers.groupBy("header").agg(F.first("names").alias("names")), "export-names")
    at = (F.col("file") == F.col("_file")) & (row_block() == F.col("block"))
    market = F.try_element_at(F.filter("markets", lambda m: m["row_no"] <= F.col("row_no")), F.lit(-1))["market"]
    data = sheet.filter(F.col("row_no") > layout.header_row) \
        .join(blocks.withColumnRenamed("file", "_file"), at, "left").join(names, "header", "left") \
        .select(*grid.columns, F.coalesce("names", F.array().cast(NAMES_TYPE)).alias("names"), market.alias("raw_market"))
    title = _cell(1)
    keep = ~title.eqNullSafe(SUBTOTAL) & ~F.col("raw_market").eqNullSafe(DUMMY_MARKET)
    if layout.drop_null_title:
        keep = keep & title.isNotNull()
    data = data.filter(keep)
    market = normalize_market(F.col("raw_market"))
    return (data.withColumn("market", market)
            .withColumn("league", league_of_file(F.col("file")))
            .withColumn("home_ok", home_market_ok(F.col("market"), _cell(layout.text_cell),
                                                  layout.extra_national)))


def _with_metrics(rows: DataFrame, layout: Layout) -> DataFrame:
    return rows.withColumn("metrics", metric_block(F.col("cells"), F.col("names"), layout.first_metric))


def clean_programme_export(grid: DataFrame) -> DataFrame:
    """Programme export (节目) grids to typed airing rows with a nested metric block."""
    rows = layout_rows(grid, PROGRAMME).filter("home_ok")
    rows = _with_metrics(rows, PROGRAMME)
    return rows.select(
        "file", "row_no", "league", "market",
        _cell(1).alias("title"), _cell(2).alias("description"), _cell(3).alias("channel"),
        F.try_to_date(_cell(4), "yyyy-MM-dd").alias("date"), _cell(5).alias("weekday"),
        _cell(6).alias("start"), _cell(7).alias("dur"), _cell(8).alias("end"), "metrics")


def clean_crosstab_export(grid: DataFrame) -> DataFrame:
    """Crosstab export (交互分析) grids to span-key rows with re-measured metrics."""
    rows = layout_rows(grid, CROSSTAB).filter("home_ok")
    rows = _with_metrics(rows, CROSSTAB)
    return rows.select("file", "row_no", "league", "market", _cell(1).alias("span_key"), "metrics")


def clean_slot_export(grid: DataFrame) -> DataFrame:
    """Slot export (载体) grids to rated slot rows keyed by slot key."""
    rows = layout_rows(grid, SLOT).filter("home_ok")
    rows = _with_metrics(rows, SLOT)
    return rows.select(
        "file", "row_no", "league", "market", _cell(1).alias("slot_key"), _cell(2).alias("channel"),
        F.try_to_date(_cell(3), "yyyy-MM-dd").alias("date"), _cell(4).alias("weekday"),
        _cell(5).alias("start"), _cell(6).alias("end"), "metrics")


def market_rejects(grid: DataFrame) -> DataFrame:
    """Rows dropped because a channel was listed outside its own market, per file and market."""
    parts = [layout_rows(grid, layout).filter(~F.col("home_ok")).select("file", "market")
             for layout in LAYOUTS.values()]
    rejected = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rejected.groupBy("file", "market").agg(F.count(F.lit(1)).alias("n"))


def metrics_long(airings: DataFrame) -> DataFrame:
    """One row per airing, target and metric of the nested block, nulls included."""
    return airings.select("file", "row_no", "league", F.inline("metrics")).select(
        "file", "row_no", "league", "target", F.col("name").alias("metric"), "value")


def detect_header_rows(grid: DataFrame) -> DataFrame:
    """Find each sheet's header row and first metric position by content.

    The header is the first row with a cell containing 'date' and a cell
    containing 'start' (any case).  Metrics begin after the first 'Targets'
    cell of the row above, or at that row's first non-null cell.
    """
    lowered = F.transform(F.col("cells"), lambda c: F.lower(c))
    is_header = (F.exists(lowered, lambda c: c.contains("date"))
                 & F.exists(lowered, lambda c: c.contains("start")))
    headers = grid.groupBy("file", "sheet").agg(
        F.min(F.when(is_header, F.col("row_no"))).alias("header_row"))
    above = grid.select("file", "sheet", (F.col("row_no") + 1).alias("header_row"),
                        F.col("cells").alias("above"))
    joined = headers.join(above, ["file", "sheet", "header_row"], "left")
    targets_at = F.array_position(F.col("above"), "Targets")
    first_filled = F.array_position(F.transform(F.col("above"), lambda c: c.isNotNull()), True)
    metric_from = (F.when(targets_at > 0, targets_at)
                   .when(first_filled > 0, first_filled - 1))
    return joined.select("file", "sheet", "header_row",
                         F.when(F.col("header_row").isNotNull(), metric_from).cast("int")
                         .alias("metric_from"))


def tag_report_files(grid: DataFrame) -> DataFrame:
    """Assign each export file to a league by file-name prefix and to a layout by sheet."""
    layout = None
    for lay in LAYOUTS.values():
        cond = F.col("sheet") == lay.sheet
        layout = F.when(cond, F.lit(lay.name)) if layout is None else layout.when(cond, F.lit(lay.name))
    counts = grid.groupBy("file", "sheet").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("file", "sheet", league_of_file(F.col("file")).alias("league"),
                         layout.alias("layout"), "n_rows")
