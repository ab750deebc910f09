"""Hand-edited report workbooks read back into typed report rows.

Each client gets a new edition of its league's report at a time, a workbook stored as
``reports/<yyyymmdd>/<league>/<client>.xlsx``, and edits it by hand.  Editing may add rows or
move columns, so nothing is read by position: the header is the first row that names a date
and a start, leading fields are looked up by their header text, and the metrics begin after the
``Targets`` label of the row above, each target written above its first metric only.  Dates are
stored as day numbers and times as fractions of a day.

Plan shape: workbooks are unpacked once; header, targets and rows of a sheet meet in one
window per sheet, whose size the spreadsheet format bounds.  Editions are compared with one
grouping in which every row stands in its own edition and in the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airwave.functions.clock import DAY
from airwave.functions.metrics import REACH, TVR, metric_block, metric_value
from airwave.functions.text import trim_all
from airwave.operators.exports import metric_names, target_marks
from airwave.schemas import MEASURE
from airwave.sources.workbooks import unpack_workbooks

REPORT_PATH = r"^reports/([0-9]{8})/([^/]+)/([^/]+)\.xlsx$"
REPORT_SHEETS = ["TV Audience Report", "Bundesliga TV Audience Report", "TAM Report"]
MISSING = "*"
DAY_ZERO = "1899-12-30"      # spreadsheets count days from here
LAST_DAY_NUMBER = 2_958_465  # 9999-12-31
ROW_KEY = ["channel", "date", "start_s", "detail"]
ROW_VALUES = ["air_type", "dur_s", "tvr", "rch"]
SUBSET_LEAGUE, SUBSET_LABEL, SUBSET_CHANNELS = "Bundesliga", "Bundesliga only CCTVs", "CCTV"


def report_files(workbooks: DataFrame) -> DataFrame:
    """The stored report workbooks with league, client and the edition's date from their path."""
    def part(i: int) -> F.Column:
        return F.regexp_extract("path", REPORT_PATH, i)

    return workbooks.filter(F.col("path").rlike(REPORT_PATH)).select(
        "path", "content", "file_id", part(2).alias("league"), part(3).alias("client"),
        F.try_to_date(part(1), "yyyyMMdd").alias("edition")).filter(F.col("edition").isNotNull())


def edited_rows(workbooks: DataFrame) -> DataFrame:
    """Every dated row of every edited report, one row per sheet row.

    A row without a readable date, such as a total, is not a report row.
    """
    grid = unpack_workbooks(report_files(workbooks), REPORT_SHEETS)
    lowered = F.transform("cells", lambda c: F.lower(c))
    is_header = (F.exists(lowered, lambda c: c.contains("date"))
                 & F.exists(lowered, lambda c: c.contains("start")))
    sheet = Window.partitionBy("file_id", "sheet")
    grid = grid.withColumn("_header_row", F.min(F.when(is_header, F.col("row_no"))).over(sheet))
    above = F.col("row_no") == F.col("_header_row") - 1
    grid = grid.withColumn("_header", F.max(F.when(F.col("row_no") == F.col("_header_row"),
                                                   F.col("cells"))).over(sheet)) \
        .withColumn("_above", F.max(F.when(above, F.col("cells"))).over(sheet)) \
        .filter(F.col("row_no") > F.col("_header_row"))
    # Metrics begin after the 'Targets' label; without one, below the first target.
    first = F.coalesce(F.nullif(F.array_position("_above", "Targets"), F.lit(0)),
                       F.get(target_marks(F.col("_above")), 0)["pos"]).cast("int")
    marks = F.filter(target_marks(F.col("_above")), lambda m: m["pos"] >= F.col("_first"))
    header = F.transform("_header", lambda h: F.lower(trim_all(h)))
    rows = grid.withColumn("_first", first).withColumn("_names", header).withColumn(
        "metrics", metric_block("cells", metric_names(marks, F.col("_header"), F.col("_first")),
                                F.col("_first")))

    def field(name: str) -> F.Column:
        at = F.array_position("_names", name.lower())
        value = trim_all(F.get("cells", (F.nullif(at, F.lit(0)) - 1).cast("int")))
        return F.when(~value.isin(MISSING, ""), value)

    def seconds(name: str) -> F.Column:
        return F.round(field(name).try_cast("double") * DAY).try_cast("int")

    day = field("Date").try_cast("double")
    date = F.when(day.between(1, LAST_DAY_NUMBER), F.date_add(F.lit(DAY_ZERO).cast("date"), day.cast("int"))) \
        .otherwise(F.try_to_date(field("Date"), "yyyy-MM-dd"))
    return rows.select(
        "file_id", "row_no", F.col("file").alias("path"), "league", "client", "edition",
        F.regexp_extract(field("Round"), "([0-9]+)", 1).try_cast("int").alias("round"),
        field("Dur.(sec)").try_cast("double").try_cast("int").alias("dur_s"),
        field("Air type").alias("air_type"), field("Teams Detail(Eng)").alias("detail"),
        field("Regions").alias("market"), field("Title").alias("title"),
        field("Description").alias("description"), field("Channel").alias("channel"),
        date.alias("date"), field("Live Timeslot").alias("timeslot"),
        seconds("Start").alias("start_s"), seconds("End").alias("end_s"),
        metric_value("metrics", name=TVR).alias("tvr"), metric_value("metrics", name=REACH).alias("rch"),
        "metrics").filter(F.col("date").isNotNull())


def within(rows: DataFrame, first_day: str, last_day: str) -> DataFrame:
    return rows.filter(F.col("date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))


def first_files(rows: DataFrame) -> DataFrame:
    """Of several workbooks under one path, the rows of the first that has any."""
    return rows.join(rows.groupBy("path").agg(F.min("file_id").alias("file_id")), ["path", "file_id"],
                     "left_semi")


def newest_edition(rows: DataFrame) -> DataFrame:
    """Each client's rows in its newest edition."""
    client = ["league", "client"]
    return rows.join(rows.groupBy(*client).agg(F.max("edition").alias("edition")),
                     [*client, "edition"], "left_semi")


def edition_changes(rows: DataFrame) -> DataFrame:
    """What hand edits changed between successive editions of each client's report.

    ``removed`` rows stand only in the earlier edition, ``changed`` ones in both with another air
    type, duration or audience, and ``late`` ones only in the later edition although the earlier
    one already covered their date.  Null key fields match each other; of rows with one key in an
    edition the first by file and row number counts.
    """
    edition = ["league", "client", "edition"]
    single = rows.groupBy(*edition, *ROW_KEY).agg(
        F.min_by(F.struct(*ROW_VALUES), F.struct("file_id", "row_no")).alias("row"))
    order = Window.partitionBy("league", "client").orderBy("edition")
    editions = rows.select(*edition).distinct().select(
        *edition, F.lag("edition").over(order).alias("before"), F.lead("edition").over(order).alias("after"))
    # A row stands in its own edition as new and in the next one as old.
    sides = F.filter(F.array(*[
        F.struct(F.col(compared).alias("compared"), F.lit(is_new).alias("is_new"), F.col(earlier).alias("earlier"))
        for compared, is_new, earlier in (("edition", True, "before"), ("after", False, "edition"))]),
        lambda s: s["compared"].isNotNull() & s["earlier"].isNotNull())
    both = single.join(editions, edition).select("league", "client", *ROW_KEY, "row", F.inline(sides)) \
        .groupBy("league", "client", "compared", "earlier", *ROW_KEY).agg(
            F.max(F.when(~F.col("is_new"), F.col("row"))).alias("old"),
            F.max(F.when(F.col("is_new"), F.col("row"))).alias("new"))
    change = (F.when(F.col("new").isNull(), "removed")
              .when(F.col("old").isNotNull(), F.when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
              .when(F.col("date") <= F.col("earlier"), "late"))
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "league", "client", F.col("compared").alias("edition"), *ROW_KEY, "change",
        *[F.col(f"{side}.{value}").alias(f"{side}_{value}") for value in ROW_VALUES for side in ("old", "new")])


def client_summaries(rows: DataFrame) -> DataFrame:
    """Rows, airtime and audience of every edition, for its last seven days and for all its days.

    Bundesliga reports also have a label for the national broadcaster's channels alone.  A label
    without rows in a period has null measures.
    """
    rows = first_files(rows.filter(F.col("date") <= F.col("edition")))
    every, recent = F.lit(True), F.col("date") > F.date_sub("edition", 7)
    subset = F.coalesce(F.contains("channel", F.lit(SUBSET_CHANNELS)), F.lit(False))
    groups = F.array(*[
        F.struct(F.lit(period).alias("period"), label.alias("label"), counts.alias("counts"))
        for period, in_period in (("overall", every), ("update", recent))
        for label, counts in ((F.col("league"), in_period),
                              (F.when(F.col("league") == SUBSET_LEAGUE, SUBSET_LABEL), in_period & subset))])
    keys = ["league", "client", "edition", "period", "label"]
    counted = rows.select("league", "client", "edition", "dur_s", "tvr", "rch", F.inline(groups)) \
        .filter(F.col("label").isNotNull())

    def total(value: str, kind) -> F.Column:
        summed = F.sum(F.when(F.col("counts"), F.col(value)))
        return F.when(F.count_if("counts") > 0, F.coalesce(summed, F.lit(0)).cast(kind))

    return counted.groupBy(*keys).agg(
        F.nullif(F.count_if("counts"), F.lit(0)).alias("nn"),
        (total("dur_s", "double") / DAY).alias("total_time"),
        total("tvr", MEASURE).alias("cul_tvr"), total("rch", MEASURE).alias("cul_rch"))
