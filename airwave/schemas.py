"""Explicit schemas of the input tables and of the shared nested metric block."""

from __future__ import annotations

from pyspark.sql import types as T

METRIC = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DecimalType(18, 6)),
])
METRICS = T.ArrayType(METRIC)
MEASURE = T.DecimalType(28, 6)

EXPORT_GRID = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

WEB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

MANUAL_GUIDE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("title", T.StringType()),
])

MAGAZINE_LOG = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("league", T.StringType()),
])

WORKBOOKS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

CHANNEL_CODES = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("code", T.IntegerType()),
])

TEAM_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("team_code", T.StringType()),
])

TEAM_NAMES = T.StructType([
    T.StructField("team_code", T.StringType()),
    T.StructField("name", T.StringType()),
])

KEYWORD_RULES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("ord", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("value", T.StringType()),
])

PRECISION_SPEC = T.StructType([
    T.StructField("ord", T.IntegerType()),
    T.StructField("report", T.StringType()),
    T.StructField("targets", T.StringType()),
    T.StructField("digits", T.StringType()),
])

ZONE_LIST = T.StructType([
    T.StructField("ord", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("zone", T.StringType()),
])

EVENT_CODES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

TITLE_DICTIONARY = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("title_eng", T.StringType()),
])

TABLES = {
    "export_grid": EXPORT_GRID,
    "slot_grid": EXPORT_GRID,
    "web_pages": WEB_PAGES,
    "manual_guide": MANUAL_GUIDE,
    "magazine_log": MAGAZINE_LOG,
    "workbooks": WORKBOOKS,
    "channel_codes": CHANNEL_CODES,
    "team_aliases": TEAM_ALIASES,
    "team_names": TEAM_NAMES,
    "keyword_rules": KEYWORD_RULES,
    "precision_spec": PRECISION_SPEC,
    "zone_list": ZONE_LIST,
    "event_codes": EVENT_CODES,
    "title_dictionary": TITLE_DICTIONARY,
}
