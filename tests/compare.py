"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["export_grid", "slot_grid", "web_pages", "manual_guide", "magazine_log", "channel_codes",
          "team_aliases", "team_names", "keyword_rules", "precision_spec", "zone_list",
          "event_codes", "title_dictionary"]


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    return v


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(normalize(r[i]) for i in idx) for r in rel.fetchall())


def spark_rows(df, columns: list[str]) -> Counter:
    return Counter(tuple(normalize(r[c]) for c in columns) for r in df.select(*columns).collect())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only in Spark ({sum((left - right).values())}): {only_l}\n" \
           f"only in SQL ({sum((right - left).values())}): {only_r}"
