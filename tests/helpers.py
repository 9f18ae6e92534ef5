"""Comparison helpers: order-insensitive equality of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDED = (
    "title_pages", "title_docs", "offer_docs", "provider_list", "genre_list", "language_list",
    "country_list", "change_log", "search_log", "backfill_marks", "offer_checks", "search_calls",
)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
