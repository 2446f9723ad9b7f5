"""Multiset comparison of Spark results with DuckDB reference SQL over the same exports."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_VIEWS = ("patients", "appointments", "lab_results", "lab_reference_ranges")


def duckdb_rows(source_dir: str, sql: str, views=RAW_VIEWS) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for v in views:
            con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{source_dir}/{v}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "NaN"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def row_counter(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def diff(spark_rows, ref_rows, limit: int = 5) -> list[str]:
    a, b = row_counter(spark_rows), row_counter(ref_rows)
    out = []
    for row, n in (a - b).items():
        out.append(f"only in spark x{n}: {row}")
        if len(out) >= limit:
            break
    for row, n in (b - a).items():
        out.append(f"only in reference x{n}: {row}")
        if len(out) >= 2 * limit:
            break
    return out
