"""Compare a query with the same query written in SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["reviews", "businesses", "review_lines", "business_lines"]


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df):
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return sorted((normalize(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def compare(spark, fn, sql, tables_dir):
    got = spark_rows(fn(spark, tables_dir))
    want = duckdb_rows(sql, tables_dir)
    if got == want:
        return None
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    return f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
