"""Run a query on Spark and its expected-result SQL on DuckDB over the same tables, and
compare the results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("tournaments", "rankings", "matches", "fixtures")


def duck(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(df, con, sql: str):
    """Return (ok, message)."""
    spark_rows = normalised(tuple(r) for r in df.collect())
    rel = con.sql(sql)
    duck_cols = [c for c in rel.columns]
    duck_rows = normalised(rel.fetchall())
    if df.columns != duck_cols:
        return False, f"columns differ: spark={df.columns} duck={duck_cols}"
    if len(spark_rows) != len(duck_rows):
        return False, f"row count spark={len(spark_rows)} duck={len(duck_rows)}"
    for a, b in zip(spark_rows, duck_rows):
        if a != b:
            return False, f"first difference:\n spark={a}\n duck ={b}"
    return True, f"{len(spark_rows)} rows equal"
