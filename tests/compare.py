"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEEDS = ["customers", "products", "suppliers", "order_lines", "payments", "inventory_movements",
         "etl_runs", "etl_errors", "feed_files"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns):
    return [tuple(norm(r[c]) for c in columns) for r in records]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def diff(spark_rows, duck_rows, ordered=False, limit=5):
    """Human-readable differences between two row lists (empty when equal)."""
    a, b = list(spark_rows), list(duck_rows)
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    if a == b:
        return []
    out = [f"spark {len(a)} rows, duckdb {len(b)} rows"]
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    out += [f"  spark only: {r}" for r in only_a] + [f"  duckdb only: {r}" for r in only_b]
    if not only_a and not only_b:
        out.append("  same rows, different order or multiplicity")
    return out


def compare(spark_df, con, sql, columns=None, ordered=False):
    columns = columns or spark_df.columns
    s_rows = rows_of([r.asDict() for r in spark_df.collect()], columns)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    d_rows = rows_of([dict(zip(names, r)) for r in rel.fetchall()], columns)
    return diff(s_rows, d_rows, ordered)
