"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["view_log", "session_logs", "item_meta", "item_vectors", "article_clicks", "shop_clicks", "rank_lists", "run_reports"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns, digits=6):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns, digits=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in res.fetchall()), key=repr)


def _close(a, b, tol):
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol
    return False


def assert_same(df, base_dir, sql, columns=None, digits=6, tol=0.0):
    columns = columns or df.columns
    got = rows_of_spark(df, columns, digits)
    want = rows_of_duck(duck(base_dir), sql, columns, digits)
    assert len(got) == len(want), f"rows: spark {len(got)} duckdb {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if not _close(a, b, tol)]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
