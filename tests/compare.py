"""Multiset comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["stores", "categories", "products", "price_changes", "devices", "readings", "members",
          "member_updates", "receipts", "receipt_lines", "gateways"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_rows, duck_rows, name: str, tol: float = 1e-6):
    assert len(spark_rows) == len(duck_rows), f"{name}: {len(spark_rows)} rows vs {len(duck_rows)}"

    def key(r):
        return tuple((x is None, str(type(x).__name__), str(x)) for x in r)

    a, b = sorted(spark_rows, key=key), sorted(duck_rows, key=key)
    bad = 0
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, tol) for p, q in zip(x, y)):
            bad += 1
            if bad <= 3:
                print(name, "spark:", x, "\n", name, "duck: ", y)
    assert bad == 0, f"{name}: {bad} differing rows"


def _close(p, q, tol):
    if isinstance(p, float) and isinstance(q, (float, int)) or isinstance(q, float) and isinstance(p, (float, int)):
        return math.isclose(float(p), float(q), rel_tol=tol, abs_tol=tol)
    if isinstance(p, tuple) and isinstance(q, tuple):
        return len(p) == len(q) and all(_close(a, b, tol) for a, b in zip(p, q))
    return p == q
