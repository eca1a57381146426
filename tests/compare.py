"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

LEDGER_TABLES = [
    "companies",
    "accounts",
    "branches",
    "users",
    "user_companies",
    "user_branches",
    "report_settings",
    "partners",
    "moves",
    "move_lines",
    "payments",
    "reconciliations",
]


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return f"{v:.2f}"
    if isinstance(v, Decimal):
        return f"{v:.2f}"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (dt.datetime,)):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if not all(isinstance(x, (list, tuple)) and len(x) == 2 for x in v):
            return tuple(norm(x) for x in v)
        return tuple(sorted(((k, norm(x)) for k, x in v)))
    return str(v)


def rows_of_spark(df) -> list[tuple]:
    cols = df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        m = dict(zip(names, r))
        out.append(tuple(norm(m[c]) for c in cols))
    return out


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    """Empty when both multisets of rows are equal, else a short report."""

    def key(r):
        return tuple("" if x is None else str(x) for x in r)

    a = sorted(spark_rows, key=key)
    b = sorted(duck_rows, key=key)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only in spark: {only_a}; only in sql: {only_b}"
