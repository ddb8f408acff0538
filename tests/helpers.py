"""Comparison helpers: Spark results against DuckDB reference SQL, order-insensitive."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("devices", "raw_snapshots", "landed_configs", "command_outputs", "device_requests",
          "policy_rules", "fix_templates", "collection_runs", "collection_failures", "remediation_pushes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def spark_rows(df, places: int = 6) -> list[tuple]:
    return sorted((norm(tuple(r), places) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, places: int = 6) -> list[tuple]:
    return sorted((norm(r, places) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str, places: int = 6, ordered: bool = False):
    got = [norm(tuple(r), places) for r in df.collect()]
    want = [norm(r, places) for r in con.execute(sql).fetchall()]
    if not ordered:
        got = sorted(got, key=repr)
        want = sorted(want, key=repr)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark     {g}\n reference {w}"
