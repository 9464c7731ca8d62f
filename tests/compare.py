"""Comparison of Spark results with DuckDB statements, shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from deliverlens.plans.oracle import register_views


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    register_views(con, folder)
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    con.close()
    return cols, rows


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def diff(spark_rows: list[tuple], oracle_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two multisets of rows, as readable lines."""
    a = sorted(spark_rows, key=_key)
    b = sorted(oracle_rows, key=_key)
    if a == b:
        return []
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return [f"rows {len(a)} vs {len(b)}"] + [f"spark only: {r}" for r in only_a] + [f"oracle only: {r}" for r in only_b]
