"""Helpers to run reference SQL on DuckDB and compare results with Spark output."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with every Parquet table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for fname in os.listdir(root):
        if fname.endswith(".parquet"):
            con.execute(f"CREATE VIEW {fname[:-8]} AS SELECT * FROM read_parquet('{root}/{fname}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple)) and not hasattr(v, "__len__") and pd.isna(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date() if v.hour == 0 and v.minute == 0 and v.second == 0 else v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date() if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0) else v
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                rel: float = 1e-6, abs_tol: float = 1e-6) -> None:
    """Same columns, same keys, and equal values (floats within tolerance)."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a = {tuple(r[cols.index(k)] for k in keys): r for r in rows_of(actual, cols)}
    e = {tuple(r[cols.index(k)] for k in keys): r for r in rows_of(expected, cols)}
    assert len(a) == len(actual), "duplicate keys in actual"
    assert len(e) == len(expected), "duplicate keys in expected"
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = []
    for key, er in e.items():
        ar = a[key]
        for col, x, y in zip(cols, ar, er):
            if x is None or y is None:
                if not (x is None and y is None):
                    bad.append((key, col, x, y))
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    bad.append((key, col, x, y))
            elif x != y:
                bad.append((key, col, x, y))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
