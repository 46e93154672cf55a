"""Comparing Spark results with DuckDB reference queries as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("fixes", "fixes_b", "zones", "intervals", "point_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    """A hashable, comparable form of a result value; floats keep ``digits``
    significant digits, timestamps become naive UTC."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        if set(v.keys()) >= {"x", "y"} or set(v.keys()) >= {"ts", "x", "y"}:
            return tuple(norm(x, digits) for x in v.values())
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 9) -> list[tuple]:
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 9) -> list[tuple]:
    return [tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    a, b = Counter(got), Counter(want)
    missing = list((b - a).elements())[:5]
    extra = list((a - b).elements())[:5]
    assert not missing and not extra, f"{len(got)} rows vs {len(want)}; missing {missing}; extra {extra}"


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.8g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_close_rows(got: list[tuple], want: list[tuple]) -> None:
    """Row multisets equal, floats within a relative 1e-7."""
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    for g, w in zip(sorted(got, key=_coarse), sorted(want, key=_coarse)):
        assert _close(g, w), f"{g} != {w}"
