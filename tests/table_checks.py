"""Where the test tables are, and comparing a job's rows with those of reference SQL."""

from __future__ import annotations

import math
import os

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def folder_or_skip(name: str) -> str:
    """``$TEST_DATA_DIR/<name>``, skipping the test when that folder is not there."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"{name} tables are not available")
    return path


def _sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            v = "NaN" if math.isnan(v) else round(v, 3)
        key.append((v is None, str(type(v)), str(v)))
    return tuple(key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= 1e-9 * max(abs(a), abs(b), 1e-300)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _plain(v):
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    return v


def rows_match(got, want) -> tuple[bool, str]:
    """Compare row multisets; floats agree to a relative 1e-9 and NaN equals NaN."""
    g = sorted((tuple(_plain(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(_plain(v) for v in r) for r in want), key=_sort_key)
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        if not _close(a, b):
            return False, f"first differing rows: {a} != {b}"
    return True, ""


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, data_dir: str, sql: str) -> None:
    ok, why = rows_match(df.collect(), duckdb_rows(data_dir, sql))
    assert ok, why
