"""Helpers shared by the tests: a DuckDB connection over the input tables
and an order-insensitive comparison of results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["deal_terms", "practice_map", "panel_lines", "scorecard_map",
          "workbook_sheets", "sheet_cells"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalise(rows, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _paired(left, right, digits):
    a = sorted(left, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    b = sorted(right, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    return a, b


def _full(v):
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    if isinstance(v, list):
        return tuple(_full(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def same_rows(left, right, digits=6):
    """True when both row lists are equal as multisets; floats agree to a
    relative 1e-9 after pairing rows by their values rounded to ``digits``."""
    if len(left) != len(right):
        return False
    left = [tuple(_full(v) for v in r) for r in left]
    right = [tuple(_full(v) for v in r) for r in right]
    a, b = _paired(left, right, digits)
    return all(_close(tuple(x), tuple(y)) for x, y in zip(a, b))


def first_difference(left, right, digits=6):
    if len(left) != len(right):
        return len(left), len(right)
    left = [tuple(_full(v) for v in r) for r in left]
    right = [tuple(_full(v) for v in r) for r in right]
    a, b = _paired(left, right, digits)
    for x, y in zip(a, b):
        if not _close(tuple(x), tuple(y)):
            return x, y
    return None
