"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from strata.schemas import RAW

#: "Now" for all tests: the tables were extracted then.
AS_OF = dt.datetime(2025, 1, 1)
TABLES = list(RAW) + ["extract_lines"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``source_dir`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v.quantize(Decimal("0.01")) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual, expected, ordered: bool = False, context: str = ""):
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a, e = normalized(a), normalized(e)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"{context}: row {i} differs:\n  got      {x}\n  expected {y}"
