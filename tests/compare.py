"""Comparing Spark rows with DuckDB rows: multisets (or sequences), with a relative
tolerance on floats, UTC-normalised times and nested values flattened."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Row

REL_TOL = 1e-9


def norm(value):
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value.is_finite() else value
    if isinstance(value, bytes | bytearray | memoryview):
        return bytes(value)
    return value


def sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            if math.isnan(v):
                return (1, "nan")
            return (2, f"{v:.6e}")
        if isinstance(v, tuple):
            return (3, str([k(x) for x in v]))
        return (4, str(v))
    return [k(v) for v in row]


def same(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    return a == b


def assert_rows_match(got, want, ordered: bool = False, context: str = "") -> None:
    got = [norm(tuple(r)) for r in got]
    want = [norm(tuple(r)) for r in want]
    assert len(got) == len(want), f"{context}: {len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert same(g, w), f"{context}: row {i} differs:\n got  {g}\n want {w}"
