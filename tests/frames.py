"""Compare a Spark result with an expected table as multisets of rows.

Values are normalised first (dates, timestamps in UTC, numbers as floats,
missing values as None) because pandas frames from Spark and from DuckDB
type the same data differently.  Numbers then compare with a small relative
tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd

REL_TOL = 1e-9
ABS_TOL = 1e-6


def norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp, dt.date)):
        v = v.item()
        if isinstance(v, bool):
            return v
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return ("ts-or-date", v.date())
        return v
    if isinstance(v, dt.date):
        return ("ts-or-date", v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(norm(v) for v in rec) for rec in df[columns].astype(object).itertuples(
        index=False, name=None)]


def _bucket(row: tuple) -> tuple:
    return tuple(("n", float(f"{v:.6g}")) if isinstance(v, float) else ("v", repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def diff_rows(actual: list[tuple], expected: list[tuple], limit: int = 5) -> str | None:
    """None when both lists hold the same rows in any order; else a description."""
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    left, right = Counter(map(_bucket, actual)), Counter(map(_bucket, expected))
    if left == right:
        return None
    extra_a, extra_e = left - right, right - left
    rest_a = [r for r in actual if _bucket(r) in extra_a]
    rest_e = [r for r in expected if _bucket(r) in extra_e]
    unmatched = []
    for row in rest_a:
        for i, cand in enumerate(rest_e):
            if all(_close(x, y) for x, y in zip(row, cand)):
                rest_e.pop(i)
                break
        else:
            unmatched.append(row)
    if not unmatched:
        return None
    return f"{len(unmatched)} rows unmatched, e.g. {unmatched[:limit]} vs {rest_e[:limit]}"


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, limit: int = 5) -> str | None:
    cols = list(expected.columns)
    if list(actual.columns) != cols:
        return f"columns differ: {list(actual.columns)} vs {cols}"
    return diff_rows(rows_of(actual, cols), rows_of(expected, cols), limit)
