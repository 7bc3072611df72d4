"""Comparison of a Spark result with reference rows, for tests and audits.

Rows are compared as multisets after normalising values: decimals and
floats to a fixed number of places, timestamps to naive UTC, maps and
arrays to sorted text.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v, places: int = 4):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), places)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return repr(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(x, tuple) for x in v):
            return repr(sorted((k, _norm(x, places)) for k, x in v))
        return repr([_norm(x, places) for x in v])
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def rows_of(frame: pd.DataFrame, columns: list[str], places: int = 4) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, places) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_rows: pd.DataFrame, reference_rows: pd.DataFrame, places: int = 4) -> list[str]:
    """Differences between two results with the same column names (empty when equal)."""
    problems = []
    missing = [c for c in spark_rows.columns if c not in reference_rows.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    a = rows_of(spark_rows, list(spark_rows.columns), places)
    b = rows_of(reference_rows, list(spark_rows.columns), places)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} reference {len(b)}")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    if only_a or only_b:
        problems.append(f"only in spark: {only_a}; only in reference: {only_b}")
    return problems
