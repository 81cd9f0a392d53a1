"""Multiset comparison of query results from Spark and from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, inexact=frozenset()):
    """The rows in an order of their own; the columns ``inexact`` only order rows that are alike otherwise."""
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    places = sorted(range(len(pdf.columns)), key=lambda i: pdf.columns[i] in inexact)
    return sorted(out, key=lambda r: tuple((r[i] is None, str(r[i])) for i in places))


def _same(a, b) -> bool:
    """Equal, or as near as floating-point sums in another order are."""
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6))


def assert_same(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, name: str = ""):
    assert list(spark_pdf.columns) == list(oracle_pdf.columns), (name, list(spark_pdf.columns), list(oracle_pdf.columns))
    inexact = frozenset(spark_pdf.columns[spark_pdf.dtypes == "float64"])
    a, b = rows_of(spark_pdf, inexact), rows_of(oracle_pdf, inexact)
    assert len(a) == len(b), f"{name}: {len(a)} rows vs {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not all(map(_same, x, y))]
    assert not diffs, f"{name}: {len(diffs)} rows differ, e.g. {diffs[:3]}"
