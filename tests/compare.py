"""Comparing Spark results with reference rows as multisets."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows, columns):
    out = {}
    for r in rows:
        key = tuple(_norm(r[c]) for c in columns)
        out[key] = out.get(key, 0) + 1
    return out


def assert_same_rows(spark_rows, ref_rows, columns):
    a, b = as_multiset(spark_rows, columns), as_multiset(ref_rows, columns)
    missing = {k: v for k, v in b.items() if a.get(k) != v}
    extra = {k: v for k, v in a.items() if b.get(k) != v}
    assert not missing and not extra, (
        f"{sum(a.values())} rows vs {sum(b.values())} reference rows; "
        f"reference rows not matched: {list(missing.items())[:3]}; spark rows not matched: {list(extra.items())[:3]}"
    )
