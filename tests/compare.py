"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import numpy as np


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float)) else x) for x in row)


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return out


def assert_same(df, con, sql, keys, rel=1e-9, abs_tol=1e-9):
    """The Spark frame and the SQL result hold the same rows (matched on ``keys``)."""
    columns = list(df.columns)
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    idx = [columns.index(k) for k in keys] if keys else list(range(len(columns)))
    got.sort(key=lambda r: _sort_key([r[i] for i in idx] + list(r)))
    want.sort(key=lambda r: _sort_key([r[i] for i in idx] + list(r)))
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)), f"{g} != {w}"
