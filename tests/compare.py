"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 9):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str, digits: int = 9):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(left, right, limit: int = 5):
    cl, cr = Counter(left), Counter(right)
    if cl == cr:
        return
    only_l = list((cl - cr).elements())[:limit]
    only_r = list((cr - cl).elements())[:limit]
    raise AssertionError(
        f"rows differ: {len(left)} vs {len(right)} rows; "
        f"only in first: {only_l!r}; only in second: {only_r!r}")
