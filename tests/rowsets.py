"""Comparing a Spark result with rows from another engine, as multisets."""

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def same_rows(a, b, ordered=False):
    x = [tuple(norm(v) for v in r) for r in a]
    y = [tuple(norm(v) for v in r) for r in b]
    if not ordered:
        x, y = sorted(x, key=repr), sorted(y, key=repr)
    return x == y
