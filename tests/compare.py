"""Comparing result sets as multisets of canonical rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def canonical(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if hasattr(value, "asDict"):
        return canonical(value.asDict())
    if isinstance(value, dict):
        return tuple(sorted(((canonical(k), canonical(v)) for k, v in value.items()), key=repr))
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    return value


def multiset(rows, columns) -> Counter:
    return Counter(tuple(canonical(r[c]) for c in columns) for r in rows)


def spark_rows(df, columns):
    return [r.asDict(recursive=False) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    names = rel.columns
    return names, [dict(zip(names, r)) for r in rel.fetchall()]


def diff(a: Counter, b: Counter, limit: int = 3, width: int = 400):
    only_a = [repr(x)[:width] for x in list((a - b).items())[:limit]]
    only_b = [repr(x)[:width] for x in list((b - a).items())[:limit]]
    return only_a, only_b
