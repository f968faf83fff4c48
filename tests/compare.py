"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows, places: int = 6) -> Counter:
    return Counter(tuple(norm(v, places) for v in tuple(r)) for r in rows)


def assert_same_rows(actual, expected, places: int = 6) -> None:
    a, e = bag(actual, places), bag(expected, places)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")


def is_sorted(values, descending: bool = False, nulls_first: bool | None = None) -> bool:
    """Check order with NULL last ascending, first descending (default)."""
    if nulls_first is None:
        nulls_first = descending
    nulls = [v is None for v in values]
    if nulls_first:
        k = sum(nulls)
        if any(nulls[k:]) or not all(nulls[:k]):
            return False
        rest = values[k:]
    else:
        k = len(values) - sum(nulls)
        if any(nulls[:k]):
            return False
        rest = values[:k]
    pairs = zip(rest, rest[1:])
    return all((a >= b) if descending else (a <= b) for a, b in pairs)
