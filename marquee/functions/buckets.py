"""Bucketing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def length_bucket(length: Column | str, lo: int = 60, hi: int = 120) -> Column:
    """'short' below ``lo``, 'medium' from ``lo`` to ``hi`` inclusive, 'long' above.

    A NULL length matches no branch and gives a NULL bucket, which is a group
    of its own; there is deliberately no ``otherwise``.
    """
    x = F.col(length) if isinstance(length, str) else length
    return (F.when(x < lo, F.lit("short"))
            .when(x.between(lo, hi), F.lit("medium"))
            .when(x > hi, F.lit("long")))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    x = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(x), "month")
