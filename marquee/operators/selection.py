"""Row selection: above-the-mean filters, union without duplicates, dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def above_mean(df: DataFrame, value: str, over: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose ``value`` is strictly above the mean of the non-NULL
    ``value`` of ``over`` (default: ``df`` itself).

    The test is ``value * count > sum``, which is the exact comparison with the
    mean: Spark's decimal average rounds to a few extra places, which can flip
    a comparison when the mean is within rounding of a value. ``count`` and
    ``sum`` come from one uncorrelated scalar subquery: a global aggregate
    with partial sums per task. Spark reuses the subquery for both fields and
    the shuffle it shares with the main query, so the input is read once.
    """
    src = df if over is None else over
    stats = src.agg(F.struct(F.count(value).alias("n"), F.sum(value).alias("s"))).scalar()
    return df.where(F.col(value) * stats["n"] > stats["s"])


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Positional union without duplicate rows (NULLs compare equal)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out.distinct()


def dedup_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` (default: per whole row).

    Used for extracts whose repeated deliveries are identical rows: keying on
    the id hashes one column instead of all of them and gives the same rows.
    The shuffle is on the id, which has no hot values.
    """
    return df.dropDuplicates(list(key)) if key else df.distinct()


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each ``key`` value with probability ``fraction``, decided by a seeded hash.

    All rows of one key are kept or dropped together (repeated deliveries stay
    consistent), and the choice does not depend on row order or partitioning,
    so a recomputed task after an executor loss keeps exactly the same rows.
    The filter runs in the scan tasks, before any shuffle.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30))
    return df.where(bucket < F.lit(int(fraction * (1 << 30))))
