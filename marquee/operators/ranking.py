"""Ranking and top-k.

``rank_desc`` gives every row its competition rank (1, 1, 3) inside a group
without sending a whole group to one task: it ranks the group's *distinct
values* (a histogram) and joins the rank back. A group of any size (one key
can hold a third of all rows) then costs one shuffle of the rows plus a window
over the value histogram, whose size is the number of distinct values.

``top_k_per_group`` keeps rows of rank <= k. Spark plans a filter on a rank
window with a partial ``WindowGroupLimit`` before the shuffle, so each map task
forwards at most k rows (plus ties) per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, by: Sequence[str], value: str, name: str = "rnk") -> DataFrame:
    """Add ``name`` = 1 + number of rows of the same ``by`` group with a strictly
    larger ``value``. Ties share a rank and leave a gap. Rows with a NULL value
    rank after every non-NULL value, NULLs tied with each other.
    """
    keys = [*by, value]
    alias = [f"_rank_key{i}" for i in range(len(keys))]
    hist = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    hist = hist.select(
        *[F.col(k).alias(a) for k, a in zip(keys, alias)],
        (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("long").alias(name))
    cond = [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, alias)]
    return df.join(hist, cond, "inner").drop(*alias)


def top_k_per_group(df: DataFrame, by: Sequence[str], value: str, k: int,
                    name: str = "rnk") -> DataFrame:
    """Rows whose competition rank by ``value`` (descending, NULL last) within
    ``by`` is at most ``k``; ties at the cut are all kept."""
    w = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last())
    return (df.withColumn(name, F.rank().over(w))
              .where(F.col(name) <= k)
              .withColumn(name, F.col(name).cast("long")))


def first_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                      name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``by`` group in a total ``order``, numbered 1..k.

    Planned with a partial ``WindowGroupLimit`` before the shuffle, like
    ``top_k_per_group``; ``order`` should break every tie.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
              .where(F.col(name) <= k)
              .withColumn(name, F.col(name).cast("long")))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of a total order; planned as a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)
