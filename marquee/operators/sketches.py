"""Approximate aggregates with stated error bounds.

* ``distinct_estimate``: a mergeable HLL sketch per group (Spark's built-in
  ``hll_sketch_agg``; partial sketches merge across tasks), with exact
  counts for groups whose estimate is small.
* ``heavy_hitters``: Misra-Gries summaries. Each task keeps at most ``k``
  counters while it streams its rows (bounded memory), the per-task summaries
  are summed, and every reported count is an over-estimate by at most
  ``N / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 12


def distinct_estimate(df: DataFrame, by: Sequence[str], value: str, name: str,
                      exact_below: int = 200, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per ``by`` group, estimated distinct ``value`` as a double.

    With ``lg_k = 12`` the relative standard error is about 1.6%. Groups
    whose estimate is under ``exact_below`` are recounted exactly (they are
    small by definition), so small counts are exact.
    """
    by = list(by)
    est = df.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double").alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(*by)
    exact = (df.join(small, by, "left_semi").groupBy(*by)
               .agg(F.count_distinct(value).cast("double").alias("_exact")))
    return est.join(exact, by, "left").select(*by, F.coalesce("_exact", "_est").alias(name))


def _prune(counters: dict, k: int) -> None:
    """Misra-Gries step: subtract the (k+1)-th largest count, drop non-positive counters."""
    if len(counters) <= k:
        return
    cut = sorted(counters.values(), reverse=True)[k]
    for key in list(counters):
        counters[key] -= cut
        if counters[key] <= 0:
            del counters[key]


def _summaries(column: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for key, n in pdf[column].value_counts(dropna=False).items():
                counters[key] = counters.get(key, 0) + int(n)
            _prune(counters, k)
        keys = list(counters)
        yield pd.DataFrame({
            "item": keys + [None], "count": [counters[x] for x in keys] + [0],
            "rows": [0] * len(keys) + [rows], "is_total": [False] * len(keys) + [True]})
    return summarize


def heavy_hitters(df: DataFrame, column: str, min_share: float, k: int) -> DataFrame:
    """Items of ``column`` whose share of rows may reach ``min_share``.

    Returns ``item`` and ``estimate`` (never below the true count, at most
    ``N / (k + 1)`` above it) for every item whose estimate is at least
    ``min_share * N``. With ``k + 1 >= 2 / min_share`` every item at or above
    the share is reported and none below half of it. The item column must
    be a string.
    """
    schema = "item string, count bigint, rows bigint, is_total boolean"
    parts = df.select(column).mapInPandas(_summaries(column, k), schema)
    merged = parts.groupBy("item", "is_total").agg(F.sum("count").alias("c"), F.sum("rows").alias("r"))
    merged = merged.checkpoint(eager=True)
    n = merged.where("is_total").agg(F.coalesce(F.sum("r"), F.lit(0))).first()[0]
    kept = merged.where(~F.col("is_total"))
    stored = kept.agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0]
    slack = (n - stored) // (k + 1)
    return (kept.select(F.col("item"), (F.col("c") + F.lit(slack)).cast("long").alias("estimate"))
                .where(F.col("estimate") >= F.lit(min_share * n)))
