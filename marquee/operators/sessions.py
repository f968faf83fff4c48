"""Gap-based sessions over very large keys.

A session is a maximal run of one key's events, in time order, where each
event follows the latest end so far by less than ``gap``. Inputs are
intervals ``(key, start, end, events)``; a plain event is an interval with
``start == end`` and ``events == 1``, and already-built sessions can be fed
back in to merge with new events.

Rows are range-partitioned on ``(key, start)``, so a key with a third of all
rows spreads over many tasks. Each task walks its sorted rows in Arrow
batches, carrying only the open session from batch to batch, and emits its
sessions. The first and last session of each task can continue into a
neighbouring task, and a long one can also cover sessions inside later tasks.
The latest end before each task is therefore carried over: sessions it reaches
are folded into one per task, and these and the edge sessions (at most three
per task) are merged in a final small step. All others are final.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.numbering import _located


def _sessions_of(pdf: pd.DataFrame, key: str, gap: int) -> pd.DataFrame:
    """Sessions of rows sorted by (key, _s)."""
    k = pdf[key].to_numpy()
    s = pdf["_s"].to_numpy()
    e = pdf["_e"].to_numpy()
    same_key = np.zeros(len(pdf), dtype=bool)
    same_key[1:] = k[1:] == k[:-1]
    # Latest end before each row within its key (sessions of a key are contiguous).
    ends = pd.Series(e).groupby(k).cummax().shift(1).to_numpy()
    start_new = ~same_key | (s - np.where(same_key, ends, s) >= gap)
    sid = np.cumsum(start_new)
    out = pdf.assign(_sid=sid).groupby("_sid", sort=True).agg(
        **{key: (key, "first"), "_s": ("_s", "min"), "_e": ("_e", "max"), "_n": ("_n", "sum")})
    return out.reset_index(drop=True)


def _walk(key: str, gap: int):
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        first = True
        part = None
        for pdf in batches:
            if pdf.empty:
                continue
            part = int(pdf["__part"].iloc[0])
            rows = pdf[[key, "_s", "_e", "_n"]]
            if carry is not None:
                rows = pd.concat([carry, rows], ignore_index=True)
            sessions = _sessions_of(rows, key, gap)
            done, carry = sessions.iloc[:-1], sessions.iloc[-1:]
            if len(done):
                edge = np.zeros(len(done), dtype=bool)
                edge[0] = first
                first = False
                yield done.assign(_part=part, _edge=edge)
        if carry is not None:
            yield carry.assign(_part=part, _edge=True)
    return walk


def sessionize(df: DataFrame, key: str, start: str, end: str, events: str, gap_micros: int,
               partitions: int | None = None) -> DataFrame:
    """Sessions ``(key, session_start, session_end, events)`` of intervals.

    ``start`` and ``end`` are long microsecond times; ``events`` counts
    events per input row.
    """
    rows = df.select(key, F.col(start).alias("_s"), F.col(end).alias("_e"),
                     F.col(events).cast("long").alias("_n"))
    located = _located(rows, [key, "_s"], partitions).drop("__pos")
    key_type = df.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, _s long, _e long, _n long, _part int, _edge boolean"
    partial = located.mapInPandas(_walk(key, gap_micros), schema).checkpoint(eager=True)
    # A task's last session has its latest end, so edges know how far earlier tasks reach.
    earlier = Window.partitionBy(key).orderBy("_part").rangeBetween(Window.unboundedPreceding, -1)
    reach = (partial.where("_edge").withColumn("_reach", F.max("_e").over(earlier))
             .where("_reach IS NOT NULL").groupBy(F.col(key).alias("_key"), F.col("_part").alias("_at"))
             .agg(F.max("_reach").alias("_reach")))
    reached = (partial.join(F.broadcast(reach), (F.col(key) == F.col("_key"))
                            & (F.col("_part") == F.col("_at")), "left")
               .withColumn("_joins", F.coalesce(F.col("_s") - F.col("_reach") < gap_micros, F.lit(False))))
    inner = reached.where(~F.col("_edge") & ~F.col("_joins")).select(key, "_s", "_e", "_n")
    # At most three rows per task: a small, bounded merge.
    edges = (reached.where("_edge AND NOT _joins").select(key, "_s", "_e", "_n")
             .unionByName(reached.where("_joins").groupBy(key, "_part")
                          .agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("_n"))
                          .select(key, "_s", "_e", "_n")))
    before = Window.partitionBy(key).orderBy("_s", "_e").rowsBetween(Window.unboundedPreceding, -1)
    flagged = edges.withColumn("_prev", F.max("_e").over(before)).withColumn(
        "_new", F.when(F.col("_prev").isNull() | (F.col("_s") - F.col("_prev") >= gap_micros), 1)
        .otherwise(0))
    upto = Window.partitionBy(key).orderBy("_s", "_e").rowsBetween(Window.unboundedPreceding, 0)
    merged = (flagged.withColumn("_sid", F.sum("_new").over(upto))
              .groupBy(key, "_sid").agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"),
                                        F.sum("_n").alias("_n"))
              .select(key, "_s", "_e", "_n"))
    return inner.unionByName(merged).select(
        key, F.col("_s").alias("session_start"), F.col("_e").alias("session_end"),
        F.col("_n").alias("events"))
