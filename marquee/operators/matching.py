"""Joins by time: the latest earlier row of a key, and rows of a key that overlap.

``latest_before`` merges two tables in time order. Rows are range-partitioned on
``(key, time)``, so a key with a tenth of all rows spreads over many tasks; the last
match of each task is carried over the border to the tasks after it.

``overlapping_pairs`` indexes intervals by time slots. The slot of an interval is at
least as long as the interval itself, so even one that never ends takes two slots, and
rows meet only those of their key that can reach them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.numbering import _located


def latest_before(rows: DataFrame, events: DataFrame, key: str, time: str, value: str,
                  partitions: int | None = None) -> DataFrame:
    """``rows`` with ``value`` and ``<value>_time`` of the latest of ``events`` with the
    same ``key`` and a ``time`` at or before the row's; null if there is none.

    Of several events at that time the one with the largest ``value`` counts. Rows with a
    null key or time match nothing.
    """
    found = F.struct(F.col(time).alias("at"), F.col(value).alias("value"))
    kind = found.cast(events.select(found.alias("f")).schema["f"].dataType)
    both = (events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
            .select(key, time, F.lit(0).alias("__row"), F.col(value).alias("__order"), kind.alias("__event"),
                    F.lit(None).cast(rows.schema).alias("__given"))
            .unionByName(rows.select(
                key, time, F.lit(1).alias("__row"), F.lit(None).cast(events.schema[value].dataType).alias("__order"),
                F.lit(None).cast(events.select(found.alias("f")).schema["f"].dataType).alias("__event"),
                F.struct(*rows.columns).alias("__given"))))
    located = _located(both, [key, time, "__row", "__order"], partitions)
    so_far = Window.partitionBy("__part", key).orderBy("__pos").rowsBetween(Window.unboundedPreceding, 0)
    matched = located.withColumn("__match", F.last("__event", ignorenulls=True).over(so_far)).where("__row = 1")
    # Only the first and last key of a task can lie across a border: two rows per task.
    ends = located.groupBy("__part").agg(F.min(key).alias("__first"), F.max(key).alias("__last"))
    border = (located.where("__event IS NOT NULL").join(F.broadcast(ends), "__part")
              .where((F.col(key) == F.col("__first")) | (F.col(key) == F.col("__last")))
              .groupBy(key, "__part").agg(F.max("__event").alias("__event")))
    places = (ends.select("__part", F.explode(F.array_distinct(F.array("__first", "__last"))).alias(key))
              .join(border, ["__part", key], "left"))
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (places.withColumn("__carried", F.last("__event", ignorenulls=True).over(earlier))
               .where("__carried IS NOT NULL").select("__part", key, "__carried"))
    match = F.when(F.col(time).isNotNull(), F.coalesce("__match", "__carried"))
    return (matched.join(F.broadcast(carried), ["__part", key], "left").withColumn("__match", match)
            .select("__given.*", F.col("__match.value").alias(value), F.col("__match.at").alias(f"{value}_time")))


def overlapping_pairs(intervals: DataFrame, key: str, start: str, stop: str, row_id: str,
                      unit: int) -> DataFrame:
    """``(key, first, second)``: structs of two rows of the same ``key`` that overlap.

    ``start`` (included) and ``stop`` (excluded) are longs, and a null ``stop`` never
    comes. ``first`` starts earlier, or at the same time with the smaller ``row_id``.
    Rows that end by their start overlap with nothing. ``unit`` is the shortest slot.
    """
    real = intervals.where(F.col(stop).isNull() | (F.col(stop) > F.col(start)))
    last = real.agg(F.max(start)).first()[0]
    length = F.coalesce(stop, F.lit(last or 0) + 1) - F.col(start)
    level = F.greatest(F.lit(0), F.ceil(F.log2(length / unit))).cast("int")
    slot = F.call_function("shiftleft", F.lit(unit).cast("long"), F.col("__level"))
    row = F.struct(*[c for c in intervals.columns if c != key])
    covers = (real.withColumn("__level", level)
              .select(key, "__level", row.alias("first"),
                      F.explode(F.sequence(F.floor(F.col(start) / slot),
                                           F.floor((F.col(start) + length) / slot))).alias("__slot")))
    # A row looks only at the slot lengths that its key has.
    levels = covers.select(key, "__level").distinct()
    starts = (real.select(key, row.alias("second")).join(levels, key)
              .withColumn("__slot", F.floor(F.col(f"second.{start}") / slot)))
    begins, later = F.col(f"first.{start}"), F.col(f"second.{start}")
    ends = F.col(f"first.{stop}")
    return (covers.join(starts, [key, "__level", "__slot"])
            .where((ends.isNull() | (later < ends))
                   & ((begins < later) | ((begins == later) & (F.col(f"first.{row_id}") < F.col(f"second.{row_id}")))))
            .select(key, "first", "second"))
