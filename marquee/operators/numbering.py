"""Row numbers and running totals in a total order, without single-task windows.

``Window.orderBy(...)`` with no partition sends every row to one task, and
``Window.partitionBy(g)`` sends a whole group to one task. Here rows are
range-partitioned on ``(group, order)``, so one hot group spreads over many
tasks. The range-partitioned rows are checkpointed, which fixes the sampled
bounds between the counting pass and the numbering pass; each task's rows per
group are counted, offsets are summed over that small table of counts, and
every row gets ``offset + its position in its task``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def _located(df: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True))
    return ordered.select(
        "*",
        F.spark_partition_id().alias("__part"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), _PARTITION_SHIFT)).alias("__pos"),
    )


def number_rows(df: DataFrame, order: Sequence[str], name: str = "row_number",
                start: int = 1, partition_by: Sequence[str] = (),
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in ascending ``order``,
    restarting in each ``partition_by`` group.

    Rows equal in all keys get consecutive numbers in an unspecified order.
    Needs the session's checkpoint folder (``spark.checkpoint.dir``).
    """
    group = list(partition_by)
    located = _located(df, [*group, *order], partitions)
    alias = [f"__group{i}" for i in range(len(group))]
    firsts = located.groupBy("__part", *group).agg(
        F.count(F.lit(1)).alias("__rows"), F.min("__pos").alias("__first"))
    before = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select(F.col("__part").alias("__opart"),
                            *[F.col(g).alias(a) for g, a in zip(group, alias)], "__first",
                            F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    cond = [F.col("__part") == F.col("__opart")] + [
        F.col(g).eqNullSafe(F.col(a)) for g, a in zip(group, alias)]
    return located.join(offsets, cond, "inner").select(
        *[F.col(c) for c in df.columns],
        (F.col("__offset") + F.col("__pos") - F.col("__first") + start).cast("long").alias(name),
    )


def running_total(df: DataFrame, order: str, value: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows whose ``order`` is at most this
    row's (ties included). ``order`` should be unique per row for a plain
    running sum; NULL values of ``value`` add nothing."""
    located = _located(df, [order], partitions)
    in_task = Window.partitionBy("__part").orderBy(order).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = located.withColumn("__local", F.sum(value).over(in_task))
    totals = located.groupBy("__part").agg(F.sum(value).alias("__t"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task: bounded by the partition count.
    offsets = totals.select("__part", F.sum("__t").over(before).alias("__offset"))
    out = local.join(F.broadcast(offsets), "__part")
    zero = F.lit(0).cast(df.schema[value].dataType)
    return out.select(*[F.col(c) for c in df.columns],
                      (F.coalesce("__offset", zero) + F.coalesce("__local", zero)).alias(name))
