"""Looking up values for rows when a few keys hold much of the table.

A join by key sends all rows of a key to one task. ``lookup`` first finds the
keys that hold more rows than a task's fair share. There can be only a few of
them, so their list is small at any size of the input, and their rows are dealt
over several tasks, each with its own copy of the value looked up.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def measured(df: DataFrame) -> DataFrame:
    """``df`` as a checkpoint of known size, for loops whose rounds join the rows of the last.

    A plain checkpoint keeps the size that Spark estimated. Each join multiplies such
    estimates, and after a few rounds planning takes longer than the work.
    """
    kept = df.persist(StorageLevel.DISK_ONLY)
    kept.count()
    result = kept.select("*").checkpoint()
    kept.unpersist()
    return result


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner",
           share: float = 0.5, sizes: str | None = None) -> DataFrame:
    """``rows`` with the columns of ``table``, which has at most one row per ``keys``.

    Keys are compared with ``=``, so null keys find nothing. ``how`` is ``inner``
    or ``left``. A key with over ``share`` of the rows that a task would get on
    average is split by the values of the other columns. ``rows`` is read twice and
    should be stored or cheap, unless ``sizes`` names a column of ``table`` with the
    number of rows of each key.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (table.select(*keys, F.col(sizes).alias("__n")) if sizes
              else rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).checkpoint())
    total = counts.agg(F.sum("__n")).first()[0] or 0
    fair = max(1, int(share * total / tasks))
    # At most tasks / share keys can pass this test.
    hot = (counts.where(F.col("__n") > fair)
           .select(*[F.col(k).alias(f"__{k}") for k in keys],
                   F.ceil(F.col("__n") / fair).cast("int").alias("__parts")))
    same = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"__{k}") for k in keys])
    drop = [f"__{k}" for k in keys]
    dealt = (rows.join(F.broadcast(hot), same, "left")
             .withColumn("__part", F.pmod(F.xxhash64(*rows.columns), F.coalesce("__parts", F.lit(1))).cast("int"))
             .drop(*drop, "__parts"))
    copies = (table.join(F.broadcast(hot), same, "left")
              .withColumn("__part", F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1)))
              .drop(*drop, "__parts"))
    return dealt.join(copies, [*keys, "__part"], how).drop("__part")
