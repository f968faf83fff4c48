"""Comparing two versions of a table, row by row only where they differ.

Keys are cut into ranges. Each version is first reduced to one digest per range, which
needs no shuffle of its rows. Only ranges whose digests differ are then joined by key, so
the cost of the join follows the changes, not the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANGE_KEYS = 10_000


def _content(df: DataFrame) -> list[Column]:
    """Everything a hash must see to tell two rows apart: hashes skip nulls and do not
    mark where one list ends and the next begins."""
    parts = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        parts += [column, column.isNull()]
        if isinstance(field.dataType, T.ArrayType):
            parts += [F.size(column), F.transform(column, lambda x: x.isNull())]
    return parts


def _digests(df: DataFrame, key_range: Column) -> DataFrame:
    content = _content(df)
    one, other = F.xxhash64(*content), F.xxhash64(F.lit(1), *content)
    # Sums of halves cannot overflow; unlike XOR they also count repeated rows.
    halves = [part for h in (one, other) for part in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return df.groupBy(key_range.alias("_range")).agg(
        F.struct(F.count(F.lit(1)), *[F.sum(half) for half in halves]).alias("_digest"))


def table_changes(old: DataFrame, new: DataFrame, key: str, range_keys: int = RANGE_KEYS) -> DataFrame:
    """One row per ``key`` that is in one version only or differs in any column.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns`` names the
    columns that differ, in table order (none for added and removed keys); ``before`` and
    ``after`` hold the rows. Nulls equal each other. Both versions have the same columns
    and a whole-number ``key`` that is unique and never null.
    """
    new = new.select(old.columns)
    key_range = F.floor(F.col(key) / range_keys)
    before, after = _digests(old, key_range), _digests(new, key_range).withColumnRenamed("_digest", "_other")
    differing = (before.join(after, "_range", "full_outer")
                 .where(~F.col("_digest").eqNullSafe(F.col("_other"))).select("_range").checkpoint())

    def rows(df: DataFrame, name: str) -> DataFrame:
        return (df.withColumn("_range", key_range).join(differing, "_range", "left_semi")
                .select(F.col(key), F.struct(*old.columns).alias(name)))

    differs = [F.when(~F.col(f"before.`{c}`").eqNullSafe(F.col(f"after.`{c}`")), F.lit(c)) for c in old.columns]
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    names = F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .otherwise("changed"))
    return (rows(old, "before").join(rows(new, "after"), key, "full_outer")
            .select(key, change.alias("change"), names.alias("changed_columns"), "before", "after")
            .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))
