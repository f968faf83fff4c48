"""Lookups with very frequent keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.lookup import lookup


def test_hot_keys_are_dealt_over_tasks(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 50).alias("k"), "id")
    table = spark.createDataFrame([(k, f"v{k}") for k in range(40)] + [(None, "null")], "k long, v string")
    found = lookup(rows, table, ["k"])
    assert {(r.k, r.v) for r in found.collect()} == {(k, f"v{k}") for k in range(40)}
    assert found.count() == rows.where("k < 40").count()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = lookup(rows, table, ["k"]).where("k = 7").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert tasks > 2
    kept = lookup(rows.unionByName(spark.createDataFrame([(None, 1)], "k long, id long")), table, ["k"], "left")
    assert kept.count() == 4001 and kept.where("v IS NULL AND k < 40").count() == 0
    assert lookup(rows.limit(0), table, ["k"]).count() == 0


def test_known_sizes_are_not_counted_again(spark):
    rows = spark.range(100).selectExpr("id", "IF(id < 90, 7, id) AS k")
    table = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    found = lookup(rows, table, ["k"], sizes="n")
    assert {(r.id, r.k, r.n) for r in found.collect()} == {(i, 7 if i < 90 else i, 90 if i < 90 else 1) for i in range(100)}
    assert found.where("k = 7").select(F.spark_partition_id()).distinct().count() > 1
