"""Keep a per-film revenue table current by merging daily payment batches.

A batch is the payments recorded on one calendar day (date of
``last_update``). Batches are merged in date order into a target keyed by
``film_id``: new films are inserted and existing rows updated. Versions of
the target are written side by side (``target/v=<n>``) and a batch counts as
done only when ``done`` names it together with the version that includes it,
so a stop at any point resumes from the last recorded version, and a done
batch is never merged again.

Copies of a payment are identical rows, recorded at the same time, so they
always fall in the same batch; each batch counts every payment_id once.
Several pending days may be merged by one job (``days_per_job``); the result
is the same as merging them one by one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import paths
from marquee.plans.revenue import MONEY
from marquee.sources import StoreTables

_TARGET = "film_id bigint, title string, payments bigint, revenue decimal(18,2)"
_DONE = "batch_date date, version bigint"


def _done(spark: SparkSession, base: str) -> DataFrame:
    try:
        return spark.read.schema(_DONE).parquet(f"{base}/done")
    except AnalysisException:
        return spark.createDataFrame([], _DONE)


def current_target(spark: SparkSession, base: str) -> DataFrame:
    """The target as of the last recorded merge (empty before the first)."""
    version = _done(spark, base).agg(F.max("version")).first()[0]
    if version is None:
        return spark.createDataFrame([], _TARGET)
    return spark.read.schema(_TARGET).parquet(f"{base}/target/v={version}")


def batch_increments(tables: StoreTables, batch: DataFrame) -> DataFrame:
    """Distinct payments of a batch, summed per film reached through rental and copy."""
    pays = batch.dropDuplicates(["payment_id"]).select("rental_id", "amount")
    per_copy = paths.per_copy(paths.payments_to_rentals(pays, tables.rental),
                              [F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue")])
    return (paths.copies_to_films(per_copy, tables.inventory)
            .groupBy("film_id").agg(F.sum("payments").alias("payments"),
                                    F.sum("revenue").alias("revenue"))
            .join(tables.film.select("film_id", "title"), "film_id", "inner"))


def upsert(target: DataFrame, increments: DataFrame) -> DataFrame:
    """Merge per-film increments into the target by film_id.

    Revenue stays NULL only while every amount of the film is NULL.
    """
    t, i = target.alias("t"), increments.alias("i")
    both_null = F.col("t.revenue").isNull() & F.col("i.revenue").isNull()
    return t.join(i, F.col("t.film_id") == F.col("i.film_id"), "full_outer").select(
        F.coalesce("t.film_id", "i.film_id").alias("film_id"),
        F.coalesce("i.title", "t.title").alias("title"),
        (F.coalesce("t.payments", F.lit(0)) + F.coalesce("i.payments", F.lit(0))).cast("long")
        .alias("payments"),
        F.when(both_null, F.lit(None)).otherwise(
            F.coalesce("t.revenue", F.lit(0)) + F.coalesce("i.revenue", F.lit(0))).cast(MONEY)
        .alias("revenue"))


def merge_daily_payments(spark: SparkSession, tables: StoreTables, base: str,
                         days_per_job: int | None = None, max_jobs: int | None = None) -> DataFrame:
    """Merge every pending daily batch into the target at ``base``; return the target.

    ``max_jobs`` stops early (for staged catch-up); a later call resumes.
    """
    pays = tables.payment.withColumn("_batch", F.to_date("last_update"))
    done = _done(spark, base)
    # One row per calendar day: the list of pending days is small.
    pending = [r[0] for r in pays.select("_batch").distinct()
               .join(done.select(F.col("batch_date").alias("_batch")), "_batch", "left_anti")
               .orderBy("_batch").collect()]
    step = days_per_job or max(len(pending), 1)
    chunks = [pending[i:i + step] for i in range(0, len(pending), step)]
    for n, chunk in enumerate(chunks):
        if max_jobs is not None and n >= max_jobs:
            break
        version = (done.agg(F.max("version")).first()[0] or 0) + 1
        days = spark.createDataFrame([(day,) for day in chunk], "_batch date")
        batch = pays.join(F.broadcast(days), "_batch", "left_semi").drop("_batch")
        merged = upsert(current_target(spark, base), batch_increments(tables, batch))
        merged.write.mode("overwrite").parquet(f"{base}/target/v={version}")
        (spark.createDataFrame([(d, version) for d in chunk], _DONE)
              .write.mode("append").parquet(f"{base}/done"))
        done = _done(spark, base)
    return current_target(spark, base)
