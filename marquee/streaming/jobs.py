"""Streaming jobs over the payment and rental streams.

Each function takes the stream source, the static store tables and a folder
for its checkpoint and output, runs until the source is caught up, and
returns a DataFrame over the job's output table.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import top_k
from marquee.plans.revenue import MONEY
from marquee.sources import SCHEMAS, StoreTables
from marquee.streaming.common import event_time, open_state, read_stream, run_until_caught_up, wall_time

# Rows may be recorded up to this long after their rental or payment time.
LATENESS = "60 days"


def deduplicated_payments(spark: SparkSession, source: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The payment stream with each payment_id once, however far apart copies arrive.

    The state is one entry per payment_id ever seen, hash-partitioned on the
    id (no hot keys). It grows with the number of payments, so large
    deployments should run the RocksDB state store provider, which keeps it
    on local disk with checkpointed changelogs instead of in executor memory.
    """
    return (read_stream(spark, source, "payment", max_files_per_trigger)
            .dropDuplicates(["payment_id"]))


def payment_dedup(spark: SparkSession, source: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each payment once to a Parquet table at ``out_dir/table``."""
    stream = deduplicated_payments(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out_dir}/table"))
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    return _read_output(spark, f"{out_dir}/table", SCHEMAS["payment"])


def _read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """The job's output table, or an empty one when no batch has written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _replace_table(path: str):
    """foreachBatch sink that replaces the table at ``path`` with each batch's full result."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return sink


def _to_categories(facts: DataFrame, tables: StoreTables) -> DataFrame:
    """Join rows carrying ``rental_id`` to each category name of the rented film.

    The rows are joined step by step (rental, copy, link, category), so each
    micro-batch is matched against the static tables instead of re-joining
    whole static tables per batch. One row per link row.
    """
    links = (tables.film_category.select("film_id", "category_id")
             .join(tables.category.select("category_id", F.col("name").alias("category")),
                   "category_id", "inner")
             .select("film_id", "category"))
    return (facts.join(tables.rental.select("rental_id", "inventory_id"), "rental_id", "inner")
                 .join(tables.inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
                 .join(links, "film_id", "inner"))


def category_revenue(spark: SparkSession, source: str, tables: StoreTables, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Running revenue per category name; the totals table is replaced after each batch."""
    pays = deduplicated_payments(spark, source, max_files_per_trigger=max_files_per_trigger)
    totals = (_to_categories(pays.select("rental_id", "amount"), tables)
              .groupBy("category").agg(F.sum("amount").cast(MONEY).alias("revenue")))
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        _replace_table(f"{out_dir}/table"))
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    return _read_output(spark, f"{out_dir}/table", "category string, revenue decimal(18,2)")


def most_rented_titles(spark: SparkSession, source: str, tables: StoreTables, out_dir: str,
                       k: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``k`` most rented titles. The stored table ranks every title and is
    rewritten after each batch."""
    titles = (tables.inventory.select("inventory_id", "film_id")
              .join(tables.film.select("film_id", "title"), "film_id", "inner")
              .select("inventory_id", "title"))
    counts = (read_stream(spark, source, "rental", max_files_per_trigger)
              .select("inventory_id").join(titles, "inventory_id", "inner")
              .groupBy("title").agg(F.count(F.lit(1)).alias("rentals")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/table")

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(sink),
                        f"{out_dir}/checkpoint")
    ranking = _read_output(spark, f"{out_dir}/table", "title string, rentals bigint")
    return top_k(ranking, [F.col("rentals").desc(), F.col("title").asc()], k)


RENTALS_PER_CATEGORY_HOUR_SQL = """
WITH l AS (SELECT DISTINCT fc.film_id, c.name FROM film_category fc
           JOIN category c ON c.category_id = fc.category_id)
SELECT l.name AS category, date_trunc('hour', r.rental_date) AS window_start, count(*) AS rentals
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN l ON l.film_id = i.film_id
GROUP BY 1, 2
"""


def _append_changes(path: str):
    """foreachBatch sink appending a batch's updated rows under ``batch_id=<id>``.

    A replayed batch overwrites only its own partition, so replays after a
    failure never duplicate rows.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id").parquet(path))
    return sink


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of each key in a change table: the row of its latest batch."""
    latest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}") for v in values])


def rentals_per_category_hour(spark: SparkSession, source: str, tables: StoreTables,
                              out_dir: str, lateness: str = LATENESS,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Rentals per (category name, hour of rental_date) as rental rows arrive.

    Hour windows are kept in state until the watermark (newest rental time
    minus ``lateness``) passes them; each batch appends the windows it
    changed, and the current counts are the latest change per window.
    """
    links = (tables.film_category.select("film_id", "category_id")
             .join(tables.category.select("category_id", F.col("name").alias("category")),
                   "category_id", "inner")
             .select("film_id", "category").distinct())
    copies = tables.inventory.select("inventory_id", "film_id").join(links, "film_id", "inner")
    counts = (read_stream(spark, source, "rental", max_files_per_trigger)
              .select("inventory_id", event_time("rental_date").alias("_at"))
              .withWatermark("_at", lateness)
              .join(copies, "inventory_id", "inner")
              .groupBy("category", F.window("_at", "1 hour").alias("_w"))
              .agg(F.count(F.lit(1)).alias("rentals"))
              .select("category", wall_time("_w.start").alias("window_start"), "rentals"))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(
        _append_changes(f"{out_dir}/changes")), f"{out_dir}/checkpoint")
    try:
        changes = spark.read.parquet(f"{out_dir}/changes")
    except AnalysisException:
        return spark.createDataFrame([], "category string, window_start timestamp_ntz, rentals bigint")
    return latest_per_key(changes, ["category", "window_start"], ["rentals"])


_STORE_DAYS = "store_id int, day date, payments bigint, revenue decimal(18,2)"
_WAITING = "payment_id bigint, rental_id bigint, amount decimal(5,2), payment_date timestamp_ntz, batch_id bigint"


def store_daily_revenue(spark: SparkSession, source: str, tables: StoreTables, out_dir: str,
                        lateness: str = LATENESS,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily revenue per store, each (store, day) written once, when final.

    A payment is recorded at most ``lateness`` after it was made, so a day is
    final once the newest payment is that much past its end. Final days are
    appended to ``out_dir/final``. The days still open when the stream has caught
    up are written to ``out_dir/open`` and replaced by the next run.

    Payments of open days wait in files below ``out_dir/waiting``, not in the memory
    of a state store. Each batch writes one of two folders there and reads the other,
    so a replayed batch finds what it found before.
    """
    def waiting(batch_id: int) -> str:
        return f"{out_dir}/waiting/{batch_id % 2}"

    def days(payments: DataFrame) -> DataFrame:
        # Copies share their payment time.
        return (payments.dropDuplicates(["payment_id", "payment_date"])
                .join(tables.rental.select("rental_id", "inventory_id"), "rental_id", "inner")
                .join(tables.inventory.select("inventory_id", "store_id"), "inventory_id", "inner")
                .groupBy("store_id", F.to_date("payment_date").alias("day"))
                .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("revenue")))

    def first_open(payments: DataFrame) -> datetime.date | None:
        # The newest payment is always among those of open days.
        return payments.agg(F.to_date(F.max("payment_date") - F.expr(f"INTERVAL {lateness}"))).first()[0]

    def sink(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date("payment_date")
        if batch_id:
            earlier = batch.sparkSession.read.schema(_WAITING).parquet(waiting(batch_id - 1)).drop("batch_id")
            done = first_open(earlier)
            batch = earlier.unionByName(batch if done is None else batch.where(day >= F.lit(done)))
        opening = F.lit(first_open(batch))
        (days(batch.where(day < opening)).write.mode("overwrite")
         .parquet(f"{out_dir}/final/batch_id={batch_id}"))
        (batch.where(day >= opening).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(waiting(batch_id)))

    payments = (read_stream(spark, source, "payment", max_files_per_trigger)
                .select("payment_id", "rental_id", "amount", "payment_date"))
    run_until_caught_up(payments.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    held = _read_output(spark, f"{out_dir}/waiting/*", _WAITING)
    last = held.agg(F.max("batch_id")).first()[0]
    days(held.where(F.col("batch_id") == F.lit(last))).write.mode("overwrite").parquet(f"{out_dir}/open")
    final = _read_output(spark, f"{out_dir}/final", _STORE_DAYS).select("store_id", "day", "payments", "revenue")
    return final.unionByName(spark.read.parquet(f"{out_dir}/open"))


_VISITS = ("customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
           "rentals bigint")
_MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def rental_sessions(spark: SparkSession, source: str, out_dir: str, gap: str = "30 minutes",
                    lateness: str = LATENESS,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Customer visits from the rental stream, late rows merged into their sessions.

    A session stays open while a row recorded up to ``lateness`` late could
    still touch it. Output folders are those of ``store_daily_revenue``. Each
    task merges the rentals it has read into sessions before they are shuffled,
    so a customer with very many rentals sends few rows. Rentals ``gap`` or more apart
    are different visits.
    """
    # Spark also joins windows that only touch.
    below_gap = f"{gap} -1 microseconds"
    visits = (read_stream(spark, source, "rental", max_files_per_trigger)
              .select("customer_id", event_time("rental_date").alias("_at"))
              .withWatermark("_at", lateness)
              .groupBy("customer_id", F.session_window("_at", below_gap).alias("_w"))
              .agg(F.max("_at").alias("last"), F.count(F.lit(1)).alias("rentals")))

    def row(customer: str, start: str, last: str, rentals: str) -> list[Column]:
        return [F.col(customer).alias("customer_id"), wall_time(start).alias("session_start"),
                wall_time(last).alias("session_end"), F.col(rentals).alias("rentals")]

    before = spark.conf.get(_MERGE_BEFORE_SHUFFLE)
    spark.conf.set(_MERGE_BEFORE_SHUFFLE, "true")
    try:
        return _final_and_open(
            visits.select(*row("customer_id", "_w.start", "last", "rentals")), out_dir, _VISITS,
            "sessionWindowStateStoreSaveExec",
            row("key.customer_id", "value.session_window.start", "value.max", "value.count"))
    finally:
        spark.conf.set(_MERGE_BEFORE_SHUFFLE, before)


def _final_and_open(groups: DataFrame, out_dir: str, schema: str, operator: str,
                    open_row: list[Column]) -> DataFrame:
    """Run a windowed aggregation until caught up; return final and open groups.

    ``open_row`` makes an output row of an entry that the stateful ``operator``
    still holds.
    """
    spark = groups.sparkSession
    checkpoint = f"{out_dir}/checkpoint"
    run_until_caught_up(groups.writeStream.format("parquet").outputMode("append")
                        .option("path", f"{out_dir}/final"), checkpoint)
    held = open_state(spark, checkpoint, operator)
    if held is None:
        return spark.createDataFrame([], schema)
    held.select(*open_row).write.mode("overwrite").parquet(f"{out_dir}/open")
    return _read_output(spark, f"{out_dir}/final", schema).unionByName(
        spark.read.parquet(f"{out_dir}/open"))
