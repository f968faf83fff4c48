"""Rental reports: copy utilization, time patterns, returns and durations."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.numbering import number_rows
from marquee.plans import paths

AS_OF = datetime.datetime(2027, 1, 1)
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds for zone-free timestamps."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def _ts(value: datetime.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def inventory_utilization(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film with copies: copies, distinct stores, rentals and rentals per copy."""
    rentals = paths.copies_to_films(paths.per_copy(rental, [F.count(F.lit(1)).alias("n")]),
                                    inventory).groupBy("film_id").agg(F.sum("n").alias("rentals"))
    copies = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"),
                                              F.count_distinct("store_id").alias("stores"))
    return (copies.join(film.select("film_id"), "film_id", "inner")
                  .join(rentals, "film_id", "left")
                  .select("film_id", "copies", "stores",
                          F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
                          (F.coalesce("rentals", F.lit(0)) / F.col("copies")).cast("double")
                          .alias("rentals_per_copy")))


INVENTORY_UTILIZATION_SQL = """
WITH c AS (SELECT film_id, count(*) AS copies, count(DISTINCT store_id) AS stores FROM inventory GROUP BY 1),
r AS (SELECT i.film_id, count(*) AS n FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1)
SELECT c.film_id, c.copies, c.stores, coalesce(r.n, 0) AS rentals,
       CAST(coalesce(r.n, 0) AS DOUBLE) / c.copies AS rentals_per_copy
FROM c JOIN film f ON f.film_id = c.film_id LEFT JOIN r ON r.film_id = c.film_id
"""


def rentals_by_hour_of_week(rental: DataFrame) -> DataFrame:
    """Rentals per (weekday 1=Monday..7=Sunday, hour 0..23) of rental_date."""
    return (rental.groupBy((F.weekday("rental_date") + 1).alias("weekday"),
                           F.hour("rental_date").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("rentals")))


RENTALS_BY_HOUR_OF_WEEK_SQL = """
SELECT CAST(isodow(rental_date) AS INTEGER) AS weekday, CAST(hour(rental_date) AS INTEGER) AS hour,
       count(*) AS rentals FROM rental GROUP BY 1, 2
"""


def daily_active_renters(rental: DataFrame) -> DataFrame:
    """Distinct renting customers and rentals per calendar day."""
    return (rental.groupBy(F.to_date("rental_date").alias("day"))
                  .agg(F.count_distinct("customer_id").alias("renters"),
                       F.count(F.lit(1)).alias("rentals")))


DAILY_ACTIVE_RENTERS_SQL = """
SELECT CAST(rental_date AS DATE) AS day, count(DISTINCT customer_id) AS renters, count(*) AS rentals
FROM rental GROUP BY 1
"""


def repeat_renters_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per film: distinct renters and those who rented it two or more times."""
    per_copy = paths.per_copy(rental, [F.count(F.lit(1)).alias("n")], ["customer_id"])
    per_pair = (paths.copies_to_films(per_copy, inventory)
                .groupBy("film_id", "customer_id").agg(F.sum("n").alias("n")))
    return per_pair.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("renters"), F.count_if(F.col("n") >= 2).alias("repeat_renters"))


REPEAT_RENTERS_PER_FILM_SQL = """
WITH p AS (SELECT i.film_id, r.customer_id, count(*) AS n
           FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1, 2)
SELECT film_id, count(*) AS renters, count(*) FILTER (WHERE n >= 2) AS repeat_renters FROM p GROUP BY 1
"""


def outstanding_rentals(rental: DataFrame, inventory: DataFrame, as_of=AS_OF) -> DataFrame:
    """Rentals with no return, their film (NULL if the copy is unknown) and days out."""
    out = rental.where(F.col("return_date").isNull()).select(
        "rental_id", "customer_id", "inventory_id", "rental_date")
    return (out.join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
               .select("rental_id", "customer_id", "film_id", "rental_date",
                       F.floor(micros_between("rental_date", _ts(as_of)) / _MICROS_PER_DAY)
                       .cast("int").alias("days_out")))


OUTSTANDING_RENTALS_SQL = """
SELECT r.rental_id, r.customer_id, i.film_id, r.rental_date,
       CAST(floor(date_diff('microsecond', r.rental_date, TIMESTAMP '2027-01-01 00:00:00') / 86400000000) AS INTEGER) AS days_out
FROM rental r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id WHERE r.return_date IS NULL
"""


def overdue_returns(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Returned rentals kept more whole days than the film's rental duration."""
    kept = (rental.where(F.col("return_date").isNotNull())
            .select("rental_id", "customer_id", "inventory_id",
                    F.floor(micros_between("rental_date", "return_date") / _MICROS_PER_DAY)
                    .cast("int").alias("days_kept")))
    return (kept.join(inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
                .join(film.select("film_id", "rental_duration"), "film_id", "inner")
                .where(F.col("days_kept") > F.col("rental_duration"))
                .select("rental_id", "customer_id", "film_id", "days_kept",
                        (F.col("days_kept") - F.col("rental_duration")).cast("int").alias("days_over")))


OVERDUE_RETURNS_SQL = """
WITH k AS (SELECT rental_id, customer_id, inventory_id,
                  CAST(floor(date_diff('microsecond', rental_date, return_date) / 86400000000) AS INTEGER) AS days_kept
           FROM rental WHERE return_date IS NOT NULL)
SELECT k.rental_id, k.customer_id, f.film_id, k.days_kept, CAST(k.days_kept - f.rental_duration AS INTEGER) AS days_over
FROM k JOIN inventory i ON k.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
WHERE k.days_kept > f.rental_duration
"""


def rental_duration_by_category(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                                category: DataFrame) -> DataFrame:
    """Rentals, mean and exact median hours out per category name.

    The median is exact: each category's hours are numbered in order by a
    range-partitioned pass (a large category spans many tasks) and the middle
    one or two values are picked, never gathering a category in one task.
    """
    hours = (rental.where(F.col("return_date").isNotNull()
                          & (F.col("return_date") >= F.col("rental_date")))
             .select("inventory_id",
                     (micros_between("rental_date", "return_date") / _MICROS_PER_HOUR).alias("hours")))
    per = paths.films_to_category_names(
        paths.copies_to_films(hours, inventory), film_category, category, distinct_names=True
    ).select("category", "hours")
    stats = per.groupBy("category").agg(F.count(F.lit(1)).alias("rentals"),
                                        F.avg("hours").alias("mean_hours"))
    numbered = number_rows(per, ["hours"], "_i", start=1, partition_by=["category"])
    middle = (numbered.join(stats.select("category", "rentals"), "category", "inner")
              .where((F.col("_i") == F.floor((F.col("rentals") + 1) / 2))
                     | (F.col("_i") == F.floor(F.col("rentals") / 2) + 1))
              .groupBy("category").agg(F.avg("hours").alias("median_hours")))
    return stats.join(middle, "category", "inner").select(
        "category", "rentals", "mean_hours", "median_hours")


RENTAL_DURATION_BY_CATEGORY_SQL = """
WITH h AS (SELECT inventory_id, date_diff('microsecond', rental_date, return_date) / 3600000000.0 AS hours
           FROM rental WHERE return_date IS NOT NULL AND return_date >= rental_date),
l AS (SELECT DISTINCT fc.film_id, c.name FROM film_category fc JOIN category c ON c.category_id = fc.category_id)
SELECT l.name AS category, count(*) AS rentals, avg(h.hours) AS mean_hours, median(h.hours) AS median_hours
FROM h JOIN inventory i ON h.inventory_id = i.inventory_id JOIN l ON l.film_id = i.film_id
GROUP BY 1
"""


SESSION_GAP_MICROS = 30 * 60 * 1_000_000
_EPOCH = datetime.datetime(1970, 1, 1)


def to_micros(c: str | Column) -> Column:
    """Zone-free timestamp as microseconds since 1970-01-01 00:00."""
    return micros_between(_ts(_EPOCH), c)


def from_micros(c: str | Column) -> Column:
    """Inverse of ``to_micros``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("MICROSECOND", col, _ts(_EPOCH))


def rental_sessions(rental: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Each customer's visits: runs of rentals less than 30 minutes apart.

    Sessions are built by ``marquee.operators.sessions.sessionize``, which
    spreads a customer with many rentals over many tasks.
    """
    from marquee.operators.sessions import sessionize

    events = rental.select("customer_id", to_micros("rental_date").alias("_t"),
                           F.lit(1).alias("_one"))
    return sessionize(events, "customer_id", "_t", "_t", "_one", gap_micros).select(
        "customer_id", from_micros("session_start").alias("session_start"),
        from_micros("session_end").alias("session_end"), F.col("events").alias("rentals"))


RENTAL_SESSIONS_SQL = """
WITH o AS (SELECT customer_id, rental_date,
                  lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date) AS prev FROM rental),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR rental_date - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id ORDER BY rental_date ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT customer_id, min(rental_date) AS session_start, max(rental_date) AS session_end, count(*) AS rentals
FROM s GROUP BY customer_id, sid
"""


def store_inventory_turnover(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per store and month of rental: copies the store holds, rentals of its copies,
    and rentals per copy, to spot idle stock.

    Rentals are counted per (copy, month) before the join to copies, so a
    heavily rented copy is one partial row per task.
    """
    per_copy = paths.per_copy(rental.withColumn("month", F.trunc(F.to_date("rental_date"), "month")),
                              [F.count(F.lit(1)).alias("n")], ["month"])
    copies = inventory.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    rentals = (paths.copies_to_films(per_copy, inventory, ["store_id"])
               .groupBy("store_id", "month").agg(F.sum("n").cast("long").alias("rentals")))
    return (rentals.join(copies, "store_id", "inner")
                   .select("store_id", "month", "copies", "rentals",
                           (F.col("rentals") / F.col("copies")).cast("double").alias("rentals_per_copy")))


STORE_INVENTORY_TURNOVER_SQL = """
WITH c AS (SELECT store_id, count(*) AS copies FROM inventory GROUP BY 1),
r AS (SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month, count(*) AS rentals
      FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1, 2)
SELECT r.store_id, r.month, c.copies, r.rentals, CAST(r.rentals AS DOUBLE) / c.copies AS rentals_per_copy
FROM r JOIN c ON r.store_id = c.store_id
"""


def late_fee_reconciliation(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                            payment: DataFrame) -> DataFrame:
    """Per store of the copy and month of rental: returned rentals, overdue ones
    (kept more whole days than the film allows), overdue ones paid in two or
    more distinct payments (a late fee taken), and money paid on overdue rentals.

    Payments are deduplicated and summed per rental on the rental-id
    partitioning they are shuffled on once, then joined to the returns.
    """
    from marquee.plans.revenue import MONEY, payments_by_rental

    kept = (rental.where(F.col("return_date").isNotNull())
            .select("rental_id", "inventory_id",
                    F.trunc(F.to_date("rental_date"), "month").alias("month"),
                    F.floor(micros_between("rental_date", "return_date") / _MICROS_PER_DAY)
                    .alias("days_kept"))
            .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id", "inner")
            .join(film.select("film_id", "rental_duration"), "film_id", "inner")
            .withColumn("overdue", F.col("days_kept") > F.col("rental_duration")))
    paid = payments_by_rental(payment).groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))
    both = kept.join(paid, "rental_id", "left")
    overdue = F.col("overdue")
    return both.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("returned"),
        F.count_if(overdue).alias("overdue"),
        F.count_if(overdue & (F.col("payments") >= 2)).alias("overdue_with_extra_payment"),
        F.coalesce(F.sum(F.when(overdue, F.col("paid"))), F.lit(0)).cast(MONEY).alias("overdue_paid"))


LATE_FEE_RECONCILIATION_SQL = """
WITH k AS (SELECT r.rental_id, i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month,
                  floor(date_diff('microsecond', r.rental_date, r.return_date) / 86400000000) > f.rental_duration AS overdue
           FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
           WHERE r.return_date IS NOT NULL),
p AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment)
      WHERE rental_id IS NOT NULL GROUP BY 1)
SELECT k.store_id, k.month, count(*) AS returned, count(*) FILTER (WHERE overdue) AS overdue,
       count(*) FILTER (WHERE overdue AND p.payments >= 2) AS overdue_with_extra_payment,
       CAST(coalesce(sum(p.paid) FILTER (WHERE overdue), 0) AS DECIMAL(18,2)) AS overdue_paid
FROM k LEFT JOIN p ON k.rental_id = p.rental_id GROUP BY 1, 2
"""
