"""Whole jobs that keep a table: the wide rental table and the past of two reports."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.changes import table_changes
from marquee.plans import derived, paths
from marquee.plans.revenue import MONEY, distinct_payments
from marquee.sources import StoreTables

RENTAL_MART = "rental_mart"
REPORT_HISTORY = "report_history"

FIRST_MONTH = datetime.date(2019, 2, 1)
LAST_MONTH = datetime.date(2027, 1, 1)


def rental_mart(tables: StoreTables) -> DataFrame:
    """Every rental with its film, stores, category names and money.

    What a rental does not reach is null; it then has no categories (an empty
    list), no payments and 0.00 paid. Payments are summed per rental before the
    join, so no rental is repeated.
    """
    money = (distinct_payments(tables.payment).where("rental_id IS NOT NULL")
             .groupBy("rental_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid")))
    names = (tables.film_category.select("film_id", "category_id")
             .join(tables.category.select("category_id", "name"), "category_id", "inner")
             .groupBy("film_id").agg(F.array_sort(F.collect_set("name")).alias("categories")))
    copies = (tables.inventory.select("inventory_id", "film_id", "store_id")
              .join(tables.film.select("film_id", "title"), "film_id", "left")
              .join(names, "film_id", "left"))
    homes = tables.rental_customer.select("customer_id", F.col("store_id").alias("home_store_id"))
    return (tables.rental.join(money, "rental_id", "left").join(copies, "inventory_id", "left")
            .join(homes, "customer_id", "left")
            .select("rental_id", "rental_date", "return_date", "customer_id", "home_store_id",
                    "store_id", "film_id", "title",
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                    F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                    F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid")))


def build_rental_mart(tables: StoreTables, folder: str) -> DataFrame:
    """Publish the rental mart as table ``rental_mart`` and read it.

    The previous table stays in place if the new one has not one row per rental.
    """
    return derived.publish_version(rental_mart(tables), RENTAL_MART, folder, tables.rental.count())


RENTAL_MART_SQL = """
WITH p AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid
           FROM (SELECT DISTINCT * FROM payment) GROUP BY rental_id)
SELECT r.rental_id, r.rental_date, r.return_date, r.customer_id, c.store_id AS home_store_id,
       i.store_id, i.film_id, (SELECT title FROM film f WHERE f.film_id = i.film_id) AS title,
       coalesce((SELECT list(DISTINCT k.name ORDER BY k.name) FROM film_category fc
                 JOIN category k USING (category_id) WHERE fc.film_id = i.film_id), []) AS categories,
       coalesce(p.payments, 0) AS payments, CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid
FROM rental r LEFT JOIN inventory i USING (inventory_id)
LEFT JOIN rental_customer c ON c.customer_id = r.customer_id LEFT JOIN p ON p.rental_id = r.rental_id
"""


def _known_from(recorded: Column, first: datetime.date) -> Column:
    """The first month start after ``recorded``, at the earliest ``first``."""
    return F.greatest(F.add_months(F.trunc(recorded, "month"), 1), F.lit(first))


def _month_ends(added: DataFrame, order: list[Column], k: int, last: datetime.date) -> DataFrame:
    """The first ``k`` names at each month start, from what each month ``added`` to a name.

    Totals are carried on through months that added nothing.
    """
    months = Window.partitionBy("name").orderBy("known")
    until = F.coalesce(F.add_months(F.lead("known").over(months), -1), F.lit(last))
    totals = (added.where(F.col("known") <= F.lit(last))
              .select("name", "known", F.sum("value").over(months).cast(MONEY).alias("value"),
                      until.alias("until"))
              .select("name", "value", F.explode(F.expr("sequence(known, until, INTERVAL 1 MONTH)"))
                      .alias("as_of")))
    position = F.row_number().over(Window.partitionBy("as_of").orderBy(*order))
    return totals.withColumn("position", position).where(F.col("position") <= k)


def report_history(tables: StoreTables, first: datetime.date = FIRST_MONTH,
                   last: datetime.date = LAST_MONTH, categories: int = 5, titles: int = 10) -> DataFrame:
    """The top categories and titles as they would have read at each month start.

    A payment or rental counts from the month after it was recorded, a payment
    only once its rental counts too. Every fact is read once and added to the
    month it became known in; the months are then summed up, not recomputed.
    """
    rentals = tables.rental.select("rental_id", "inventory_id", F.col("last_update").alias("rented"))
    payments = tables.payment.select("rental_id", "amount", F.col("last_update").alias("paid"))
    revenue = (paths.payments_to_rentals(payments, rentals, ("inventory_id", "rented"))
               .withColumn("known", _known_from(F.greatest("paid", "rented"), first)))
    revenue = paths.copies_to_films(
        paths.per_copy(revenue, [F.sum("amount").alias("value")], ["known"]), tables.inventory)
    revenue = (paths.films_to_category_names(
                   revenue.groupBy("film_id", "known").agg(F.sum("value").alias("value")),
                   tables.film_category, tables.category)
               .groupBy(F.col("category").alias("name"), "known").agg(F.sum("value").alias("value")))

    counts = paths.copies_to_films(
        paths.per_copy(rentals.withColumn("known", _known_from(F.col("rented"), first)),
                       [F.count(F.lit(1)).alias("value")], ["known"]), tables.inventory)
    counts = (counts.join(tables.film.select("film_id", F.col("title").alias("name")), "film_id", "inner")
              .groupBy("name", "known").agg(F.sum("value").alias("value")))

    reports = [
        ("Exercise 13", _month_ends(revenue, [F.desc_nulls_first("value"), F.asc("name")], categories, last)),
        ("Exercise 14", _month_ends(counts, [F.desc("value"), F.asc("name")], titles, last)),
    ]
    one, other = (rows.select("as_of", F.lit(question).alias("question"), "position", "name", "value")
                  for question, rows in reports)
    return one.unionByName(other)


def backfill_report_history(tables: StoreTables, folder: str) -> DataFrame:
    """Publish the history of the two reports as table ``report_history`` and read it."""
    return derived.publish_version(report_history(tables), REPORT_HISTORY, folder)


def rental_mart_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rentals added, removed or changed between two versions of the rental mart, with
    what was paid in each."""
    return table_changes(old, new, "rental_id").select(
        "rental_id", "change", "changed_columns", F.col("before.paid").alias("paid_before"),
        F.col("after.paid").alias("paid_after"))
