"""Revenue reports traced from payments through rentals, copies and films.

Repeated deliveries of a payment are identical rows with the same
``payment_id``; these reports count each payment once. Amounts are summed
at the copy level before any dimension join (see ``marquee.plans.paths``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import full_name, month_start
from marquee.operators import dedup_rows, top_k_per_group
from marquee.operators.numbering import running_total
from marquee.plans import paths

MONEY = "decimal(18,2)"


def distinct_payments(payment: DataFrame) -> DataFrame:
    """Each payment once (repeated deliveries are identical rows)."""
    return dedup_rows(payment, ["payment_id"])


def paid_rentals(payment: DataFrame, rental: DataFrame,
                 rental_cols: tuple[str, ...] = ("inventory_id",)) -> DataFrame:
    """Each payment once, joined to its rental; null or unknown rental ids drop out.

    Payments are hash-partitioned on ``rental_id`` once. Copies of a payment
    are identical rows, so they share a ``rental_id``: deduplicating on
    ``(rental_id, payment_id)`` needs no further shuffle, and the join to
    ``rental`` reuses the same partitioning, so payments cross the network
    once.
    """
    return payments_by_rental(payment).join(rental.select("rental_id", *rental_cols),
                                            "rental_id", "inner")


def payments_by_rental(payment: DataFrame) -> DataFrame:
    """Distinct payments with a rental id, hash-partitioned on ``rental_id``."""
    return (payment.where(F.col("rental_id").isNotNull())
                   .repartition("rental_id")
                   .dropDuplicates(["rental_id", "payment_id"]))


def _paid_copies(payment: DataFrame, rental: DataFrame, by=()) -> DataFrame:
    """Distinct payments that reach a rental, summed per copy (and ``by``)."""
    return paths.per_copy(paid_rentals(payment, rental),
                          [F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue")], by)


def film_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                 film: DataFrame) -> DataFrame:
    """Payments and revenue per film; payments with a null or unmatched link drop out."""
    per_film = (paths.copies_to_films(_paid_copies(payment, rental), inventory)
                .groupBy("film_id")
                .agg(F.sum("payments").cast("long").alias("payments"),
                     F.sum("revenue").cast(MONEY).alias("revenue")))
    return (per_film.join(film.select("film_id", "title"), "film_id", "inner")
                    .select("film_id", "title", "payments", "revenue"))


FILM_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment)
SELECT f.film_id, f.title, count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film f ON f.film_id = i.film_id
GROUP BY f.film_id, f.title
"""


def category_revenue_by_month(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                              film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Revenue per (category name, month of payment_date), every link path counted."""
    pays = payment.withColumn("month", month_start("payment_date"))
    per_copy = paths.per_copy(paid_rentals(pays, rental), [F.sum("amount").alias("revenue")],
                              ["month"])
    per_film = (paths.copies_to_films(per_copy, inventory)
                .groupBy("film_id", "month").agg(F.sum("revenue").alias("revenue")))
    return (paths.films_to_category_names(per_film, film_category, category)
            .groupBy("category", "month")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue")))


CATEGORY_REVENUE_BY_MONTH_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment)
SELECT c.name AS category, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY 1, 2
"""


def store_daily_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments and revenue per (store owning the rented copy, day of payment)."""
    per_copy = _paid_copies(payment.withColumn("day", F.to_date("payment_date")), rental, ["day"])
    return (paths.copies_to_films(per_copy, inventory, ["store_id"])
            .groupBy("store_id", "day")
            .agg(F.sum("payments").cast("long").alias("payments"),
                 F.sum("revenue").cast(MONEY).alias("revenue")))


STORE_DAILY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment)
SELECT i.store_id, CAST(p.payment_date AS DATE) AS day, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1, 2
"""


def staff_payment_totals(staff: DataFrame, payment: DataFrame) -> DataFrame:
    """Payments taken and money collected per staff row (0 and 0.00 when none)."""
    per_staff = distinct_payments(payment).groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("collected"))
    return (staff.select("staff_id", "first_name", "last_name", "store_id")
                 .join(per_staff, "staff_id", "left")
                 .select("staff_id", full_name("first_name", "last_name").alias("staff_name"),
                         "store_id",
                         F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                         F.coalesce("collected", F.lit(0)).cast(MONEY).alias("collected")))


STAFF_PAYMENT_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment),
t AS (SELECT staff_id, count(*) AS n, sum(amount) AS s FROM p GROUP BY staff_id)
SELECT s.staff_id, concat(s.first_name, ' ', s.last_name) AS staff_name, s.store_id,
       coalesce(t.n, 0) AS payments, CAST(coalesce(t.s, 0) AS DECIMAL(18,2)) AS collected
FROM staff s LEFT JOIN t ON s.staff_id = t.staff_id
"""


def cumulative_daily_revenue(payment: DataFrame) -> DataFrame:
    """Revenue per day and the running total up to and including that day."""
    daily = (distinct_payments(payment).groupBy(F.to_date("payment_date").alias("day"))
             .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue")))
    out = running_total(daily, "day", "revenue", "running_revenue")
    return out.select("day", "revenue", F.col("running_revenue").cast("decimal(20,2)"))


CUMULATIVE_DAILY_REVENUE_SQL = """
WITH d AS (SELECT CAST(payment_date AS DATE) AS day, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue
           FROM (SELECT DISTINCT * FROM payment) GROUP BY 1)
SELECT day, revenue, CAST(sum(revenue) OVER (ORDER BY day) AS DECIMAL(20,2)) AS running_revenue FROM d
"""


def _store_film_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    per_copy = _paid_copies(payment, rental)
    return (paths.copies_to_films(per_copy, inventory, ["film_id", "store_id"])
            .groupBy("store_id", "film_id").agg(F.sum("revenue").alias("revenue")))


def revenue_rollup_store_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                                  film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Revenue per (store, category name), per store, and in total (a rollup)."""
    detail = paths.films_to_category_names(
        _store_film_revenue(payment, rental, inventory), film_category, category)
    return (detail.rollup("store_id", "category")
                  .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


REVENUE_ROLLUP_STORE_CATEGORY_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment)
SELECT i.store_id, c.name AS category, CAST(sum(p.amount) AS DECIMAL(20,2)) AS revenue
FROM p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY ROLLUP (i.store_id, c.name)
"""


def category_revenue_share(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                           film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Revenue per category name (distinct payments) and its share of the sum."""
    per_film = (paths.copies_to_films(_paid_copies(payment, rental), inventory)
                .groupBy("film_id").agg(F.sum("revenue").alias("revenue")))
    cats = (paths.films_to_category_names(per_film, film_category, category)
            .groupBy("category")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")))
    total = cats.agg(F.sum("revenue")).scalar()
    # With no revenue at all the shares are undefined (NULL), not an error.
    return cats.select("category", "revenue",
                       F.try_divide(F.col("revenue").cast("double"), total.cast("double"))
                       .alias("share"))


CATEGORY_REVENUE_SHARE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment),
c AS (SELECT c.name AS category, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS revenue
      FROM p JOIN rental r ON p.rental_id = r.rental_id
      JOIN inventory i ON r.inventory_id = i.inventory_id
      JOIN film_category fc ON fc.film_id = i.film_id
      JOIN category c ON c.category_id = fc.category_id GROUP BY 1)
SELECT category, revenue, CAST(revenue AS DOUBLE) / (SELECT CAST(sum(revenue) AS DOUBLE) FROM c) AS share FROM c
"""


def top_films_per_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                           film: DataFrame, film_category: DataFrame, category: DataFrame,
                           k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue films of each category id, ties included."""
    films = film_revenue(payment, rental, inventory, film).where(F.col("revenue").isNotNull())
    links = film_category.select("film_id", "category_id").distinct()
    ranked = top_k_per_group(films.join(links, "film_id", "inner"), ["category_id"], "revenue", k)
    return (ranked.join(category.select("category_id", F.col("name").alias("category")),
                        "category_id", "inner")
                  .select("category_id", "category", "film_id", "title", "revenue", "rnk"))


TOP_FILMS_PER_CATEGORY_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment),
fr AS (SELECT f.film_id, f.title, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
       FROM p JOIN rental r ON p.rental_id = r.rental_id
       JOIN inventory i ON r.inventory_id = i.inventory_id
       JOIN film f ON f.film_id = i.film_id GROUP BY 1, 2),
l AS (SELECT DISTINCT film_id, category_id FROM film_category),
rk AS (SELECT l.category_id, fr.film_id, fr.title, fr.revenue,
              CAST(rank() OVER (PARTITION BY l.category_id ORDER BY fr.revenue DESC) AS BIGINT) AS rnk
       FROM fr JOIN l ON fr.film_id = l.film_id WHERE fr.revenue IS NOT NULL)
SELECT rk.category_id, c.name AS category, rk.film_id, rk.title, rk.revenue, rk.rnk
FROM rk JOIN category c ON c.category_id = rk.category_id WHERE rnk <= 3
"""


def refunds_and_zero_payments(payment: DataFrame) -> DataFrame:
    """Per month: all payments, refunds, zero and missing amounts, money refunded."""
    amount = F.col("amount")
    return (distinct_payments(payment).groupBy(month_start("payment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_if(amount < 0).alias("refunds"),
                 F.count_if(amount == 0).alias("zero_amount"),
                 F.count_if(amount.isNull()).alias("missing_amount"),
                 F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0)).cast(MONEY)
                 .alias("refunded")))


REFUNDS_AND_ZERO_PAYMENTS_SQL = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS payments,
       count(*) FILTER (WHERE amount < 0) AS refunds, count(*) FILTER (WHERE amount = 0) AS zero_amount,
       count(*) FILTER (WHERE amount IS NULL) AS missing_amount,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(18,2)) AS refunded
FROM (SELECT DISTINCT * FROM payment) GROUP BY 1
"""


def rentals_with_extra_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Rentals paid in two or more distinct payments, with count, total and customer."""
    per_rental = (payments_by_rental(payment).groupBy("rental_id")
                  .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("total"))
                  .where(F.col("payments") >= 2))
    return (per_rental.join(rental.select("rental_id", "customer_id"), "rental_id", "inner")
                      .select("rental_id", "customer_id", "payments", "total"))


RENTALS_WITH_EXTRA_PAYMENTS_SQL = """
SELECT p.rental_id, r.customer_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM (SELECT DISTINCT * FROM payment) p JOIN rental r ON p.rental_id = r.rental_id
GROUP BY p.rental_id, r.customer_id HAVING count(*) >= 2
"""
