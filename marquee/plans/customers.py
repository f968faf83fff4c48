"""Customer reports: spend summaries, RFM scores, store rankings, cohorts.

Per-customer facts are aggregated before they meet the member table, so the
shared walk-in account (a tenth of all rentals and payments) is just one row
of partial sums per task, never a hot join key.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import month_start
from marquee.operators import top_k_per_group
from marquee.operators.numbering import running_total
from marquee.plans.rentals import micros_between
from marquee.plans.revenue import MONEY, distinct_payments

AS_OF = datetime.datetime(2027, 1, 1)


def _paid_per_customer(payment: DataFrame) -> DataFrame:
    return distinct_payments(payment).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"))


def customer_spend_summary(customer: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per member: rentals, first and last rental, distinct payments and money paid."""
    rentals = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"))
    return (customer.select("customer_id")
            .join(rentals, "customer_id", "left")
            .join(_paid_per_customer(payment), "customer_id", "left")
            .select("customer_id",
                    F.coalesce("rentals", F.lit(0)).cast("long").alias("rentals"),
                    F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                    F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid"),
                    "first_rental", "last_rental"))


CUSTOMER_SPEND_SUMMARY_SQL = """
WITH r AS (SELECT customer_id, count(*) AS n, min(rental_date) AS f, max(rental_date) AS l
           FROM rental GROUP BY 1),
p AS (SELECT customer_id, count(*) AS n, sum(amount) AS s FROM (SELECT DISTINCT * FROM payment) GROUP BY 1)
SELECT c.customer_id, coalesce(r.n, 0) AS rentals, coalesce(p.n, 0) AS payments,
       CAST(coalesce(p.s, 0) AS DECIMAL(18,2)) AS paid, r.f AS first_rental, r.l AS last_rental
FROM rental_customer c LEFT JOIN r ON c.customer_id = r.customer_id
LEFT JOIN p ON c.customer_id = p.customer_id
"""


def _worse_count(df: DataFrame, value: str, larger_is_worse: bool) -> DataFrame:
    """Add ``_b_<value>``: number of rows with a strictly worse ``value``.

    Counts come from a running total over the histogram of distinct values,
    which is range-partitioned, so no single task holds every customer.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(value)
    ordered = hist.withColumn("_k", -key if larger_is_worse else key)
    cum = running_total(ordered, "_k", "_n", "_cum")
    below = cum.select(value, (F.col("_cum") - F.col("_n")).alias(f"_b_{value}"))
    return df.join(below, value, "inner")


def customer_rfm_scores(rental: DataFrame, payment: DataFrame, as_of=AS_OF) -> DataFrame:
    """Recency, frequency and money scores 1..5 for every customer with a rental.

    A score is ``1 + floor(5 * b / n)``, ``b`` the number of customers with a
    strictly worse value and ``n`` the number of customers.
    """
    per = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.max("rental_date").alias("_last"))
    money = distinct_payments(payment).groupBy("customer_id").agg(F.sum("amount").alias("_paid"))
    base = (per.join(money, "customer_id", "left")
               .select("customer_id",
                       F.floor(micros_between("_last", F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
                               / F.lit(86_400_000_000)).cast("int").alias("recency_days"),
                       "frequency",
                       F.coalesce("_paid", F.lit(0)).cast(MONEY).alias("monetary"))
               .checkpoint(eager=True))
    n = base.count()
    scored = _worse_count(_worse_count(_worse_count(base, "recency_days", True),
                                       "frequency", False), "monetary", False)

    def score(b: str):
        return (F.floor(F.col(b) * 5 / n) + 1).cast("int")

    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         score("_b_recency_days").alias("r_score"),
                         score("_b_frequency").alias("f_score"),
                         score("_b_monetary").alias("m_score"))


CUSTOMER_RFM_SCORES_SQL = """
WITH per AS (SELECT customer_id, count(*) AS frequency, max(rental_date) AS last FROM rental GROUP BY 1),
m AS (SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY 1),
b AS (SELECT per.customer_id,
             CAST(floor(date_diff('microsecond', last, TIMESTAMP '2027-01-01 00:00:00') / 86400000000) AS INTEGER) AS recency_days,
             frequency, CAST(coalesce(m.paid, 0) AS DECIMAL(18,2)) AS monetary
      FROM per LEFT JOIN m ON per.customer_id = m.customer_id),
n AS (SELECT count(*) AS n FROM b)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.recency_days > b.recency_days) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.frequency < b.frequency) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.monetary < b.monetary) / n) AS INTEGER) AS m_score
FROM b, n
"""


def top_customers_per_store(customer: DataFrame, payment: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` members of each home store who paid the most, ties included."""
    paid = (_paid_per_customer(payment).where(F.col("paid").isNotNull())
            .join(customer.select("customer_id", "store_id"), "customer_id", "inner")
            .select("store_id", "customer_id", F.col("paid").cast(MONEY).alias("paid")))
    return top_k_per_group(paid, ["store_id"], "paid", k)


TOP_CUSTOMERS_PER_STORE_SQL = """
WITH p AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(18,2)) AS paid
           FROM (SELECT DISTINCT * FROM payment) GROUP BY 1),
r AS (SELECT c.store_id, p.customer_id, p.paid,
             CAST(rank() OVER (PARTITION BY c.store_id ORDER BY p.paid DESC) AS BIGINT) AS rnk
      FROM p JOIN rental_customer c ON c.customer_id = p.customer_id WHERE p.paid IS NOT NULL)
SELECT * FROM r WHERE rnk <= 5
"""


def customers_above_store_average(customer: DataFrame, payment: DataFrame) -> DataFrame:
    """Members who paid strictly more than the mean paying member of their store.

    The comparison is exact (``paid * n > sum``); the reported average is
    rounded half up to 6 places.
    """
    paid = (_paid_per_customer(payment).where(F.col("paid").isNotNull())
            .join(customer.select("customer_id", "store_id"), "customer_id", "inner"))
    stores = paid.groupBy("store_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("paid").alias("_s"))
    return (paid.join(stores, "store_id", "inner")
                .where(F.col("paid") * F.col("_n") > F.col("_s"))
                .select("customer_id", "store_id", F.col("paid").cast(MONEY).alias("paid"),
                        F.round(F.col("_s").cast("decimal(38,2)") / F.col("_n").cast("decimal(20,0)"), 6)
                        .cast("decimal(24,6)").alias("store_average")))


CUSTOMERS_ABOVE_STORE_AVERAGE_SQL = """
WITH p AS (SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY 1),
j AS (SELECT p.customer_id, c.store_id, p.paid FROM p JOIN rental_customer c ON c.customer_id = p.customer_id
      WHERE p.paid IS NOT NULL),
s AS (SELECT store_id, count(*) AS n, sum(paid) AS s FROM j GROUP BY 1)
SELECT j.customer_id, j.store_id, CAST(j.paid AS DECIMAL(18,2)) AS paid,
       CAST(round(CAST(s.s AS DECIMAL(38,10)) / s.n, 6) AS DECIMAL(24,6)) AS store_average
FROM j JOIN s ON j.store_id = s.store_id WHERE j.paid * s.n > s.s
"""


def monthly_cohort_retention(rental: DataFrame) -> DataFrame:
    """Customers by month of first rental, with how many rent in each later month."""
    active = rental.select("customer_id", month_start("rental_date").alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(cohort, "customer_id", "inner")
              .select("cohort_month",
                      F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active")))
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "month_offset", "active", "cohort_size")


MONTHLY_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM rental),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       count(*) AS active, s.cohort_size
FROM a JOIN c ON a.customer_id = c.customer_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2, 4
"""
