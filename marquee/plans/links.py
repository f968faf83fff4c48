"""Links that the tills did not record, and rentals that cannot all be true."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.matching import latest_before, overlapping_pairs

_DAY = 86_400_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def match_unlinked_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Payments that name no known rental, each with the customer's latest rental before it."""
    known = rental.select("rental_id")
    unlinked = (payment.dropDuplicates(["payment_id"]).join(known, "rental_id", "left_anti")
                .select("payment_id", "customer_id", "payment_date", "amount"))
    rentals = rental.select("customer_id", F.col("rental_date").alias("at"),
                            F.col("rental_id").alias("matched_rental_id"))
    return (latest_before(unlinked.withColumn("at", F.col("payment_date")), rentals, "customer_id", "at",
                          "matched_rental_id")
            .select("payment_id", "customer_id", "payment_date", "amount", "matched_rental_id",
                    F.col("matched_rental_id_time").alias("rental_date")))


MATCH_UNLINKED_PAYMENTS_SQL = """
WITH lost AS (
  SELECT DISTINCT payment_id, customer_id, payment_date, amount FROM payment
  WHERE rental_id IS NULL OR rental_id NOT IN (SELECT rental_id FROM rental)),
found AS (
  SELECT l.payment_id, max({'at': r.rental_date, 'id': r.rental_id}) AS latest
  FROM lost l JOIN rental r ON r.customer_id = l.customer_id AND r.rental_date <= l.payment_date
  GROUP BY l.payment_id)
SELECT l.*, latest.id AS matched_rental_id, latest.at AS rental_date
FROM lost l LEFT JOIN found USING (payment_id)
"""


def double_booked_copies(rental: DataFrame) -> DataFrame:
    """Pairs of rentals that had the same copy out at the same time."""
    def micros(column: str) -> Column:
        return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col(column))

    spans = rental.select("inventory_id", "rental_id", micros("rental_date").alias("start"),
                          micros("return_date").alias("stop"))
    until = F.least("first.stop", "second.stop")

    def time(value: str | Column) -> Column:
        return F.timestamp_add("MICROSECOND", value, F.expr(_EPOCH))

    return (overlapping_pairs(spans, "inventory_id", "start", "stop", "rental_id", _DAY)
            .select("inventory_id", F.col("first.rental_id").alias("first_rental_id"),
                    F.col("second.rental_id").alias("second_rental_id"),
                    time(F.col("second.start")).alias("overlap_from"), time(until).alias("overlap_until")))


DOUBLE_BOOKED_COPIES_SQL = """
WITH r AS (SELECT * FROM rental WHERE return_date IS NULL OR return_date > rental_date)
SELECT a.inventory_id, a.rental_id AS first_rental_id, b.rental_id AS second_rental_id,
       b.rental_date AS overlap_from, least(a.return_date, b.return_date) AS overlap_until
FROM r a JOIN r b ON a.inventory_id = b.inventory_id AND b.rental_date < coalesce(a.return_date, 'infinity')
  AND (a.rental_date < b.rental_date OR (a.rental_date = b.rental_date AND a.rental_id < b.rental_id))
"""
