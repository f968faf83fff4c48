"""Customers active in both of two months, from summaries stored per delivery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import activity
from marquee.sources import StoreTables
from tests.conftest import data_dir, duck

BOTH_MONTHS_SQL = """
WITH m AS (SELECT DISTINCT date_trunc('month', rental_date)::DATE AS month, customer_id FROM rental),
     months AS (SELECT month, count(*) AS n FROM m GROUP BY 1)
SELECT a.month, b.month, count(y.customer_id) AS both_, any_value(a.n + b.n)
FROM months a JOIN months b ON a.month < b.month JOIN m x ON x.month = a.month
LEFT JOIN m y ON y.month = b.month AND y.customer_id = x.customer_id GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_months_share_the_customers_that_rented_in_both(spark, folder):
    root = data_dir(folder)
    got = {(r.month_a, r.month_b): r.renters_both
           for r in jobs.approx_renters_in_both_months(spark, root).collect()}
    want = {(a, b): (n, total - n) for a, b, n, total in duck(root, BOTH_MONTHS_SQL)}
    assert set(got) == set(want)
    assert all(abs(got[pair] - n) <= 0.05 * either * (either >= 100) for pair, (n, either) in want.items())


def test_a_later_delivery_adds_to_stored_months(spark, sf0001, tmp_path):
    rental = StoreTables(spark, sf0001).rental
    whole = activity.renters_in_both_months(activity.add_month_summaries(rental, f"{tmp_path}/whole"))
    cut = F.lit("2023-05-10 12:00:00").cast("timestamp_ntz")
    activity.add_month_summaries(rental.where(F.col("last_update") <= cut), f"{tmp_path}/parts")
    # The second call is given no earlier rentals than it needs.
    parts = activity.add_month_summaries(rental.where(F.col("last_update") > cut), f"{tmp_path}/parts")
    assert sorted(activity.renters_in_both_months(parts).collect()) == sorted(whole.collect())


def test_large_months_stay_within_the_stated_error(spark, tmp_path):
    months = F.array(F.when(F.col("id") < 200_000, F.lit("2020-01-05")),
                     F.when(F.col("id") >= 100_000, F.lit("2020-02-05")))
    rental = (spark.range(300_000)
              .select(F.col("id").alias("customer_id"), F.explode(F.array_compact(months)).alias("at"))
              .select("customer_id", F.col("at").cast("timestamp_ntz").alias("rental_date"),
                      F.col("at").cast("timestamp_ntz").alias("last_update")))
    row = activity.renters_in_both_months(activity.add_month_summaries(rental, str(tmp_path / "s"))).first()
    assert abs(row.renters_both - 100_000) < 0.02 * 300_000
