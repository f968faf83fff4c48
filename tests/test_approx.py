"""Approximate reports checked against exact answers and their stated bounds."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators.sketches import heavy_hitters
from marquee.plans import approx
from marquee.sources import StoreTables
from tests import plain
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


def check_estimates(got: dict, exact: dict) -> None:
    assert set(got) == set(exact)
    errors = []
    for key, true in exact.items():
        est = got[key]
        if true < 100:
            assert est == true, (key, est, true)
        errors.append(abs(est - true) / true)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_distinct_renters_per_film(spark, folder):
    root = data_dir(folder)
    got = {r.film_id: r.renters_estimate
           for r in jobs.approx_distinct_renters_per_film(spark, root).collect()}
    exact = dict(duck(root, "SELECT i.film_id, count(DISTINCT r.customer_id) FROM rental r "
                            "JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY 1"))
    check_estimates(got, exact)


def test_daily_active_renters(spark):
    root = data_dir("sf0.1")
    got = {r.day: r.renters_estimate for r in jobs.approx_daily_active_renters(spark, root).collect()}
    exact = dict(duck(root, "SELECT CAST(rental_date AS DATE), count(DISTINCT customer_id) "
                            "FROM rental GROUP BY 1"))
    check_estimates(got, exact)


def test_distinct_estimate_large_groups(spark):
    df = spark.range(200_000).select((F.col("id") % 3).alias("g"), (F.col("id") % 50_000).alias("v"))
    from marquee.operators.sketches import distinct_estimate
    got = {r.g: r.n for r in distinct_estimate(df, ["g"], "v", "n").collect()}
    for g, est in got.items():
        assert abs(est - 50_000) / 50_000 < 0.05


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles(spark, folder):
    root = data_dir(folder)
    got = jobs.approx_amount_quantiles_by_category(spark, root).collect()
    values = defaultdict(list)
    for cat, amount in duck(root, """
        WITH p AS (SELECT DISTINCT * FROM payment WHERE amount IS NOT NULL),
        l AS (SELECT DISTINCT fc.film_id, c.name FROM film_category fc JOIN category c ON c.category_id = fc.category_id)
        SELECT l.name, p.amount FROM p JOIN rental r ON p.rental_id = r.rental_id
        JOIN inventory i ON r.inventory_id = i.inventory_id JOIN l ON l.film_id = i.film_id"""):
        values[cat].append(amount)
    assert {r.category for r in got} == set(values)
    for r in got:
        v = sorted(values[r.category])
        n = len(v)
        assert r.payments == n
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks, (r.category, q, p)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (r.category, q, p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitter_titles(spark, folder):
    root = data_dir(folder)
    got = {r.title: r.rentals_estimate for r in jobs.approx_heavy_hitter_titles(spark, root).collect()}
    exact = dict(duck(root, "SELECT f.title, count(*) FROM rental r JOIN inventory i "
                            "ON r.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id GROUP BY 1"))
    n = sum(exact.values())
    for title, count in exact.items():
        if count >= 0.001 * n:
            assert title in got
        if count < 0.0005 * n:
            assert title not in got
    for title, est in got.items():
        assert exact[title] <= est <= exact[title] + 0.0005 * n


def test_heavy_hitters_prune_bound(spark):
    # Skewed synthetic items spread over 8 tasks; k is tiny so pruning happens.
    df = spark.range(0, 100_000, 1, 8).select(
        F.when(F.col("id") % 10 < 4, F.lit("hot"))
         .when(F.col("id") % 10 < 6, F.lit("warm"))
         .otherwise(F.concat(F.lit("cold"), (F.col("id") % 997).cast("string"))).alias("item"))
    k = 9
    got = {r.item: r.estimate for r in heavy_hitters(df, "item", 0.2, k).collect()}
    slack = 100_000 / (k + 1)
    assert set(got) == {"hot", "warm"}
    assert 40_000 <= got["hot"] <= 40_000 + slack
    assert 20_000 <= got["warm"] <= 20_000 + slack


def test_sampled_category_revenue(spark, sf001):
    t = StoreTables(spark, sf001)
    full = approx.sampled_category_revenue(t.payment, t.rental, t.inventory, t.film_category,
                                           t.category, fraction=1.0)
    assert_same_rows(full.select("category", "revenue_estimate").collect(),
                     plain.category_revenue_once(sf001))
    a = jobs.sampled_category_revenue(spark, sf001).collect()
    b = jobs.sampled_category_revenue(spark, sf001).collect()
    assert sorted(a) == sorted(b)


def test_sample_by_key_is_consistent(spark):
    from marquee.operators.selection import sample_by_key
    df = spark.range(200_000).selectExpr("id % 50000 AS k")
    kept = sample_by_key(df, "k", 0.01).groupBy("k").count().collect()
    assert all(r["count"] == 4 for r in kept)
    assert 350 <= len(kept) <= 650
    again = sample_by_key(df.repartition(7), "k", 0.01).select("k").distinct().collect()
    assert sorted(r.k for r in again) == sorted(r.k for r in kept)
