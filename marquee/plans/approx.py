"""Approximate and sampled reports, with the error each one guarantees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.selection import sample_by_key
from marquee.operators.sketches import distinct_estimate, heavy_hitters
from marquee.plans import paths
from marquee.plans.revenue import MONEY, distinct_payments, paid_rentals

QUANTILE_ACCURACY = 10_000  # rank error at most 1/10,000 of the group size


def _film_renters(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    return paths.copies_to_films(rental.select("inventory_id", "customer_id"), inventory)


def approx_distinct_renters_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Estimated distinct renters per film (exact for small films)."""
    return distinct_estimate(_film_renters(rental, inventory), ["film_id"], "customer_id",
                             "renters_estimate")


def approx_daily_active_renters(rental: DataFrame) -> DataFrame:
    """Estimated distinct renting customers per calendar day (exact for small days)."""
    days = rental.select(F.to_date("rental_date").alias("day"), "customer_id")
    return distinct_estimate(days, ["day"], "customer_id", "renters_estimate")


def approx_amount_quantiles_by_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                                        film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of payment amounts per category name.

    Each payment counts once per category name it reaches (distinct links).
    ``percentile_approx`` keeps a mergeable quantile summary per group, so
    the aggregation is partial per task and bounded per group.
    """
    pays = paid_rentals(payment.where(F.col("amount").isNotNull()), rental).select(
        "inventory_id", "amount")
    per = paths.films_to_category_names(paths.copies_to_films(pays, inventory), film_category,
                                        category, distinct_names=True)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (per.groupBy("category")
               .agg(F.count(F.lit(1)).alias("payments"), q.alias("_q"))
               .select("category", "payments",
                       *[F.col("_q")[i].cast("decimal(5,2)").alias(n)
                         for i, n in enumerate(("p50", "p90", "p99"))]))


HEAVY_SHARE = 0.001
HEAVY_COUNTERS = 1999  # N / (k + 1) = 0.0005 N


def approx_heavy_hitter_titles(rental: DataFrame, inventory: DataFrame,
                               film: DataFrame) -> DataFrame:
    """Titles holding at least 0.1% of rentals, with over-estimates within 0.05% of all rentals."""
    titles = (paths.copies_to_films(rental.select("inventory_id"), inventory)
              .join(film.select("film_id", "title"), "film_id", "inner"))
    return heavy_hitters(titles, "title", HEAVY_SHARE, HEAVY_COUNTERS).select(
        F.col("item").alias("title"), F.col("estimate").alias("rentals_estimate"))


SAMPLE_FRACTION = 0.01


def sampled_category_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                             film_category: DataFrame, category: DataFrame,
                             fraction: float = SAMPLE_FRACTION, seed: int = 42) -> DataFrame:
    """Revenue per category name estimated from a random sample of distinct payments.

    Each payment id is kept with probability ``fraction`` by a seeded hash in
    the scan tasks, so only the sample is deduplicated and joined, and sums
    are scaled by ``1/fraction``.
    """
    sample = distinct_payments(sample_by_key(payment, "payment_id", fraction, seed))
    per_copy = paths.per_copy(paths.payments_to_rentals(sample, rental),
                              [F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")])
    per_film = (paths.copies_to_films(per_copy, inventory).groupBy("film_id")
                .agg(F.sum("amount").alias("amount"), F.sum("n").alias("n")))
    return (paths.films_to_category_names(per_film, film_category, category)
            .groupBy("category")
            .agg((F.sum("amount") / F.lit(fraction)).cast(MONEY).alias("revenue_estimate"),
                 F.sum("n").cast("long").alias("sampled_payments")))
