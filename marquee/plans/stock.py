"""Stock reports over time: when copies paid for themselves, how many were out at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans import paths
from marquee.plans.revenue import MONEY


def film_payback_dates(film: DataFrame, inventory: DataFrame, rental: DataFrame,
                       payment: DataFrame) -> DataFrame:
    """The day on which each film's takings first covered its copies at replacement cost.

    Takings are summed per film and day before they are accumulated, so a popular
    film is no longer than the calendar.
    """
    paid = payment.dropDuplicates(["payment_id"]).select(
        "rental_id", "amount", F.to_date("payment_date").alias("day"))
    per_copy = paths.per_copy(paths.payments_to_rentals(paid, rental), [F.sum("amount").alias("amount")], ["day"])
    daily = (paths.copies_to_films(per_copy, inventory)
             .groupBy("film_id", "day").agg(F.sum("amount").alias("amount")))
    costs = (inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
             .join(film.select("film_id", "replacement_cost"), "film_id")
             .select("film_id", "copies", (F.col("copies") * F.col("replacement_cost")).cast(MONEY).alias("cost")))
    so_far = Window.partitionBy("film_id").orderBy("day")
    running = daily.withColumn("total", F.coalesce(F.sum("amount").over(so_far), F.lit(0)))
    return (costs.join(running, "film_id", "left").groupBy("film_id", "copies", "cost")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"),
                 F.min(F.when(F.col("total") >= F.col("cost"), F.col("day"))).alias("paid_back_on")))


FILM_PAYBACK_DATES_SQL = """
WITH cost AS (
  SELECT f.film_id, count(*) AS copies, count(*) * any_value(f.replacement_cost) AS cost
  FROM film f JOIN inventory i USING (film_id) GROUP BY f.film_id),
paid AS (
  SELECT i.film_id, CAST(p.payment_date AS DATE) AS day, p.amount
  FROM (SELECT DISTINCT * FROM payment) p JOIN rental USING (rental_id) JOIN inventory i USING (inventory_id)),
days AS (
  SELECT film_id, day, sum(sum(coalesce(amount, 0))) OVER (PARTITION BY film_id ORDER BY day) AS total
  FROM paid GROUP BY film_id, day)
SELECT film_id, copies, CAST(cost AS DECIMAL(18,2)) AS cost,
       CAST(coalesce((SELECT sum(amount) FROM paid p WHERE p.film_id = c.film_id), 0) AS DECIMAL(18,2)) AS revenue,
       (SELECT min(day) FROM days d WHERE d.film_id = c.film_id AND total >= cost) AS paid_back_on
FROM cost c
"""


def peak_copies_out(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """The most copies of a film that a store had out at once, and when first.

    Overlapping rentals of one copy are joined first. What then goes out and
    comes back is netted per instant and summed up over time.
    """
    spans = rental.where("return_date IS NULL OR return_date > rental_date").select(
        "inventory_id", F.col("rental_date").alias("start"),
        F.coalesce("return_date", F.lit("9999-12-31").cast("timestamp_ntz")).alias("stop"))
    earlier = Window.partitionBy("inventory_id").orderBy("start", "stop").rowsBetween(
        Window.unboundedPreceding, -1)
    upto = Window.partitionBy("inventory_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start") > F.max("stop").over(earlier), F.lit(True)).cast("int")
    out = (spans.withColumn("apart", apart).withColumn("run", F.sum("apart").over(upto))
           .groupBy("inventory_id", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    moves = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                              F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"))))
    changes = (paths.copies_to_films(out, inventory, ("store_id", "film_id"))
               .select("store_id", "film_id", moves.alias("m"))
               .groupBy("store_id", "film_id", "m.at").agg(F.sum("m.change").alias("change")))
    so_far = Window.partitionBy("store_id", "film_id").orderBy("at")
    peaks = (changes.withColumn("out", F.sum("change").over(so_far))
             .groupBy("store_id", "film_id").agg(F.max("out").alias("peak_out"),
                                                 F.min(F.struct(-F.col("out"), "at")).alias("first")))
    copies = inventory.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("copies"))
    return peaks.join(copies, ["store_id", "film_id"]).select(
        "store_id", "film_id", "copies", "peak_out", F.col("first.at").alias("peak_at"))


def revenue_restatement(payment: DataFrame) -> DataFrame:
    """Per month of payment and month of recording: what was added and known by then."""
    so_far = Window.partitionBy("month").orderBy("recorded_month")
    return (payment.dropDuplicates(["payment_id"])
            .groupBy(F.trunc("payment_date", "month").alias("month"),
                     F.trunc("last_update", "month").alias("recorded_month"))
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("added"))
            .withColumn("known", F.sum("added").over(so_far).cast(MONEY)))


REVENUE_RESTATEMENT_SQL = """
WITH p AS (
  SELECT DISTINCT payment_id, amount, CAST(date_trunc('month', payment_date) AS DATE) AS month,
         CAST(date_trunc('month', last_update) AS DATE) AS recorded_month FROM payment),
months AS (SELECT DISTINCT month, recorded_month FROM p)
SELECT m.month, m.recorded_month, count(*) FILTER (p.recorded_month = m.recorded_month) AS payments,
       CAST(coalesce(sum(amount) FILTER (p.recorded_month = m.recorded_month), 0) AS DECIMAL(18,2)) AS added,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS known
FROM months m JOIN p ON p.month = m.month AND p.recorded_month <= m.recorded_month
GROUP BY m.month, m.recorded_month
"""
