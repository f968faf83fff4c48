"""Customers active in several months, answered from small stored summaries.

Each delivery of rentals adds one theta sketch of its customers per month. Sketches of a
month are merged by union, so a new delivery, late rows included, never needs the rentals
before it, and a customer delivered twice counts once. A sketch keeps at most 16,384
hashes. Up to that many customers the answers are exact. Beyond, the standard error of
the number active in both of two months is below 0.4 % of those active in either.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_LG_SIZE = 14
_SUMMARIES = "month date, customers binary, through timestamp_ntz"


def add_month_summaries(rental: DataFrame, path: str) -> DataFrame:
    """Add the rentals recorded since the last call to the summaries at ``path``; read them."""
    spark = rental.sparkSession
    try:
        through = spark.read.schema(_SUMMARIES).parquet(path).agg(F.max("through")).first()[0]
    except AnalysisException:
        through = None
    # Rows recorded at the last moment may be new; counting them twice changes nothing.
    fresh = rental if through is None else rental.where(F.col("last_update") >= F.lit(through).cast("timestamp_ntz"))
    (fresh.groupBy(F.trunc("rental_date", "month").alias("month"))
     .agg(F.theta_sketch_agg("customer_id", SKETCH_LG_SIZE).alias("customers"),
          F.max("last_update").alias("through"))
     .write.mode("append").parquet(path))
    return spark.read.schema(_SUMMARIES).parquet(path)


def renters_in_both_months(summaries: DataFrame) -> DataFrame:
    """Estimated customers active in both months, for every pair of months.

    Only the summaries are read: one row per month, so the pairs are few.
    """
    months = (summaries.where("month IS NOT NULL").groupBy("month")
              .agg(F.theta_union_agg("customers", SKETCH_LG_SIZE).alias("customers")).checkpoint())
    one, other = (months.select(F.col("month").alias(f"month_{x}"), F.col("customers").alias(f"in_{x}")) for x in "ab")
    return (one.join(other, F.col("month_a") < F.col("month_b"))
            .select("month_a", "month_b", F.theta_sketch_estimate(F.theta_intersection("in_a", "in_b"))
                    .cast("double").alias("renters_both")))
