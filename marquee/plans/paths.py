"""Shared join paths from facts to films, copies and categories.

Facts are aggregated to the copy (inventory) level before they meet the
dimension tables. A rental or payment stream of any size then shrinks to at
most one row per copy per task before the first shuffle, hot copies and hot
customers included, and the later joins run on small aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def payments_to_rentals(payment: DataFrame, rental: DataFrame,
                        rental_cols: Sequence[str] = ("inventory_id",)) -> DataFrame:
    """Payments joined to their rental (inner on rental_id), with ``rental_cols``."""
    r = rental.select("rental_id", *rental_cols)
    return payment.join(r, "rental_id", "inner")


def per_copy(df: DataFrame, aggs: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """Aggregate rows that carry ``inventory_id`` to one row per copy (and ``by``)."""
    return df.groupBy("inventory_id", *by).agg(*aggs)


def copies_to_films(per_copy_df: DataFrame, inventory: DataFrame,
                    inventory_cols: Sequence[str] = ("film_id",)) -> DataFrame:
    """Attach the copy's film (and other inventory columns); unknown copies drop out."""
    inv = inventory.select("inventory_id", *inventory_cols)
    return per_copy_df.join(inv, "inventory_id", "inner")


def films_to_category_names(per_film: DataFrame, film_category: DataFrame,
                            category: DataFrame, distinct_names: bool = False) -> DataFrame:
    """Attach each category name of each film through its link rows.

    Every link row counts (a link delivered twice gives two rows) unless
    ``distinct_names``, which keeps one row per (film, category name).
    """
    links = film_category.select("film_id", "category_id").join(
        category.select("category_id", F.col("name").alias("category")), "category_id", "inner")
    if distinct_names:
        links = links.select("film_id", "category").distinct()
    else:
        links = links.select("film_id", "category")
    return per_film.join(links, "film_id", "inner")
