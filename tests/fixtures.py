"""Small hand-built store tables covering the NULL, namesake and fan-out cases.

All names, emails and amounts are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import SparkSession

from marquee.sources import StoreTables


def edge_tables(spark: SparkSession) -> StoreTables:
    film = spark.createDataFrame(
        [(1, "Alpha", D("0.99"), 59, "G"), (2, "Amber", D("2.99"), 60, "G"),
         (3, "Atlas", D("4.99"), 120, "PG"), (4, "Axle", D("4.99"), 121, "PG"),
         (5, "apex", D("0.99"), 90, "R"), (6, "Amber", D("2.99"), None, None),
         (7, "Zulu", None, 100, "G")],
        "film_id bigint, title string, rental_rate decimal(4,2), length int, rating string")
    category = spark.createDataFrame(
        [(1, "Comedy"), (2, "Drama"), (3, "Empty"), (4, "Drama")],
        "category_id bigint, name string")
    film_category = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 1), (4, 1), (3, 2), (6, 4)], "film_id bigint, category_id bigint")
    inventory = spark.createDataFrame(
        [(10, 1), (11, 1), (20, 2), (30, 3), (40, 4), (60, 6)], "inventory_id bigint, film_id bigint")
    rental = spark.createDataFrame(
        [(100, 10), (101, 11), (102, 20), (103, 20), (104, 30), (105, 60)],
        "rental_id bigint, inventory_id bigint")
    payment = spark.createDataFrame(
        [(1, 100, D("5.00")), (1, 104, D("4.00")), (2, 102, D("3.00")), (3, 105, D("6.00")),
         (3, 103, None)],
        "customer_id bigint, rental_id bigint, amount decimal(5,2)")
    customer = spark.createDataFrame(
        [(1, "Ann", "Lee", "ann@a.example"), (2, "Ann", "Lee", "no-at"), (3, "Bo", None, None),
         (4, "Cy", "Ray", "c@b.example@x")],
        "customer_id bigint, first_name string, last_name string, email string")
    actor = spark.createDataFrame([("Ann", "Lee"), ("Ann", "Lee"), ("Bo", None)],
                                  "first_name string, last_name string")
    staff = spark.createDataFrame([("Ann", "Lee")], "first_name string, last_name string")
    return StoreTables(spark, None, {
        "film": film, "category": category, "film_category": film_category,
        "inventory": inventory, "rental": rental, "payment": payment,
        "rental_customer": customer, "actor": actor, "staff": staff,
    })
