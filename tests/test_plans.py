"""Physical-plan properties the jobs rely on for large inputs."""

from __future__ import annotations

import pytest

from marquee import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        p = plan(jobs.titles_by_prefix_and_length(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "StringStartsWith(title,A)" in p
    assert "GreaterThanOrEqual(length,60)" in p and "LessThanOrEqual(length,120)" in p
    assert "ReadSchema: struct<title:string,length:int>" in p


def test_limits_are_top_k_not_full_sorts(spark, sf001):
    p = plan(jobs.price_list(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert "ReadSchema: struct<title:string,rental_rate:decimal(4,2)>" in p


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    p = plan(jobs.top_customers_per_store(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize("name", ["rank_in_category", "top_films_per_category",
                                  "top_customers_per_store", "co_rented_film_pairs"])
def test_no_single_partition_exchange(spark, sf001, name):
    assert "SinglePartition" not in plan(getattr(jobs, name)(spark, sf001))


def test_payments_cross_the_network_once(spark, sf001):
    p = plan(jobs.film_revenue(spark, sf001))
    assert "REPARTITION_BY_COL" in p
    assert "hashpartitioning(payment_id" not in p


EXERCISES = ["price_list", "titles_by_prefix_and_length", "count_by_rating", "large_categories",
             "titles_with_category", "customer_domains", "people_directory", "length_buckets",
             "above_average_spenders", "above_average_price", "rank_in_category",
             "catalog_by_category", "film_revenue", "category_revenue_by_month",
             "revenue_rollup_store_category", "rental_duration_by_category"]


@pytest.mark.parametrize("name", EXERCISES)
def test_reports_stay_in_the_jvm(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_view_filter_reaches_the_category_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        p = plan(jobs.catalog_by_category(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(name,Comedy)" in p


def test_row_multiplying_join_keeps_its_partitions(spark, sf001):
    assert "REPARTITION_BY_NUM" in plan(jobs.co_rented_film_pairs(spark, sf001))
