"""The fourteen reports: DuckDB agreement on real and odd data, order, edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from tests import plain
from tests.compare import assert_same_rows, is_sorted
from tests.conftest import data_dir
from tests.fixtures import edge_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(plain.REPORTS))
def test_matches_plain_python(spark, name, folder):
    root = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, root).collect(), plain.REPORTS[name](root))


def test_orders(spark, sf001):
    rows = jobs.price_list(spark, sf001).collect()
    assert is_sorted([r[0] for r in rows]) and len(rows) == 5
    assert is_sorted([r.length for r in jobs.titles_by_prefix_and_length(spark, sf001).collect()])
    assert is_sorted([r.film_count for r in jobs.count_by_rating(spark, sf001).collect()], True)
    twc = jobs.titles_with_category(spark, sf001).collect()
    assert is_sorted([(r.category, r.title) for r in twc])
    pd_ = jobs.people_directory(spark, sf001).collect()
    assert is_sorted([(r.first_name, r.last_name or "\U0010ffff") for r in pd_])
    assert is_sorted([r.total for r in jobs.above_average_spenders(spark, sf001).collect()], True)
    assert is_sorted([r.rental_rate for r in jobs.above_average_price(spark, sf001).collect()], True)
    assert is_sorted([r.title for r in jobs.catalog_by_category(spark, sf001).collect()])
    top = jobs.top_category_revenue(spark, sf001).collect()
    assert is_sorted([r.revenue for r in top], True)


def test_output_columns(spark, sf001):
    assert jobs.price_list(spark, sf001).columns == ["Film Title", "Daily Price"]
    assert dict(jobs.rank_in_category(spark, sf001).dtypes) == {
        "category": "string", "title": "string", "rentals": "bigint", "rnk": "bigint"}
    assert dict(jobs.above_average_spenders(spark, sf001).dtypes)["total"] == "decimal(18,2)"
    assert jobs.category_revenue_snapshot(spark, sf001).columns == ["revenue", "category"]


@pytest.fixture(scope="module")
def edge(spark):
    return edge_tables(spark)


def test_null_order_in_top_k(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "revenue int, category string")
    from marquee.operators import top_k
    asc = top_k(df, [F.col("revenue").asc_nulls_last()], 3).collect()
    desc = top_k(df, [F.col("revenue").desc_nulls_first()], 3).collect()
    assert [r.revenue for r in asc] == [1, 2, None]
    assert [r.revenue for r in desc] == [None, 2, 1]
