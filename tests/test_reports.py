"""Revenue, customer, rental and data-quality reports against DuckDB."""

from __future__ import annotations

import pytest

from marquee import jobs
from marquee.plans import customers, quality, rentals, revenue
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

ORACLES = {
    "film_revenue": revenue.FILM_REVENUE_SQL,
    "category_revenue_by_month": revenue.CATEGORY_REVENUE_BY_MONTH_SQL,
    "store_daily_revenue": revenue.STORE_DAILY_REVENUE_SQL,
    "staff_payment_totals": revenue.STAFF_PAYMENT_TOTALS_SQL,
    "cumulative_daily_revenue": revenue.CUMULATIVE_DAILY_REVENUE_SQL,
    "revenue_rollup_store_category": revenue.REVENUE_ROLLUP_STORE_CATEGORY_SQL,
    "category_revenue_share": revenue.CATEGORY_REVENUE_SHARE_SQL,
    "top_films_per_category": revenue.TOP_FILMS_PER_CATEGORY_SQL,
    "refunds_and_zero_payments": revenue.REFUNDS_AND_ZERO_PAYMENTS_SQL,
    "rentals_with_extra_payments": revenue.RENTALS_WITH_EXTRA_PAYMENTS_SQL,
    "customer_spend_summary": customers.CUSTOMER_SPEND_SUMMARY_SQL,
    "customer_rfm_scores": customers.CUSTOMER_RFM_SCORES_SQL,
    "top_customers_per_store": customers.TOP_CUSTOMERS_PER_STORE_SQL,
    "customers_above_store_average": customers.CUSTOMERS_ABOVE_STORE_AVERAGE_SQL,
    "monthly_cohort_retention": customers.MONTHLY_COHORT_RETENTION_SQL,
    "inventory_utilization": rentals.INVENTORY_UTILIZATION_SQL,
    "rentals_by_hour_of_week": rentals.RENTALS_BY_HOUR_OF_WEEK_SQL,
    "daily_active_renters": rentals.DAILY_ACTIVE_RENTERS_SQL,
    "repeat_renters_per_film": rentals.REPEAT_RENTERS_PER_FILM_SQL,
    "outstanding_rentals": rentals.OUTSTANDING_RENTALS_SQL,
    "overdue_returns": rentals.OVERDUE_RETURNS_SQL,
    "rental_duration_by_category": rentals.RENTAL_DURATION_BY_CATEGORY_SQL,
    "store_inventory_turnover": rentals.STORE_INVENTORY_TURNOVER_SQL,
    "late_fee_reconciliation": rentals.LATE_FEE_RECONCILIATION_SQL,
    "dedup_payments": quality.DEDUP_PAYMENTS_SQL,
    "duplicate_payment_rows": quality.DUPLICATE_PAYMENT_ROWS_SQL,
    "orphan_payments": quality.ORPHAN_PAYMENTS_SQL,
    "dangling_references": quality.DANGLING_REFERENCES_SQL,
    "uncategorized_films": quality.UNCATEGORIZED_FILMS_SQL,
    "never_rented_films": quality.NEVER_RENTED_FILMS_SQL,
    "invalid_customer_emails": quality.INVALID_CUSTOMER_EMAILS_SQL,
    "bad_return_dates": quality.BAD_RETURN_DATES_SQL,
    "namesake_titles": quality.NAMESAKE_TITLES_SQL,
    "late_recorded_payments": quality.LATE_RECORDED_PAYMENTS_SQL,
    "column_null_profile": quality.COLUMN_NULL_PROFILE_SQL,
    "email_domain_counts": quality.EMAIL_DOMAIN_COUNTS_SQL,
    "payment_amount_histogram": quality.PAYMENT_AMOUNT_HISTOGRAM_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, name, folder):
    root = data_dir(folder)
    got = getattr(jobs, name)(spark, root).collect()
    assert_same_rows(got, duck(root, ORACLES[name]))
