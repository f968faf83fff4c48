"""One entry point per job: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the store extracts (``<table>.parquet``).
Jobs that keep durable state (snapshots, session tables, stream progress,
exports) put it below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import (activity, approx, audit, catalog, corental, customers, export, history, links, models,
                           quality, rentals, revenue, sql, stock, workbooks)
from marquee.plans import exercises as ex
from marquee.session import job_dir, work_path
from marquee.streaming import common, deadlines, merge
from marquee.streaming import jobs as streams
from marquee.sources import TABLES, StoreTables, ingest
from marquee.sources.store import read_report_audit, table_path


def _t(spark: SparkSession, root: str) -> StoreTables:
    return StoreTables(spark, root)


def _in_recording_order(spark: SparkSession, root: str, table: str, job: str,
                        run: Callable[[str, str], DataFrame]) -> DataFrame:
    """``run(source, out_dir)`` after each delivery of the extract; the last result."""
    base = common.stream_dir(spark, job, table_path(root, table))
    result = None
    for source in common.deliver(spark, root, table, f"{base}/arrivals"):
        result = run(source, f"{base}/job")
    return result


# ------------------------------------------------------------ the exercises

def price_list(spark: SparkSession, root: str) -> DataFrame:
    """First five film titles in title order, with their daily price (Exercise 1)."""
    return ex.price_list(_t(spark, root).film)


def titles_by_prefix_and_length(spark: SparkSession, root: str) -> DataFrame:
    """Films whose title starts with 'A' and whose length is 60 to 120, by length (Exercise 2)."""
    return ex.titles_by_prefix_and_length(_t(spark, root).film)


def count_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Films per rating as stored; the NULL rating is a group counting 0."""
    return ex.count_by_rating(_t(spark, root).film)


def large_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category names with more than 65 film links (Exercise 4)."""
    t = _t(spark, root)
    return ex.large_categories(t.category, t.film_category)


def titles_with_category(spark: SparkSession, root: str) -> DataFrame:
    """Each film title with each of its category names, by category then title."""
    t = _t(spark, root)
    return ex.titles_with_category(t.film, t.film_category, t.category)


def customer_domains(spark: SparkSession, root: str) -> DataFrame:
    """Upper-cased full name and email domain of every member."""
    return ex.customer_domains(_t(spark, root).rental_customer)


def people_directory(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (first, last, type) over actors and staff, by first then last name."""
    t = _t(spark, root)
    return ex.people_directory(t.actor, t.staff)


def length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Films per length bucket; NULL lengths form a NULL bucket."""
    return ex.length_buckets(_t(spark, root).film)


def above_average_spenders(spark: SparkSession, root: str) -> DataFrame:
    """Members whose payment total is strictly above the mean total of paying members."""
    t = _t(spark, root)
    return ex.above_average_spenders(t.rental_customer, t.payment)


def above_average_price(spark: SparkSession, root: str) -> DataFrame:
    """Films whose rental rate is strictly above the mean rate, by rate descending."""
    return ex.above_average_price(_t(spark, root).film)


def rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    """Rentals per (category id, film id), ranked within the category id (1, 1, 3)."""
    t = _t(spark, root)
    return ex.rank_in_category(t.film, t.film_category, t.category, t.inventory, t.rental)


def film_catalog_view(spark: SparkSession, root: str) -> DataFrame:
    """Define or replace the live view ``film_catalog`` and return a read of it."""
    t = _t(spark, root)
    return ex.film_catalog_view(spark, t)


def catalog_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Comedy films read through the live film_catalog view, by title (Exercise 12)."""
    t = _t(spark, root)
    return ex.catalog_by_category(spark, t)


def category_revenue_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the durable category_revenue snapshot below the shared folder and read it."""
    t = _t(spark, root)
    return ex.category_revenue_snapshot(
        t.payment, t.rental, t.inventory, t.film_category, t.category,
        path=work_path(spark, "snapshots", ex.CATEGORY_REVENUE_SNAPSHOT))


def top_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The five category names with the highest revenue, from the rebuilt snapshot (Exercise 13)."""
    t = _t(spark, root)
    return ex.top_category_revenue(
        t.payment, t.rental, t.inventory, t.film_category, t.category,
        path=work_path(spark, "snapshots", ex.CATEGORY_REVENUE_SNAPSHOT))


def most_rented_titles(spark: SparkSession, root: str) -> DataFrame:
    """The ten most rented titles, kept as session table temp_rent and read back (Exercise 14)."""
    t = _t(spark, root)
    return ex.most_rented_titles(t.film, t.inventory, t.rental)


# ------------------------------------------------------------ revenue

def film_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Payments and revenue per film; payments with a null or unmatched link drop out."""
    t = _t(spark, root)
    return revenue.film_revenue(t.payment, t.rental, t.inventory, t.film)


def category_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per (category name, month of payment_date), every link path counted."""
    t = _t(spark, root)
    return revenue.category_revenue_by_month(t.payment, t.rental, t.inventory, t.film_category,
                                             t.category)


def store_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Payments and revenue per (store owning the rented copy, day of payment)."""
    t = _t(spark, root)
    return revenue.store_daily_revenue(t.payment, t.rental, t.inventory)


def staff_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Payments taken and money collected per staff row (0 and 0.00 when none)."""
    t = _t(spark, root)
    return revenue.staff_payment_totals(t.staff, t.payment)


def cumulative_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per day and the running total up to and including that day."""
    return revenue.cumulative_daily_revenue(_t(spark, root).payment)


def revenue_rollup_store_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per (store, category name), per store, and in total (a rollup)."""
    t = _t(spark, root)
    return revenue.revenue_rollup_store_category(t.payment, t.rental, t.inventory,
                                                 t.film_category, t.category)


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category name (distinct payments) and its share of the sum."""
    t = _t(spark, root)
    return revenue.category_revenue_share(t.payment, t.rental, t.inventory, t.film_category,
                                          t.category)


def top_films_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-revenue films of each category id, ties included."""
    t = _t(spark, root)
    return revenue.top_films_per_category(t.payment, t.rental, t.inventory, t.film,
                                          t.film_category, t.category)


def refunds_and_zero_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per month: all payments, refunds, zero and missing amounts, money refunded."""
    return revenue.refunds_and_zero_payments(_t(spark, root).payment)


def rentals_with_extra_payments(spark: SparkSession, root: str) -> DataFrame:
    """Rentals paid in two or more distinct payments, with count, total and customer."""
    t = _t(spark, root)
    return revenue.rentals_with_extra_payments(t.payment, t.rental)


# ------------------------------------------------------------ customers

def customer_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per member: rentals, first and last rental, distinct payments and money paid."""
    t = _t(spark, root)
    return customers.customer_spend_summary(t.rental_customer, t.rental, t.payment)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and money scores 1..5 for every customer with a rental."""
    t = _t(spark, root)
    return customers.customer_rfm_scores(t.rental, t.payment)


def top_customers_per_store(spark: SparkSession, root: str) -> DataFrame:
    """The five members of each home store who paid the most, ties included."""
    t = _t(spark, root)
    return customers.top_customers_per_store(t.rental_customer, t.payment)


def customers_above_store_average(spark: SparkSession, root: str) -> DataFrame:
    """Members who paid strictly more than the mean paying member of their store."""
    t = _t(spark, root)
    return customers.customers_above_store_average(t.rental_customer, t.payment)


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by month of first rental, with how many rent in each later month."""
    return customers.monthly_cohort_retention(_t(spark, root).rental)


# ------------------------------------------------------------ rentals

def inventory_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per film with copies: copies, distinct stores, rentals and rentals per copy."""
    t = _t(spark, root)
    return rentals.inventory_utilization(t.film, t.inventory, t.rental)


def rentals_by_hour_of_week(spark: SparkSession, root: str) -> DataFrame:
    """Rentals per (weekday 1=Monday..7=Sunday, hour 0..23) of rental_date."""
    return rentals.rentals_by_hour_of_week(_t(spark, root).rental)


def daily_active_renters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct renting customers and rentals per calendar day."""
    return rentals.daily_active_renters(_t(spark, root).rental)


def repeat_renters_per_film(spark: SparkSession, root: str) -> DataFrame:
    """Per film: distinct renters and those who rented it two or more times."""
    t = _t(spark, root)
    return rentals.repeat_renters_per_film(t.rental, t.inventory)


def outstanding_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Rentals with no return, their film (NULL if the copy is unknown) and days out."""
    t = _t(spark, root)
    return rentals.outstanding_rentals(t.rental, t.inventory)


def overdue_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returned rentals kept more whole days than the film's rental duration."""
    t = _t(spark, root)
    return rentals.overdue_returns(t.rental, t.inventory, t.film)


def rental_duration_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Rentals, mean and exact median hours out per category name."""
    t = _t(spark, root)
    return rentals.rental_duration_by_category(t.rental, t.inventory, t.film_category, t.category)


def store_inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per store and month: copies held, rentals of them and rentals per copy."""
    t = _t(spark, root)
    return rentals.store_inventory_turnover(t.inventory, t.rental)


def late_fee_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per store and month: returned and overdue rentals, late fees taken, money on overdue rentals."""
    t = _t(spark, root)
    return rentals.late_fee_reconciliation(t.rental, t.inventory, t.film, t.payment)


def rental_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's visits: runs of rentals less than 30 minutes apart."""
    return rentals.rental_sessions(_t(spark, root).rental)


# ------------------------------------------------------------ data quality

def dedup_payments(spark: SparkSession, root: str) -> DataFrame:
    """Each payment_id once, written as table payment_dedup (replacing the previous one)."""
    return quality.dedup_payments(_t(spark, root).payment,
                                  path=work_path(spark, "tables", "payment_dedup"))


def duplicate_payment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids delivered two or more times: copies, and whether all copies agree."""
    return quality.duplicate_payment_rows(_t(spark, root).payment)


def orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments without a rental id, or whose rental id names no rental."""
    t = _t(spark, root)
    return quality.orphan_payments(t.payment, t.rental)


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Per reference column: rows with a non-null id and those naming no target row."""
    return quality.dangling_references(_t(spark, root))


def uncategorized_films(spark: SparkSession, root: str) -> DataFrame:
    """Films with no link row that names an existing category."""
    t = _t(spark, root)
    return quality.uncategorized_films(t.film, t.film_category, t.category)


def never_rented_films(spark: SparkSession, root: str) -> DataFrame:
    """Films no rental reaches through any copy, with their number of copies."""
    t = _t(spark, root)
    return quality.never_rented_films(t.film, t.inventory, t.rental)


def invalid_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    """Members whose email is missing or not of the form local@domain."""
    return quality.invalid_customer_emails(_t(spark, root).rental_customer)


def bad_return_dates(spark: SparkSession, root: str) -> DataFrame:
    """Rentals whose return is recorded before the rental, and by how many hours."""
    return quality.bad_return_dates(_t(spark, root).rental)


def namesake_titles(spark: SparkSession, root: str) -> DataFrame:
    """Title keys (trimmed, lower-cased) shared by two or more films, with their ids."""
    return quality.namesake_titles(_t(spark, root).film)


def late_recorded_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments recorded more than 24 hours after they were taken, with the delay."""
    return quality.late_recorded_payments(_t(spark, root).payment)


def email_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Members per email domain (after the last '@', trimmed, lower-cased; NULL without '@')."""
    return quality.email_domain_counts(_t(spark, root).rental_customer)


def payment_amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payments per one-unit amount bin; ``bin_low`` is floor(amount), NULL for no
    amount."""
    return quality.payment_amount_histogram(_t(spark, root).payment)


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and distinct non-null values for every column of every table."""
    return quality.column_null_profile(_t(spark, root), TABLES)


# ------------------------------------------------------------ runs, exports, ingest

def run_all_reports(spark: SparkSession, root: str) -> DataFrame:
    """Compute and write the fourteen reports in order; return the audit table."""
    return export.run_reports(spark, _t(spark, root), work_path(spark, "reports"),
                              work_path(spark))


def export_report_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Export each report to its own folder and describe what was written."""
    return export.export_reports(spark, _t(spark, root), work_path(spark, "exports"),
                                 work_path(spark))


def export_sharded_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Export every report as workbook shards; return the manifest of written files."""
    return workbooks.export_workbooks(spark, _t(spark, root), work_path(spark, "workbooks"),
                                      work_path(spark))


def column_width_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sheet column widths of the film columns: longest text or header plus two, at most 60."""
    return export.film_column_widths(_t(spark, root).film)


def number_banded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every payment row numbered from sheet row 2 in payment_id order, even rows banded."""
    return export.number_banded_rows(_t(spark, root).payment)


def ingest_store_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load, check and clean every extract; write clean tables and quarantined rows."""
    return ingest.ingest_store_tables(spark, root, work_path(spark, "ingest"))


def run_sql_text(spark: SparkSession, root: str) -> DataFrame:
    """Film links per category name, run as SQL text over the registered store tables."""
    return sql.run_sql_text(spark, _t(spark, root), sql.DEFAULT_STATEMENT)


# ------------------------------------------------------------ streams and incremental merges

def stream_payment_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each payment once from the payment stream, appended to an output table."""
    src = common.extract_source(root, "payment")
    return streams.payment_dedup(spark, src, common.stream_dir(spark, "payment_dedup", src))


def stream_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Running revenue per category name; the totals table is replaced after each batch."""
    src = common.extract_source(root, "payment")
    return streams.category_revenue(spark, src, _t(spark, root),
                                    common.stream_dir(spark, "category_revenue", src))


def stream_most_rented_titles(spark: SparkSession, root: str) -> DataFrame:
    """The ten most rented titles from the rental stream, rewritten after each batch."""
    src = common.extract_source(root, "rental")
    return streams.most_rented_titles(spark, src, _t(spark, root),
                                      common.stream_dir(spark, "most_rented_titles", src))


def stream_rentals_per_category_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rentals per (category name, hour of rental_date) as rental rows arrive."""
    return _in_recording_order(spark, root, "rental", "rentals_per_category_hour", lambda source, out_dir:
                               streams.rentals_per_category_hour(spark, source, _t(spark, root), out_dir))


def stream_store_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per store, each (store, day) written once, when final."""
    return _in_recording_order(spark, root, "payment", "store_daily_revenue", lambda source, out_dir:
                               streams.store_daily_revenue(spark, source, _t(spark, root), out_dir))


def stream_rental_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Customer visits from the rental stream, late rows merged into their sessions."""
    return _in_recording_order(spark, root, "rental", "rental_sessions", lambda source, out_dir:
                               streams.rental_sessions(spark, source, out_dir))


def stream_unpaid_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Rentals still unpaid 60 days after they were recorded."""
    t, base = _t(spark, root), common.stream_dir(spark, "unpaid_rentals", root)
    both = {"rental": t.rental, "payment": t.payment}
    for source in common.deliver_together(spark, both, "last_update", f"{base}/arrivals", parts=2, clock=True):
        unpaid = deadlines.unpaid_rentals(spark, source["rental"], source["payment"], f"{base}/job")
    # The rest can still be paid in time.
    return unpaid.where(F.col("due_at") < t.payment.agg(F.max("last_update")).scalar())


def incremental_film_revenue_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge every pending daily payment batch into the per-film revenue table; return it."""
    base = job_dir(spark, "film_revenue_merge", root)
    return merge.merge_daily_payments(spark, _t(spark, root), base)


# ------------------------------------------------------------ approximate and sampled

def approx_distinct_renters_per_film(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct renters per film (exact for small films)."""
    t = _t(spark, root)
    return approx.approx_distinct_renters_per_film(t.rental, t.inventory)


def approx_daily_active_renters(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct renting customers per calendar day (exact for small days)."""
    return approx.approx_daily_active_renters(_t(spark, root).rental)


def approx_renters_in_both_months(spark: SparkSession, root: str) -> DataFrame:
    """Estimated customers who rented in both of any two months, from stored summaries."""
    summaries = f"{job_dir(spark, 'renters_by_month', root)}/summaries"
    return activity.renters_in_both_months(activity.add_month_summaries(_t(spark, root).rental, summaries))


def approx_amount_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of payment amounts per category name."""
    t = _t(spark, root)
    return approx.approx_amount_quantiles_by_category(t.payment, t.rental, t.inventory,
                                                      t.film_category, t.category)


def approx_heavy_hitter_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles holding at least 0.1% of rentals, with over-estimates within 0.05% of all
    rentals."""
    t = _t(spark, root)
    return approx.approx_heavy_hitter_titles(t.rental, t.inventory, t.film)


def sampled_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category name estimated from a random sample of distinct payments."""
    t = _t(spark, root)
    return approx.sampled_category_revenue(t.payment, t.rental, t.inventory, t.film_category,
                                           t.category)


# ------------------------------------------------------------ co-rental graph

def co_rented_film_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Film pairs rented by at least three of the same customers, walk-in account excluded."""
    t = _t(spark, root)
    return corental.co_rented_film_pairs(t.rental, t.inventory)


def film_co_rental_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the co-rental graph, named by their smallest film_id."""
    t = _t(spark, root)
    return corental.film_co_rental_components(t.rental, t.inventory)


def film_co_rental_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank (damping 0.85) of films in the co-rental graph, weighted by shared renters."""
    t = _t(spark, root)
    return corental.film_co_rental_rank(t.rental, t.inventory)


def frequent_category_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sets of category names that at least 20% of renting customers all rented from."""
    t = _t(spark, root)
    return corental.frequent_category_sets(t.rental, t.inventory, t.film_category, t.category)


# ------------------------------------------------------------ models

def churn_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each member is still active; the model and its held-out AUC are saved."""
    t = _t(spark, root)
    return models.churn_classifier(spark, t.rental_customer, t.rental, t.payment,
                                   job_dir(spark, "churn_model", root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """K-means behaviour segment (0-4) of every member."""
    t = _t(spark, root)
    return models.customer_segments(spark, t.rental_customer, t.rental, t.payment, t.inventory,
                                    t.film_category, t.category)


def film_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten unseen films per renting customer, scored by co-rentals, best first."""
    t = _t(spark, root)
    return models.film_recommendations(t.rental, t.inventory, t.film)


def rental_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily rentals per category name for the 28 days after the data ends."""
    t = _t(spark, root)
    return models.rental_demand_forecast(t.rental, t.inventory, t.film_category, t.category)


# ------------------------------------------------------------ run history and stock

def audit_run_totals(spark: SparkSession, root: str) -> DataFrame:
    """Reports that succeeded, failed and ran in each report run."""
    return audit.audit_run_totals(read_report_audit(spark, root))


def report_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Outages of each report: unbroken series of failed runs and what ended them."""
    return audit.report_failure_streaks(read_report_audit(spark, root))


def report_slowdowns(spark: SparkSession, root: str) -> DataFrame:
    """Report runs that took over three times as long as that report usually takes."""
    return audit.report_slowdowns(read_report_audit(spark, root))


def film_payback_dates(spark: SparkSession, root: str) -> DataFrame:
    """The day on which each film's takings first covered the cost of its copies."""
    t = _t(spark, root)
    return stock.film_payback_dates(t.film, t.inventory, t.rental, t.payment)


def peak_copies_out(spark: SparkSession, root: str) -> DataFrame:
    """The most copies of each film that each store had out at the same time."""
    t = _t(spark, root)
    return stock.peak_copies_out(t.rental, t.inventory)


def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How each month's revenue grew as late payments were recorded."""
    return stock.revenue_restatement(_t(spark, root).payment)


# ------------------------------------------------------------ kept tables

def build_rental_mart(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the wide rental table that reports read, one row per rental."""
    return history.build_rental_mart(_t(spark, root), work_path(spark, "tables", history.RENTAL_MART))


def backfill_report_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the top categories and titles as they read at the end of every past month."""
    return history.backfill_report_history(_t(spark, root),
                                           work_path(spark, "tables", history.REPORT_HISTORY))


def match_unlinked_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments that name no known rental, matched to the customer's latest rental before them."""
    t = _t(spark, root)
    return links.match_unlinked_payments(t.payment, t.rental)


def double_booked_copies(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of rentals that had the same copy out at the same time."""
    return links.double_booked_copies(_t(spark, root).rental)


def titles_in_reading_order(spark: SparkSession, root: str) -> DataFrame:
    """The film catalogue numbered in alphabetical order, accents and case included."""
    return catalog.titles_in_reading_order(_t(spark, root).film)


def film_separation(spark: SparkSession, root: str) -> DataFrame:
    """Fewest steps over shared renters from the newest film to every other."""
    t = _t(spark, root)
    return corental.film_separation(t.rental, t.inventory, t.film)
