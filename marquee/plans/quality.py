"""Data-quality checks over the store extracts.

Checks report offending rows or counts; they never drop or change input.
Anti-joins and counts run as distributed joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import is_simple_email, last_domain, title_key
from marquee.plans import derived
from marquee.plans.revenue import distinct_payments, payments_by_rental
from marquee.plans.rentals import micros_between
from marquee.sources.store import SCHEMAS, StoreTables

_MICROS_PER_HOUR = 3_600_000_000


def dedup_payments(payment: DataFrame, path: str | None = None) -> DataFrame:
    """Each payment_id once; written as table ``payment_dedup`` at ``path`` when given."""
    out = distinct_payments(payment)
    if path is None:
        return out
    return derived.rebuild_snapshot(out, "payment_dedup", path)


DEDUP_PAYMENTS_SQL = "SELECT DISTINCT * FROM payment"


def duplicate_payment_rows(payment: DataFrame) -> DataFrame:
    """Payment ids delivered two or more times: copies, and whether all copies agree.

    Rows are hash-partitioned on ``payment_id`` once; both aggregates (per
    distinct row, then per id) run on that partitioning without another
    shuffle.
    """
    versions = (payment.repartition("payment_id")
                .groupBy(*payment.columns).agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy("payment_id")
                    .agg(F.sum("_n").cast("long").alias("copies"),
                         (F.count(F.lit(1)) == 1).alias("identical"))
                    .where(F.col("copies") >= 2))


DUPLICATE_PAYMENT_ROWS_SQL = """
SELECT payment_id, count(*) AS copies,
       count(DISTINCT (customer_id, staff_id, rental_id, amount, payment_date, last_update)) = 1 AS identical
FROM payment GROUP BY payment_id HAVING count(*) >= 2
"""


def orphan_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Payments without a rental id, or whose rental id names no rental.

    Payments with a rental id are partitioned on it once; their dedup and the
    anti-join to rentals reuse that partitioning.
    """
    cols = ["payment_id", "customer_id", "rental_id", "amount"]
    missing = (payment.where(F.col("rental_id").isNull()).dropDuplicates(["payment_id"])
               .select(*cols, F.lit("no_rental_id").alias("reason")))
    unknown = (payments_by_rental(payment)
               .join(rental.select("rental_id"), "rental_id", "left_anti")
               .select(*cols, F.lit("unknown_rental").alias("reason")))
    return missing.unionByName(unknown)


ORPHAN_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, customer_id, rental_id, amount FROM payment)
SELECT payment_id, customer_id, rental_id, amount, 'no_rental_id' AS reason FROM p WHERE rental_id IS NULL
UNION ALL
SELECT payment_id, customer_id, rental_id, amount, 'unknown_rental' FROM p
WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental)
"""

REFERENCES = (
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "rental_customer", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "customer_id", "rental_customer", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "staff_id", "staff", "staff_id"),
)


def dangling_references(tables: StoreTables) -> DataFrame:
    """Per reference column: rows with a non-null id and those naming no target row.

    ``tables`` maps table names to DataFrames (a ``StoreTables`` works). Each
    table is read once for all its references and once as a target. Ids are
    counted before the join, so repeated ids cost one row each.
    """
    used, targets = [], []
    for src in dict.fromkeys(r[0] for r in REFERENCES):
        ids = [F.struct(F.lit(f"{src}.{col}").alias("reference"), F.lit(dst).alias("target"),
                        F.col(col).alias("id")) for s, col, dst, _ in REFERENCES if s == src]
        used.append(tables.table(src).select(F.inline(F.array(*ids))).where("id IS NOT NULL")
                    .groupBy("reference", "target", "id").agg(F.count(F.lit(1)).alias("n")))
    for dst, key in dict.fromkeys(r[2:] for r in REFERENCES):
        targets.append(tables.table(dst).select(F.lit(dst).alias("target"), F.col(key).alias("id"))
                       .where("id IS NOT NULL").distinct().withColumn("hit", F.lit(True)))
    counts = (reduce(DataFrame.unionByName, used)
              .join(reduce(DataFrame.unionByName, targets), ["target", "id"], "left")
              .groupBy("reference").agg(F.sum("n").alias("rows"),
                                        F.sum(F.when(F.col("hit").isNull(), F.col("n"))).alias("dangling")))
    names = F.explode(F.array(*[F.lit(f"{src}.{col}") for src, col, _, _ in REFERENCES]))
    every = tables.table("category").sparkSession.range(1).select(names.alias("reference"))
    return every.join(counts, "reference", "left").select(
        "reference", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "dangling")])


DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{s}.{c}' AS reference, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL)) AS dangling "
    f"FROM {s} WHERE {c} IS NOT NULL"
    for s, c, d, k in REFERENCES)


def uncategorized_films(film: DataFrame, film_category: DataFrame,
                        category: DataFrame) -> DataFrame:
    """Films with no link row that names an existing category."""
    linked = film_category.join(category.select("category_id"), "category_id", "left_semi")
    return film.select("film_id", "title").join(linked.select("film_id"), "film_id", "left_anti")


UNCATEGORIZED_FILMS_SQL = """
SELECT film_id, title FROM film f WHERE NOT EXISTS (
  SELECT 1 FROM film_category fc JOIN category c ON c.category_id = fc.category_id WHERE fc.film_id = f.film_id)
"""


def never_rented_films(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Films no rental reaches through any copy, with their number of copies."""
    rented = (rental.select("inventory_id").distinct()
              .join(inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
              .select("film_id"))
    copies = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    return (film.select("film_id", "title").join(rented, "film_id", "left_anti")
                .join(copies, "film_id", "left")
                .select("film_id", "title", F.coalesce("copies", F.lit(0)).cast("long").alias("copies")))


NEVER_RENTED_FILMS_SQL = """
SELECT f.film_id, f.title, (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS copies
FROM film f WHERE NOT EXISTS (
  SELECT 1 FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id WHERE i.film_id = f.film_id)
"""


def invalid_customer_emails(customer: DataFrame) -> DataFrame:
    """Members whose email is missing or not of the form local@domain."""
    email = F.col("email")
    return (customer.select("customer_id", "email",
                            F.when(email.isNull(), F.lit("missing"))
                            .when(~is_simple_email(email), F.lit("malformed")).alias("reason"))
                    .where(F.col("reason").isNotNull()))


INVALID_CUSTOMER_EMAILS_SQL = r"""
SELECT customer_id, email, CASE WHEN email IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM rental_customer
WHERE email IS NULL OR NOT (
  len(string_split(email, '@')) = 2
  AND NOT regexp_matches(email, '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
  AND regexp_matches(email, '^[^@]+@[^@]*\.[^@]*$') AND NOT ends_with(email, '@'))
"""


def bad_return_dates(rental: DataFrame) -> DataFrame:
    """Rentals whose return is recorded before the rental, and by how many hours."""
    return (rental.where(F.col("return_date") < F.col("rental_date"))
                  .select("rental_id", "rental_date", "return_date",
                          (micros_between("return_date", "rental_date") / _MICROS_PER_HOUR)
                          .cast("double").alias("hours_early")))


BAD_RETURN_DATES_SQL = """
SELECT rental_id, rental_date, return_date,
       date_diff('microsecond', return_date, rental_date) / 3600000000.0 AS hours_early
FROM rental WHERE return_date < rental_date
"""


def namesake_titles(film: DataFrame) -> DataFrame:
    """Title keys (trimmed, lower-cased) shared by two or more films, with their ids."""
    return (film.groupBy(title_key("title").alias("title_key"))
                .agg(F.count(F.lit(1)).alias("films"),
                     F.array_sort(F.collect_list("film_id")).alias("film_ids"))
                .where(F.col("films") >= 2))


NAMESAKE_TITLES_SQL = r"""
SELECT lower(regexp_replace(title, '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS title_key,
       count(*) AS films, list_sort(list(film_id)) AS film_ids
FROM film GROUP BY 1 HAVING count(*) >= 2
"""


def late_recorded_payments(payment: DataFrame) -> DataFrame:
    """Payments recorded more than 24 hours after they were taken, with the delay."""
    delay = micros_between("payment_date", "last_update")
    # Copies are identical rows, so filtering before the dedup keeps the same
    # payments and shuffles only the late ones.
    return (distinct_payments(payment.where(delay > 24 * _MICROS_PER_HOUR))
            .select("payment_id", "payment_date", "last_update",
                    (delay / _MICROS_PER_HOUR).cast("double").alias("delay_hours")))


LATE_RECORDED_PAYMENTS_SQL = """
SELECT DISTINCT payment_id, payment_date, last_update,
       date_diff('microsecond', payment_date, last_update) / 3600000000.0 AS delay_hours
FROM payment WHERE date_diff('microsecond', payment_date, last_update) > 86400000000
"""


def column_null_profile(tables: StoreTables, names: tuple[str, ...]) -> DataFrame:
    """Rows, nulls and distinct non-null values for every column of every table.

    Each column is read and grouped on its own, so a task holds the distinct values
    of one column at a time and not those of a whole row.
    """
    parts = []
    for name in names:
        df = tables.table(name)
        for c in df.columns:
            values = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            parts.append(values.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                F.count("value").alias("distinct_values"))
                .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "rows", "nulls",
                        "distinct_values"))
    return reduce(DataFrame.unionByName, parts)


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, schema in SCHEMAS.items() for c in schema.fieldNames())


def email_domain_counts(customer: DataFrame) -> DataFrame:
    """Members per email domain (after the last '@', trimmed, lower-cased; NULL without '@')."""
    return customer.groupBy(last_domain("email").alias("domain")).agg(
        F.count(F.lit(1)).alias("customers"))


EMAIL_DOMAIN_COUNTS_SQL = r"""
SELECT CASE WHEN strpos(email, '@') > 0 THEN lower(regexp_replace(regexp_extract(email, '@([^@]*)$', 1),
         '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END AS domain,
       count(*) AS customers
FROM rental_customer GROUP BY 1
"""


def payment_amount_histogram(payment: DataFrame) -> DataFrame:
    """Distinct payments per one-unit amount bin; ``bin_low`` is floor(amount), NULL for no amount."""
    return (distinct_payments(payment)
            .groupBy(F.floor("amount").cast("decimal(7,2)").alias("bin_low"))
            .agg(F.count(F.lit(1)).alias("payments")))


PAYMENT_AMOUNT_HISTOGRAM_SQL = """
SELECT CAST(floor(amount) AS DECIMAL(7,2)) AS bin_low, count(*) AS payments
FROM (SELECT DISTINCT * FROM payment) GROUP BY 1
"""
