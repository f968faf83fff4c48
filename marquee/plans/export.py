"""Running the fourteen reports, exporting results and auditing the run.

``run_reports`` computes each report in declared order, writes it under its
label (replacing earlier output; an empty result still gets its folder and
schema), and records one audit row per report: label, rows written, seconds
for computing and writing, and SUCCESS or FAILED. A failing report is
recorded with 0 rows and 0.0 seconds and the others still run. Row counts
are read back from the written datasets, so no rows reach the driver. Each
run also appends its audit rows, with a run id and start time, to an audit
history next to the results.
"""

from __future__ import annotations

import datetime
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import text_form
from marquee.operators import number_rows
from marquee.plans import exercises as ex
from marquee.sources import StoreTables

log = logging.getLogger("marquee.export")

AUDIT_SCHEMA = T.StructType([
    T.StructField("question", T.StringType()),
    T.StructField("rows_returned", T.LongType()),
    T.StructField("execution_time", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

# CSV options that keep NULL, empty text, blanks at the ends and line breaks apart.
CSV_WRITE = {"header": "true", "nullValue": "\\N", "emptyValue": '""', "escape": '"',
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {"header": "true", "nullValue": "\\N", "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass(frozen=True)
class Report:
    label: str
    name: str
    build: Callable[[SparkSession, StoreTables, str], DataFrame]


def _snapshot_path(work: str) -> str:
    return f"{work}/snapshots/{ex.CATEGORY_REVENUE_SNAPSHOT}"


REPORTS: tuple[Report, ...] = (
    Report("Exercise 1", "price_list", lambda s, t, w: ex.price_list(t.film)),
    Report("Exercise 2", "titles_by_prefix_and_length",
           lambda s, t, w: ex.titles_by_prefix_and_length(t.film)),
    Report("Exercise 3", "count_by_rating", lambda s, t, w: ex.count_by_rating(t.film)),
    Report("Exercise 4", "large_categories",
           lambda s, t, w: ex.large_categories(t.category, t.film_category)),
    Report("Exercise 5", "titles_with_category",
           lambda s, t, w: ex.titles_with_category(t.film, t.film_category, t.category)),
    Report("Exercise 6", "customer_domains", lambda s, t, w: ex.customer_domains(t.rental_customer)),
    Report("Exercise 7", "people_directory", lambda s, t, w: ex.people_directory(t.actor, t.staff)),
    Report("Exercise 8", "length_buckets", lambda s, t, w: ex.length_buckets(t.film)),
    Report("Exercise 9", "above_average_spenders",
           lambda s, t, w: ex.above_average_spenders(t.rental_customer, t.payment)),
    Report("Exercise 10", "above_average_price", lambda s, t, w: ex.above_average_price(t.film)),
    Report("Exercise 11", "rank_in_category",
           lambda s, t, w: ex.rank_in_category(t.film, t.film_category, t.category, t.inventory,
                                               t.rental)),
    Report("Exercise 12", "catalog_by_category",
           lambda s, t, w: ex.catalog_by_category(s, t)),
    Report("Exercise 13", "top_category_revenue",
           lambda s, t, w: ex.top_category_revenue(t.payment, t.rental, t.inventory,
                                                   t.film_category, t.category, _snapshot_path(w))),
    Report("Exercise 14", "most_rented_titles",
           lambda s, t, w: ex.most_rented_titles(t.film, t.inventory, t.rental)),
)


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` to ``path`` (replacing it) and return the number of rows written.

    The count is read back from the written dataset (for Parquet, from the
    file footers), so it is the row count of what is actually stored.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE)
    writer.format(fmt).save(path)
    return read_dataset(df.sparkSession, path, df.schema, fmt).count()


def read_dataset(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "parquet") -> DataFrame:
    """Read back a dataset written by ``write_dataset``."""
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ).csv(path)
    return spark.read.schema(schema).parquet(path)


def label_folder(label: str) -> str:
    return label.replace(" ", "_")


def run_reports(spark: SparkSession, tables: StoreTables, out_dir: str, work_dir: str,
                fmt: str = "parquet", reports: tuple[Report, ...] = REPORTS) -> DataFrame:
    """Compute and write every report in order; write and return the audit table."""
    started = datetime.datetime.now()
    audit = []
    for report in reports:
        t0 = time.perf_counter()
        try:
            df = report.build(spark, tables, work_dir)
            rows = write_dataset(df, f"{out_dir}/{label_folder(report.label)}", fmt)
            audit.append((report.label, rows, round(max(time.perf_counter() - t0, 0.0), 4),
                          "SUCCESS"))
            log.info("[%s] %d row(s) written", report.label, rows)
        except Exception:
            log.exception("[%s] failed", report.label)
            audit.append((report.label, 0, 0.0, "FAILED"))
    table = spark.createDataFrame(audit, AUDIT_SCHEMA)
    table.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/_audit")
    (table.withColumn("run_id", F.lit(uuid.uuid4().hex))
          .withColumn("run_at", F.lit(started.isoformat(sep=" ")).cast("timestamp_ntz"))
          .coalesce(1).write.mode("append").parquet(f"{out_dir}/_audit_history"))
    log.info("run finished: %s", audit_totals(table).first().asDict())
    return spark.read.schema(AUDIT_SCHEMA).parquet(f"{out_dir}/_audit")


def audit_totals(audit: DataFrame) -> DataFrame:
    """Succeeded, failed and all entries of an audit table; per run for the
    audit history (``<out_dir>/_audit_history``), which has ``run_id``."""
    keys = [c for c in ("run_id", "run_at") if c in audit.columns]
    return audit.groupBy(*keys).agg(F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
                                    F.count_if(F.col("status") == "FAILED").alias("failed"),
                                    F.count(F.lit(1)).alias("total"))


MANIFEST_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("columns", T.StringType()),
])


def export_reports(spark: SparkSession, tables: StoreTables, out_dir: str, work_dir: str,
                   fmt: str = "parquet", reports: tuple[Report, ...] = REPORTS) -> DataFrame:
    """Export each report to its own folder and describe what was written.

    Returns one row per label that was written: rows read back from the
    folder and the header (column names in order, joined with ',').
    A failing report is logged and left out; the other labels are written.
    """
    manifest = []
    for report in reports:
        path = f"{out_dir}/{label_folder(report.label)}"
        try:
            df = report.build(spark, tables, work_dir)
            rows = write_dataset(df, path, fmt)
            manifest.append((report.label, rows, ",".join(df.columns)))
        except Exception:
            log.exception("[%s] export failed", report.label)
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


SHEET_WIDTH_CAP = 60


def column_widths(df: DataFrame, cap: int = SHEET_WIDTH_CAP) -> DataFrame:
    """Sheet column widths: ``min(cap, 2 + max(len(name), longest value as text))``.

    One aggregate computes every column's longest text form; NULL has
    length 0 and lengths count Unicode code points.
    """
    aggs = [F.coalesce(F.max(F.length(text_form(f.name, f.dataType))), F.lit(0)).alias(f"_w{i}")
            for i, f in enumerate(df.schema.fields)]
    wide = df.agg(*aggs)
    pairs = ", ".join(
        f"'{f.name.replace(chr(39), chr(39) * 2)}', "
        f"CAST(least({cap}, 2 + greatest({len(f.name)}, `_w{i}`)) AS INT)"
        for i, f in enumerate(df.schema.fields))
    return wide.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (column_name, width)")


FILM_SHEET_COLUMNS = ("film_id", "title", "description", "release_year", "rental_rate", "length",
                      "rating")


def film_column_widths(film: DataFrame) -> DataFrame:
    """Sheet widths of the film columns shown in film sheets."""
    return column_widths(film.select(*FILM_SHEET_COLUMNS))


FILM_COLUMN_WIDTHS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(least(60, 2 + greatest({len(c)}, "
    f"coalesce(max(length(CAST({c} AS VARCHAR))), 0))) AS INTEGER) AS width FROM film"
    for c in FILM_SHEET_COLUMNS)


def number_banded_rows(payment: DataFrame) -> DataFrame:
    """Every payment row numbered from sheet row 2 in payment_id order, even rows banded."""
    numbered = number_rows(payment.select("payment_id"), ["payment_id"], "sheet_row", start=2)
    return numbered.select("sheet_row", "payment_id",
                           (F.col("sheet_row") % 2 == 0).alias("banded"))


NUMBER_BANDED_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY payment_id) + 1 AS sheet_row, payment_id,
       (row_number() OVER (ORDER BY payment_id) + 1) % 2 = 0 AS banded
FROM payment
"""
