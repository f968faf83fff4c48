"""Keep the revenue per category name current without summing all payments again.

A change is a row with a sign: an insert is ``change`` +1, a delete -1, an update both.
Signed rows pass through joins like others, their signs multiplied, so the effect of a
batch on the totals per film is a sum over the changed rows and what they join with:

    new payments x old rentals x old copies
    + all payments x changed rentals x old copies
    + all payments x all rentals x changed copies

Only payments that a change reaches are read into these sums. Categories and their
links then meet one row per film.

Totals are kept as versions side by side. A batch counts once its name is in the log
together with the version that includes it, so a stop at any point loses nothing, and a
batch that is applied again changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.derived import publish_version
from marquee.plans.revenue import MONEY

#: Tables whose changes reach the totals, with the columns that matter.
COLUMNS = {
    "payment": ["rental_id", "amount"],
    "rental": ["rental_id", "inventory_id"],
    "inventory": ["inventory_id", "film_id"],
    "film_category": ["film_id", "category_id"],
    "category": ["category_id", "name"],
}

_FILMS = "film_id long, paths long, known long, amount decimal(38,2)"
_LOG = "batch string, version long"


def signed(df: DataFrame, name: str) -> DataFrame:
    """The columns of table ``name`` that matter and ``change``, +1 for plain rows."""
    change = F.col("change") if "change" in df.columns else F.lit(1)
    return df.select(*COLUMNS[name], change.cast("long").alias("change"))


def _joined(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return (left.join(right.withColumnRenamed("change", "_other"), key)
            .withColumn("change", F.col("change") * F.col("_other")).drop("_other"))


def _film_totals(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """``(film_id, paths, known, amount)``: signed sums over payment, rental and copy, added
    up per copy before the copies are joined."""
    known = F.col("amount").isNotNull().cast("long")
    per_copy = (_joined(payment, rental, "rental_id").groupBy("inventory_id")
                .agg(F.sum("change").alias("paths"), F.sum(F.col("change") * known).alias("known"),
                     F.sum(F.col("change") * F.coalesce("amount", F.lit(0))).alias("amount")))
    return (per_copy.join(inventory, "inventory_id").groupBy("film_id")
            .agg(*[F.sum(F.col("change") * F.col(c)).alias(c) for c in ("paths", "known", "amount")]))


def _effect(before: Mapping[str, DataFrame], changes: Mapping[str, DataFrame]) -> DataFrame:
    """What the changes add to the totals per film. ``changes`` has only changed tables."""
    after = {name: before[name].unionByName(changes[name]) if name in changes else before[name] for name in before}
    parts = []
    if "payment" in changes:
        parts.append(_film_totals(changes["payment"], before["rental"], before["inventory"]))
    if "rental" in changes:
        parts.append(_film_totals(after["payment"], changes["rental"], before["inventory"]))
    if "inventory" in changes:
        # Only rentals of changed copies, and through them only their payments.
        rentals = after["rental"].join(changes["inventory"].select("inventory_id").distinct(),
                                       "inventory_id", "left_semi").select("rental_id", "inventory_id", "change")
        parts.append(_film_totals(after["payment"], rentals, changes["inventory"]))
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    return total


def _log(spark: SparkSession, base: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG).parquet(f"{base}/log")
    except AnalysisException:
        return spark.createDataFrame([], _LOG)


def _publish(films: DataFrame, tables: Mapping[str, DataFrame], name: str, base: str) -> DataFrame:
    links = _joined(tables["film_category"], tables["category"], "category_id").select("film_id", "name", "change")
    by_name = (films.join(links, "film_id").groupBy(F.col("name").alias("category"))
               .agg(*[F.sum(F.col("change") * F.col(c)).alias(c) for c in ("paths", "known", "amount")]))
    revenue = F.when(F.col("known") > 0, F.col("amount")).cast(MONEY)
    return publish_version(by_name.where("paths > 0").select(revenue.alias("revenue"), "category"),
                           name, f"{base}/snapshot")


def apply_changes(spark: SparkSession, batch: str, before: Mapping[str, DataFrame],
                  changes: Mapping[str, DataFrame], name: str, base: str) -> DataFrame:
    """Bring the snapshot table ``name`` up to date with one batch of changes; return it.

    ``before`` has the five tables as they were, ``changes`` the signed rows of those that
    changed. The first call needs no changes and sums everything once. State lies at
    ``base``. A ``batch`` that the log already names is not applied again.
    """
    log = _log(spark, base)
    version = log.agg(F.max("version")).first()[0]
    if log.where(F.col("batch") == batch).first() is not None:
        return spark.table(name)
    before = {table: signed(before[table], table) for table in COLUMNS}
    changes = {table: signed(rows, table) for table, rows in changes.items()}
    current = {table: rows.unionByName(changes[table]) if table in changes else rows for table, rows in before.items()}
    if version is None:
        films = _film_totals(current["payment"], current["rental"], current["inventory"])
    else:
        films = spark.read.schema(_FILMS).parquet(f"{base}/films/v={version}")
        if set(changes) & {"payment", "rental", "inventory"}:
            films = (films.unionByName(_effect(before, changes)).groupBy("film_id")
                     .agg(*[F.sum(c).alias(c) for c in ("paths", "known", "amount")]))
    new = (version or 0) + 1
    (films.where("paths <> 0 OR known <> 0 OR amount <> 0")
     .select("film_id", "paths", "known", F.col("amount").cast("decimal(38,2)").alias("amount"))
     .write.mode("overwrite").parquet(f"{base}/films/v={new}"))
    stored = spark.read.schema(_FILMS).parquet(f"{base}/films/v={new}")
    snapshot = _publish(stored, current, name, base)
    spark.createDataFrame([(batch, new)], _LOG).write.mode("append").parquet(f"{base}/log")
    return snapshot
