"""Ingest the nine raw extracts into clean tables plus per-table quarantine.

A row is rejected when its first column (the table's id) is NULL, or when it
repeats another row exactly (NULLs equal); of a group of identical rows one
copy is kept. Everything else is written unchanged, odd values included.
Rejected rows go to ``quarantine/<table>`` with a ``reject_reason``.

Each table is grouped once on all its columns (one shuffle, with map-side
combining of repeats) and the grouped rows are checkpointed, so the clean and
the quarantine write read the same, already computed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.store import SCHEMAS, TABLES, table_path

COUNTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()), T.StructField("rows_rejected", T.LongType()),
])


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail when a declared column is missing or stored with another type.

    Reads only the file footers.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise ValueError(f"{path}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise ValueError(f"{path}: column {field.name} is {stored[field.name].simpleString()}, "
                             f"declared {field.dataType.simpleString()}")


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rejected rows with ``reject_reason``) of one extract."""
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).checkpoint(eager=True)
    key = F.col(cols[0])
    kept = grouped.where(key.isNotNull()).select(*cols)
    null_key = (grouped.where(key.isNull())
                .select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_c"))
                .select(*cols, F.lit("null_key").alias("reject_reason")))
    repeats = (grouped.where(key.isNotNull() & (F.col("_copies") > 1))
               .select(*cols, F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_c"))
               .select(*cols, F.lit("duplicate").alias("reject_reason")))
    return kept, null_key.unionByName(repeats)


# Join key each clean table is bucketed on when written to a catalog: facts on
# the keys they are joined on, so payments meet rentals without a shuffle.
BUCKET_KEYS = {
    "payment": "rental_id", "rental": "rental_id", "inventory": "inventory_id",
    "film": "film_id", "film_category": "film_id", "rental_customer": "customer_id",
}


def _write(df: DataFrame, path: str) -> int:
    """Write ``df`` to ``path`` and return the stored row count (from the file footers)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def _save_table(df: DataFrame, name: str, database: str, path: str,
                buckets: int | None) -> int:
    """Save ``df`` as catalog table ``database.name`` at ``path``, bucketed when asked."""
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    key = BUCKET_KEYS.get(name)
    if buckets and key:
        writer = writer.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(f"{database}.{name}")
    return df.sparkSession.table(f"{database}.{name}").count()


def ingest_store_tables(spark: SparkSession, root: str, out_dir: str,
                        names: tuple[str, ...] = TABLES, database: str | None = None,
                        buckets: int | None = None) -> DataFrame:
    """Load, check and clean every extract; write ``clean/`` and ``quarantine/``.

    Returns one row per table: rows read, written and rejected. Reruns on the
    same extracts overwrite with the same tables. With ``database``, the clean
    tables are also registered in that catalog database (read them with
    ``StoreTables.from_catalog``); with ``buckets`` as well, the large tables
    are bucketed on their join keys (``BUCKET_KEYS``), so later joins on those
    keys need no shuffle. Use the session's ``spark.sql.shuffle.partitions``
    as the bucket count: Spark then also drops the repartitioning the payment
    path asks for, since the buckets already provide it.
    """
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{out_dir}/catalog'")
    counts = []
    for name in names:
        path = table_path(root, name)
        check_schema(spark, path, SCHEMAS[name])
        kept, rejected = split_rejects(spark.read.schema(SCHEMAS[name]).parquet(path))
        if database:
            written = _save_table(kept, name, database, f"{out_dir}/clean/{name}", buckets)
        else:
            written = _write(kept, f"{out_dir}/clean/{name}")
        dropped = _write(rejected, f"{out_dir}/quarantine/{name}")
        read = spark.read.parquet(path).count()
        if read != written + dropped:
            raise ValueError(f"{path}: {read} rows read, but {written} written and {dropped} rejected")
        counts.append((name, read, written, dropped))
    return spark.createDataFrame(counts, COUNTS_SCHEMA)
