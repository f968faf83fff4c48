"""Derived relations: live views, durable snapshots and session tables.

* A **live view** is a named temporary view defined by SQL text over named
  tables. Spark re-resolves the names on every read, so a read after a base
  table changes sees the change.
* A **snapshot** is a table written to durable storage and registered under a
  name. Reads see the rows as of the last rebuild. A rebuild drops the table
  and rewrites it in full; the rewrite is not atomic, so readers must not run
  during a rebuild.
* A **published version** is written beside the earlier ones and checked before
  the table's name moves to it, so readers always find a whole table. Earlier
  versions stay for readers that still use them.
* A **session table** is a result saved to the shared checkpoint folder
  (lineage cut, survives executor loss) and registered as a temporary view
  for the rest of the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def create_live_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Define or replace the temporary view ``name`` as ``select_sql``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {select_sql}")
    return spark.table(name)


def rebuild_snapshot(df: DataFrame, name: str, path: str) -> DataFrame:
    """Drop the snapshot table ``name`` if present and write ``df`` to ``path`` as it.

    The path is given on every rebuild so the table never moves to the
    warehouse folder. Returns a DataFrame reading the new snapshot.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def publish_version(df: DataFrame, name: str, folder: str, rows: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder below ``folder`` and point table ``name`` at it.

    With ``rows``, a version of another length is not published: the table keeps
    its rows and the job fails.
    """
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    written = spark.read.parquet(path).count()
    if rows is not None and written != rows:
        raise ValueError(f"{name}: {written} rows written to {path}, expected {rows}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{path}'")
    return spark.read.parquet(path)


def session_table(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` to the checkpoint folder and register it as view ``name``.

    Later reads use the saved rows, not a re-run of the plan. An existing
    view of that name is replaced, so a job can run twice in one session.
    """
    saved = df.checkpoint(eager=True)
    saved.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
