"""Run SELECT text over the registered store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import StoreTables

# A statement over the registered tables: film links per category name, most first.
DEFAULT_STATEMENT = """
SELECT c.name AS category, count(fc.film_id) AS film_count
FROM category c JOIN film_category fc ON c.category_id = fc.category_id
GROUP BY c.name ORDER BY film_count DESC
"""


def run_sql_text(spark: SparkSession, tables: StoreTables, statement: str,
                 args: dict | None = None) -> DataFrame:
    """Register the store tables under their names and run ``statement``.

    ``args`` binds named parameters (``:name`` markers) instead of pasting
    values into the text.
    """
    tables.register()
    return spark.sql(statement, args=args or None)
