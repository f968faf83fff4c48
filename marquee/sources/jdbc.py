"""Parallel reads from a relational database over JDBC.

Connection settings come from configuration, never from code: a mapping
such as ``os.environ`` or the Spark configuration, with keys ``url``,
``user``, ``password`` (and optionally ``driver``) under a prefix.
The read is split on a numeric column into ranges, one concurrent
connection per range; Spark's range predicates put every row in exactly one
range (NULL keys go with the first).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSettings:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None

    @classmethod
    def from_config(cls, config: Mapping[str, str], prefix: str = "MARQUEE_JDBC_") -> "JdbcSettings":
        """Settings from ``<prefix>URL``, ``<prefix>USER``, ``<prefix>PASSWORD``, ``<prefix>DRIVER``."""
        url = config.get(f"{prefix}URL")
        if not url:
            raise KeyError(f"{prefix}URL is not configured")
        return cls(url, config.get(f"{prefix}USER"), config.get(f"{prefix}PASSWORD"),
                   config.get(f"{prefix}DRIVER"))

    def properties(self) -> dict[str, str]:
        props = {}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props


def read_table_jdbc(spark: SparkSession, settings: JdbcSettings, table: str, split_column: str,
                    partitions: int = 8, schema: str | None = None) -> DataFrame:
    """Read ``table`` with ``partitions`` concurrent range queries on ``split_column``.

    The range bounds come from one small ``min``/``max`` query. ``schema``
    (a DDL string such as ``"amount DECIMAL(5,2)"``) pins column types.
    """
    props = settings.properties()
    bounds = spark.read.jdbc(
        settings.url,
        f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds",
        properties=props).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        lo = hi = 0
    if schema:
        props = {**props, "customSchema": schema}
    return spark.read.jdbc(settings.url, table, column=split_column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=partitions, properties=props)
