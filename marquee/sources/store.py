"""The nine store extracts with their declared schemas.

Each extract is one Parquet dataset named ``<table>.parquet`` under a root
folder. Reading always applies the declared schema, so a column stored with a
different type fails the read instead of flowing on with a silent cast, and
only the columns a plan uses are read from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_ID = T.LongType()
_TS = T.TimestampNTZType()
_TEXT = T.StringType()

SCHEMAS: dict[str, T.StructType] = {
    "film": _schema(
        ("film_id", _ID), ("title", _TEXT), ("description", _TEXT),
        ("release_year", T.IntegerType()), ("rental_duration", T.ShortType()),
        ("rental_rate", T.DecimalType(4, 2)), ("length", T.IntegerType()),
        ("replacement_cost", T.DecimalType(5, 2)), ("rating", _TEXT),
        ("special_features", T.ArrayType(_TEXT)), ("last_update", _TS),
    ),
    "category": _schema(("category_id", _ID), ("name", _TEXT), ("last_update", _TS)),
    "film_category": _schema(("film_id", _ID), ("category_id", _ID), ("last_update", _TS)),
    "inventory": _schema(
        ("inventory_id", _ID), ("film_id", _ID), ("store_id", T.IntegerType()),
        ("last_update", _TS),
    ),
    "rental": _schema(
        ("rental_id", _ID), ("rental_date", _TS), ("inventory_id", _ID),
        ("customer_id", _ID), ("return_date", _TS), ("staff_id", _ID), ("last_update", _TS),
    ),
    "payment": _schema(
        ("payment_id", _ID), ("customer_id", _ID), ("staff_id", _ID), ("rental_id", _ID),
        ("amount", T.DecimalType(5, 2)), ("payment_date", _TS), ("last_update", _TS),
    ),
    "rental_customer": _schema(
        ("customer_id", _ID), ("store_id", T.IntegerType()), ("first_name", _TEXT),
        ("last_name", _TEXT), ("email", _TEXT), ("active", T.BooleanType()),
        ("create_date", _TS), ("last_update", _TS),
    ),
    "actor": _schema(
        ("actor_id", _ID), ("first_name", _TEXT), ("last_name", _TEXT), ("last_update", _TS),
    ),
    "staff": _schema(
        ("staff_id", _ID), ("first_name", _TEXT), ("last_name", _TEXT), ("email", _TEXT),
        ("store_id", T.IntegerType()), ("active", T.BooleanType()), ("username", _TEXT),
        ("last_update", _TS),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

#: History of the report runs; kept beside the extracts, but not one of them.
REPORT_AUDIT = _schema(("run_id", _ID), ("question", _TEXT), ("rows_returned", _ID),
                       ("execution_time", T.DoubleType()), ("status", _TEXT), ("last_update", _TS))


def table_path(root: str, name: str) -> str:
    """Location of one extract under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one store extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_report_audit(spark: SparkSession, root: str) -> DataFrame:
    """Read the history of the report runs with its declared schema."""
    return spark.read.schema(REPORT_AUDIT).parquet(table_path(root, "report_audit"))


class StoreTables:
    """Lazy access to the nine extracts under one root: ``StoreTables(spark, root).film``.

    Attributes are plain DataFrames; nothing is read until a plan runs.
    ``overrides`` replaces any table with a caller's DataFrame (used for
    cleaned inputs and for small hand-built fixtures).
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: dict[str, DataFrame] | None = None) -> None:
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._given = frozenset(self._frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no DataFrame given for table {name!r}")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "StoreTables":
        """Tables read from the session catalog (``database.table`` or plain names).

        Columns are checked against the declared schema; a missing column or a
        different type fails here, before any job runs.
        """
        frames = {}
        for name, schema in SCHEMAS.items():
            df = spark.table(f"{database}.{name}" if database else name)
            have = {f.name: f.dataType for f in df.schema.fields}
            for field in schema.fields:
                if have.get(field.name) != field.dataType:
                    raise ValueError(f"{name}.{field.name}: expected {field.dataType.simpleString()}")
            frames[name] = df.select(*schema.fieldNames())
        return cls(spark, None, frames)

    def relation(self, name: str) -> str:
        """What SQL text may name to read the table as stored at that time.

        A stored extract is named by its path. A table given as a DataFrame is
        registered as a temporary view and named by that.
        """
        if self.root is not None and name not in self._given:
            return f"parquet.`{table_path(self.root, name)}`"
        view = f"given_{name}"
        self.table(name).createOrReplaceTempView(view)
        return view

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def register(self, names: tuple[str, ...] = TABLES) -> None:
        """Register tables as temporary views under their own names, for SQL."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)
