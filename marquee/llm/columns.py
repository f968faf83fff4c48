"""Columns computed from a text column by Python, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def unused_name(documents: DataFrame, name: str) -> str:
    """``name``, or the first longer one that no column of ``documents`` has."""
    taken = {column.lower() for column in documents.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_struct(prepare: Callable[[], Callable[[str], tuple]], fields: str):
    """A column function from text to a struct of ``fields`` (a DDL string).

    ``prepare`` runs once per task and returns the function for one text, so
    a model is built once and not per batch. Null texts arrive as empty ones.
    The function counts as non-deterministic only to stop the planner from
    evaluating it again in every filter and projection that reads the struct.
    """
    schema = StructType.fromDDL(fields)
    arrow_type, names = to_arrow_type(schema), schema.fieldNames()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = prepare()
        for batch in batches:
            rows = [dict(zip(names, one(text.as_py() or ""))) for text in batch]
            yield pa.array(rows, type=arrow_type)

    return F.arrow_udf(run, returnType=schema).asNondeterministic()
