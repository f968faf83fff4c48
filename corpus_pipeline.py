"""From raw documents to a training mix, in five stages.

1. ``language``: drops documents in no language the labelled ones teach.
2. ``near_duplicates``: keeps the document with the smallest id of each group.
3. ``decontamination``: drops documents holding benchmark passages.
4. ``secrets``: blanks out credentials; the documents stay.
5. ``mixture``: repeats or drops documents until sources reach their weights,
   and shuffles.

Each stage reads what the one before wrote, so a lost executor or a failed stage
costs that stage alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, language_id, mixing, secrets, simhash
from marquee.llm.queries import OTHER_WEIGHT, SOURCE_WEIGHTS
from marquee.session import work_path

#: A document stays if some language contains this share of its trigrams.
MIN_LANGUAGE_SCORE = 0.2


def _with_length(documents: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    filters = language_id.learn_filters(docs)
    return language_id.keep_identified(docs, filters, MIN_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.drop_leaks(docs, benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _with_length(secrets.redact_secrets(docs)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, OTHER_WEIGHT)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the ``documents`` in ``sf_dir``.

    The result of each stage is written below the shared work folder, in a new
    folder for every run, and stays there for inspection.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
