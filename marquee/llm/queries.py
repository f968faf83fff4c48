"""The corpus operators applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (decontamination, html_text, language_id, minhash, mixing, secrets, simhash, source_audit,
                         token_counts, toxicity)

#: Share of the training mix for named sources; all others together get the rest.
SOURCE_WEIGHTS = {"src0": 0.2, "src1": 0.1, "src2": 0.1}
OTHER_WEIGHT = 0.6


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold number of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.scan_secrets(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 2 of 4 is held out from learning."""
    documents, held_out = _table(spark, folder, "documents"), _fold(4) == 2
    model = toxicity.learn_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    return (toxicity.score_toxicity(documents, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in every document, by the pieces of the model file in $TOKENIZER_DIR."""
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, folder, "documents"), pieces)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed to ``SOURCE_WEIGHTS`` and shuffled."""
    return mixing.mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS, OTHER_WEIGHT)


def language_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; fold 0 of 5 is held out from learning."""
    documents = _table(spark, folder, "documents")
    held_out = _fold(5) == 0
    filters = language_id.learn_filters(documents.where(~held_out))
    return (language_id.identify_languages(documents, filters)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.find_leaks(_table(spark, folder, "documents"),
                                      _table(spark, folder, "benchmark"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and in which."""
    return source_audit.audit_sources(_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word runs share 85 % of their union."""
    return minhash.near_duplicates(_table(spark, folder, "documents"), percent=85)
