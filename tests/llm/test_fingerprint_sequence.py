"""Fingerprints in document order against a plain loop."""

from __future__ import annotations

import hashlib

import pytest

from marquee.llm.fingerprints import fingerprint_sequence, piecewise_hash

SCHEMA = "doc_id long, text string, range int, closes string"


def joined(text, following):
    return text + "|" + following


@pytest.mark.parametrize("n", [1, 2, 40])
def test_every_row_meets_the_next(spark, n):
    texts = {7 * i: ["", None, "é" * i, "word " * (i * 37 % 50)][i % 4] for i in range(n)}
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], SCHEMA)
    ids = sorted(texts, reverse=True)
    want = []
    for doc_id, following in zip(ids, ids[1:] + ids[:1]):
        text, other = texts[doc_id] or "", texts[following] or ""
        edited = joined(text, other)
        want.append((doc_id, len(text), piecewise_hash(text), hashlib.sha256(edited.encode()).hexdigest(),
                     piecewise_hash(edited), piecewise_hash(other)))
    assert sorted(map(tuple, fingerprint_sequence(documents, joined).collect()), reverse=True) == want


def test_one_row_for_each_row(spark):
    rows = [(5, "a", 1, "x")] * 3 + [(5, "b", 1, "x"), (None, "c", 1, "x"), (None, "c", 1, "x"), (9, "d", 1, "x")]
    got = fingerprint_sequence(spark.createDataFrame(rows, SCHEMA), joined).collect()
    assert sorted((r.doc_id or 0, r.fingerprint) for r in got) == sorted((i or 0, piecewise_hash(t)) for i, t, *_ in rows)
    assert fingerprint_sequence(spark.createDataFrame([], SCHEMA), joined).collect() == []


def test_thousands_of_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1500")
    try:
        plan = fingerprint_sequence(spark.range(9000).selectExpr("id AS doc_id", "string(id) AS text"), joined)
        got = {r.doc_id: r.next_fingerprint for r in plan.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {i: piecewise_hash(str((i - 1) % 9000)) for i in range(9000)}
