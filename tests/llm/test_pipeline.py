"""The pipeline's stages, one after the other, on a small made-up corpus."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_every_decision_takes_effect(spark, tmp_path):
    river = " ".join(f"river{i} stone{i}" for i in range(60))
    test_item = " ".join(f"question{i}" for i in range(12))
    token = "password=" + "h1u2n3t4e5r6" * 2  # made up for the test
    rows = [(1, river, "en", "src0", len(river)), (2, river, "en", "src1", len(river)),
            (3, "12 34", None, None, 5), (4, None, "en", None, None),
            (5, f"stone and {test_item} and river", "en", "src2", 0),
            (6, f"a river of {token} by the stone", "en", "src2", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, test_item)], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[:4] == [{1, 2, 5, 6}, {1, 5, 6}, {1, 6}, {1, 6}]
    assert kept[4] <= {1, 6}
    blanked = spark.read.parquet(f"{tmp_path}/secrets").where("doc_id = 6").first()
    assert blanked.text == "a river of <redacted> by the stone" and blanked.n_chars == len(blanked.text)
