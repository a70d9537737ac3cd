"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_near_duplicates_with_repeated_ids(spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(100)) for letter in "abc")
    rows = [(5, a + " more"), (1, a), (1, a), (5, b), (7, c), (7, c), (None, c), (9, None), (10, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (5, b), (7, c), (9, None), (10, "")], key=str)
