"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_null_and_repeated_ids_lose_no_text(spark):
    # Made up for the test: ids that are missing or stand for several texts.
    rows = [(1, "the cat sat", "en"), (1, "el gato duerme", "es"), (1, "the cat sat", "en"), (2, "a dog", "en"),
            (None, "no id here", "en"), (None, "sin nombre", None), (3, "123", "en"), (4, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labelled = corpus_pipeline.identify_language(spark, docs, "")
    found = corpus_pipeline.join_near_copies(spark, labelled, "").collect()
    assert sorted(r.text for r in found) == sorted({t for _, t, _ in rows if t not in ("123", None)})
    assert len({r.doc_id for r in found}) == len(found)
    assert {1, 2} < {r.doc_id for r in found}
    assert all(r.lang for r in found)
