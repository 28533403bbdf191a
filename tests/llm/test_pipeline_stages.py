"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    text, other = "one two three four five six seven", "an entirely different text about other things"
    rows = [(None, text), (None, text), (1, text), (1, text), (2, text.upper()), (3, other), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "extra") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, component_id string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"] or "").lower() for r in kept.collect()) == ["", other, text]
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").isEmpty()
