"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline


def test_texts_that_share_an_id_are_documents_each(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(1, one, "x"), (2, one, "x"), (2, two, "x"), (2, three, "y"), (3, four, "x"), (3, four, "x"), (4, None, "x"), (None, one, "x"), (None, one, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    expected = [(1, one, "x"), (2, two, "x"), (2, three, "y"), (3, four, "x"), (4, None, "x"), (None, one, "x"), (None, one, "x")]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(expected, key=str)


def test_the_toxicity_model_stays_out_of_the_calling_process(spark, tmp_path, monkeypatch):
    def refuse(*_):
        raise AssertionError("the model passed through the calling process")

    # Texts made up for the test.
    rows = [(i, ("fine words here " * 9) + ("blockhead" if i % 2 else "friend"), i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs.select("doc_id", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", refuse)
    left = corpus_pipeline.without_toxic(spark, docs.select("doc_id", "text"), str(tmp_path))
    monkeypatch.undo()
    assert sorted(r.doc_id for r in left.collect()) == list(range(0, 60, 2))
