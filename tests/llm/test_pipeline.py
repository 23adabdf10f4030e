"""Stages of the corpus pipeline on small built documents."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def document(doc_id: int | None, text: str, lang: str | None = "aa") -> tuple:
    return doc_id, text, lang, "s", len(text)


def test_one_copy_of_a_repeated_document_keeps_its_text(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcde"]
    a, b, c, d, e = texts
    rows = [document(*x) for x in ((1, a), (1, a), (None, b), (2, b), (None, c), (None, c), (3, d), (3, e))]
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    for stage in (pipeline.drop_near_duplicates, pipeline.cut_repeated_passages):
        docs = stage(spark, docs, "")
    got = sorted((r.text, r.doc_id, r.n_chars) for r in docs.collect())
    assert got == [(t, i, len(t)) for t, i in zip(texts, (1, 2, None, 3, 3))]


def test_languages_are_filled_in_and_corrected_where_the_text_is_clear(spark):
    sounds = {"aa": "kato mika toka", "bb": "schung erung lisch"}
    rows = [document(i, f"{text} " * 20, lang) for lang, text in sounds.items() for i in range(50)]
    a, b = (f"{text} " * 20 for text in sounds.values())
    # q is in no text of a known language, so it tells nothing.
    rows += [document(100, a, "bb"), document(101, b, None), document(102, "q", None), document(103, "12 %", "aa")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    got = {r.doc_id: r.lang for r in pipeline.keep_known_languages(spark, docs, "").where("doc_id >= 100").collect()}
    assert got == {100: "aa", 101: "bb", 102: None}


def test_each_stage_is_computed_once(spark, tmp_path, monkeypatch):
    spark.createDataFrame([document(1, "a")], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    new = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    stages = [("first", lambda s, docs, d: docs.withColumn("text", new())), ("last", lambda s, docs, d: docs)]
    monkeypatch.setattr(pipeline, "STAGES", stages)
    result = pipeline.run(spark, str(tmp_path))
    assert result.collect() == result.collect()
