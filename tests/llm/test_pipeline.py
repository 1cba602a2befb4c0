"""Stages of the corpus pipeline on small tables with odd rows."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, text, lang in rows], SCHEMA)


def test_documents_stay_if_no_language_is_named(spark):
    docs = documents(spark, [(1, "The first text.", None), (2, "Ein zweiter Text.", None), (3, "12 + 3", None), (4, None, None)])
    found = corpus_pipeline.keep_identified(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in found} == {(1, None), (2, None)}


def test_missing_language_is_filled_in(spark):
    docs = documents(spark, [(1, "The first text.", "en"), (2, "Another one.", None), (3, "12 + 3", "en")])
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.keep_identified(spark, docs, "").collect()} == {(1, "en"), (2, "en")}


def test_null_and_repeated_ids_lose_no_text(spark):
    alone, other, third = "one two three four five six", "red green blue black white grey", "north south east west up down"
    docs = documents(spark, [(None, alone, "en"), (7, other, "en"), (7, third, "en"), (9, other, "en"), (3, third, "en"), (None, third, "en")]).repartition(3)
    found = corpus_pipeline.keep_distinct(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in found) == [(third, 3), (alone, None), (other, 7)]


def test_document_named_with_another_language_goes(spark, monkeypatch):
    # made-up answers of the network: (language, how sure) by document
    heard = {1: ("en", 0.99), 2: ("de", 0.95), 3: ("de", 0.5), 4: ("de", 0.95), 5: ("und", 0.95)}
    answers = spark.createDataFrame([(i, *a) for i, a in heard.items()], "doc_id long, lang_pred string, score double")
    monkeypatch.setattr(corpus_pipeline.language, "train_language", lambda docs: None)
    monkeypatch.setattr(corpus_pipeline.language, "identify_language", lambda docs, model, keep: docs.join(answers, "doc_id"))
    docs = documents(spark, [(i, "Some text.", None if i == 4 else "en") for i in heard])
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_identified(spark, docs, "").collect()}
    assert found == {1: "en", 3: "en", 4: "de", 5: "en"}
