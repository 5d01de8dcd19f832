"""Language prediction on documents that were held out from learning."""

import os

from ledgerlake.llm import language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language.document_languages(spark, os.path.join(data_root, "sf0.01"))
    assert found.count() == docs.count()
    rows = found.join(docs, "doc_id").where("held_out AND text IS NOT NULL AND lang IS NOT NULL AND length(text) > 100").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_columns(spark):
    rows = [(i, "the house and the garden " * 3, "en") for i in range(20)] + [(i, "das Haus und der Garten " * 3, "de") for i in range(20, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_on_sample(docs)
    odd = [(1, None), (2, ""), (3, "12 + 3 = 15 !"), (4, "и"), (5, "und der Garten" * 9000), (5, "und der Garten" * 9000)]
    wide = spark.createDataFrame(odd, "doc_id long, text string").selectExpr("*", "1 AS score", "'x' AS lang_pred")
    got = [(r.doc_id, r.lang_pred == "und", r.score > 0.5) for r in language.predict(wide, model).collect()]
    assert sorted(got)[:3] == [(1, True, False), (2, True, False), (3, True, False)]
    assert sorted(got)[3][:2] == (4, False) and sorted(got)[4:] == [(5, False, True)] * 2
    kept = language.keep_recognised(wide, model)
    assert kept.schema == wide.schema and sorted(r.doc_id for r in kept.collect()) == [4, 5, 5]
    unlabelled = language.fit_on_sample(docs.limit(0))
    unnamed = wide.selectExpr("doc_id", "text", "if(doc_id = 4, 'ru', NULL) AS lang")
    languages = lambda model: sorted((r.doc_id, r.lang) for r in language.keep_recognised(unnamed, model).collect())
    assert languages(model) == [(4, "ru"), (5, "de"), (5, "de")] and languages(unlabelled) == [(4, "ru"), (5, None), (5, None)]
    assert {r.lang_pred for r in language.predict(wide, unlabelled).collect()} == {"und"}
