"""Languages are recognised in texts that the network did not learn from."""

import os

import numpy as np

from panelframe.llm import language, queries


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = queries.document_languages(spark, folder).where("held_out").join(docs, "doc_id").collect()
    long = [r.lang_pred == r.lang for r in rows if len(r.text) >= 100]
    assert len(long) > 100 and np.mean(long) > 0.97
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.93
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    # Made-up texts in two "languages" that differ in their letters.
    labelled = [(f"{a}{b} {b}{a} " * 30, lang) for a, b, lang in [("ka", "to", "x"), ("ko", "ta", "x"), ("lé", "mü", "y"), ("lü", "mé", "y")]]
    docs = [(i, text, "s") for i, text in enumerate([None, "", "12 !?", "kato", "lémü " * 20000, "kato", "x\0y"])]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string")
    network = language.learn(spark.createDataFrame(labelled + [(None, "x"), ("ka", None)], "text string, lang string"))
    rows = {r.doc_id: r for r in language.identify(frame, network).collect()}
    assert [rows[i].lang_pred for i in range(6)] == ["und", "und", "und", "x", "y", "x"]
    assert rows[3].score == rows[5].score and rows[0].score == 0
    assert language.identify(frame.limit(0), network).collect() == []


def test_nothing_to_learn_from(spark):
    network = language.learn(spark.createDataFrame([("a", None)], "text string, lang string"))
    assert language.identify(spark.createDataFrame([("a",)], "text string"), network).first().lang_pred == "und"
