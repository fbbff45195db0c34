"""Quality is recognised in texts that the model did not learn from."""

import os

import numpy as np

from panelframe.llm import quality_model, queries


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").drop("toxic")
    rows = queries.document_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    hit = {label: np.mean([r.predicted == label for r in rows if r.quality == label]) for label in (0, 1)}
    assert hit[1] > 0.98 and hit[0] > 0.9, hit
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_odd_rows(spark):
    # Made-up good and bad texts.
    labelled = [("a calm and useful sentence about trees", 1), ("BUY!! NOW!! BUY!!", 0), (None, 1), ("unlabelled", None)] * 5
    model = quality_model.learn(spark.createDataFrame(labelled, "text string, quality int"))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([None, "", "a useful sentence", "NOW!! BUY!!", "NOW!! " * 50000, "é"])],
                                 "doc_id long, text string, predicted string")
    rows = {r.doc_id: r for r in quality_model.rate(docs, model).collect()}
    assert rows[0].score == rows[1].score
    assert [rows[i].predicted for i in (2, 3, 4)] == [1, 0, 0]
    assert quality_model.rate(docs.limit(0), model).collect() == []


def test_one_class_or_none(spark):
    docs = spark.createDataFrame([("a",)], "text string")
    none = spark.createDataFrame([], "text string, quality int")
    assert quality_model.rate(docs, quality_model.learn(none)).first().score == 0.5
    assert quality_model.rate(docs, quality_model.learn(spark.createDataFrame([("b", 1)], "text string, quality int"))).first().score > 0.99
