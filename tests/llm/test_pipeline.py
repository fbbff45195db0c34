"""Every stage of the pipeline keeps clean documents and acts on the others."""

import random

import corpus_pipeline

RNG = random.Random(8)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, label string"


def prose(n):
    """Made-up words."""
    return " ".join("".join(RNG.choice("aeiouklmnrst") for _ in range(RNG.randint(2, 8))) for _ in range(n))


def test_stages(spark, tmp_path):
    clean = [prose(RNG.randint(60, 200)) for _ in range(30)]
    item, passage, copied = prose(30), prose(70), prose(120)
    texts = dict(enumerate(clean)) | {
        40: None, 41: "", 42: "12 + 30 = 42", 50: copied, 51: copied, 52: copied + " end", 60: f"{prose(60)} {passage} {prose(60)}",
        61: f"{prose(80)} {passage} {prose(50)}", 70: f"{prose(50)} {item} {prose(50)}", 80: "word " * 30000}
    rows = [(i, text, None if i == 3 else "xx", "s", len(text or ""), "mine", None) for i, text in texts.items()]
    unnamed = prose(100)
    rows += [rows[5], rows[5], *[(None, unnamed, "xx", "s", len(unnamed), "mine", None)] * 3]
    spark.createDataFrame(rows, COLUMNS).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        assert spark.read.parquet(path).dtypes == docs.dtypes, name
        docs = spark.read.parquet(path)
        seen[name] = {r.doc_id: r for r in docs.collect()}
        assert all(seen[name][i].text == clean[i] and seen[name][i].kept == "mine" for i in range(30)), name
    assert set(texts) - set(seen["language"]) == {40, 41, 42} and seen["language"][3].lang == "xx"
    assert set(seen["language"]) - set(seen["near copies"]) == {51, 52}
    cut = seen["repeated passages"]
    assert docs.where("doc_id = 5").count() == 1 and [r.text for r in docs.where("doc_id is null").collect()] == [unnamed]
    assert passage[50:-50] not in cut[60].text + cut[61].text and cut[60].n_chars == len(cut[60].text) < len(texts[60])
    assert set(cut) - set(seen["benchmark leaks"]) == {70}

    tokens = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(tokens) == set(seen["benchmark leaks"]) and min(tokens[i] for i in range(30)) > 60


def test_leaks_with_null_and_repeated_ids(spark, tmp_path):
    item, clean = prose(30), prose(90)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, text, "xx", "s", 1, "mine", None) for i, text in [(None, item), (None, clean), (5, f"{prose(40)} {item}"), (5, clean), (6, None)]]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, clean), (5, clean), (6, "")]


def test_no_language_given(spark, tmp_path):
    rows = [(i, text, None, "s", 1, "mine", None) for i, text in enumerate(["some words", "été", "1 + 2", "", None])]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path)).collect()
    assert {(r.doc_id, r.lang) for r in kept} == {(0, "und"), (1, "und")}


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], COLUMNS)
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).collect() == []
