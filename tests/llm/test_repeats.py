"""Removed repeats equal those of a brute-force search over all windows."""

import numpy as np
import pytest

from panelframe.llm import repeats, seed_extend, suffix_index
from tests.llm.brute import corpus, covered


def table(spark, texts):
    return spark.createDataFrame([(i, text, "extra") for i, text in enumerate(texts)],
                                 "doc_id long, text string, anchor string").repartition(5)


def spans_of(marks):
    return sum(b and not a for a, b in zip([False, *marks], marks))


@pytest.mark.parametrize("crowd", [repeats.CROWD, 3])
def test_bytes(spark, crowd):
    texts = corpus()
    data = [(text or "").encode() for text in texts]
    rows = {r.doc_id: r for r in suffix_index.remove_repeats(table(spark, texts), crowd=crowd).collect()}
    assert len(rows) == len(texts)
    for i, (text, marks) in enumerate(zip(data, covered(data, 200))):
        kept = bytes(b for b, gone in zip(text, marks) if not gone)
        assert (bytes(rows[i].kept), rows[i].n_removed, rows[i].n_spans) == (kept, sum(marks), spans_of(marks)), i


@pytest.mark.parametrize("crowd", [repeats.CROWD, 3])
def test_words(spark, crowd):
    texts = corpus(seed=6)
    data = [(text or "").split() for text in texts]
    rows = {r.doc_id: r for r in seed_extend.remove_repeats(table(spark, texts), crowd=crowd).collect()}
    for i, (words, marks) in enumerate(zip(data, covered(data, 35))):
        kept = " ".join(w for w, gone in zip(words, marks) if not gone)
        assert (rows[i].kept, rows[i].n_words, rows[i].n_removed) == (kept, len(words), sum(marks)), i


def test_null_and_repeated_ids(spark):
    text = "made up words for this test " * 3 + " ".join(str(i * i) for i in range(80))
    docs = spark.createDataFrame([(None, text), (None, text), (1, "short"), (1, None), (1, text[:150])], "doc_id long, text string")
    rows = suffix_index.remove_repeats(docs).collect()
    assert sorted(r.n_removed for r in rows) == [0, 0, 0, len(text), len(text)]
    assert sorted(r.n_removed for r in seed_extend.remove_repeats(docs).collect())[-2:] == [len(text.split())] * 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_index.remove_repeats(docs).collect() == [] == seed_extend.remove_repeats(docs).collect()


def test_matching_statistics():
    data = np.frombuffer(b"abracadabra abra banana cadabra", np.uint8)
    text = data.tobytes()
    expected = [max(length for length in range(len(text) - i + 1)
                    if length == 0 or any(text.startswith(text[i:i + length], j) for j in range(len(text)) if j != i))
                for i in range(len(text))]
    assert suffix_index.matching_statistics(data).tolist() == expected


def test_broken_characters_are_dropped(spark):
    docs = spark.createDataFrame([("é".encode()[:1] + b"a",)], "kept binary")
    assert docs.select(suffix_index.clean_text().alias("text")).first().text == "a"
