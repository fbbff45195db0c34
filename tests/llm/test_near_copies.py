"""Groups of near copies equal those found by comparing all pairs of documents."""

import random

import numpy as np
import pyarrow as pa

from panelframe.llm import near_copies
from panelframe.llm.components import components


def sets_of(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(texts, percent):
    sets, root = [sets_of(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(texts))]


def near_texts(rng, groups=25, crowd=150):
    """Made-up texts in groups of edited copies, one group large, and odd rows."""
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 5)))
    texts = []
    for g in range(groups):
        base = [word() for _ in range(rng.randint(3, 200))]
        for _ in range(crowd if g == 0 else rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 60)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    rng.shuffle(texts)
    return texts + [None, "", "\t ", "one", "One", "two words", "two words", "é É", "é É"]


def test_groups(spark):
    texts = near_texts(random.Random(2))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    for percent in (85, 80):
        rows = {r.doc_id: r for r in near_copies.groups(docs, percent).collect()}
        expected = brute(texts, percent)
        assert [rows[i].component_id for i in range(len(texts))] == expected
        assert [rows[i].n_shingles for i in range(len(texts))] == [len(sets_of(t)) for t in texts]
        assert all(rows[i].kept == (i == expected[i]) for i in range(len(texts)))


def test_original_with_many_copies(spark):
    # Made-up copies, each edited in its own places: near the original, but not near each other.
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    base = [word() for _ in range(300)]
    texts = [" ".join(base)]
    for _ in range(1000):
        copy = list(base)
        for at in rng.sample(range(5, 295, 10), 4):
            copy[at + rng.randrange(5)] = word()
        texts.append(" ".join(copy))
    rows = near_copies.groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 87).collect()
    expected = brute(texts, 87)
    assert expected == [0] * len(texts)
    assert [r.component_id for r in sorted(rows)] == expected


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (9, None)], "doc_id long, text string")
    rows = near_copies.groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows) == [(0, 7), (7, 7), (7, 7), (9, 9)]


def test_empty_table(spark):
    assert near_copies.groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components(spark):
    path = [(i, i + 1) for i in range(0, 40)] + [(50, 51), (51, 50), (60, 60)]
    rows = components(spark.createDataFrame(path, "u long, v long")).collect()
    assert {r.node: r.root for r in rows} == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def test_one_region_over_many_blocks(spark, monkeypatch):
    # The same kind of copies, with a block smaller than their region.
    monkeypatch.setattr(near_copies, "BLOCK", 50)
    signatures = np.random.default_rng(1).integers(0, 2**16, (1, near_copies.ELEMENTS), dtype=np.uint16).repeat(400, axis=0)
    rng = np.random.default_rng(2)
    for row in signatures[1:]:
        row[rng.choice(near_copies.ELEMENTS, 9, replace=False)] = rng.integers(0, 2**16, 9)
    batch = pa.RecordBatch.from_arrays([pa.array([s.tobytes() for s in signatures]), pa.array(np.arange(400))], ["signature", "node"])
    labels = pa.Table.from_batches(near_copies._orders([batch])).sort_by("label").to_batches(max_chunksize=20)
    rows = pa.Table.from_batches(near_copies._candidates(50)(labels)).to_pylist()
    compared = {(r["u"], r["v"]) for r in rows if r["v"] is not None}
    assert len(compared) < 400 * 40
    centres = [r["u"] for r in rows if r["v"] is None]
    assert len(centres) > 16 and 0 in centres


def test_candidates_grow_with_the_documents():
    # Made-up signatures that agree in about half of their elements: crowded regions without a near copy.
    rng, found = np.random.default_rng(3), []
    for size in (400, 800, 1600):
        signatures = np.where(rng.random((size, near_copies.ELEMENTS)) < 0.72, np.uint16(7), rng.integers(0, 2**16, (size, near_copies.ELEMENTS), dtype=np.uint16))
        batch = pa.RecordBatch.from_arrays([pa.array([s.tobytes() for s in signatures]), pa.array(np.arange(size))], ["signature", "node"])
        labels = pa.Table.from_batches(near_copies._orders([batch])).sort_by("label").to_batches()
        found.append(sum(r.num_rows for r in near_copies._candidates(0)(labels)))
    assert found[2] < 5 * found[0] and found[2] < 1600 * 16 * 8
