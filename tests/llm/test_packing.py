"""Pieces give every document back; cuts are as cheap as the best of all choices."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelframe.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def padding(size, window):
    return 0 if size & (size - 1) == 0 else window - size


def test_cheapest_cuts():
    rng = random.Random(4)
    for _ in range(300):
        window = rng.choice([8, 16])
        places = list(itertools.accumulate([0] + [rng.randint(1, window) for _ in range(rng.randint(1, 9))]))
        penalties = [0] + [rng.choice([0, 1, 4]) for _ in places[1:]]

        def cost(cuts):
            sizes = [places[b] - places[a] for a, b in zip(cuts, cuts[1:])]
            return sum(penalties[i] for i in cuts) + sum(padding(s, window) for s in sizes) if max(sizes) <= window else 1 << 30

        inner = range(1, len(places) - 1)
        best = min(cost([0, *some, len(places) - 1]) for n in range(len(inner) + 1) for some in itertools.combinations(inner, n))
        assert cost(packing.window_cuts(np.array(places), np.array(penalties), window)) == best


@pytest.mark.parametrize("stretch", [1500, 1 << 19])
def test_pieces(spark, stretch):
    rng = random.Random(1)
    # Made-up texts: odd spaces, a special token inside a text, a long one without sentences.
    texts = ["".join(rng.choice(["word", " word", " Some", ". ", "!\n", "  ", "\t ", "é", " <|endoftext|>", "7"]) for _ in range(rng.randint(0, 400)))
             for _ in range(120)] + [None, "", " ", "x" * 9000, "a b " * 4000, "same", "same"]
    docs = spark.createDataFrame([(i if i % 9 else None, text, "mine") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    with open(FILE, "rb") as file:
        rows = packing.pack(docs.repartition(3), file.read(), stretch=stretch).collect()
    tokenizer = Tokenizer.from_file(FILE)
    wanted = sorted((i if i % 9 else -1, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) + (0,)) for i, text in enumerate(texts))
    sequences, found, ids = defaultdict(list), [], []
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        sequences[row.sequence_id].append(row)
        assert row.start == len(ids) and row.length == len(row.ids) // 4 > 0
        ids += np.frombuffer(row.ids, "<u4").tolist()
        if len(ids) == row.doc_tokens:
            found.append((-1 if row.doc_id is None else row.doc_id, tuple(ids)))
            ids = []
    assert not ids and sorted(found) == wanted
    sizes = []
    for pieces in sequences.values():
        assert [p.offset for p in pieces] == [0, *itertools.accumulate(p.length for p in pieces)][:-1]
        sizes.append(sum(p.length for p in pieces))
    assert max(sizes) <= 1024 and sum(padding(s, 1024) for s in sizes) < 0.06 * sum(sizes)


def test_empty_table(spark):
    with open(FILE, "rb") as file:
        assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), file.read()).collect() == []
