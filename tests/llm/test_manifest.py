"""Roots, proofs and verdicts equal a plain Python version of the tree."""

import hashlib
import random

import pytest

from panelframe.llm.queries import verified_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, path string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row[0], row[3], row[2], row[4], text)
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top of a list of nodes and each node's siblings (left, right) on the way."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for k, i in enumerate(at):
            paths[k].append(("".join(runs[i // 8][:i % 8]), "".join(runs[i // 8][i % 8 + 1:])))
            at[k] = i // 8
        nodes = [sha(*run) for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = {g: climb([leaf(r, r[1]) for r in groups[g]]) for g in names}
    root, tops = climb([below[g][0] for g in names])
    out = []
    for g, top in zip(names, tops):
        for row, path in zip(groups[g], below[g][1]):
            node = leaf(row, row[5])
            for left, right in path + top:
                node = sha(left, node, right)
            out.append((row[0], leaf(row, row[1]), below[g][0], root, sha(*(x for step in path + top for x in step)), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 1}, {"b": 65, "a": 9, "é": 8, None: 1, "": 130, "z": 520}, {str(i): 1 + i % 3 for i in range(70)}])
def test_proofs(spark, sizes):
    rng, rows = random.Random(3), []
    for lang, size in sizes.items():
        for _ in range(size):
            text = rng.choice([None, "", "É x", "Made up for this test " * rng.randint(1, 9)])
            received = text if rng.random() < 0.7 else (text or "") + "!"
            rows.append((len(rows), text, lang, rng.choice([None, "s", ""]), rng.choice([None, 7]), received, "mine"))
    rng.shuffle(rows)
    if len(rows) > 100:
        rows += [rows[0], rows[0], (None, *rows[1][1:]), (None, *rows[1][1:])]
    found = verified_documents(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_empty_table(spark):
    assert verified_documents(spark.createDataFrame([], SCHEMA)).collect() == []
