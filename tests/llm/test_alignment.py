"""Groups and links of tokens equal those found by walking over both token lists; so do their counts."""

import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from panelframe.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walk(text, first, second):
    """Tokens of both tokenizers, groups as text and linked ids."""
    a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    if not text or "▁" in text:  # the second tokenizer writes this sign as a space
        return 0, 0, "", []
    sizes_a = [len(first.decode([i]).encode()) if "�" not in first.decode([i]) else len(first.id_to_token(i)) for i in a.ids]
    sizes_b = [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]
    groups, links, i, j, at_a, at_b, begin = [], [], 0, 0, 0, 0, (0, 0)
    while i < len(a.ids) or j < len(b):
        if at_a <= at_b:
            at_a, i = at_a + sizes_a[i], i + 1
        else:
            at_b, j = at_b + sizes_b[j], j + 1
        if at_a == at_b:
            groups.append(",".join(map(str, a.ids[begin[0]:i])) + "|" + ",".join(map(str, b[begin[1]:j])))
            links.append((a.ids[i - 1], b[j - 1]))
            begin = i, j
    return len(a.ids), len(b), ";".join(groups), links


def test_alignment(spark):
    rng = random.Random(5)
    # Made-up texts with odd spaces, special tokens' names, other scripts and control signs.
    signs = ["a", "bc", "The", " ", " ", " ", "  ", "\n", "\t ", "é", "<|endoftext|>", "</s>", "▁", "\x85", "　", "12", "!", "'s", "漢字", "\x00", "🙂"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 14))) for _ in range(1500)]
    texts += [None, "", " ", "the same " * 3000, "x" * 5000, "the same", "the same"]
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    wanted = [walk(text or "", first, second) for text in texts]
    counts = Counter(link for *_, links in wanted for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)

    docs = spark.createDataFrame([(i, text, "mine") for i, text in enumerate(texts)], "doc_id long, text string, a string").repartition(5)
    files = [open(name, "rb").read() for name in FILES]
    rows = alignment.score(alignment.align(docs, *files)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_a, n_b, groups, links = wanted[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.groups, row.a) == (n_a, n_b, len(links), groups, "mine"), texts[row.doc_id]
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)


def test_empty_table(spark):
    files = [open(name, "rb").read() for name in FILES]
    assert alignment.score(alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)).collect() == []
