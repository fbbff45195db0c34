"""Counts within texts equal a plain Python version; boilerplate is found across documents."""

import random
import re
from collections import Counter

from panelframe.llm import line_rules
from tests.llm.brute import corpus, covered


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, sum(covered([words], 3)[0]))


def test_counts(spark):
    texts = corpus(seed=9) + ["a b c a b c a", "# | <x>\n\n# | <x>\n é", " a  b c\na b c ", "　x \x85 y\x1cz", "w w w"]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, line string")
    for row in line_rules.judge(docs).collect():
        n = counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == n, texts[row.doc_id]
        assert row.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])


def test_boilerplate(spark):
    rng = random.Random(1)
    line = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    menu = [line(20) for _ in range(5)]
    docs = [(i, "a" if i % 2 else None, line(60) + "\n" + menu[0].upper()) for i in range(80)]  # one common line does no harm
    docs += [(100 + i, "a", "\n".join(menu) + "\n" + line(6)) for i in range(20)]  # little else
    docs += [(200 + i, "b", "\n".join(menu)) for i in range(60)]  # copies of one text on a host of their own
    rows = {r.doc_id: r for r in line_rules.judge(spark.createDataFrame(docs + docs[:1], "doc_id long, source string, text string"), least=10).collect()}
    assert all(rows[i].kept and rows[i].n_boilerplate_words == 20 for i in range(80))
    assert not any(rows[100 + i].kept for i in range(20))
    assert all(rows[200 + i].kept for i in range(60))


def test_clean_texts(spark):
    # Made-up pages: hosts share some lines, in other case and with other numbers.
    rng = random.Random(2)
    line = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    common = [line(rng.randint(1, 30)) + f" {i}" for i in range(12)]
    docs = []
    for i in range(300):
        lines = [rng.choice(common).upper() if rng.random() < 0.4 else line(rng.randint(0, 25)) for _ in range(rng.randint(1, 9))]
        docs.append((i, rng.choice(["a", "b", None]), "\n".join(lines) + rng.choice(["", "\n"])))
    form = lambda x: re.sub("[1-9]", "0", " ".join(x.lower().split()))
    hosts = {}
    for _, host, text in docs:
        hosts.setdefault(host, set()).add(text)
    counts = {host: Counter(x for text in texts for x in set(map(form, text.split("\n")))) for host, texts in hosts.items()}
    rows = line_rules.judge(spark.createDataFrame(docs, "doc_id long, source string, text string"), share=0.1, least=5).collect()
    removed = 0
    for row in rows:
        _, host, text = docs[row.doc_id]
        kept = [x for x in text.split("\n") if not form(x) or counts[host][form(x)] <= max(5, 0.1 * len(hosts[host]))]
        left = len(" ".join(kept).split())
        assert row.clean_text == "\n".join(kept)
        assert row.n_words - row.n_boilerplate_words == left
        assert row.kept == (not row.base_failed and left >= 50 and 100 * left >= 30 * row.n_words)
        removed += not row.base_failed and not row.kept
    assert removed > 10


def test_empty_table(spark):
    assert line_rules.judge(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
