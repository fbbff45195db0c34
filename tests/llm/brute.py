"""Plain Python versions that operators are compared with, and texts made up for the tests."""

import random
from collections import Counter


def covered(texts, window):
    """For each sequence, whether each unit lies in a window that also starts elsewhere."""
    starts = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        marks = [False] * len(t)
        for i in range(len(t) - window + 1):
            if starts[tuple(t[i:i + window])] > 1:
                marks[i:i + window] = [True] * window
        out.append(marks)
    return out


def corpus(seed=5, n=60):
    """Texts with copies, edited copies, shared passages at odd places, periodic runs and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(rng.randint(30, 70))) for _ in range(4)]
    texts = []
    for _ in range(n):
        words = [word() for _ in range(rng.randint(1, 150))]
        if rng.random() < 0.5:
            words.insert(rng.randint(0, len(words)), rng.choice(passages))
        texts.append(" ".join(words))
    for text in rng.sample(texts, n // 3):
        words = text.split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    return texts + [None, "", "", " \t\n", "x " * 300, "ab" * 400, "ab" * 400, "y z\n" * 90, "one"]
