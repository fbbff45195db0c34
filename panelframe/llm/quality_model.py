"""Quality classifier: a support vector machine on naive Bayes features.

A text is the set of its n-grams: single words, pairs, and triples of word shapes
(case, digits, symbols, and whether a word repeats the one before), hashed into
``SIZE`` buckets.  Each n-gram is scaled by the log ratio of its share among good
and among bad texts, and a linear model with hinge loss is fitted on texts of unit
length by dual coordinate descent.  A logistic curve turns its margin into a
score; 0.5 is the margin's zero.

The model is fitted in numpy, in one task, on a bounded sample: up to
``TEXTS_PER_CLASS`` labelled texts of each class.  Whole texts are scored.

Null and empty texts have no n-grams and get the score of the bare offset.  With
labels of one class only, or none, every score is that class's share (0.5 without
labels).  Rows are independent, so ties, repeated rows and empty tables need no
special case.  Added columns replace columns of the same names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm.memory import Memory, small_batches
from panelframe.llm.sampling import sample_texts

#: Labelled texts to learn from, for each class.
TEXTS_PER_CLASS = 3000
#: Buckets of n-grams.
SIZE = 1 << 20

_PASSES, _COST = 12, 1.0
_WORD = re.compile(r"\w+|[^\w\s]+")
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Model(NamedTuple):
    weights: np.ndarray  # for each bucket, the ratio included
    scales: np.ndarray  # absolute ratio of each bucket, for the length of a text
    offset: float
    slope: float


def _code(word: str) -> int:
    """A hash of the word in lower case above eight bits for its shape."""
    if word[0].isalnum() or word[0] == "_":
        shape = 1 if word.isdigit() else 2 if word.islower() else 3 if word.istitle() else 4 if word.isupper() else 5
    else:
        shape = 8 + xxhash.xxh32_intdigest(word) % 120
    return (xxhash.xxh3_64_intdigest(word.lower()) >> 9) << 8 | shape


def ngrams(text: str | None, codes: Memory) -> np.ndarray:
    """Sorted buckets of a text's n-grams."""
    words = np.fromiter(map(codes.__getitem__, _WORD.findall(text or "")), np.int64).view(np.uint64)
    if not len(words):
        return np.empty(0, np.int64)
    repeats = np.append(False, words[1:] == words[:-1])
    shapes = (words & np.uint64(127)) * np.uint64(2) + repeats
    found = [words, words[1:] + words[:-1] * _MIX,
             shapes[2:] + (shapes[1:-1] << np.uint64(9)) + (shapes[:-2] << np.uint64(18)) + np.uint64(1 << 40)]
    mixed = np.concatenate(found) * _MIX
    return np.unique((mixed ^ (mixed >> np.uint64(31))) * _MIX >> np.uint64(44)).astype(np.int64)


def train(texts: list[str], labels: np.ndarray, seed: int = 1) -> Model:
    """Fit the model; ``labels`` holds 0 and 1."""
    codes = Memory(_code, 200_000)
    rows = [ngrams(text, codes) for text in texts]
    counts = [np.ones(SIZE), np.ones(SIZE)]
    for row, label in zip(rows, labels):
        counts[label][row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[row] / max(np.linalg.norm(ratio[row]), 1e-9) for row in rows]
    # Each class weighs the same in all; the last weight is the offset.
    cost = _COST * len(labels) / (2 * np.bincount(labels, minlength=2))[labels]
    sign, alpha = 2.0 * labels - 1, np.zeros(len(labels))
    weights, offset = np.zeros(SIZE), 0.0
    rng = np.random.default_rng(seed)
    for _ in range(_PASSES):
        for i in rng.permutation(len(labels)):
            row, x = rows[i], values[i]
            slope = sign[i] * (weights[row] @ x + offset) - 1
            new = min(max(alpha[i] - slope / (x @ x + 1), 0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[row] += step * x
                offset += step
                alpha[i] = new
    return Model((weights * ratio).astype(np.float32), np.abs(ratio).astype(np.float32), offset, 4.0)


def score(model: Model, row: np.ndarray) -> float:
    length = float(np.linalg.norm(model.scales[row])) if len(row) else 0.0
    margin = (float(model.weights[row].sum()) / length if length > 1e-9 else 0.0) + model.offset
    return float(1 / (1 + np.exp(-model.slope * margin)))


#: Words that a worker has seen, kept from task to task.
_codes = Memory(_code, 500_000)


def _rate_text(model: Model, text: str | None) -> float:
    return score(model, ngrams(text, _codes))


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", per_class: int = TEXTS_PER_CLASS) -> Model:
    """Train on the labelled texts with the smallest hashes of each class."""
    usable = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    sample = sample_texts(usable, per_class)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches]).sort_values(["label", "text"])
        if rows["label"].nunique() == 2:
            model = train(rows["text"].tolist(), rows["label"].to_numpy(int))
        else:
            share = np.clip(rows["label"].astype(float).mean() if len(rows) else 0.5, 1e-3, 1 - 1e-3)
            model = Model(np.zeros(SIZE, np.float32), np.zeros(SIZE, np.float32), float(np.log(share / (1 - share))), 1.0)
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "scales": [model.scales.tobytes()],
                            "offset": [model.offset], "slope": [model.slope]})

    # One task fits the bounded sample; an empty one still has to answer.
    fitted = sample.repartition(1).mapInPandas(fit, "weights binary, scales binary, offset double, slope double").first()
    if fitted is None:
        return Model(np.zeros(SIZE, np.float32), np.zeros(SIZE, np.float32), 0.0, 1.0)
    return Model(np.frombuffer(fitted.weights, np.float32), np.frombuffer(fitted.scales, np.float32), fitted.offset, fitted.slope)


def rate(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score``, how likely a text is good, and ``predicted`` (1 from 0.5 on)."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([_rate_text(shared.value, text) for text in texts.to_pylist()], pa.float64())

    docs = docs.drop("score", "predicted").withColumn("score", scores(text_col))
    return docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
