"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the bytes of a window; the strongest answer
of each filter in the window feeds a softmax over the languages.  A first layer on
single bytes is a table, so a filter's answer is a sum of looked-up numbers.  The
network is trained in numpy, in one task, on a bounded sample: up to
``DOCS_PER_LANGUAGE`` labelled texts of each language.  Whole texts are judged:
all their windows are scored and averaged by length.

Texts that are null or have no letter get the language ``und`` with score 0, as
does everything if there is nothing to learn from.  Rows are independent, so ties,
repeated rows and empty tables need no special case.  Added columns replace
columns of the same names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm.memory import small_batches
from panelframe.llm.sampling import sample_texts

#: Labelled texts to learn from, for each language.
DOCS_PER_LANGUAGE = 1000
#: Bytes of a window, widths of the filters, and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 12
UNKNOWN = "und"

_STEPS, _BATCH, _RATE = 500, 64, 0.01


class Network(NamedTuple):
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS)
    bias: np.ndarray  # of the filters
    weights: np.ndarray  # (filters, languages)
    offset: np.ndarray  # of the languages


def _answers(filters: np.ndarray, data: np.ndarray) -> np.ndarray:
    """A filter's answer at each place of windows: (..., places, FILTERS)."""
    places = data.shape[-1] - len(filters) + 1
    out = np.take(filters[0], data[..., :places], axis=0)
    for i in range(1, len(filters)):
        out += np.take(filters[i], data[..., i:i + places], axis=0)
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def cut_windows(text: bytes) -> np.ndarray:
    """All of a text as rows of ``WINDOW`` bytes; the last is padded with zeros."""
    rows = -(-len(text) // WINDOW)
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def train(texts: list[str], labels: list[str], seed: int = 1) -> Network:
    """Fit the network by stochastic gradient descent (Adam) on windows of the texts."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(label) for label in labels])
    windows = [cut_windows(text.encode()) for text in texts]
    by_language = [np.flatnonzero(target == i) for i in range(len(languages))]
    filters = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    total = FILTERS * len(WIDTHS)
    values = [*filters, np.zeros(total, np.float32), rng.normal(0, 0.1, (total, len(languages))).astype(np.float32),
              np.zeros(len(languages), np.float32)]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, _STEPS + 1):
        wanted = rng.integers(0, len(languages), _BATCH)
        rows = [windows[rng.choice(by_language[k])] for k in wanted]
        data = np.stack([row[rng.integers(len(row))] for row in rows])
        pooled, places = [], []
        for table in filters:
            answers = _answers(table, data)
            places.append(answers.argmax(axis=1))
            pooled.append(np.take_along_axis(answers, places[-1][:, None], axis=1)[:, 0])
        raw = np.concatenate(pooled, axis=1) + values[-3]
        hidden = np.maximum(raw, 0)
        error = _softmax(hidden @ values[-2] + values[-1])
        error[np.arange(_BATCH), wanted] -= 1
        error /= _BATCH
        back = (error @ values[-2].T) * (raw > 0)
        slopes = [np.zeros_like(table) for table in filters]
        for k, (slope, place) in enumerate(zip(slopes, places)):  # only the strongest place of each filter learns
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            for i in range(len(slope)):
                np.add.at(slope[i], (np.take_along_axis(data, place + i, axis=1), np.arange(FILTERS)), part)
        for v, m, s, slope in zip(values, mean, square, [*slopes, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]):
            m += 0.1 * (slope - m)
            s += 0.001 * (slope**2 - s)
            v -= _RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return Network(languages, filters, *values[-3:])


def predict(network: Network, text: bytes) -> np.ndarray:
    """Probability of each language for a whole text."""
    total = np.zeros(len(network.languages))
    for begin in range(0, len(text), 64 * WINDOW):
        part = text[begin:begin + 64 * WINDOW]
        data = cut_windows(part)
        pooled = np.concatenate([_answers(table, data).max(axis=1) for table in network.filters], axis=1)
        chances = _softmax(np.maximum(pooled + network.bias, 0) @ network.weights + network.offset)
        sizes = np.minimum(WINDOW, len(part) - WINDOW * np.arange(len(data)))
        total += sizes @ chances
    return total / len(text)


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = DOCS_PER_LANGUAGE) -> Network | None:
    """Train on the labelled texts with the smallest hashes of each language; None without any."""
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = sample_texts(usable.withColumnRenamed("lang", "label"), per_language).withColumnRenamed("label", "lang")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "lang": []}), *batches]).sort_values(["lang", "text"])
        if len(rows):
            network = train(rows["text"].tolist(), rows["lang"].tolist())
            arrays = [*network.filters, network.bias, network.weights, network.offset]
            yield pd.DataFrame({"languages": [network.languages], "arrays": [[a.tobytes() for a in arrays]]})

    fitted = sample.coalesce(1).mapInPandas(fit, "languages array<string>, arrays array<binary>").first()
    if fitted is None:
        return None
    arrays = [np.frombuffer(a, np.float32) for a in fitted.arrays]
    return Network(list(fitted.languages), [a.reshape(-1, 256, FILTERS) for a in arrays[:-3]], arrays[-3],
                   arrays[-2].reshape(-1, len(fitted.languages)), arrays[-1])


def identify(docs: DataFrame, network: Network | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def guess(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        languages, scores = [], []
        for text, letter in zip(texts.cast(pa.binary()).to_pylist(), has_letter.to_pylist()):
            if not letter or network is None:
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            chances = predict(network, text)
            languages.append(network.languages[chances.argmax()])
            scores.append(min(1.0, float(chances.max())))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    return docs.withColumn("_guess", guess(text_col, F.col(text_col).rlike(r"\p{L}"))).select(*docs.columns, "_guess.*")
