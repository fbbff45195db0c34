"""Substring dedup by seed and extend: remove long word sequences that occur twice.

Texts are joined on winnowed anchors, short word sequences that every long
repeat must contain.  From an anchor the match is extended word by word, to the
left and to the right, for all texts that share it at once: texts stay in one
class as long as they agree, so no pairs are formed.  A repeat is kept if the
words agreed on reach the length threshold; overlapping repeats join into
maximal ones.

Each word covered by ``length`` consecutive words that also start anywhere else
in the table is removed; sequences are judged on the input.  Words end at spaces
and ASCII controls 9 to 13.  Null and empty texts have no words.  Rows that
repeat a text are copies of each other.  Added columns replace columns of the
same names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm import repeats

#: Consecutive words that may occur only once.
LENGTH = 35
#: Words of an anchor.
GRAM = 6


def _refine(classes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Classes whose members also agree on one more word."""
    return pd.factorize(classes * (words.max(initial=0) + 1) + words)[0]


def extend(rows: pd.DataFrame, length: int = LENGTH, gram: int = GRAM) -> pd.DataFrame:
    """Ranges (row, lo, hi) of window starts whose words another text with the anchor has too."""
    split = [piece.split() for piece in rows["piece"]]
    words = pd.factorize(np.array([word for words in split for word in words], object))[0]
    ends = np.cumsum([len(words) for words in split])
    seed = ends - [len(words) for words in split] + rows["at"].to_numpy()
    windows, at = rows["windows"].to_numpy(), rows["at"].to_numpy()
    anchor = pd.factorize(rows["anchor"])[0]

    # right[j]: classes of texts that agree on the anchor and j words after it; -1 where the text ends before.
    right = [anchor]
    for j in range(length - gram):
        there = (right[-1] >= 0) & (seed + gram + j < ends)
        wider = np.full(len(rows), -1)
        wider[there] = _refine(right[-1][there], words[(seed + gram + j)[there]])
        right.append(wider)

    hits, left = [], anchor.copy()
    for i in range(length - gram + 1):  # the window starts i words before the anchor
        if i:
            there = (left >= 0) & (at >= i)
            left[~there] = -1
            left[there] = _refine(left[there], words[(seed - i)[there]])
        after = right[length - gram - i]
        fits = np.flatnonzero((left >= 0) & (after >= 0) & (at - i < windows))
        both = pd.factorize(left[fits] * (len(rows) + 1) + after[fits])[0]
        shared = fits[np.bincount(both)[both] > 1] if len(fits) else fits
        hits.append(np.column_stack([shared, at[shared] - i]))
    row, lo = np.concatenate(hits).T
    return pd.DataFrame({"row": row, "lo": lo, "hi": lo + 1})


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                   crowd: int = repeats.CROWD) -> DataFrame:
    """Add ``kept`` (the words left, joined by one space), ``n_words`` and ``n_removed``."""
    docs = repeats.keyed(docs.drop("kept", "n_words", "n_removed"), id_col, text_col)
    gram = min(GRAM, length)
    spans = repeats.repeated_spans(docs, text_col, repeats.WORDS, length, gram,
                                   lambda rows: extend(rows, length, gram), crowd)

    @F.arrow_udf("struct<kept: string, n_words: long, n_removed: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for text, found in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
            words = (text or b"").split()
            edges = [0, *repeats.union_of(found).ravel().tolist(), len(words)]
            left = [word for a, b in zip(edges[::2], edges[1::2]) for word in words[a:b]]
            kept.append(b" ".join(left).decode())
            total.append(len(words))
            removed.append(len(words) - len(left))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            ["kept", "n_words", "n_removed"])

    return (docs.join(spans, repeats.KEY, "left").withColumn(repeats.SPANS, cut(text_col, repeats.SPANS))
            .select(*[c for c in docs.columns if c != repeats.KEY], f"{repeats.SPANS}.*"))
