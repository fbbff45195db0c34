"""Suffix-array dedup: remove byte strings that a corpus holds more than once.

Texts that share an anchor are indexed together by a run-length index.  From the
suffix array comes the Burrows-Wheeler transform, the byte before each suffix.
In repetitive texts it falls into few runs, and the longest match of a suffix
with its neighbour needs comparing only at the ends of runs: inside a run, the
match of the next position in the text is one byte shorter.  So the index keeps
the suffixes at run ends, measures their matches, and streams the matching
statistics of all positions from them in the order of the text.

Each byte covered by a string of ``length`` bytes that also starts anywhere else
in the table is removed; strings are judged on the input.  Null and empty texts,
and texts shorter than ``length``, keep all they have.  Rows that repeat a text
are copies of each other.  Added columns replace columns of the same names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm import repeats

#: Bytes of a string that may occur only once.
LENGTH = 200
#: Bytes of the grams that anchor a string.
GRAM = 32
#: Stands between texts in an index; UTF-8 never has it.
_END = b"\xff"


def _eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them."""
    padded = np.append(data, np.zeros(8, np.uint8))
    out = np.zeros(len(data), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i:i + len(data)]
    return out


def suffix_array(data: np.ndarray, eight: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by doubling the sorted length."""
    n = len(data)
    order = np.argsort(eight, kind="stable")
    new = np.append(True, np.diff(eight[order]) != 0)
    rank = np.empty(n, np.int64)
    heads = np.flatnonzero(new)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    length = 8
    while True:
        # A rank is the first place of its group, so only groups of two or more are sorted again.
        sizes = np.diff(np.append(heads, n))
        open_places = np.flatnonzero(np.repeat(sizes > 1, sizes))
        if not len(open_places):
            return order
        at = order[open_places]
        ahead = at + length
        key = rank[at] * (n + 1) + np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        order[open_places], key = at[by_key], key[by_key]
        new[open_places] |= np.append(True, np.diff(key) != 0)
        heads = np.flatnonzero(new)
        rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
        length *= 2


def common_length(eight: np.ndarray, data: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` have in common."""
    n, out = len(data), np.zeros(len(a), np.int64)
    left = np.arange(len(a))
    while len(left):
        x, y = a[left] + out[left], b[left] + out[left]
        inside = np.maximum(x, y) + 8 <= n
        same = inside & (eight[np.minimum(x, n - 1)] == eight[np.minimum(y, n - 1)])
        out[left[same]] += 8
        for i in left[~same & ~inside]:  # at the very end of the data, byte by byte
            while max(a[i], b[i]) + out[i] < n and data[a[i] + out[i]] == data[b[i] + out[i]]:
                out[i] += 1
        last = left[~same & inside]
        differ = eight[a[last] + out[last]] ^ eight[b[last] + out[last]]
        out[last] += sum((differ >> np.uint64(8 * i) == 0).astype(np.int64) for i in range(7, 0, -1))
        left = left[same]
    return out


def matching_statistics(data: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string from it on that also starts elsewhere."""
    n = len(data)
    if n < 2:
        return np.zeros(n, np.int64)
    eight = _eight(data)
    order = suffix_array(data, eight)
    before = data[order - 1]
    edge = np.flatnonzero((before[1:] != before[:-1]) | (order[1:] == 0) | (order[:-1] == 0)) + 1  # runs end here
    match = common_length(eight, data, order[edge - 1], order[edge])
    out = np.zeros(n, np.int64)
    place = np.arange(n)
    for sampled, alone in ((order[edge], order[0]), (order[edge - 1], order[-1])):
        reach = np.zeros(n, np.int64)
        reach[sampled] = sampled + match
        reach[alone] = alone
        out = np.maximum(out, np.maximum.accumulate(reach) - place)
    return out


def shared_windows(rows: pd.DataFrame, length: int = LENGTH) -> pd.DataFrame:
    """Ranges (row, lo, hi) of window starts whose string another stretch has too."""
    pieces = rows["piece"].tolist()
    match = matching_statistics(np.frombuffer(_END.join(pieces), np.uint8))
    sizes = np.array([len(piece) for piece in pieces])
    begins = np.cumsum(sizes + 1) - sizes - 1
    hit = np.append(match >= length, False)
    for begin, size in zip(begins, sizes):  # windows that reach into the next stretch are none
        hit[begin + size - length + 1:begin + size + 1] = False
    edges = np.flatnonzero(np.diff(hit, prepend=False))
    lo, hi = edges[::2], edges[1::2]
    row = np.searchsorted(begins, lo, side="right") - 1
    return pd.DataFrame({"row": row, "lo": lo - begins[row], "hi": hi - begins[row]})


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                   crowd: int = repeats.CROWD) -> DataFrame:
    """Add ``kept`` (binary, the bytes left), ``n_removed`` and ``n_spans``.

    The bytes left may end in the middle of a character; :func:`clean_text` drops such parts.
    """
    docs = repeats.keyed(docs.drop("kept", "n_removed", "n_spans"), id_col, text_col)
    spans = repeats.repeated_spans(docs, text_col, repeats.BYTES, length, GRAM,
                                   lambda rows: shared_windows(rows, length), crowd)

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed, runs = [], [], []
        for text, found in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
            text, union = text or b"", repeats.union_of(found)
            edges = [0, *union.ravel().tolist(), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append(len(text) - len(kept[-1]))
            runs.append(len(union))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            ["kept", "n_removed", "n_spans"])

    return (docs.join(spans, repeats.KEY, "left").withColumn(repeats.SPANS, cut(text_col, repeats.SPANS))
            .select(*[c for c in docs.columns if c != repeats.KEY], f"{repeats.SPANS}.*"))


def clean_text(kept: str = "kept"):
    """The kept bytes as text, without characters that a removal cut apart."""

    @F.arrow_udf("string")
    def decode(parts: pa.Array) -> pa.Array:
        return pa.array([x and x.decode("utf-8", "ignore") for x in parts.to_pylist()], pa.string())

    return F.coalesce(decode(kept), F.lit(""))
