"""Byte-level BPE: texts to token ids and back.

A text is cut by a split pattern; each piece starts as single bytes and the
adjacent pair whose joined bytes have the lowest rank is merged until no pair
has a rank.  Words repeat a lot, so every Python worker merges a word once and
looks it up afterwards, in a memory of bounded size.  Encoding is a map over the
rows: no shuffle, and a lost executor only repeats its own rows.

Null texts encode to no tokens and decode to empty bytes.  Rows are independent,
so repeated rows, ties and empty tables need no special case.  An existing
column of the output's name is replaced; all other columns are kept.
"""

from __future__ import annotations

import base64
import heapq
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm.memory import Memory, small_batches

#: How the vocabulary's training cut texts before it merged bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words that a worker remembers before it starts afresh.
REMEMBERED = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a line holds a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts by one vocabulary; ids are packed as 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pieces = regex.compile(pattern)
        # A space before a visible character always starts a new piece, so a
        # text may be cut there first and whole cuts be remembered.
        self.cuts = regex.compile(r"(?= \S)")
        self.loose_space = regex.compile(r" (?:\s|$)")
        self.by_piece = Memory(self._merge, REMEMBERED)
        self.by_cut = Memory(self._encode_cut, REMEMBERED)
        self.after_space = Memory(lambda word: self._encode_cut(" " + word), REMEMBERED)

    def encode(self, text: str) -> bytes:
        if self.loose_space.search(text):
            return b"".join(map(self.by_cut.__getitem__, self.cuts.split(text)))
        first, *words = text.split(" ")
        return self._encode_cut(first) + b"".join(map(self.after_space.__getitem__, words))

    def _encode_cut(self, cut: str) -> bytes:
        return b"".join(map(self.by_piece.__getitem__, self.pieces.findall(cut)))

    def _merge(self, piece: str) -> bytes:
        data, ranks = piece.encode(), self.ranks
        if data in ranks:
            return array("i", [ranks[data]]).tobytes()
        n = len(data)
        parts: list[bytes | None] = [data[i:i + 1] for i in range(n)]
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pairs = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := data[i:i + 2]) in ranks]
        heapq.heapify(pairs)
        while pairs:
            _, i, joined = heapq.heappop(pairs)
            j = after[i]
            if parts[i] is None or j == n or parts[i] + parts[j] != joined:
                continue  # one of the two was merged with another neighbour
            parts[i], parts[j] = joined, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (right := joined + parts[k]) in ranks:
                    heapq.heappush(pairs, (ranks[right], i, right))
            if (h := before[i]) >= 0 and (left := parts[h] + joined) in ranks:
                heapq.heappush(pairs, (ranks[left], h, left))
        return array("i", [ranks[part] for part in parts if part is not None]).tobytes()


_encoders: dict[int, Encoder] = {}


def _worker_encoder(ranks: dict[bytes, int]) -> Encoder:
    """The worker's encoder of a broadcast vocabulary, kept from task to task."""
    if id(ranks) not in _encoders:
        _encoders.clear()
        _encoders[id(ranks)] = Encoder(ranks)
    return _encoders[id(ranks)]


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add ``out``, the token ids of ``text`` as an array of integers.

    ``ranks`` is sent to each executor once; its size is the vocabulary's and
    does not depend on the data.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = _worker_encoder(shared.value)
        coded = [encoder.encode(x) if x else b"" for x in texts.to_pylist()]
        ends = np.cumsum([0] + [len(x) // 4 for x in coded], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), np.int32)))

    return docs.withColumn(out, token_ids(F.col(text)))


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the bytes of the token ids in ``ids``, joined in order."""
    digits = {rank: token.hex() for token, rank in ranks.items()}
    pieces = F.split(F.lit(" ".join(digits.get(i, "") for i in range(max(digits) + 1))), " ")
    joined = F.array_join(F.transform(ids, lambda i: F.element_at(pieces, i + 1)), "")
    return docs.withColumn(out, F.coalesce(F.unhex(joined), F.lit(b"")))
