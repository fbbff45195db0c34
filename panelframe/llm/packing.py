"""Packing documents into token sequences of a fixed length, in their order.

Each document is its token ids and an end id.  The stream of documents is cut into
windows at the ends of documents or sentences.  A window costs the padding that
fills it up, and a penalty if its end cuts a document; the cheapest cuts are found
by dynamic programming.  The best start of a window is the cheapest of those within
its length, which a monotone queue keeps at its head.  Windows whose length is a
power of two need no padding, so their starts are looked up as well.  Sentences that
are too long for a good cut may also be cut inside, at a higher penalty.

Every task packs its own rows as they come, a stretch of about ``STRETCH`` tokens at
a time whose last window stays open, so memory is bounded by the longest document
and no row is shuffled.  Each task's last sequence may be shorter.

Null and empty texts are only an end id.  Rows are independent, so repeated ids and
rows need no special case.  Other columns are not read.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm import vocabularies
from panelframe.llm.memory import small_batches
from panelframe.llm.words import WordEncoder

#: Tokens of a full sequence.
WINDOW = 1024
#: Padding tokens that a cut after a sentence is worth, and one inside a sentence.
SENTENCE_CUT, INNER_CUT = 4, 16
#: Tokens between cuts inside a sentence.
INNER = 64
#: Tokens whose windows are chosen together.
STRETCH = 1 << 19


def window_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """The cheapest cuts: numbers of ``places``, the first and the last included.

    ``places`` are the token counts at which a cut is possible, rising from 0 with
    steps of at most ``window``.
    """
    at, penalty = places.tolist(), penalties.tolist()
    powers = [1 << k for k in range(window.bit_length()) if 1 << k <= window]
    free: dict[int, list[int]] = {}  # starts from which a window needs no padding
    for power in powers:
        start = np.minimum(np.searchsorted(places, places - power), len(places) - 1)
        for i in np.flatnonzero(places[start] == places - power).tolist():
            free.setdefault(i, []).append(int(start[i]))
    cost, start = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0)])  # (cost + place, number), both rising
    for i in range(1, len(at)):
        here = at[i]
        while at[queue[0][1]] < here - window:
            queue.popleft()
        least, best = queue[0]
        least += window - here
        for j in free.get(i, ()):
            if cost[j] < least:
                least, best = cost[j], j
        cost[i], start[i] = least + penalty[i], best
        level = cost[i] + here
        while queue and queue[-1][0] >= level:
            queue.pop()
        queue.append((level, i))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(start[cuts[-1]])
    return cuts[::-1]


def _sentence_ends(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens may end a sentence, and which may follow one."""
    ends = [token.rstrip(b"\"')] ").endswith((b".", b"!", b"?", b"\n")) for token in tokens]
    return np.array(ends), np.array([token[:1].isspace() for token in tokens])


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token counts at which a stretch of whole documents may be cut, and the penalty of each."""
    penalty = np.full(len(ids) + 1, -1, np.int64)
    penalty[1:-1][ends[ids[:-1]] & follows[ids[1:]]] = SENTENCE_CUT
    penalty[doc_ends] = penalty[0] = 0
    places = np.flatnonzero(penalty >= 0)
    more = (np.diff(places) - 1) // INNER
    inner = np.repeat(places[:-1], more) + INNER * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1)
    penalty[inner] = INNER_CUT
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


class _Packer:
    """Packs the documents of one task."""

    def __init__(self, vocabulary: vocabularies.Vocabulary, end_id: int, window: int, part: int):
        self.ends, self.follows = _sentence_ends(vocabulary.tokens)
        self.end_id, self.window, self.sequence = end_id, window, part << 33
        self.docs: list[tuple[object, int, int]] = []  # id, tokens, tokens packed before
        self.ids: list[np.ndarray] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids) + 1, 0))
        self.ids += [ids, np.array([self.end_id], np.int32)]

    def pack(self, last: bool) -> list[tuple]:
        """The pieces of all windows; all but the last one, unless no documents follow."""
        if not self.docs:
            return []
        ids = np.concatenate(self.ids).astype("<u4")
        doc_ids, sizes, packed = zip(*self.docs)
        doc_ends = np.cumsum(np.subtract(sizes, packed))
        places, penalties = cut_places(ids, doc_ends, self.ends, self.follows)
        cuts = places[window_cuts(places, penalties, self.window)]
        done = len(ids) if last else cuts[-2]
        edges = np.union1d(np.append(doc_ends, 0), cuts)
        edges = edges[edges <= done]
        doc = np.searchsorted(doc_ends, edges[:-1], "right")
        window = np.searchsorted(cuts, edges[:-1], "right") - 1
        begin = doc_ends - np.array(sizes)  # where the whole document would begin
        rows = [(doc_ids[d], a - begin[d], b - a, ids[a:b].tobytes(), sizes[d], self.sequence + w, a - cuts[w])
                for d, w, a, b in zip(doc.tolist(), window.tolist(), edges[:-1].tolist(), edges[1:].tolist())]
        self.sequence += len(cuts) - 2
        first = int(np.searchsorted(doc_ends, done, "right"))
        self.docs = [(i, size, done - start if done > start else 0) for i, size, start in
                     zip(doc_ids[first:], sizes[first:], begin[first:].tolist())]
        self.ids = [ids[done:]]
        return rows


def pack(docs: DataFrame, tokenizer: bytes, window: int = WINDOW, end_id: int = 0, id_col: str = "doc_id",
         text_col: str = "text", stretch: int = STRETCH) -> DataFrame:
    """The pieces of all documents: their id, ``start`` and ``length`` in tokens, ``ids`` as
    little-endian 32-bit numbers, ``doc_tokens``, and the place of the piece, ``sequence_id`` and ``offset``.

    ``tokenizer`` is the content of a byte-level BPE file.  Sequences are numbered
    from 2**33 times the number of their task on.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if packer is None:
                vocabulary, encoder = _coder(shared.value)
                packer, held, id_kind = _Packer(vocabulary, end_id, window, batch.column(2)[0].as_py()), 0, batch.column(0).type
            (ids, sizes), at = encoder(batch.column(1))[0], 0
            for doc_id, size in zip(batch.column(0).to_pylist(), sizes.tolist()):
                packer.add(doc_id, ids[at:at + size])
                at, held = at + size, held + size + 1
                if held >= stretch:
                    yield _rows(packer.pack(False), id_kind, names)
                    held = len(packer.ids[0])
        if packer is not None:
            yield _rows(packer.pack(True), id_kind, names)

    return docs.select(id_col, text_col, F.spark_partition_id()).mapInArrow(
        packed, f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _rows(rows: list[tuple], id_kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    kinds = [id_kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


_coders: dict[int, tuple[vocabularies.Vocabulary, Callable]] = {}


def _coder(tokenizer: bytes) -> tuple[vocabularies.Vocabulary, WordEncoder]:
    """The worker's vocabulary and encoder, kept from task to task."""
    if hash(tokenizer) not in _coders:
        _coders.clear()
        vocabulary = vocabularies.byte_level(tokenizer, special=True)
        _coders[hash(tokenizer)] = vocabulary, WordEncoder(lambda word: (vocabulary.encode(word),))
    return _coders[hash(tokenizer)]
