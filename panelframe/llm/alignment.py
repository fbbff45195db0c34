"""Alignment of the tokens that two tokenizers give the same text.

A space is put before each text, as one of the tokenizers does by itself.  After all
texts are tokenised, places where tokens of both end and tokens that are marked with
a space follow on both sides are anchors.  They split a document into windows, about
one for each word.  A window is known by its ids, so a worker aligns it once and
looks it up afterwards.

Inside a window, the places where tokens of both end cut them into groups.  Tokens
are never empty, so each group has one link, between its last tokens.  How many links
hold a pair of ids, over the whole corpus, tells which tokens correspond.

Null and empty texts have no tokens, nor have texts that a tokenizer doesn't give
back byte for byte.  Rows are independent, so repeated ids and rows need no special
case.  Added columns replace columns of the same names.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm import vocabularies
from panelframe.llm.joins import join_counts
from panelframe.llm.memory import small_batches
from panelframe.llm.words import Lists, Numbers, WordEncoder, spread
from panelframe.session import fresh_work_path, sized_broadcast

#: Windows that a worker remembers before it starts afresh.
REMEMBERED = 500_000

LINKS = "array<struct<a: int, b: int, times: int>>"


class _Side:
    """What a vocabulary's tokens tell about places in a text."""

    def __init__(self, vocabulary: vocabularies.Vocabulary):
        self.tokens = vocabulary.tokens
        self.size = np.fromiter(map(len, self.tokens), np.int64)
        self.marked = np.array([token.startswith(b" ") for token in self.tokens])

    def gives(self, ids: list[int], word: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == word


class Aligner:
    """Aligns texts for one worker."""

    def __init__(self, a: vocabularies.Vocabulary, b: vocabularies.Vocabulary):
        self.a, self.b = _Side(a), _Side(b)
        self.size_a, self.size_b = self.a.size.tolist(), self.b.size.tolist()
        blank = b.encode("a ")[-1:]

        def both(word: str) -> tuple[list[int], list[int], list[int]]:
            """The word's ids by both tokenizers, and 1 if one of them changes the word."""
            data, first = word.encode(), a.encode(word)
            second = b.encode(word[1:]) if len(word) > 1 else blank * len(word)
            return first, second, [] if self.a.gives(first, data) and self.b.gives(second, data) else [1]

        self.encoder = WordEncoder(both, 3)
        self._forget()

    def _forget(self) -> None:
        self.windows, self.groups, self.n_groups, self.links = Numbers(), [], [], Lists(np.int64)

    def _align(self, window: bytes) -> tuple[str, list[int]]:
        """The groups of a window, written as ``a1,a2|b1;a3|b2``, and its links, each as one number."""
        split, *ids = array("i", window)
        a, b = ids[:split], ids[split:]
        groups, links, left, right, ahead, others = [], [], "", "", 0, iter(b)
        for token in a:
            left += f",{token}"
            ahead += self.size_a[token]
            while ahead > 0:
                other = next(others)
                right += f",{other}"
                ahead -= self.size_b[other]
            if not ahead:
                groups.append(f"{left[1:]}|{right[1:]}")
                links.append(token << 32 | other)
                left = right = ""
        return ";".join(groups), links

    def __call__(self, texts: pa.Array) -> tuple[list[int], list[int], list[str], list[np.ndarray]]:
        """For each text: tokens of both tokenizers, its groups and its links."""
        if len(self.windows.known) > REMEMBERED:
            self._forget()
        texts = texts.fill_null("")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        (a, n_a), (b, n_b), (_, changed) = self.encoder(spaced)
        if changed.any():
            a, b = a[np.repeat(changed == 0, n_a)], b[np.repeat(changed == 0, n_b)]
            n_a, n_b = np.where(changed, 0, n_a), np.where(changed, 0, n_b)
        # Places count on over all texts, which both tokenizers cover alike.
        begin_a, begin_b = self._begins(self.a, a), self._begins(self.b, b)
        # Every text begins with a space, so its begin is among the anchors.
        at = np.intersect1d(begin_a[:-1][self.a.marked[a]], begin_b[:-1][self.b.marked[b]], assume_unique=True)
        cut_a, cut_b = np.searchsorted(begin_a, at), np.searchsorted(begin_b, at)
        n_windows = np.diff(np.searchsorted(cut_a, np.append(0, np.cumsum(n_a))))
        number = self._numbers(a, b, np.append(cut_a, len(a)), np.append(cut_b, len(b)))
        links, size = self.links.take(number)
        groups, ends = list(map(self.groups.__getitem__, number.tolist())), np.append(0, np.cumsum(n_windows))
        link_ends = np.append(0, np.cumsum(size))[ends]
        return (n_a.tolist(), n_b.tolist(), [";".join(groups[i:j]) for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())],
                [links[i:j] for i, j in zip(link_ends[:-1].tolist(), link_ends[1:].tolist())])

    @staticmethod
    def _begins(side: _Side, ids: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(side.size[ids]))

    def _numbers(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> np.ndarray:
        """The numbers of windows.  A key is the count of ids of the first tokenizer, these ids and the others'."""
        size_a, size_b = np.diff(cut_a), np.diff(cut_b)
        begin = np.cumsum(1 + size_a + size_b) - (1 + size_a + size_b)
        keys = np.empty(len(a) + len(b) + len(size_a), np.int32)
        keys[begin] = size_a
        keys[spread(begin + 1, size_a)] = a
        keys[spread(begin + 1 + size_a, size_b)] = b
        data, ends = keys.tobytes(), (4 * np.append(begin, len(keys))).tolist()
        number, new = self.windows([data[i:j] for i, j in zip(ends[:-1], ends[1:])])
        if new:
            groups, links = zip(*map(self._align, new))
            self.groups += groups
            self.links.extend(links)
        return number


_aligners: dict[int, Aligner] = {}


def _worker_aligner(files: tuple[bytes, bytes]) -> Aligner:
    """The worker's aligner, kept from task to task."""
    if hash(files) not in _aligners:
        _aligners.clear()
        _aligners[hash(files)] = Aligner(vocabularies.byte_level(files[0]), vocabularies.pieces(files[1]))
    return _aligners[hash(files)]


def align(docs: DataFrame, byte_level: bytes, pieces: bytes, text_col: str = "text") -> DataFrame:
    """Add ``n_a``, ``n_b``, ``n_groups``, ``groups`` (text: ``a1,a2|b1;a3|b2``) and ``links``,
    the distinct pairs of linked ids with how often the text has them.

    ``byte_level`` and ``pieces`` are the contents of a byte-level BPE file and of a SentencePiece model.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    added = ("n_a", "n_b", "n_groups", "groups", "links")

    @F.arrow_udf(f"struct<n_a: long, n_b: long, n_groups: long, groups: string, links: {LINKS}>")
    def aligned(texts: pa.Array) -> pa.Array:
        n_a, n_b, groups, links = _worker_aligner(shared.value)(texts)
        pairs, times = zip(*(np.unique(x, return_counts=True) for x in links)) if links else ((), ())
        pair, time = (np.concatenate([np.empty(0, np.int64), *x]) for x in (pairs, times))
        pair = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pair >> 32, pair & 0xFFFFFFFF, time)], ["a", "b", "times"])
        ends = np.cumsum([0, *map(len, pairs)], dtype=np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(list(map(len, links)), pa.int64()), pa.array(groups, pa.string()),
             pa.ListArray.from_arrays(pa.array(ends), pair)], added)

    rest = docs.drop(*(c for c in added if c != text_col))
    return rest.withColumn("_aligned", aligned(F.col(text_col))).select(
        *(F.col(f"`{c}`") for c in rest.columns if c not in added), *(F.col(f"_aligned.{c}") for c in added))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair of ids: (a, b, count, best).

    ``best`` tells whether no other pair with the same ``b`` has more.
    """
    pairs = (aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b")
             .agg(F.sum("link.times").alias("count")))
    highest = pairs.groupBy("b").agg(F.max("count").alias("highest"))
    return pairs.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def score(aligned: DataFrame) -> DataFrame:
    """Add ``n_best``, the links whose pair is the best of its second id, and ``count_sum``, the
    counts of all links' pairs together.  The links themselves are stored first and then dropped."""
    spark, path = aligned.sparkSession, fresh_work_path(aligned.sparkSession, "aligned")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    counts = sized_broadcast(pair_counts(stored))
    links = stored.select("_row", F.explode("links").alias("link")).select("link.a", "link.b", "_row", "link.times")
    sums = join_counts(links, counts, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return stored.drop("links", "n_best", "count_sum").join(sums, "_row", "left").drop("_row").withColumns(
        {c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")})
