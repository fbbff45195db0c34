"""Every stretch of a text that also stands somewhere else in a corpus.

A window is ``window`` consecutive units (bytes or words) of one text.  A window
is repeated if the same units also start anywhere else, in the same text or in
another one.  Finding these windows needs neither all pairs of texts nor a row
for each window:

1. Every window has an anchor: of all short grams in it, the leftmost one with
   the smallest hash.  Equal windows have equal anchors at the same place, so
   only texts that share an anchor can share a window.  Neighbouring windows
   mostly have the same anchor and make one stretch, about one for half a
   window's length of text.
2. Stretches are counted by anchor.  An anchor that occurs once rules its windows
   out.  If all stretches of an anchor are equal, all their windows are repeated.
3. The other anchors (the text around them differs: edits, and the ends of shared
   passages) keep one stretch of each content.  Their texts are fetched, and a
   ``matcher`` finds the windows that two of them share.
4. Anchors with too many different stretches for one task (``crowd``) are
   matched by a distributed count of window hashes instead.

Counts are aggregated before they are shuffled, and joins are plain equi-joins
that adaptive execution can split, so a text or passage with very many copies
stays spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm.joins import join_counts
from panelframe.llm.memory import small_batches
from panelframe.session import freeze

#: Stretches of one anchor, copies included, that one task matches at most.
CROWD = 10_000
#: Bytes of text that a matcher gets at once, unless one anchor alone has more.
BATCH_BYTES = 1 << 20
#: Units whose windows are cut at once, which bounds memory for very long texts.
BLOCK = 1 << 20
#: Column that identifies a row by its id and text, and the one that holds its repeated spans.
KEY, SPANS = "_text_key", "_spans"

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64((1 << 21) - 1)


class Units(NamedTuple):
    """How texts are read: as bytes or as words."""

    hashes: Callable[[bytes], np.ndarray]  # a 64-bit hash for each unit
    cut: Callable[[bytes, list[tuple[int, int]]], list[bytes]]  # the texts of ranges of units


def _byte_hashes(text: bytes) -> np.ndarray:
    return _byte_table()[np.frombuffer(text, np.uint8)]


@lru_cache(maxsize=1)
def _byte_table() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word; words end at spaces and ASCII controls 9 to 13."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    held = np.empty(len(words), object)
    held[:] = words
    return pd.util.hash_array(held, categorize=False)


def _cut_words(text: bytes, ranges: list[tuple[int, int]]) -> list[bytes]:
    words = text.split()
    return [b" ".join(words[a:b]) for a, b in ranges]


BYTES = Units(_byte_hashes, lambda text, ranges: [text[a:b] for a, b in ranges])
WORDS = Units(word_hashes, _cut_words)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    size = BLOCK + 4096
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def _sums(hashes: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers()[0][:len(hashes)], out=sums[1:])
    return sums


def stretches(hashes: np.ndarray, window: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: (anchor hash, content hash, first window,
    number of windows, anchor's place in the first window), in blocks."""
    _, inverse = _powers()
    for begin in range(0, len(hashes) - window + 1, BLOCK):
        block = hashes[begin:begin + BLOCK + window - 1]
        sums = _sums(block)
        n = len(block) - gram + 1
        grams = (sums[gram:] - sums[:-gram]) * inverse[:n]
        order = (grams ^ (grams >> np.uint64(29))) * _MIX
        order = (order & ~_PLACE) | np.arange(n, dtype=np.uint64)
        width, span = window - gram + 1, 1
        least = order
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            rest = width - span
            least = np.minimum(least[:-rest], least[rest:])
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(first, append=len(place))
        at = place[first]
        content = (sums[first + count + window - 1] - sums[first]) * inverse[first]
        yield grams[at], content, first + begin, count, at - first


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with a key of id and text, which also tells apart rows whose id is
    null or repeated; rows that are equal in both get equal results."""
    return docs.withColumn(KEY, F.xxhash64(id_col, text_col))


def repeated_spans(docs: DataFrame, text_col: str, units: Units, window: int, gram: int,
                   matcher: Callable[[pd.DataFrame], pd.DataFrame], crowd: int = CROWD) -> DataFrame:
    """Ranges of units covered by repeated windows: (KEY, SPANS array<struct<lo, hi>>).

    ``docs`` comes from :func:`keyed`.  ``matcher`` gets stretches, those of an
    anchor together (``anchor, at, windows, copies, piece``), and returns the
    ranges of windows (``row, lo, hi``) that another stretch of the anchor has.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(KEY, F.col(text_col).cast("binary").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple[np.ndarray, ...]] = []
            for key, text in zip(batch.column(0).to_numpy(), batch.column(1)):
                if text.is_valid:
                    for found in stretches(units.hashes(text.as_py()), window, gram):
                        parts.append((np.full(len(found[0]), key), *found))
            if parts:
                key, anchor, content, first, count, at = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                     pa.array(first), pa.array(count.astype(np.int32)), pa.array(at.astype(np.int32))],
                    ["key", "anchor", "content", "first", "windows", "at"])

    found = texts.mapInArrow(scan, "key long, anchor long, content long, first long, windows int, at int")
    anchors = (found.groupBy("anchor")
               .agg(F.count("*").alias("all_copies"), F.min("content").alias("a"), F.max("content").alias("b"))
               .where("all_copies > 1").select("anchor", "all_copies", F.expr("a = b").alias("alike")))
    shared = freeze(join_counts(found, anchors, ["anchor"]))

    mixed = shared.where("not alike")
    contents = mixed.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.max("all_copies").alias("all_copies"),
        F.min(F.struct("key", "first", "windows", "at")).alias("one"))
    copied = join_counts(mixed, contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    whole = shared.where("alike").unionByName(copied).select(
        "key", F.col("first").alias("lo"), (F.col("first") + F.col("windows") + window - 1).alias("hi"))

    wanted = contents.groupBy(F.col("one.key").alias(KEY)).agg(F.collect_list(F.struct(
        "anchor", "copies", F.col("one.first").alias("first"), F.col("one.windows").alias("windows"),
        F.col("one.at").alias("at"), (F.col("all_copies") > crowd).alias("crowded"))).alias(SPANS))
    sources = docs.join(wanted, KEY)  # all columns, so that this shuffle of the texts serves the caller's join too
    pieces = sources.mapInArrow(
        _fetch(sources.columns.index(KEY), sources.columns.index(text_col), units, window),
        "anchor long, copies long, key long, first long, windows int, at int, crowded boolean, piece binary")
    matched = (pieces.where("not crowded").repartition("anchor").sortWithinPartitions("anchor")
               .mapInPandas(_match(matcher, window), "key long, lo long, hi long"))
    parts = whole.unionByName(matched)
    if not mixed.where(F.col("all_copies") > crowd).isEmpty():
        parts = parts.unionByName(_match_crowds(pieces.where("crowded"), units, window))
    # Rows that are equal in id and text bring the same spans.
    return parts.groupBy(F.col("key").alias(KEY)).agg(F.collect_set(F.struct("lo", "hi")).alias(SPANS))


def _fetch(key_at: int, text_at: int, units: Units, window: int):
    """Cut the wanted stretches out of their texts."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, wanted in zip(batch.column(key_at).to_pylist(), batch.column(text_at).to_pylist(),
                                         batch.column(batch.num_columns - 1).to_pylist()):
                ranges = [(x["first"], x["first"] + x["windows"] + window - 1) for x in wanted]
                rows += [(x["anchor"], x["copies"], key, x["first"], x["windows"], x["at"], x["crowded"], piece)
                         for x, piece in zip(wanted, units.cut(text.encode(), ranges))]
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                    ["anchor", "copies", "key", "first", "windows", "at", "crowded", "piece"])

    return fetch


def _match(matcher, window: int):
    """Hand the matcher whole anchors, about ``BATCH_BYTES`` at a time."""

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        hits = matcher(rows)
        hit = rows.loc[hits["row"]]
        begin = hit["first"].to_numpy()
        return pd.DataFrame({"key": hit["key"].to_numpy(), "lo": begin + hits["lo"].to_numpy(),
                             "hi": begin + hits["hi"].to_numpy() + window - 1})

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            begin, sizes = 0, batch["piece"].str.len().to_numpy().cumsum()
            for end in np.flatnonzero(np.diff(batch["anchor"].to_numpy())) + 1:
                if size + sizes[end - 1] >= BATCH_BYTES:
                    yield answer(pd.concat([*held, batch.iloc[begin:end]]))
                    held, begin, size = [], end, -sizes[end - 1]
            if begin < len(batch):
                held.append(batch.iloc[begin:])
                size += sizes[-1]
        if held:
            yield answer(pd.concat(held))

    return match


def _match_crowds(pieces: DataFrame, units: Units, window: int) -> DataFrame:
    """Repeated windows of anchors with very many stretches, by counting window hashes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            if rows.empty:
                continue
            hashes = []
            for piece, count in zip(rows["piece"], rows["windows"]):
                sums = _sums(units.hashes(piece))
                hashes.append(((sums[window:] - sums[:-window]) * _powers()[1][:count]).view(np.int64))
            counts = rows["windows"].to_numpy()
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(rows["anchor"].to_numpy(), counts)), pa.array(np.concatenate(hashes)),
                 pa.array(np.repeat(rows["copies"].to_numpy(), counts)), pa.array(np.repeat(rows["key"].to_numpy(), counts)),
                 pa.array(np.repeat(rows["first"].to_numpy(), counts) + at)],
                ["anchor", "hash", "copies", "key", "lo"])

    windows = pieces.mapInArrow(hashed, "anchor long, hash long, copies long, key long, lo long")
    repeated = windows.groupBy("anchor", "hash").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    return windows.join(repeated, ["anchor", "hash"], "left_semi").select("key", "lo", (F.col("lo") + window).alias("hi"))


def union_of(spans: list[dict] | None) -> np.ndarray:
    """Spans as sorted disjoint rows (lo, hi); spans that touch become one."""
    if not spans:
        return np.empty((0, 2), np.int64)
    lo, hi = np.array([(x["lo"], x["hi"]) for x in spans], np.int64).T
    order = np.argsort(lo, kind="stable")
    lo, hi = lo[order], np.maximum.accumulate(hi[order])
    new = np.append(True, lo[1:] > hi[:-1])
    return np.column_stack([lo[new], hi[np.append(np.flatnonzero(new)[1:] - 1, len(lo) - 1)]])
