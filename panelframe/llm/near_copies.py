"""MinHash near-dedup with an LSH forest.

A document is the set of its distinct shingles, five consecutive words in lower
case.  Its signature holds the smallest values of many hash functions over the
set; two signatures agree in about the share of shingles that two sets have in
common.  The forest sorts all signatures several times, each time from another
element on.  Documents next to each other in an order share the longest prefix and
are compared.

Documents that share their first elements make a region.  An original with very many
copies may be next to few of them, and the copies may be alike only to it.  So all
documents of a region are compared with its centre, the one that the others agree with
most.  Then the region is split: documents that leave the centre's prefix at the same
element with the same value make a deeper region with a centre of its own.  So the
depth adapts to how crowded a region is, and a document meets as many centres as it
leaves prefixes, however many documents a region has.

Documents with equal sets are taken together first.  Neighbours whose signatures
agree well are confirmed on the full sets of shingles, and linked if the sets
share enough.  A group is all documents that links connect.

A document of fewer than five words is one shingle, all its words.  Null and
empty texts have none and are linked with nothing.  Rows that repeat an id are
one document to :func:`groups`: they get the same group, and the same ``kept`` if
their texts are equal too; :func:`representatives` leaves one row of them.  Added columns replace
columns of the same names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm import repeats
from panelframe.llm.components import components
from panelframe.llm.memory import Memory, small_batches
from panelframe.session import freeze, sized_broadcast

#: Consecutive words of a shingle.
WORDS = 5
#: Share of all shingles of two documents that linked documents have in common.
SIMILARITY = 0.8
#: Elements of a signature, orders in the forest, and elements that neighbours share at least.
ELEMENTS, TREES, DEPTH = 64, 16, 3
#: Rows of an order that are searched at once, unless a region ends before.
BLOCK = 1 << 16
#: Characters of texts whose shingles a worker remembers.
REMEMBERED = 4_000_000
#: Bytes of a label that name its region: the order's number and the first elements.
HEAD = 1 + 2 * DEPTH

_MIX = np.uint64(0xD6E8FEB86659FD93)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles."""
    words = repeats.word_hashes((text or "").encode().lower())
    if not len(words):
        return words
    width = min(WORDS, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = (out ^ (out >> np.uint64(31))) * _MIX + words[i:len(words) - width + 1 + i]
    return np.unique((out ^ (out >> np.uint64(31))) * _MIX)


@lru_cache(maxsize=1)
def _multipliers() -> np.ndarray:
    return np.random.default_rng(3).integers(0, 2**63, (ELEMENTS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function, as 16 well-mixed bits."""
    least = np.full((ELEMENTS, 1), np.uint64(2**64 - 1))
    for i in range(0, len(hashes), 2048):
        least = np.minimum(least, (hashes[i:i + 2048] * _multipliers()).min(axis=1, keepdims=True))
    return (((least ^ (least >> np.uint64(29))) * _MIX) >> np.uint64(48)).astype(np.uint16)[:, 0]


def _sketch(texts: pa.Array) -> pa.Array:
    sizes, sets, signatures = [], [], []
    for text in texts.to_pylist():
        hashes = shingles(text)
        sizes.append(len(hashes))
        sets.append(int((hashes ^ (hashes >> np.uint64(17))).sum(dtype=np.uint64).view(np.int64)))
        signatures.append(signature(hashes).tobytes() if len(hashes) else None)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(signatures, pa.binary())],
        ["n_shingles", "set_id", "signature"])


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A label for each order: its number, the first elements whole, the others by one byte."""
    for batch in batches:
        if not batch.num_rows:
            continue
        whole = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, ELEMENTS)
        short = whole.astype(np.uint8)
        labels = []
        for tree in range(TREES):
            at = tree * (ELEMENTS // TREES)
            rest = np.roll(short, -at, axis=1)[:, DEPTH:]
            first = np.ascontiguousarray(np.roll(whole, -at, axis=1)[:, :DEPTH]).view(np.uint8)
            labels.append(np.column_stack([np.full(len(whole), tree, np.uint8), first, rest]))
        labels = np.concatenate(labels)
        yield pa.RecordBatch.from_arrays(
            [pa.FixedSizeBinaryArray.from_buffers(pa.binary(labels.shape[1]), len(labels), [None, pa.py_buffer(labels.tobytes())])
             .cast(pa.binary()), pa.array(np.tile(batch.column("node").to_numpy(), TREES))], ["label", "node"])


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Elements in which labels of one region agree."""
    return DEPTH + (a[:, HEAD:] == b[:, HEAD:]).sum(axis=1)


def _centre(labels: np.ndarray) -> int:
    """The row whose elements the others have most."""
    at = labels[:, HEAD:] + np.arange(0, 256 * (ELEMENTS - DEPTH), 256)
    return int(np.bincount(at.ravel())[at].sum(axis=1).argmax())


def _regions(labels: np.ndarray) -> np.ndarray:
    """Where the regions of sorted labels begin, and the end."""
    return np.concatenate([[0], np.flatnonzero((labels[1:, :HEAD] != labels[:-1, :HEAD]).any(axis=1)) + 1, [len(labels)]])


def _search(labels: np.ndarray, agree: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that agree in enough elements, among neighbours and between rows and centres.  ``labels`` are sorted."""
    bounds = _regions(labels)
    after = np.setdiff1d(np.arange(len(labels)), bounds)
    found = [(after - 1, after)]
    crowded = np.diff(bounds) > 2
    regions = list(zip(bounds[:-1][crowded].tolist(), bounds[1:][crowded].tolist()))
    while regions:
        begin, end = regions.pop()
        part = labels[begin:end]
        centre = _centre(part)
        found.append((np.full(len(part) - 1, begin + centre), np.delete(np.arange(begin, end), centre)))
        # Where each row leaves the centre's prefix, and with which value; rows equal to the centre never do.
        same = np.column_stack([part == part[centre], np.zeros(len(part), bool)])
        left = same.argmin(axis=1)
        value = np.column_stack([part, part[:, :1]])[np.arange(len(part)), left]
        cuts = np.concatenate([[0], np.flatnonzero((left[1:] != left[:-1]) | (value[1:] != value[:-1])) + 1, [len(part)]])
        deeper = (np.diff(cuts) > 2) & (left[cuts[:-1]] < part.shape[1])
        regions += zip((begin + cuts[:-1][deeper]).tolist(), (begin + cuts[1:][deeper]).tolist())
    u, v = map(np.concatenate, zip(*found))
    close = np.concatenate([_agreement(labels[u[i:i + BLOCK]], labels[v[i:i + BLOCK]]) >= agree for i in range(0, len(u) + 1, BLOCK)])
    return u[close], v[close]


def _candidates(agree: int):
    """Pairs (u, v) of an order's rows, and centres (u, label) of regions that may go on elsewhere."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, nodes, held, size = [], [], 0, BLOCK
        for batch in batches:
            if batch.num_rows:
                labels.append(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(batch.num_rows, -1))
                nodes.append(batch.column(1).to_numpy())
                held += batch.num_rows
            if held >= size:
                whole, ids = np.concatenate(labels), np.concatenate(nodes)
                done = int(_regions(whole)[-2]) or held  # the last region may go on, but one that fills a block is cut
                yield _found(whole[:done], ids[:done], agree)
                labels, nodes, held = [whole[done:]], [ids[done:]], held - done
                size = held + BLOCK
        if held:
            yield _found(np.concatenate(labels), np.concatenate(nodes), agree)

    return candidates


def _found(labels: np.ndarray, nodes: np.ndarray, agree: int) -> pa.RecordBatch:
    u, v = (nodes[rows] for rows in _search(labels, agree))
    bounds = _regions(labels)
    centres = [a + _centre(labels[a:b]) for a, b in {(bounds[0], bounds[1]), (bounds[-2], bounds[-1])}]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([np.minimum(u, v), nodes[centres]])),
         pa.concat_arrays([pa.array(np.maximum(u, v)), pa.nulls(len(centres), pa.int64())]),
         pa.concat_arrays([pa.nulls(len(u), pa.binary()), pa.array([labels[i].tobytes() for i in centres], pa.binary())])], ["u", "v", "label"])


def _choose(centres: pd.DataFrame) -> pd.DataFrame:
    """The centre of the centres that parts of one region have."""
    labels = np.frombuffer(b"".join(centres["label"]), np.uint8).reshape(len(centres), -1)
    return centres.iloc[[_centre(labels)]]


def _alike(agree: int):
    """Pairs whose labels agree in enough elements."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                        for c in ("label", "asked_label"))
                yield batch.select(["u", "v"]).filter(pa.array(_agreement(a, b) >= agree))

    return alike


def _confirm(percent: int):
    """Pairs whose full sets have at least ``percent`` of their shingles in common."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = Memory(shingles, REMEMBERED, len)
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("text_u").to_pylist(), batch.column("text_v").to_pylist()):
                x, y = sets[a], sets[b]
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["u", "v"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def linked(docs: DataFrame, sketches: DataFrame, percent: int, text_col: str = "text") -> DataFrame:
    """Documents of different sets that confirmed links connect: (node, root), as keys of rows.

    ``docs`` comes from :func:`repeats.keyed`; ``sketches`` has a row (node,
    signature) for each set, named by the key of one document.
    """
    share = percent / 100
    agree = int(ELEMENTS * share - 4.2 * (ELEMENTS * share * (1 - share)) ** 0.5)
    texts = docs.select(repeats.KEY, F.col(text_col).alias("text"))

    orders = sketches.select("node", "signature").mapInArrow(_orders, "label binary, node long")
    near = freeze(orders.repartitionByRange("label", "node").sortWithinPartitions("label", "node")
                  .mapInArrow(_candidates(agree), "u long, v long, label binary"))
    # Regions that are spread over several tasks or blocks are compared with one centre as well.
    region = F.substring("label", 1, HEAD)
    centres = near.where("v is null").select(region.alias("region"), F.col("u").alias("centre"), "label").distinct()
    spread = centres.groupBy("region").agg(F.count("*").alias("n")).where("n > 1").select("region")
    chosen = centres.join(spread, "region").groupBy("region").applyInPandas(_choose, "region binary, centre long, label binary")
    far = (orders.withColumn("region", region).join(sized_broadcast(chosen.withColumnRenamed("label", "asked_label")), "region")
           .where("node != centre").select(F.least("node", "centre").alias("u"), F.greatest("node", "centre").alias("v"), "label", "asked_label")
           .mapInArrow(_alike(agree), "u long, v long"))
    pairs = near.where("v is not null").select("u", "v").unionByName(far).distinct()
    return components(pairs.join(texts.toDF("u", "text_u"), "u").join(texts.toDF("v", "text_v"), "v")
                      .mapInArrow(_confirm(percent), "u long, v long"))


def _members(docs: DataFrame, percent: int, id_col: str, text_col: str) -> DataFrame:
    """The group of each key: (KEY, n_shingles, component_id, kept).  ``docs`` comes from :func:`repeats.keyed`."""
    small_batches(docs.sparkSession)
    sketch = F.arrow_udf(_sketch, "struct<n_shingles: long, set_id: long, signature: binary>")
    sketches = freeze(docs.select(repeats.KEY, F.col(id_col).alias("id"), sketch(text_col).alias("s"))
                      .select(repeats.KEY, "id", "s.*"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", F.col(repeats.KEY).alias("key")))
    sets = freeze(sketches.where("n_shingles > 0").groupBy("set_id").agg(
        first.alias("first"), F.min(repeats.KEY).alias("node"), F.first("signature").alias("signature")))
    roots = linked(docs, sets, percent, text_col)
    sets = sets.drop("signature").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = sets.groupBy("root").agg(F.min("first").alias("smallest"))
    return (sketches.join(sets.join(smallest, "root").select("set_id", "smallest"), "set_id", "left")
            .select(repeats.KEY, "n_shingles", F.coalesce("smallest.id", "id").alias("component_id"),
                    F.coalesce(F.col("smallest.key") == F.col(repeats.KEY), F.lit(True)).alias("kept"))
            .dropDuplicates([repeats.KEY]))


def groups(docs: DataFrame, percent: int = round(100 * SIMILARITY), id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept`` (whether this document stands for its group)."""
    docs = repeats.keyed(docs.drop("n_shingles", "component_id", "kept"), id_col, text_col)
    return docs.join(_members(docs, percent, id_col, text_col), repeats.KEY).drop(repeats.KEY)


def representatives(docs: DataFrame, percent: int = round(100 * SIMILARITY), id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row of each group, also if ids are null or rows are repeated."""
    docs = repeats.keyed(docs, id_col, text_col)
    kept = _members(docs, percent, id_col, text_col).where("kept").select(repeats.KEY)
    return docs.dropDuplicates([repeats.KEY]).join(kept, repeats.KEY, "left_semi").drop(repeats.KEY)
