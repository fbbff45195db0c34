"""A Merkle manifest of a dataset: digests that prove what each record was.

Records are leaves.  Those of a group are ordered by id; runs of ``FANOUT`` nodes
are hashed into their parent until one is left, the group's subroot.  The subroots,
ordered by group, become one root in the same way.

A node is labelled with the interval of leaf ranks that it covers.  An ancestor's
interval contains those of all nodes below it, so ancestors are attached by joins on
containment, level by level, with the interval's place among those of its level as
the join's bucket.  A parent lists the intervals of its children; those other than a
node's own are its siblings.  The siblings on the way to the root are a record's
proof: with them, :func:`fold` recomputes the root from the record alone.

A bucket has at most ``FANOUT`` nodes, however many records a group has.  Null groups
and ids come first.  Equal ids are ordered by digest, so repeated rows don't change
the root.  An empty table has no rows, and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.operators.order import row_index
from panelframe.session import freeze, sized_broadcast

#: Nodes that are hashed into one parent.
FANOUT = 8

_NODE = ["tree", "size", "lo", "hi", "digest"]
_STEP = "array<struct<left: string, right: string>>"


def digest(*values: Column) -> Column:
    """The digest of a record: its values in order, each with its length in bytes, nulls as ``-``."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, from the leaves up; ``children`` of each but the leaves.

    A tree with ``size`` leaves ends at the node that covers them all.
    """
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        width *= FANOUT
        runs = (levels[-1].where("hi - lo < size").groupBy("tree", "size", F.expr(f"lo div {width}").alias("bucket"))
                .agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children")))
        levels.append(freeze(runs.select("tree", "size", F.element_at("children", 1)["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
                                         F.sha2(_joined(F.col("children")), 256).alias("digest"), "children")))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The top node of each tree: (tree, digest)."""
    tops = [nodes.where("hi - lo = size").select("tree", "digest") for nodes in levels]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def _with_paths(levels: list[DataFrame]) -> DataFrame:
    """The leaves with ``top``, the digest of their tree's top, and ``path``, the siblings on the way there."""
    above, width = None, FANOUT ** (len(levels) - 1)
    for nodes in reversed(levels):
        placed = nodes.where("hi - lo = size").withColumns({"top": F.col("digest"), "path": F.array().cast(_STEP)})
        if above is not None:
            ancestors = above.select("tree", F.expr(f"lo div {width}").alias("bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"),
                                     F.col("children").alias("run"), "top", F.col("path").alias("further"))
            inner = nodes.where("hi - lo < size").withColumn("bucket", F.expr(f"lo div {width}")).join(ancestors, ["tree", "bucket"])
            siblings = F.struct(_joined(F.filter("run", lambda node: node["hi"] <= F.col("lo"))).alias("left"),
                                _joined(F.filter("run", lambda node: node["lo"] >= F.col("hi"))).alias("right"))
            inner = inner.where("lo >= `from` and hi <= `to`").withColumn("path", F.concat(F.array(siblings), "further"))
            placed = placed.unionByName(inner.select(placed.columns))
            width //= FANOUT
        above = placed
    return above


def prove(records: DataFrame, digest_col: str = "digest", id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """Add ``subroot``, ``root`` and ``path``, the digests left and right of each node from the record's to the root.

    All columns of ``records`` are carried along, so leave long texts out.  Added
    columns replace columns of the same names.
    """
    records = records.drop("subroot", "root", "path")
    rows = records.select(F.col(f"`{group_col}`").alias("group"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{digest_col}`").alias("digest"),
                          F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("record"))
    rows = row_index(rows, [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest").asc_nulls_first()], "place")
    groups = sized_broadcast(rows.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("size")).withColumnRenamed("group", "name"))
    leaf = [F.expr("place - tree").alias("lo"), F.expr("place - tree + 1").alias("hi")]
    levels = _levels(rows.join(groups, F.col("group").eqNullSafe(F.col("name"))).select("tree", "size", *leaf, "digest", "record"))

    tops = row_index(_roots(levels), [F.col("tree")], "place").withColumnRenamed("tree", "below")
    count = F.lit(tops.count())
    tops = tops.select(F.lit(0).cast("long").alias("tree"), count.cast("long").alias("size"), F.col("place").alias("lo"),
                       F.expr("place + 1").alias("hi"), "digest", "below")
    tops = sized_broadcast(_with_paths(_levels(tops)).select(F.col("below").alias("tree"), F.col("top").alias("root"), F.to_json("path").alias("further")))
    found = _with_paths(levels).join(tops, "tree")
    return found.select("record.*", F.col("top").alias("subroot"), "root", F.concat("path", F.from_json("further", _STEP)).alias("path"))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on the way to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a record's digest and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
