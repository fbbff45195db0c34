"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm.joins import join_counts
from panelframe.session import freeze


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, root).

    ``edges`` has columns ``u`` and ``v``; both directions, repeats and loops are
    fine.  Every pass links the larger neighbours of each node, then its smaller
    ones, to its smallest neighbour, until all hang on their root; the number of
    passes grows with the logarithm of the longest path.
    """
    links = edges.where("u != v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    links, before = freeze(links), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = join_counts(both.where("v > u"), low, ["u"]).select(F.col("low").alias("u"), "v").distinct()
        low = large.groupBy("v").agg(F.min("u").alias("low"))
        small = join_counts(large, low, ["v"]).where("u != low").select(F.col("low").alias("u"), F.col("u").alias("v"))
        links = freeze(small.unionByName(low.select(F.col("low").alias("u"), "v")).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return links.select(F.col("v").alias("node"), F.col("u").alias("root")).unionByName(
                links.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct())
        before = now
