"""Bounded samples of labelled texts that classifiers learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelframe.session import sized_broadcast


def sample_texts(labelled: DataFrame, per_label: int) -> DataFrame:
    """Up to ``per_label`` different texts of each label, those with the smallest
    hashes: (text, label).

    Only hashes are ranked, and the few chosen ones are sent to the texts, so the
    texts of the others are never shuffled.  Hashes are spread evenly, so a label's
    smallest ones lie below a bound that its count gives.  About twice as many as
    wanted do, and only these meet in one task.
    """
    hashed = labelled.select("text", "label", F.xxhash64("text").alias("hash"))
    order = Window.partitionBy("label").orderBy("hash")
    different = hashed.select("label", "hash").distinct()
    counts = sized_broadcast(different.groupBy("label").agg(F.count("*").alias("count")))
    place = F.col("hash") / F.lit(2.0**64) + 0.5  # from 0 to 1
    low = different.join(counts, "label").where(place * F.col("count") <= 2 * per_label)
    chosen = (low.withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= per_label).select("label", "hash"))
    return (hashed.join(F.broadcast(chosen), ["label", "hash"], "left_semi")
            .groupBy("label", "hash").agg(F.first("text").alias("text")).select("text", "label"))


def sample_labels(labels: DataFrame, id_col: str, label_col: str, per_label: int) -> DataFrame:
    """Up to ``per_label`` rows of each of the labels 0 and 1, those whose ids have
    the smallest hashes, ready to be sent to the texts."""
    order = F.xxhash64(id_col)
    bad, good = (labels.where(F.col(label_col) == value).orderBy(order, id_col).limit(per_label) for value in (0, 1))
    return F.broadcast(bad.unionByName(good))
