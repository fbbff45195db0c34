"""Joins whose keys may hold very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counts(rows: DataFrame, counts: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join rows with what was aggregated by the same keys; the first is a number.

    The join's key is the turned first key.  So the aggregates are shuffled again,
    and adaptive execution can split a key with very many rows, which it cannot
    if the join runs in the stage of the aggregation.
    """
    turned = F.bitwise_not(keys[0]).alias("turned")
    return rows.select("*", turned).join(counts.select("*", turned).drop(keys[0]), ["turned", *keys[1:]], how).drop("turned")
