"""Ordered access: dense row numbers, first and last rows.

The panel order is (entity, region with null first, date).  Row numbers are
computed without a global single-partition window: rows are range-partitioned
on the order, numbered inside each partition, and offset by the counts of the
partitions before them (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelframe.functions.columns import col
from panelframe.session import freeze
from panelframe.spec import DEFAULT_SPEC, PanelSpec

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def panel_order(spec: PanelSpec = DEFAULT_SPEC, descending: bool = False) -> list[Column]:
    """Sort expressions of the panel order (or its exact reverse)."""
    e, r, d = (col(c) for c in spec.order)
    if descending:
        return [e.desc_nulls_last(), r.desc_nulls_last(), d.desc_nulls_last()]
    return [e.asc_nulls_first(), r.asc_nulls_first(), d.asc_nulls_first()]


def row_index(df: DataFrame, order: list[Column], name: str = "row_index",
              partitions: int | None = None) -> DataFrame:
    """``df`` with a dense 0-based position in ``order`` (which must be total).

    Range partitioning sorts the rows across partitions; within a partition
    the sorted position comes from ``monotonically_increasing_id``.  The
    numbered rows are frozen in the checkpoint folder so that the per-partition
    counts and the rows they offset come from the same materialisation.
    """
    spark = df.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = freeze(df.repartitionByRange(p, *order).sortWithinPartitions(*order)
                      .withColumn("_mid", F.monotonically_increasing_id()))
    with_part = numbered.withColumn("_part", F.shiftright(col("_mid"), _LOCAL_BITS))
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, so one window and a broadcast.
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = col("_mid") - F.shiftleft(col("_part"), _LOCAL_BITS)
    return (with_part.join(F.broadcast(offsets), "_part")
            .withColumn(name, (col("_off") + local).cast("bigint"))
            .drop("_part", "_mid", "_off"))


def head_rows(df: DataFrame, order: list[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a per-partition top-n, then a merge)."""
    return df.orderBy(*order).limit(n)


def tail_rows(df: DataFrame, order: list[Column], reverse: list[Column], n: int = 5) -> DataFrame:
    """The last ``n`` rows in ``order``, listed in that order; ``reverse`` is
    the exact reverse of ``order``."""
    return df.orderBy(*reverse).limit(n).orderBy(*order)
