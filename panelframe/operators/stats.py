"""Exact order statistics and modes that stay distributed under skew.

Spark's ``percentile`` and ``median`` aggregates hold every distinct value of
a group in one task.  For a panel where one country (or one column, for
whole-column statistics) can hold a third of all rows, that does not scale.
:func:`exact_quantiles` computes the same interpolated quantiles without ever
gathering a group:

1. a sketch of each large group gives close bounds around every quantile, and
   values outside of them are counted together, so only a few per mille of the
   distinct values are kept;
2. duplicates collapse into ``(group, value, weight)`` counts (map-side
   partial aggregation);
3. the counts are range-partitioned on ``(group, value)``, so a hot group is
   split over many partitions by value, and frozen in the checkpoint folder;
4. per-(partition, group) weight totals (a table of at most partitions +
   groups rows) give each piece's rank offset;
5. a running sum inside each piece gives every distinct value its rank range;
6. the values at the two ranks around ``(n - 1) * p`` are picked and
   interpolated as NumPy's ``linear`` method does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelframe.functions.columns import col
from panelframe.session import freeze, sized_broadcast

# Accuracy of the sketch that bounds quantiles: its rank error is 1 / ACCURACY of
# a group's rows.  Groups of less than 10 times as many rows are not sketched.
ACCURACY = 1000


def _null_safe_on(keys):
    """Join condition equating ``keys`` with their ``_o_`` copies, null
    matching null (a null group key is a group of its own)."""
    cond = None
    for k in keys:
        c = col(k).eqNullSafe(col(f"_o_{k}"))
        cond = c if cond is None else cond & c
    return cond


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """NumPy's interpolation: a + (b - a) t, computed from b when t >= 0.5."""
    d = b - a
    return F.when(t >= 0.5, b - d * (F.lit(1.0) - t)).otherwise(a + d * t)


def _bounds(df: DataFrame, groups: list[str], value: Column, probs: list[float]) -> DataFrame:
    """Values below and above each quantile of the groups with many rows: (_b_ groups..., _lo, _hi).

    The sketch's rank error is at most 1 / ``ACCURACY`` of the rows; the bounds
    keep three times that distance.
    """
    margin = 3 / ACCURACY
    below, above = ([min(max(p + side * margin, 0.0), 1.0) for p in probs] for side in (-1, 1))
    found = df.groupBy(*[col(g).alias(f"_b_{g}") for g in groups]).agg(
        F.count(value).alias("_n"), F.percentile_approx(value, below + above, ACCURACY).alias("_q"))
    return found.where(col("_n") >= 10 * ACCURACY).select(
        *[col(f"_b_{g}") for g in groups], F.slice("_q", 1, len(probs)).alias("_lo"), F.slice("_q", len(probs) + 1, len(probs)).alias("_hi"))


def _narrowed(df: DataFrame, groups: list[str], value: Column, probs: list[float]) -> DataFrame:
    """(groups..., _v, _side): values within the bounds with side 0.  Others are
    replaced by the next bound: the last one below them with side 1, or the first
    one of all with side -1, which keeps their order."""
    bounds = sized_broadcast(_bounds(df, groups, value, probs))
    on = F.lit(True)
    for g in groups:
        on = on & col(g).eqNullSafe(col(f"_b_{g}"))
    inside, under = F.lit(False), F.lit(None).cast("double")
    for i in range(len(probs)):
        inside = inside | value.between(col("_lo")[i], col("_hi")[i])
        under = F.when(value > col("_hi")[i], F.greatest(col("_hi")[i], under)).otherwise(under)
    kept = col("_lo").isNull() | inside
    return df.join(bounds, on, "left").select(
        *[col(g) for g in groups], F.when(kept, value).otherwise(F.coalesce(under, F.array_min("_lo"))).alias("_v"),
        F.when(kept, 0).when(under.isNull(), -1).otherwise(1).alias("_side"))


def exact_quantiles(df: DataFrame, groups, value: str, probs, names=None,
                    partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Interpolated quantiles of ``value`` per group, nulls ignored.

    Returns ``groups..., n`` and one double column per probability (named by
    ``names``, default ``q0, q1, ...``).  Groups with no non-null value are
    absent.  ``partitions`` sets the range partitioning (default: the
    session's shuffle partitions).  ``weight`` names a column of row counts
    when ``df`` is already aggregated to one (groups, value, count) row per
    distinct double value; the counts are then used as they are, without
    another shuffle.
    """
    groups = list(groups)
    probs = list(probs)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    spark = df.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = col(value).cast("double")
    present = df.where(v.isNotNull())
    if weight:
        counts = present.select(*[col(g) for g in groups], v.alias("_v"), F.lit(0).alias("_side"), col(weight).alias("_w"))
    else:
        counts = (_narrowed(present, groups, v, probs).groupBy(*[col(g) for g in groups], "_v", "_side")
                  .agg(F.count(F.lit(1)).alias("_w")))
    ranged = freeze(counts.repartitionByRange(p, *[col(g) for g in groups], col("_v"), col("_side"))
                    .withColumn("_pid", F.spark_partition_id()))
    piece = (ranged.groupBy("_pid", *[col(g) for g in groups])
             .agg(F.sum("_w").alias("_s")))
    by_group = Window.partitionBy(*[col(g) for g in groups])
    offsets = (piece
               .withColumn("_off", F.coalesce(F.sum("_s").over(
                   by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_n", F.sum("_s").over(by_group))
               .drop("_s"))
    in_piece = Window.partitionBy("_pid", *[col(g) for g in groups]).orderBy("_v", "_side")
    ranks = (ranged
             .withColumn("_before", F.coalesce(F.sum("_w").over(
                 in_piece.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .join(offsets.select(*[col(c).alias(f"_o_{c}") for c in offsets.columns]),
                   _null_safe_on(["_pid", *groups]))
             .drop(*[f"_o_{c}" for c in ["_pid", *groups]])
             .withColumnRenamed("_o__off", "_off").withColumnRenamed("_o__n", "_n"))
    ranks = (ranks
             .withColumn("_start", col("_off") + col("_before"))
             .withColumn("_end", col("_start") + col("_w") - 1))
    missed = F.raise_error(F.lit("the bounds around a quantile missed it")).cast("double")
    found = F.when(col("_side") == 0, col("_v")).otherwise(missed)
    aggs = [F.max(col("_n")).alias("n")]
    for i, q in enumerate(probs):
        h = (col("_n") - 1).cast("double") * F.lit(float(q))
        lo = F.floor(h)
        hi = F.least(lo + 1, col("_n") - 1)
        aggs.append(F.max(F.when((col("_start") <= lo) & (lo <= col("_end")), found))
                    .alias(f"_lo{i}"))
        aggs.append(F.max(F.when((col("_start") <= hi) & (hi <= col("_end")), found))
                    .alias(f"_hi{i}"))
        aggs.append(F.max(h - lo).alias(f"_t{i}"))
    out = ranks.groupBy(*[col(g) for g in groups]).agg(*aggs)
    return out.select(*[col(g) for g in groups], "n",
                      *[_lerp(col(f"_lo{i}"), col(f"_hi{i}"), col(f"_t{i}")).alias(names[i])
                        for i in range(len(probs))])


def small_quantiles(df: DataFrame, groups, value: str, probs, names=None) -> DataFrame:
    """Interpolated quantiles with Spark's ``percentile`` aggregate, for inputs
    whose groups are known to be small (one row per country, per experiment)."""
    groups = list(groups)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = col(value).cast("double")
    aggs = [F.count(v).alias("n")] + [F.percentile(v, float(q)).alias(n)
                                      for q, n in zip(probs, names)]
    g = df.where(v.isNotNull())
    return g.groupBy(*[col(x) for x in groups]).agg(*aggs) if groups else g.agg(*aggs)


def group_mode(df: DataFrame, groups, value: str, name: str = "mode", weight: str | None = None) -> DataFrame:
    """Most frequent non-null value per group; ties go to the smallest value.
    ``weight`` names a column of row counts if ``df`` is aggregated already.

    Counting ``(group, value)`` pairs is a partial aggregation, and picking the
    winner is a second one over the (much smaller) count table.
    """
    groups = list(groups)
    counts = (df.where(col(value).isNotNull())
              .groupBy(*[col(g) for g in groups], col(value).alias("_v"))
              .agg((F.sum(col(weight)) if weight else F.count(F.lit(1))).alias("_c")))
    best = F.min(F.struct((-col("_c")).alias("k"), col("_v").alias("v")))
    out = counts.groupBy(*[col(g) for g in groups]).agg(best.alias("_b")) if groups \
        else counts.agg(best.alias("_b"))
    return out.select(*[col(g) for g in groups], col("_b").getField("v").alias(name))


def long_values(df: DataFrame, ids, columns, value_type: str = "double",
                name: str = "column_name", value: str = "value") -> DataFrame:
    """Wide to long over ``columns``: ``ids..., column_name, value`` with the
    values cast to ``value_type``."""
    cast = df.select(*[col(i) for i in ids], *[col(c).cast(value_type).alias(c) for c in columns])
    return cast.unpivot([col(i) for i in ids], [col(c) for c in columns], name, value)
