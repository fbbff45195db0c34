"""Pairwise-complete Pearson correlation of many columns.

Each pair (a, b) uses only the rows where both values are present, as pandas'
``DataFrame.corr`` does.  Exploding every row into its ~k²/2 pairs would
multiply the shuffled data by that factor, and k² separate ``corr`` aggregates
do not fit one plan.  Instead every task reduces its rows to a handful of
k x k matrices with NumPy (counts, sums, squares and cross products over the
rows where both columns are present, plus min and max for the constant
check); Spark then adds the matrices of all tasks with one small aggregate.
The shuffle is k² rows per task, whatever the number of rows.
Every task centres the values on means of its own first rows, so the sums stay
accurate for large counts and the table is read only once.  Means and squared
deviations of the tasks are then combined about the common mean of each pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.functions.columns import col
from panelframe.session import freeze

_STATS_SCHEMA = "a int, b int, n double, mean double, other double, q double, mn double, mx double, p double"

# Rows of a batch that are searched first for two different values.
FIRST_ROWS = 200


def _partition_moments(means: list[float]):
    """Statistics of each pair (a, b) over the rows of a task where both are present: their
    number, both means, a's squared deviations, min and max, and the products of deviations.

    ``means`` are values near the columns' means; NaN takes the mean of the first batch with values.
    """
    k = len(means)

    def run(batches):
        near = np.array(means, dtype="float64")
        n = np.zeros((k, k))
        s = np.zeros((k, k))
        q = np.zeros((k, k))
        p = np.zeros((k, k))
        mn = np.full((k, k), np.inf)
        mx = np.full((k, k), -np.inf)
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seen = True
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            mf = m.astype("float64")
            new = np.isnan(near) & m.any(axis=0)
            near[new] = np.nanmean(x[:, new], axis=0)
            z = np.where(m, x - near, 0.0)
            n += mf.T @ mf
            s += z.T @ mf          # s[a, b]: sum of a where both present
            q += (z * z).T @ mf
            p += z.T @ z
            # Two different values show that a column varies, so only pairs without them look on.
            # A few rows show it for most of them.
            for rows in (slice(0, FIRST_ROWS), slice(FIRST_ROWS, None)):
                xs, ms = x[rows], m[rows]
                for b in np.flatnonzero(ms.any(axis=0)):
                    same = np.flatnonzero(mn[:, b] >= mx[:, b])
                    if not len(same):
                        continue
                    both = ms[:, b, None] & ms[:, same]
                    mn[same, b] = np.minimum(mn[same, b], np.where(both, xs[:, same], np.inf).min(axis=0))
                    mx[same, b] = np.maximum(mx[same, b], np.where(both, xs[:, same], -np.inf).max(axis=0))
        if not seen:
            return
        shared = np.maximum(n, 1)
        mean = np.where(n > 0, near[:, None] + s / shared, 0.0)
        q -= s * s / shared
        p -= s * s.T / shared
        a_idx, b_idx = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "a": a_idx.ravel().astype("int32"), "b": b_idx.ravel().astype("int32"),
            "n": n.ravel(), "mean": mean.ravel(), "other": mean.T.ravel(), "q": q.ravel(),
            "mn": np.where(np.isinf(mn), np.nan, mn).ravel(),
            "mx": np.where(np.isinf(mx), np.nan, mx).ravel(), "p": p.ravel()})
    return run


def corr_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """(col_a, col_b, pos_a, pos_b, r) for every ordered pair of ``columns``,
    the diagonal included.  r is null with fewer than two shared rows or when
    either column is constant over them; r(a, b) = r(b, a) exactly."""
    values = df.select(*[col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    tasks = freeze(values.mapInPandas(_partition_moments([float("nan")] * len(columns)), _STATS_SCHEMA))
    rows = F.greatest(F.sum("n"), F.lit(1.0))
    common = tasks.groupBy("a", "b").agg((F.sum(col("n") * col("mean")) / rows).alias("mean_a"),
                                         (F.sum(col("n") * col("other")) / rows).alias("mean_b"))
    off_a, off_b = col("mean") - col("mean_a"), col("other") - col("mean_b")
    # One row per column pair, read several times below.
    stats = freeze(tasks.join(F.broadcast(common), ["a", "b"]).groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.sum(col("q") + col("n") * off_a * off_a).alias("q"),
        F.min("mn").alias("mn"), F.max("mx").alias("mx"), F.sum(col("p") + col("n") * off_a * off_b).alias("p")))
    x, y = stats.alias("x"), stats.alias("y")
    # Upper triangle with the diagonal; y holds b's deviations over the same rows.
    pairs = (x.where(F.col("x.a") <= F.col("x.b"))
             .join(y, (F.col("x.a") == F.col("y.b")) & (F.col("x.b") == F.col("y.a"))))
    n, sxx, syy, sxy = F.col("x.n"), F.col("x.q"), F.col("y.q"), F.col("x.p")
    valid = ((n >= 2) & (F.col("x.mn") < F.col("x.mx")) & (F.col("y.mn") < F.col("y.mx"))
             & (sxx > 0) & (syy > 0))
    r = F.when(valid, F.when(F.col("x.a") == F.col("x.b"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy)))))
    upper = pairs.select(F.col("x.a").alias("pos_a"), F.col("x.b").alias("pos_b"), r.alias("r"))
    lower = upper.where(col("pos_a") != col("pos_b")).select(
        col("pos_b").alias("pos_a"), col("pos_a").alias("pos_b"), "r")
    names = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(i), F.lit(c))])
    return (upper.unionByName(lower)
            .select(names[col("pos_a")].alias("col_a"), names[col("pos_b")].alias("col_b"),
                    "pos_a", "pos_b", "r"))


def corr_triangle(corr: DataFrame) -> DataFrame:
    """The strict lower triangle (pos_a > pos_b), nulls kept."""
    return corr.where(col("pos_a") > col("pos_b")).select("col_a", "col_b", "r")


def strong_pairs(corr: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Unordered pairs of different columns with abs(r) >= threshold, the
    name that sorts first (by code point) in col_a, with a printable label."""
    return (corr.where((col("col_a") < col("col_b")) & (F.abs(col("r")) >= threshold))
            .select("col_a", "col_b", "r",
                    F.format_string("%s ~ %s: r = %.2f", col("col_a"), col("col_b"), col("r"))
                    .alias("label")))
