"""Cleaning audit: which keys a cleaning run removed, and by which step.

Everything is derived from one aggregate over the latest versions, grouped
by jurisdiction: partial aggregation keeps the hot country map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.functions.columns import col
from panelframe.operators.clean import (STEP_LATEST, STEP_OUTCOMES, STEP_VACCINATION, clean_from_flags,
                                        latest_versions, rows_removed, step_flags)
from panelframe.operators.profile import null_counts
from panelframe.sources.panel import type_panel
from panelframe.spec import DEFAULT_SPEC, PanelSpec


def survival_by(raw: DataFrame, keys, spec: PanelSpec = DEFAULT_SPEC, flagged: DataFrame | None = None) -> DataFrame:
    """Per key group: raw rows and rows left after each cleaning step
    (``flagged``: the ``step_flags`` rows, when already at hand)."""
    latest = flagged if flagged is not None else step_flags(latest_versions(type_panel(raw, spec), spec), spec)
    after = latest.groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("n_latest"),
        F.count_if(col("_outcomes_ok")).alias("n_outcomes"),
        F.count_if(col("_complete")).alias("n_complete"))
    before = raw.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("n_raw"))
    # Null-safe equality: a null region is a key value of its own.
    a, b = before.alias("a"), after.alias("b")
    cond = None
    for k in keys:
        c = F.col(f"a.`{k}`").eqNullSafe(F.col(f"b.`{k}`"))
        cond = c if cond is None else cond & c
    joined = a.join(b, cond, "left").select(
        *[F.col(f"a.`{k}`").alias(k) for k in keys], F.col("a.n_raw").alias("n_raw"),
        *[F.coalesce(F.col(f"b.{n}"), F.lit(0)).alias(n)
          for n in ("n_latest", "n_outcomes", "n_complete")])
    return joined


def _step_emptied(counts: DataFrame):
    return (F.when(col("n_latest") == 0, F.lit(STEP_LATEST))
            .when(col("n_outcomes") == 0, F.lit(STEP_OUTCOMES))
            .when(col("n_complete") == 0, F.lit(STEP_VACCINATION)))


def lost_keys(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """(entity, region, step) for every jurisdiction of the raw panel with no
    clean rows, and the first step after which it had none."""
    counts = survival_by(raw, [spec.entity, spec.region], spec)
    return (counts.where(col("n_complete") == 0)
            .select(col(spec.entity), col(spec.region), _step_emptied(counts).alias("step")))


def distinct_keys(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every entity of the raw panel and whether it still has clean rows."""
    counts = survival_by(raw, [spec.entity], spec)
    return counts.select(col(spec.entity), (col("n_complete") > 0).alias("in_clean"))


def cleaning_audit(raw: DataFrame, flagged: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """(check, item, value): removed rows per step, lost countries with their
    raw row counts, missing values per column before (raw names) and after
    (short names), and the shapes of both tables.  ``flagged`` holds the
    ``step_flags`` rows, read several times."""
    clean = clean_from_flags(flagged, spec)
    removed = rows_removed(raw, spec, flagged).select(
        F.lit("rows_removed").alias("check"), col("step").alias("item"), col("removed").alias("value"))
    by_country = survival_by(raw, [spec.entity], spec, flagged)
    lost = by_country.where(col("n_complete") == 0).select(
        F.lit("lost_country").alias("check"), col(spec.entity).alias("item"),
        col("n_raw").alias("value"))
    before = null_counts(raw).select(F.lit("missing_before").alias("check"),
                                     col("column_name").alias("item"), col("missing").alias("value"))
    after = null_counts(clean).select(F.lit("missing_after").alias("check"),
                                      col("column_name").alias("item"), col("missing").alias("value"))
    raw_rows = raw.count()
    clean_rows = clean.count()
    shape = raw.sparkSession.createDataFrame(
        [("shape", "raw_rows", raw_rows), ("shape", "clean_rows", clean_rows),
         ("shape", "raw_columns", len(raw.columns)), ("shape", "clean_columns", len(clean.columns))],
        "check string, item string, value bigint")
    return removed.unionByName(lost).unionByName(before).unionByName(after).unionByName(shape)
