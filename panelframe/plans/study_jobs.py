"""Jobs that compare countries, policies and states of the panel: (spark, data folder) -> DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelframe.operators import effects, features, history, likeness
from panelframe.plans import tables
from panelframe.sources.panel import read_panel, rejection_reason, type_panel, union_all
from panelframe.spec import DEFAULT_SPEC, TOP_LEVEL, short_name

SPEC = DEFAULT_SPEC
POLICIES = {raw: short_name(raw) for raw in SPEC.raw_names if short_name(raw) in TOP_LEVEL}


def mortality_all_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mortality rate of every country, with populations from the map where the covariates lack them."""
    return features.mortality_all_countries(tables.clean(spark, base_dir), tables.covariates(spark, base_dir), tables.shapes(spark, base_dir))


def policy_duration_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long governments keep each policy at one level before they change it."""
    return history.policy_durations(tables.raw_panel(spark, base_dir), POLICIES)


def policy_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of policies that are in force together on a fifth of all jurisdiction-days."""
    return likeness.policy_packages(tables.raw_panel(spark, base_dir), POLICIES)


def similar_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five countries whose stringency ran most like each country's."""
    return likeness.similar_countries(tables.raw_panel(spark, base_dir))


def country_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five clusters of countries with similar policies, spending, indexes and outcomes."""
    return likeness.country_clusters(tables.clean(spark, base_dir))


def panel_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every version of each jurisdiction-day with its time of validity."""
    loads = union_all([read_panel(spark, tables.table_path(base_dir, name), SPEC) for name in ("policy_panel", "panel_backfill")])
    valid = type_panel(loads.where(rejection_reason(SPEC) == ""), SPEC, strict=False)
    out = tables.job_folder(spark, "panel_version_history", base_dir)
    history.version_history(valid).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def policy_effect_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each containment policy goes with the growth of new cases two weeks later."""
    policies = {raw: name for raw, name in POLICIES.items() if name in SPEC.families["containment"]}
    return effects.policy_effects(tables.raw_panel(spark, base_dir), policies)


def case_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score forecasts of new cases made on the first of each month of 2021 and 2022."""
    origins = [dt.date(year, month, 1) for year in (2021, 2022) for month in range(1, 13)]
    return effects.forecast_backtest(tables.raw_panel(spark, base_dir), origins)
