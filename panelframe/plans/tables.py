"""Locating the input tables of a data folder.

A data folder holds one Parquet table per name (``policy_panel.parquet``,
``country_covariates.parquet``, ``world_shapes.parquet``,
``score_cells.parquet``, ``policy_dictionary.parquet``).  Every job takes the
folder as an argument.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelframe.operators.clean import clean_panel
from panelframe.session import freeze, kept, short_methods, snapshot, work_path
from panelframe.sources.panel import read_panel, read_table
from panelframe.spec import DEFAULT_SPEC, PanelSpec


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def job_folder(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder a job stores its tables in below the shared work folder: one
    per job and input folder, so runs over different inputs never overwrite
    each other and a rerun over the same input resumes or replaces its own."""
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, name, tag)


def raw_panel(spark: SparkSession, base_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return read_panel(spark, table_path(base_dir, "policy_panel"), spec)


def clean(spark: SparkSession, base_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean panel, computed lazily from the raw feed."""
    return clean_panel(raw_panel(spark, base_dir, spec), spec)


def over_clean(spark: SparkSession, base_dir: str, job: Callable[[DataFrame], DataFrame],
               spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The result of a job that reads the clean panel in several passes.

    The panel is kept while the job runs and released after it, so no later job
    answers from an old copy.
    """
    with kept() as keep:
        return freeze(job(keep(clean(spark, base_dir, spec))))


def from_clean(spark: SparkSession, base_dir: str, job: Callable[[DataFrame], DataFrame], columns: tuple[str, ...] = (),
               spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """As ``over_clean``, for results as long as the panel itself or passes over few columns.

    The panel (or some ``columns`` of it) is stored once and the result computed from it
    when read, so the long result isn't stored as well.
    """
    panel = clean(spark, base_dir, spec)
    with short_methods(spark):
        return job(snapshot(panel.select(*columns) if columns else panel))


def covariates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "country_covariates"))


def shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "world_shapes"))


def score_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "score_cells"))


def dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "policy_dictionary"))
