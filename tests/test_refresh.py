"""Jobs that clean the panel once, on rows made up here."""

import datetime as dt

import pytest
from pyspark.sql import DataFrame

from panelframe.operators import history
from panelframe.plans import panel_jobs, tables
from panelframe.sources.panel import type_panel
from test_operators import raw_rows


@pytest.fixture
def folder(spark, tmp_path):
    whole = dict(ConfirmedCases=5, ConfirmedDeaths=1, MajorityVaccinated="NV", PopulationVaccinated=0.0)
    rows = [dict(CountryCode=c, Date=20200101 + d, **whole) for c in ("AAA", "BBB") for d in range(3)]
    rows += [dict(CountryCode="AAA", Date=20200101, **whole), dict(CountryCode="AAA", Date=20200109), dict(CountryCode="BBB", Date=20200109, ConfirmedCases=1, ConfirmedDeaths=0)]
    raw_rows(spark, rows).write.parquet(str(tmp_path / "policy_panel.parquet"))
    return str(tmp_path)


def _not_called(*args, **kwargs):
    raise AssertionError("not needed")


def test_cleaning_counts_its_steps_without_keeping_the_panel(spark, folder, monkeypatch):
    monkeypatch.setattr(DataFrame, "persist", _not_called)
    assert panel_jobs.clean_panel(spark, folder).count() == 6
    stored = spark.read.parquet(f"{tables.job_folder(spark, 'clean_panel', folder)}/rows_removed")
    assert {r.step: (r.rows_before, r.rows_after) for r in stored.collect()} == {
        "latest_version": (9, 8), "outcomes": (8, 7), "vaccination": (7, 6)}


def test_cleaning_an_empty_panel_counts_no_rows(spark, tmp_path):
    raw_rows(spark, []).write.parquet(str(tmp_path / "policy_panel.parquet"))
    assert panel_jobs.clean_panel(spark, str(tmp_path)).count() == 0
    stored = spark.read.parquet(f"{tables.job_folder(spark, 'clean_panel', str(tmp_path))}/rows_removed")
    assert sorted(r.removed for r in stored.collect()) == [0, 0, 0]


def test_study_tables_are_built_from_the_stored_clean_panel(spark, folder, monkeypatch):
    monkeypatch.setattr(tables, "clean", _not_called)
    monkeypatch.setattr(panel_jobs, "STUDY_TABLES", {name: panel_jobs.STUDY_TABLES[name] for name in ("daily_outcome_trend", "correlation_matrix")})
    listed = {r.table_name: r.row_count for r in panel_jobs.study_refresh(spark, folder).collect()}
    assert (listed["clean_panel"], listed["daily_outcome_trend"]) == (6, 3)


def test_versions_of_a_key_are_brought_together_once(spark):
    typed = type_panel(raw_rows(spark, [dict(CountryCode="AAA", Date=20200101, ingested_at=dt.datetime(2021, 1, day)) for day in (1, 2)]))
    plan = history.version_history(typed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
