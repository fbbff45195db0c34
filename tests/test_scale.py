"""Steps that decide how time and memory grow with the panel."""

import contextlib
import datetime as dt
import io
import math
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelframe.operators import clean, correlate, features, history, profile
from panelframe.plans import panel_jobs, tables
from panelframe.session import snapshot
from panelframe.sources.panel import fails, rejection_reason, type_panel
from panelframe.spec import DEFAULT_SPEC as S
from tests.test_operators import raw_rows


def _rows(spark):
    return raw_rows(spark, [dict(CountryCode="AAA", Date=20200101 + i, ConfirmedCases=i, ingested_at=dt.datetime(2020, 2, 1))
                            for i in range(3)])


def _before_exchange(df) -> str:
    """The plan's steps in the tasks that read the table."""
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        df.explain()
    return shown.getvalue().rsplit("Exchange", 1)[1]


def test_bins_from_a_stored_panel(spark):
    rows = [("AAA", None, dt.date(2020, 1, 1 + i), *[float(i)] * 4) for i in range(10)]
    df = spark.createDataFrame(rows, "CountryCode string, RegionCode string, Date date, " + ", ".join(f"{i} double" for i in S.indexes))
    stored = snapshot(df)
    assert stored.schema == df.schema and stored.where(F.col("RegionCode").isNull()).count() == 10
    assert [r.si_bin for r in features.approx_quantile_bins(stored).orderBy("Date").collect()] == [0, 1, 1, 2, 2, 3, 3, 4, 4, 4]


@pytest.mark.parametrize("describe", [profile.describe_exact, profile.approx_describe])
def test_levels_are_described_from_their_counts(spark, monkeypatch, describe):
    wide = []
    monkeypatch.setattr(profile, "inline_rows", lambda names, rows, make=profile.inline_rows: wide.append(len(rows)) or make(names, rows))
    df = spark.createDataFrame([(dt.date(2020, 1, 1 + i), v, None, 0.5 * i) for i, v in enumerate([3, 1, 1, 2, 3])],
                               "Date date, level int, empty int, share double")
    found = {r.column_name: r for r in describe(df).collect()}
    assert wide == [1]  # only the share needs an aggregate over all rows
    level = found["level"]
    assert (level.n, level.mean, level.min, level.q25, level.q50, level.q75, level.max) == (5, 2.0, 1.0, 1.0, 2.0, 3.0, 3.0)
    assert math.isclose(level.std, 1.0) and found["empty"].n == 0 and found["empty"].q50 is None and found["share"].q50 == 1.0


def test_rows_fail_exactly_if_there_is_a_reason(spark):
    raw = raw_rows(spark, [dict(CountryCode=code, Date=day, C1M_Flag=flag) for code in ("AAA", "aaa")
                           for day in (20200101, 20200230) for flag in (None, 1, 2)])
    judged = raw.select(fails().alias("fails"), (rejection_reason() != "").alias("reason")).collect()
    assert [r.fails for r in judged] == [r.reason for r in judged] and sum(not r.fails for r in judged) == 2


def test_latest_versions_sort_nothing_where_rows_are_read(spark):
    steps = _before_exchange(clean.latest_versions(type_panel(_rows(spark))))
    assert "Scan" in steps and "Sort" not in steps


def test_new_outcomes_sort_nothing_where_rows_are_read(spark):
    steps = _before_exchange(history.daily_new_outcomes(_rows(spark)))
    assert "Scan" in steps and "Sort" not in steps


def test_columns_vary_or_not_over_several_batches():
    batches = [pd.DataFrame({"a": [1.0, 1.0], "b": [2.0, None]}), pd.DataFrame({"a": [None, 5.0], "b": [7.0, None]})]
    (found,) = correlate._partition_moments([1.0, 2.0])(iter(batches))
    varies = (found["mn"] < found["mx"]).to_numpy().reshape(2, 2)
    # a varies, but not where b is present.
    assert np.array_equal(varies, [[True, False], [False, True]])


def test_long_panels_are_sorted_in_more_tasks(spark, monkeypatch):
    raw = raw_rows(spark, [dict(CountryCode="AAA", Date=20200101 + i, ConfirmedCases=i, ingested_at=dt.datetime(2020, 2, load))
                           for i in range(20) for load in (1, 2)])
    monkeypatch.setattr(clean, "SORTED_ROWS", 2)
    latest = clean.latest_versions(type_panel(raw))
    assert latest.rdd.getNumPartitions() == 20
    assert sorted((r.ConfirmedCases, r.ingested_at.day) for r in latest.collect()) == [(i, 2) for i in range(20)]


def test_correlation_reads_its_rows_once(spark, tmp_path):
    def noted(batches):
        (tmp_path / uuid.uuid4().hex).touch()
        yield from batches

    # Far from zero, and with another mean in each task.
    values = pd.DataFrame({"x": [1e9 + i for i in range(40)], "y": [1e6 + i * i % 17 + i // 20 * 30.0 for i in range(40)]})
    df = spark.createDataFrame(values).repartitionByRange(2, "x").mapInPandas(noted, "x double, y double")
    r = {(row.col_a, row.col_b): row.r for row in correlate.corr_matrix(df, ["x", "y"]).collect()}
    assert math.isclose(r["x", "y"], np.corrcoef(values["x"], values["y"])[0, 1], rel_tol=1e-9) and r["x", "y"] == r["y", "x"]
    assert len(list(tmp_path.iterdir())) == 2


def test_description_stores_only_the_columns_it_reads(spark, tmp_path, monkeypatch):
    whole = dict(ConfirmedDeaths=1, MajorityVaccinated="NV", PopulationVaccinated=0.5, ingested_at=dt.datetime(2020, 2, 1))
    raw_rows(spark, [dict(CountryCode="AAA", Date=20200101 + i, ConfirmedCases=i, **whole) for i in range(3)]).write.parquet(f"{tmp_path}/policy_panel.parquet")
    stored = []
    monkeypatch.setattr(tables, "snapshot", lambda df, keep=tables.snapshot: stored.append(df.columns) or keep(df))
    found = {r.column_name: (r.n, r.q50) for r in panel_jobs.describe_exact(spark, str(tmp_path)).collect()}
    assert stored == [["Date", *S.numeric_measures]]
    assert found["ConfirmedCases"] == (3, 1.0) and found["Date"] == (3, 18263.0) and found["E3"] == (0, None)
