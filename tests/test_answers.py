"""Jobs on small tables whose answers are worked out by hand or in NumPy."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import types as T

from panelframe.operators import audit, clean as cleaning
from panelframe.operators import features, profile, reports
from panelframe.sources.panel import type_panel
from tests.test_operators import raw_rows

D = dt.date


def panel(spark, rows, columns):
    return spark.createDataFrame(rows, f"CountryCode string, RegionCode string, Date date, {columns}")


def test_value_counts(spark):
    df = spark.createDataFrame([(1, 0.5, " a"), (1, 1e-19, "a"), (None, 2e-19, None), (2, float("nan"), "a")], "i int, d double, s string")
    rows = {(r.column_name, r.value): r.n for r in profile.value_counts(df).collect()}
    assert rows == {("i", "1"): 2, ("i", None): 1, ("i", "2"): 1, ("d", "0.5"): 1, ("d", "0.0000000000000000001"): 1,
                    ("d", "0.0000000000000000002"): 1, ("d", "NaN"): 1, ("s", " a"): 1, ("s", "a"): 2, ("s", None): 1}


def test_profile_by_dictionary(spark):
    clean = panel(spark, [("A", None, D(2020, 1, i), i % 2, float(i)) for i in range(1, 9)], "C1M int, E3 double")
    kinds = spark.createDataFrame([("C1M", "Ordinal"), ("E3", "USD"), ("absent", "USD")], "column_name string, kind string")
    rows = profile.profile_by_dictionary(clean, kinds).collect()
    assert {(r.label, r.value) for r in rows if r.chart == "levels"} == {("0", 4.0), ("1", 4.0)}
    assert sum(r.value for r in rows if r.chart == "histogram") == 8
    assert {(r.column_name, r.kind) for r in rows} == {("C1M", "Ordinal"), ("E3", "USD")}
    assert sum(r.chart == "density" for r in rows) == 200


def test_cleaning_audit(spark):
    good = dict(ConfirmedCases=1, ConfirmedDeaths=0, MajorityVaccinated="V", PopulationVaccinated=1.0)
    raw = raw_rows(spark, [dict(CountryCode="AAA", Date=20200101, **good)] * 2 + [
        dict(CountryCode="AAA", Date=20200102, **{**good, "ConfirmedCases": None}),
        dict(CountryCode="BBB", Date=20200101, **{**good, "PopulationVaccinated": float("nan")})])
    table = audit.cleaning_audit(raw, cleaning.step_flags(cleaning.latest_versions(type_panel(raw))))
    found = {(r.check, r.item): r.value for r in table.collect()}
    assert [found["rows_removed", step] for step in cleaning.STEPS] == [1, 1, 1]
    assert {k: v for k, v in found.items() if k[0] == "lost_country"} == {("lost_country", "BBB"): 1}
    assert (found["missing_before", "ConfirmedCases"], found["missing_after", "ConfirmedCases"]) == (1, 0)
    assert (found["shape", "raw_rows"], found["shape", "clean_rows"]) == (4, 1)


def test_append_rows(spark, tmp_path):
    path = str(tmp_path / "dictionary")
    columns = "Column_Name string, Description string, Measurement string, customDescription string, Measurement_2 string"
    spark.createDataFrame([("Population\n", "d", "m", "c", "k"), ("C1M", None, None, None, None)], columns).coalesce(1).write.parquet(path)
    dictionary = spark.read.parquet(path)
    extra = reports.missing_covariate_entries(dictionary, ["CountryCode", "Population", "GDP", "Beds"])
    rows = reports.append_rows(dictionary, extra).orderBy("position").collect()
    assert [(r.position, r.Column_Name, r.Measurement_2) for r in rows] == [
        (0, "Population\n", "k"), (1, "C1M", None), (2, "GDP", "Numerical"), (3, "Beds", "Numerical")]


def test_approximate_statistics(spark):
    values = np.random.default_rng(0).normal(size=2000)
    clean = panel(spark, [("A", None, D(2020, 1, 1), *[float(v)] * 4) for v in values],
                  "StringencyIndex_Average double, GovernmentResponseIndex_Average double, "
                  "ContainmentHealthIndex_Average double, EconomicSupportIndex double")
    row = next(r for r in profile.approx_describe(clean).collect() if r.column_name == "EconomicSupportIndex")
    assert (row.n, row.min, row.max) == (2000, values.min(), values.max())
    assert row.std == pytest.approx(values.std(ddof=1)) and row.q50 == pytest.approx(np.median(values), abs=0.01)
    bins = [r.si_bin for r in features.approx_quantile_bins(clean).collect()]
    assert np.abs(np.bincount(bins) - 400).max() <= 2
