"""Revisions, spells, new outcomes and the other panel jobs on small tables with known answers."""

import datetime as dt

import pytest

from panelframe.functions.columns import double_text
from panelframe.operators import clean as cleaning
from panelframe.operators import features, history, reports
from panelframe.plans import panel_jobs
from panelframe.spec import DEFAULT_SPEC as S
from tests.compare import shuffles_by
from tests.test_operators import raw_rows

D, T = dt.date, dt.datetime


def day(n, cases=None, deaths=None, loaded=T(2021, 1, 1), **more):
    return dict(CountryCode="AAA", Date=20200100 + n, ConfirmedCases=cases, ConfirmedDeaths=deaths, ingested_at=loaded, **more)


def test_new_outcomes_do_not_bridge_gaps(spark):
    raw = raw_rows(spark, [day(1, 10, 1), day(2, 14, 1), day(4, 20, 0), day(4, 99, 9, T(2020, 2, 1)), day(5, 18, None)])
    rows = {r.Date.day: (r.new_cases, r.cases_7d, r.new_deaths) for r in history.daily_new_outcomes(raw).collect()}
    assert rows == {1: (None, None, None), 2: (4, 4.0, 0), 4: (None, 4.0, None), 5: (-2, 1.0, None)}


def test_spells(spark):
    levels = {1: 2, 2: 2, 3: None, 4: 2, 6: 2, 7: 0, 8: 2}
    raw = raw_rows(spark, [day(n, C1M_School_closing=level) for n, level in levels.items()] * 2)
    rows = history.policy_spells(raw, {"C1M_School_closing": "C1M"}).collect()
    assert sorted((r.start_date.day, r.end_date.day, r.level, r.days) for r in rows) == [
        (1, 2, 2, 2), (4, 4, 2, 1), (6, 6, 2, 1), (7, 7, 0, 1), (8, 8, 2, 1)]


def test_days_are_brought_together_once(spark):
    raw, policies = raw_rows(spark, [day(1, C1M_School_closing=2)]), {"C1M_School_closing": "C1M"}
    assert shuffles_by(history.policy_spells(raw, policies), "CountryCode") == 1
    assert shuffles_by(history.policy_durations(raw, policies), "CountryCode") == 1


def test_event_study(spark):
    # Ten new cases a week until the policy tightens on day 10, five a week from day 11 on.
    cases = {n: 10 * n if n <= 10 else 100 + 5 * (n - 10) for n in range(1, 32)}
    raw = raw_rows(spark, [day(n, c, C1M_School_closing=int(n >= 10)) for n, c in cases.items()])
    rows = {(r.direction, r.lag): (r.events, r.median_ratio)
            for r in history.policy_event_study(raw, {"C1M_School_closing": "C1M"}).collect()}
    assert rows[("up", 7)] == (1, 35 / 70) and rows[("up", 14)] == (1, 35 / 70)
    assert rows[("down", 7)] == (0, None) and len(rows) == 6


def test_snapshot_diff(spark):
    old, new = T(2021, 6, 1), T(2022, 6, 1)
    raw = raw_rows(spark, [day(1, 1, 1, old), day(1, 1, 1, new), day(2, 1, None, old), day(2, 1, 0, new), day(3, 5, 5, new),
                           day(4, 7, 7, T(2023, 1, 1))])
    rows = history.snapshot_diff(raw, "2022-01-01", "2023-01-01").collect()
    assert sorted(tuple(r)[2:] for r in rows) == [
        (20200102, "revised", 1, None, 1, 0), (20200103, "added", None, None, 5, 5)]


def test_lost_countries(spark):
    clean = spark.createDataFrame([("A",), ("A",), ("B",), ("C",)], "CountryCode string")
    known = spark.createDataFrame([("A", 1.0, 1.0, 1.0, float("nan")), ("B", 1.0, 1.0, 1.0, 1.0)],
                                  "CountryCode string, Population double, GDP_Per_Capita double, "
                                  "Hospital_Beds_Per_Thousand double, Life_Expectancy double")
    rows = {r.CountryCode: (r.in_covariates, len(r.missing), r.clean_rows) for r in features.lost_countries(clean, known).collect()}
    assert rows == {"A": (True, 1, 2), "C": (False, 4, 1)}


def test_rejected_headers_and_nth_record(spark):
    cells = spark.createDataFrame(
        [(1, "reg_scores_1.csv", pos, header, 1.0) for pos in (0, 2, 7) for header in ("mr_a_r2", "mr_a_R2", "mr_b_mse_2000")]
        + [(2, "cls_scores_2.csv", 2, header, None) for header in ("tree.Precision ", "tree.auc", "tree")] + [(3, "fit_log_3.csv", 2, "x", 1.0)],
        "run_id long, source_file string, row_pos int, header string, value double")
    rejected = {(r.run_id, r.header, r.report) for r in reports.rejected_headers(cells).collect()}
    assert rejected == {(1, "mr_a_R2", "regression"), (2, "tree.auc", "classification"), (2, "tree", "classification")}
    assert [(r.run_id, r.row_pos) for r in reports.nth_record(cells, 3).collect()] == [(1, 7)] * 3


@pytest.mark.parametrize("value, text", [
    (1e-19, "0.0000000000000000001"), (1.2345678901234567e-4, "0.00012345678901234567"), (28597087.28, "28597087.28"),
    (3e7, "30000000.0"), (-2.5e-5, "-0.000025"), (123456789012.0, "123456789012.0"), (0.5, "0.5"), (-0.0, "-0.0"), (0.001, "0.001"),
    (float("nan"), "NaN"), (None, None), (1e300, "1.0E300")])
def test_double_text(spark, value, text):
    assert spark.createDataFrame([(value,)], "v double").select(double_text(cleaning.col("v"))).first()[0] == text


def test_trend_reads_only_its_columns(spark, data_dir):
    trend = panel_jobs.daily_outcome_trend(spark, f"{data_dir}/sf0.001")
    scan = trend._jdf.queryExecution().executedPlan().toString().split("ReadSchema: struct<")[1].split(">")[0]
    assert {field.split(":")[0] for field in scan.split(",")} <= {*S.key, S.version, *S.outcomes, *S.vaccination}


def test_jobs_release_what_they_keep(spark, data_dir):
    panel_jobs.correlation_matrix(spark, f"{data_dir}/sf0.001")
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
