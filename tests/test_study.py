"""Comparisons of countries, policies and panel states against plain versions on made-up panels."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from panelframe.operators import effects, history, likeness
from panelframe.plans import study_jobs
from panelframe.sources.panel import type_panel
from tests.test_operators import raw_rows

T = dt.datetime
C = {"C1M_School_closing": "C1M", "C2M_Workplace_closing": "C2M", "C3M_Cancel_public_events": "C3M"}
LEVELS = [*C]


def number(day):
    return int(f"{day:%Y%m%d}")


def test_durations(spark):
    # Levels by day: 0 (first stay, left out), 2 for four days over a gap, 1 until the end.
    levels = {1: 0, 2: 0, 3: 2, 4: None, 6: 2, 7: 1, 9: 1}
    raw = raw_rows(spark, [dict(CountryCode=c, Date=20200100 + n, C1M_School_closing=x, ingested_at=T(2021, 1, 1))
                           for c in ("AAA", "BBB") for n, x in levels.items()] +
                   [dict(CountryCode="BBB", Date=20200110, C1M_School_closing=0, ingested_at=T(2021, 1, 1))])
    rows = {(r.level, r.days): (r.at_risk, r.ended, r.survival) for r in history.policy_durations(raw, {LEVELS[0]: "C1M"}).collect()}
    assert rows == {(2, 4): (2, 2, 0.0), (1, 3): (1, 1, 0.0)}  # AAA's last stay ran two days, so it is no longer at risk


def test_packages(spark):
    rng = random.Random(1)
    days = [[rng.choice((None, 0, 1, 2)) for _ in C] for _ in range(60)]
    raw = raw_rows(spark, [dict(CountryCode="AAA", RegionCode=str(i), Date=20200101, ingested_at=T(2021, 1, 1), **dict(zip(C, day)))
                           for i, day in enumerate(days)] * 2)
    want = {}
    for size in (2, 3):
        for places in combinations(range(3), size):
            n = sum(all(day[i] for i in places) for day in days)
            if 5 * n >= len(days):
                chance = math.prod(sum(bool(day[i]) for day in days) / len(days) for i in places)
                want["+".join([*C.values()][i] for i in places)] = (size, n, n / 60, pytest.approx(n / 60 / chance))
    assert want and {r.policies: (r.size, r.days, r.share, r.lift) for r in likeness.policy_packages(raw, C).collect()} == want
    assert likeness.policy_packages(raw.limit(0), C).collect() == []


def test_equal_days_count_once_towards_packages(spark):
    raw = raw_rows(spark, [dict(CountryCode="AAA", RegionCode=str(i), Date=20200101, ingested_at=T(2021, 1, 1), **dict(zip(C, (i % 2, 2, None))))
                           for i in range(50)])
    assert {tuple(r) for r in likeness.policy_mixes(raw, C).collect()} == {(2, 25), (3, 25)}


def test_similar_countries_over_blocks(spark, data_dir, monkeypatch):
    whole = {tuple(r) for r in study_jobs.similar_countries(spark, f"{data_dir}/sf0.001").collect()}
    monkeypatch.setattr(likeness, "BLOCK", 2)
    assert whole == {tuple(r) for r in study_jobs.similar_countries(spark, f"{data_dir}/sf0.001").collect()}


def least_squares_of_clusters(points, k, starts):
    """The least sum of squares that plain k-means finds."""
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(100):
            own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(k)])
        best = min(best, ((points - centres[own]) ** 2).sum())
    return best


def test_clusters(spark):
    rng = np.random.default_rng(3)
    values = np.repeat(rng.normal(size=(6, 3)) * 4, 5, axis=0) + rng.normal(size=(30, 3))
    rows = [(f"A{i:02}", dt.date(2020, 1, 1), *map(float, v), 7.0) for i, v in enumerate(values) for _ in range(1 + i % 2)]
    clean = spark.createDataFrame(rows, "CountryCode string, Date date, a double, b double, c double, same double")
    found = {r.CountryCode: r for r in likeness.country_clusters(clean).collect()}
    own = np.array([found[f"A{i:02}"].cluster for i in range(30)])
    points = (values - values.mean(axis=0)) / values.std(axis=0)
    centres = np.array([points[own == i].mean(axis=0) for i in range(5)])
    gaps = np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2))
    assert np.allclose([found[f"A{i:02}"].distance for i in range(30)], gaps[np.arange(30), own])
    assert (gaps.argmin(axis=1) == own).all() and (np.diff(np.bincount(own)) <= 0).all()
    assert (gaps.min(axis=1) ** 2).sum() <= 1.05 * least_squares_of_clusters(points, 5, 20)
    assert {r.cluster for r in likeness.country_clusters(clean.where("CountryCode < 'A02'")).collect()} == {0, 1}
    assert [r.cluster for r in likeness.country_clusters(clean.where("CountryCode < 'A01'")).collect()] == [0]
    assert likeness.country_clusters(clean.limit(0)).collect() == []


def test_clusters_read_the_panel_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    rows = [(f"A{i}", dt.date(2020, 1, 1), float(i % 3)) for i in range(12)]
    clean = spark.createDataFrame(rows, "CountryCode string, Date date, a double")
    assert likeness.country_clusters(clean.mapInPandas(seen, clean.schema)).count() == 12
    assert read.value == 12


def invented_panel(regions=9, days=60):
    """Rows of made-up jurisdictions whose cases grow by chance; C3M is C1M again."""
    rng, rows = random.Random(4), []
    for i in range(regions):
        cases, levels = 0, [0, 0]
        for n in range(days):
            cases += rng.randint(0, 9)
            levels = [rng.randint(0, 3) if rng.random() < 0.2 else x for x in levels]
            if rng.random() < 0.95:
                day = dt.date(2021, 1, 1) + dt.timedelta(n)
                rows.append(dict(CountryCode="ABC"[i % 3] * 3, RegionCode=str(i) if i > 2 else None, Date=number(day), ConfirmedCases=cases,
                                 ingested_at=T(2021, 1, 2) + dt.timedelta(n + rng.choice((0, 0, 20))), **dict(zip(C, [*levels, levels[0]]))))
    return rows


def weekly(rows):
    """New cases of seven days by jurisdiction and day."""
    cases = {(r["CountryCode"], r["RegionCode"], dt.datetime.strptime(str(r["Date"]), "%Y%m%d").date()): r["ConfirmedCases"] for r in rows}
    before = lambda key: cases.get((*key[:2], key[2] - dt.timedelta(7)))
    return {key: n - before(key) for key, n in cases.items() if before(key) is not None}


def test_policy_effects(spark):
    rows = invented_panel()
    week = weekly(rows)
    seen = []
    for r in rows:
        key = (r["CountryCode"], r["RegionCode"], dt.datetime.strptime(str(r["Date"]), "%Y%m%d").date())
        now, later = week.get(key, 0), week.get((*key[:2], key[2] + dt.timedelta(14)), 0)
        if now > 0 and later > 0:
            seen.append((key, math.log(later / now), r[LEVELS[0]], r[LEVELS[1]]))
    places, dates = sorted({k[:2] for k, *_ in seen}, key=str), sorted({k[2] for k, *_ in seen})
    design = np.array([[a, b, *(k[:2] == p for p in places), *(k[2] == d for d in dates)] for k, _, a, b in seen], float)
    y = np.array([s[1] for s in seen])
    inverse = np.linalg.pinv(design.T @ design)
    fit = inverse @ design.T @ y
    scores = [design[own].T @ (y - design @ fit)[own] for c in "ABC" if (own := np.array([k[0][0] == c for k, *_ in seen])).any()]
    error = np.sqrt(np.diag(inverse @ sum(np.outer(s, s) for s in scores) @ inverse))
    raw = raw_rows(spark, rows)
    two = {r.policy: r for r in effects.policy_effects(raw, {c: C[c] for c in LEVELS[:2]}).collect()}
    for i, name in enumerate(("C1M", "C2M")):
        assert (two[name].coefficient, two[name].std_error, two[name].observations) == (pytest.approx(fit[i]), pytest.approx(error[i]), len(seen))
    three = {r.policy: r.coefficient for r in effects.policy_effects(raw, C).collect()}
    assert three == {"C1M": None, "C2M": pytest.approx(fit[1]), "C3M": None}  # equal levels can't be told apart
    assert [tuple(r)[1:] for r in effects.policy_effects(raw.limit(0), C).collect()] == [(None, None, 0)] * 3


def test_forecasts(spark):
    rows, origin = invented_panel(), dt.date(2021, 2, 15)
    known = weekly([r for r in rows if r["ingested_at"] < T(2021, 2, 15)])
    course = lambda key, n: [known.get((*key[:2], key[2] - dt.timedelta(7 * i)), -1) for i in range(n)]
    learned = np.log1p([c for key in known if min(c := course(key, 4)) >= 0])
    line = np.linalg.lstsq(np.column_stack([np.ones(len(learned)), learned[:, 1:]]), learned[:, 0])[0]
    errors = []
    for key, actual in weekly(rows).items():
        now = course((*key[:2], key[2] - dt.timedelta(7)), 3)
        if key[2] == origin + dt.timedelta(5) and min(now) >= 0 <= actual:
            errors.append((abs(math.expm1(line[0] + line[1:] @ np.log1p(now)) - actual), abs(now[0] - actual)))
    none, row = sorted(effects.forecast_backtest(raw_rows(spark, rows), [origin, dt.date(2020, 1, 1)]).collect())
    assert errors and tuple(row) == (origin, len(learned), len(errors), *map(pytest.approx, np.mean(errors, axis=0)))
    assert tuple(none)[1:] == (0, 0, None, None)


def test_versions(spark):
    load = lambda n, **more: dict(CountryCode="AAA", Date=20200101, ingested_at=T(2021, 1, n), **more)
    rows = [load(1, ConfirmedCases=1), load(2, ConfirmedCases=1), load(3, ConfirmedCases=2, E3_Fiscal_measures=0.0),
            load(3, ConfirmedCases=None, ConfirmedDeaths=4), load(4, ConfirmedCases=2, ConfirmedDeaths=4, E3_Fiscal_measures=-0.0),
            load(5, ConfirmedCases=1), load(5, ConfirmedCases=1)]
    found = history.version_history(type_panel(raw_rows(spark, rows))).orderBy("valid_from").collect()
    assert [(r.ConfirmedCases, r.ConfirmedDeaths, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        (1, None, 1, 3), (2, 4, 3, 5), (1, None, 5, None)]


def test_empty_panels(spark):
    raw = raw_rows(spark, [dict(CountryCode="AAA", Date=20200101)]).limit(0)
    assert likeness.similar_countries(raw).collect() == history.policy_durations(raw, C).collect() == []
    assert history.version_history(type_panel(raw)).collect() == []
    assert [tuple(r)[1:] for r in effects.forecast_backtest(raw, [dt.date(2021, 1, 1)]).collect()] == [(0, 0, None, None)]
