"""Operator semantics on small inputs built here (all values are made up)."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelframe.functions.columns import compact_date, count_edges_at_or_below, spending_status
from panelframe.operators import clean as cleaning
from panelframe.operators import correlate, features, order, profile, reports
from panelframe.operators.stats import exact_quantiles, group_mode
from panelframe.spec import DEFAULT_SPEC as S, short_name


def raw_rows(spark, rows):
    """Raw panel rows with the declared schema; unspecified columns are null."""
    names = S.raw_names
    base = {"CountryName": "X", "Jurisdiction": "NAT_WIDE",
            "ingested_at": dt.datetime(2021, 1, 1)}
    data = [tuple({**base, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, S.raw_schema)


def test_short_names():
    assert short_name("C1M_School_closing") == "C1M"
    assert short_name("C1M_Flag") == "C1M_Flag"
    assert short_name("V2E_Education") == "V2E_Education"
    assert short_name("StringencyIndex_Average") == "StringencyIndex_Average"


def test_compact_date(spark):
    ok = spark.createDataFrame([(20200229,)], "d int").select(compact_date(F.col("d"))).first()[0]
    assert ok == dt.date(2020, 2, 29)
    lenient = spark.createDataFrame([(20200230,)], "d int").select(
        compact_date(F.col("d"), strict=False)).first()[0]
    assert lenient is None
    with pytest.raises(Exception):
        spark.createDataFrame([(20200230,)], "d int").select(compact_date(F.col("d"))).collect()


def test_spending_status(spark):
    df = spark.createDataFrame([(None,), (0.0,), (5.0,), (-5.0,)], "v double")
    assert [r[0] for r in df.select(spending_status(F.col("v"))).collect()] == [-1, 0, 1, 1]


def test_latest_version_and_lost_keys(spark):
    # Entity a: one row with outcomes, one without; entity b: none with outcomes.
    raw = raw_rows(spark, [
        dict(CountryCode="AAA", Date=20200101, ConfirmedCases=1, ConfirmedDeaths=0,
             MajorityVaccinated="NV", PopulationVaccinated=0.0),
        dict(CountryCode="AAA", Date=20200102),
        dict(CountryCode="BBB", Date=20200101),
        dict(CountryCode="BBB", Date=20200102),
        # A revision loaded later replaces the first version of AAA's 2020-01-03.
        dict(CountryCode="AAA", Date=20200103, ConfirmedCases=5, ConfirmedDeaths=1,
             MajorityVaccinated="NV", PopulationVaccinated=1.0),
        dict(CountryCode="AAA", Date=20200103, ConfirmedCases=7, ConfirmedDeaths=1,
             MajorityVaccinated="NV", PopulationVaccinated=1.0,
             ingested_at=dt.datetime(2021, 2, 1)),
    ])
    clean = cleaning.clean_panel(raw)
    got = sorted((r.CountryCode, r.Date.isoformat(), r.ConfirmedCases) for r in clean.collect())
    assert got == [("AAA", "2020-01-01", 1), ("AAA", "2020-01-03", 7)]
    lost = [(r.CountryCode, r.RegionCode, r.step) for r in cleaning_lost(raw)]
    assert lost == [("BBB", None, "outcomes")]
    again = cleaning.clean_panel(clean)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))


def cleaning_lost(raw):
    from panelframe.operators.audit import lost_keys
    return lost_keys(raw).collect()


def test_keep_any_flag(spark):
    clean = spark.createDataFrame(
        [("A", None, dt.date(2020, 1, 1), 1, None), ("A", None, dt.date(2020, 1, 2), 0, None),
         ("A", None, dt.date(2020, 1, 3), None, None)],
        "CountryCode string, RegionCode string, Date date, C1M_Flag int, H1_Flag int")
    out = cleaning.keep_any_flag(clean)
    assert out.columns == ["CountryCode", "RegionCode", "Date"]
    assert [r.Date.day for r in out.collect()] == [1]


def test_entity_at_max_first_row(spark):
    df = spark.createDataFrame(
        [("a", None, dt.date(2020, 1, 1), 5), ("c", None, dt.date(2020, 1, 1), 9),
         ("b", None, dt.date(2020, 1, 1), 9)],
        "CountryCode string, RegionCode string, Date date, v int")
    r = profile.entity_at_max(df, ["v"]).first()
    assert (r.max_value, r.CountryCode) == (9.0, "b")


def test_exact_quantiles_match_numpy_under_skew(spark):
    rng = np.random.default_rng(7)
    hot = rng.normal(size=3000).round(2)
    rows = [("hot", float(v)) for v in hot] + [("one", 4.0), ("pair", 1.0), ("pair", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: (r.q0, r.q1, r.q2) for r in
           exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], partitions=6).collect()}
    for g in ("hot", "one", "pair"):
        vals = np.array([v for k, v in rows if k == g])
        assert np.allclose(got[g], np.quantile(vals, [0.25, 0.5, 0.75]))
    small = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = exact_quantiles(small, [], "v", [0.25, 0.5, 0.75]).first()
    assert (r.q0, r.q1, r.q2) == (1.75, 2.5, 4.75)


def test_exact_quantiles_between_bounds(spark):
    # Groups above and below the size that is sketched, with heavy repeats and a null group.
    rng = np.random.default_rng(8)
    groups = {"skewed": np.exp(rng.normal(size=30_000) * 3), "few": rng.integers(0, 3, 20_000).astype(float),
              "spike": np.where(rng.random(15_000) < 0.6, 7.0, rng.normal(size=15_000)), None: rng.normal(size=12_000), "small": rng.normal(size=99)}
    df = spark.createDataFrame(pd.DataFrame([(g, v) for g, values in groups.items() for v in values], columns=["g", "v"]),
                               "g string, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.999, 1.0]
    rows = exact_quantiles(df, ["g"], "v", probs, partitions=6).collect()
    assert {r.g for r in rows} == set(groups)
    for r in rows:
        assert r.n == len(groups[r.g]) and np.array_equal(r[2:], np.quantile(groups[r.g], probs)), r.g


def test_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("g", "b"), ("g", "a"), ("g", None)], "k string, v string")
    assert group_mode(df, ["k"], "v").first()["mode"] == "a"


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    layout = [dict(column="v", n=3, lo=0.0, hi=10.0, bins=2, width=5.0, std=5.0)]
    got = [r.n for r in profile.histogram(df, ["v"], layout).orderBy("bin").collect()]
    assert got == [1, 2]


def test_histogram_auto_rule(spark):
    vals = [float(v) for v in range(1, 101)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    layout = profile.histogram_layout(df, ["v"])[0]
    x = np.array(vals)
    iqr = np.quantile(x, 0.75) - np.quantile(x, 0.25)
    width = min(2 * iqr * len(x) ** (-1 / 3), (x.max() - x.min()) / (math.log2(len(x)) + 1))
    assert layout["bins"] == math.ceil((x.max() - x.min()) / width)
    hist = profile.histogram(df, ["v"], [layout]).collect()
    assert sum(r.n for r in hist) == 100


def test_density_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 7.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    layout = profile.histogram_layout(df, ["v"])
    curve = {r.point: r for r in profile.density_curve(df, ["v"], layout).collect()}
    h = layout[0]
    x = np.array(vals)
    bw = x.std(ddof=1) * len(x) ** (-1 / 5)
    for i in (0, 57, 199):
        xi = h["lo"] + i * (h["hi"] - h["lo"]) / 199
        want = np.exp(-((xi - x) / bw) ** 2 / 2).sum() / (len(x) * bw * math.sqrt(2 * math.pi))
        assert math.isclose(curve[i].density, want * len(x) * h["width"], rel_tol=1e-9)


def test_correlation_pairwise(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 3.0, 2.0), (3.0, 4.0, 2.0), (None, 9.0, 2.0)],
                               "x double, y double, z double")
    r = {(row.col_a, row.col_b): row.r for row in correlate.corr_matrix(df, ["x", "y", "z"]).collect()}
    assert math.isclose(r[("x", "y")], 0.9819805060619657, rel_tol=1e-9)
    assert r[("y", "x")] == r[("x", "y")]
    assert r[("x", "z")] is None and r[("z", "z")] is None and r[("x", "x")] == 1.0


def test_lag_does_not_bridge_gaps(spark):
    df = spark.createDataFrame(
        [("A", None, dt.date(2020, 1, d), float(v)) for d, v in [(1, 1), (8, 2), (16, 3)]],
        "CountryCode string, RegionCode string, Date date, s double")
    out = features.lag_features(df, ["s"], (7,)).orderBy("Date").collect()
    assert [r.s_lag7 for r in out] == [None, 1.0, None]


def test_quartile_and_quintile_bins(spark):
    prof = spark.createDataFrame([(str(i), float(i)) for i in range(1, 6)] + [("n", None)],
                                 "CountryCode string, StringencyIndex_Average double")
    got = {r.CountryCode: r.category for r in features.quartile_category(prof).collect()}
    assert [got[k] for k in "12345n"] == ["Low_SI", "Low_SI", "Medium_SI", "High_SI", "VeryHigh_SI", None]
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "v double")
    from panelframe.operators.stats import small_quantiles
    e = small_quantiles(df, [], "v", [0.2, 0.4, 0.6, 0.8]).first()
    edges = F.array(*[F.lit(e[f"q{k}"]) for k in range(4)])
    bins = [r[0] for r in df.orderBy("v").select(count_edges_at_or_below(F.col("v"), edges)).collect()]
    assert bins == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


def test_regression_report_labels(spark):
    cells = spark.createDataFrame(
        [(7, "reg_scores_lag7_00007.csv", 2, h, v) for h, v in
         [("m_rmse.a(1", 2.0), ("m_r2.a(1", 0.5), ("m_mse.a(1", 4.0), ("m_other", 1.0)]]
        + [(7, "reg_scores_lag7_00007.csv", 0, "m_r2.a(1", None)],
        "run_id bigint, source_file string, row_pos int, header string, value double")
    report, rejected = reports.regression_report(cells)
    r = report.first()
    assert (r.Experiment, r.R2, r.MSE, r.RMSE) == ("m\\_Lag7.a(1", 0.5, 4.0, 2.0)
    assert [x.header for x in rejected.collect()] == ["m_other"]


def test_row_index_dense(spark):
    df = spark.range(0, 1000).select(
        (F.col("id") % 13).cast("string").alias("k"), (F.col("id") * 7 % 1000).alias("v")).repartition(7)
    out = order.row_index(df, [F.col("k"), F.col("v")], partitions=5).collect()
    idx = sorted(r.row_index for r in out)
    assert idx == list(range(1000))
    first = min(out, key=lambda r: r.row_index)
    assert (first.k, first.v) == min((r.k, r.v) for r in out)
