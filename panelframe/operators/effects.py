"""Models of how weekly new cases grow: effects of policies, and forecasts scored on the past."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.functions.columns import col, compact_date
from panelframe.operators.history import latest_levels, latest_outcomes, on_day
from panelframe.session import freeze, kept
from panelframe.spec import DEFAULT_SPEC, PanelSpec


def _days_and_values(row, first_day: int) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(row.days) - first_day, np.stack(row.values)


def _day_equations(first_day: int, days: int, width: int):
    """Normal equations of the days' constants, jurisdictions' means removed: a row for each day."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((days, days + width))
        for batch in batches:
            for row in batch.itertuples():
                at, values = _days_and_values(row, first_day)
                total[np.ix_(at, at)] -= 1 / len(at)
                total[at, at] += 1
                total[at, days:] += values - values.mean(axis=0)
        used = np.flatnonzero(total[:, :days].any(axis=1))
        yield pd.DataFrame({"day": used, "sums": list(total[used])})

    return add


def _moments(first_day: int, by_day: np.ndarray):
    """Products of a jurisdiction's values without the constants of days and jurisdiction; their squares before that."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples():
                at, values = _days_and_values(row, first_day)
                rest = values - by_day[at]
                rest -= rest.mean(axis=0)
                found.append(np.concatenate([(rest.T @ rest).ravel(), (values ** 2).sum(axis=0), [len(at)]]))
            yield pd.DataFrame({"country": batch["country"], "sums": found})

    return products


def _solve(products: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients of the first column on the others, the inverse of their products, and which are determined."""
    inner, size = products[1:, 1:], np.sqrt(np.diag(products)[1:])
    size = np.where(size ** 2 > 1e-12 * squares[1:], size, np.inf)  # else the constants explain the column
    roots, axes = np.linalg.eigh(inner / np.outer(size, size))
    free = roots < 1e-9
    inverse = (axes[:, ~free] / roots[~free]) @ axes[:, ~free].T / np.outer(size, size)
    return inverse @ products[1:, 0], inverse, (np.abs(axes[:, free]) < 1e-6).all(axis=1)


def policy_effects(raw: DataFrame, policies: dict[str, str], ahead: int = 14, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Least squares of the log growth of weekly new cases on policy levels, with a constant
    for every jurisdiction and every day; errors are clustered by country.

    Jurisdictions' constants are removed by their means.  Those of the days need one
    equation for each day, whose number the date span bounds; Spark adds these up over the
    jurisdictions.  Coefficients that the data leave open are null.
    """
    cases, names = spec.outcomes[0], list(policies.values())
    rows = latest_levels(raw, {**policies, cases: cases}, spec)
    rows = rows.withColumn("_week", col(cases) - on_day(col(cases), -7, spec)).withColumn("_later", on_day(F.col("_week"), ahead, spec))
    rows = rows.where((F.col("_week") > 0) & (F.col("_later") > 0)).dropna(subset=names)
    values = F.array(F.log(F.col("_later") / F.col("_week")), *[col(name).cast("double") for name in names])
    courses = freeze(rows.groupBy(col(spec.entity).alias("country"), col(spec.region))
                     .agg(F.collect_list(F.struct(F.unix_date(col(spec.date)).alias("day"), values.alias("values"))).alias("course"))
                     .select("country", F.col("course.day").alias("days"), F.col("course.values").alias("values")))
    first, last = courses.agg(F.min(F.array_min("days")), F.max(F.array_max("days"))).first()
    schema = "policy string, coefficient double, std_error double, observations bigint"
    if first is None:
        return raw.sparkSession.createDataFrame([(name, None, None, 0) for name in names], schema)

    days, width = last - first + 1, len(names) + 1
    parts = courses.mapInPandas(_day_equations(first, days, width), "day int, sums array<double>")
    add = lambda rows: pd.DataFrame({"day": rows["day"].iloc[:1], "sums": [rows["sums"].sum()]})
    equations = np.zeros((days, days + width))
    for row in parts.groupBy("day").applyInPandas(add, "day int, sums array<double>").toLocalIterator():
        equations[row.day] = row.sums
    by_day = np.linalg.lstsq(equations[:, :days], equations[:, days:], rcond=1e-10)[0]

    size = width * width + width + 1
    total = lambda: F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")
    countries = freeze(courses.mapInPandas(_moments(first, by_day), "country string, sums array<double>").groupBy("country").agg(total()))
    sums = np.array(countries.agg(total()).first()[0])
    found, inverse, determined = _solve(sums[:width * width].reshape(width, width), sums[width * width:-1])

    # What a country's residuals add to each equation; zero over all countries.
    score = lambda i: F.col("sums")[i * width] - sum(F.col("sums")[i * width + 1 + j] * float(x) for j, x in enumerate(found))
    scores = countries.select(*[score(i).alias(f"s{i}") for i in range(1, width)])
    pairs = scores.agg(*[F.sum(F.col(f"s{i}") * F.col(f"s{j}")) for i in range(1, width) for j in range(1, width)]).first()
    error = np.sqrt(np.diag(inverse @ np.reshape(pairs, (width - 1, width - 1)) @ inverse).clip(0))
    return raw.sparkSession.createDataFrame(
        [(name, float(found[i]) if determined[i] else None, float(error[i]) if determined[i] else None, int(sums[-1]))
         for i, name in enumerate(names)], schema)


def _line(row, lags: int) -> list[float] | None:
    """Intercept and slopes from means and covariances, or None if there is no unique solution."""
    if row is None or row.n <= lags:
        return None
    spread = np.array([[row[f"c{min(i, j)}{max(i, j)}"] for j in range(lags + 1)] for i in range(lags + 1)])
    size = np.sqrt(np.diag(spread)[1:])
    if not size.all() or np.linalg.eigvalsh(spread[1:, 1:] / np.outer(size, size))[0] < 1e-10:
        return None
    slopes = np.linalg.solve(spread[1:, 1:], spread[1:, 0])
    return [float(row.m0 - slopes @ [row[f"m{i}"] for i in range(1, lags + 1)]), *map(float, slopes)]


def forecast_backtest(raw: DataFrame, origins: list[dt.date], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Forecast weekly new cases five days after each origin from what was loaded before it, and score that.

    The log of the weekly new cases is explained by its values one, two and three weeks
    before, with one model for each origin.  All states of the panel are read in one pass:
    a jurisdiction-day holds an array with its count in each state, so there is one
    shuffle for the states and one for the days, whatever the number of origins.
    """
    lags, places = 3, range(len(origins))
    states = {f"s{i}": str(day) for i, day in enumerate(origins)} | {"final": "9999-12-31"}
    known = latest_outcomes(raw, spec, **states).select(
        spec.entity, spec.region, compact_date(col(spec.date)).alias(spec.date),
        F.array(*[F.col(name).getField(spec.outcomes[0]) for name in states]).alias("cases"))
    new = F.zip_with("cases", on_day(F.col("cases"), -7, spec), lambda now, before: F.when(now >= before, now - before))
    weeks = known.withColumn("w0", new)
    weeks = weeks.select(spec.date, "w0", *[on_day(F.col("w0"), -7 * i, spec).alias(f"w{i}") for i in range(1, lags + 1)],
                         F.get(on_day(F.col("w0"), 7, spec), F.lit(len(origins))).alias("actual"))
    with kept() as keep:
        weeks = keep(weeks)
        each = weeks.select(spec.date, "actual", F.explode(F.array(*map(F.lit, places))).alias("i"), *[f"w{i}" for i in range(lags + 1)])
        each = each.select("i", spec.date, "actual", *[F.get(f"w{i}", F.col("i")).alias(f"w{i}") for i in range(lags + 1)])
        x = [F.log1p(f"w{i}") for i in range(lags + 1)]
        learned = {row.i: row for row in each.dropna(subset=[f"w{i}" for i in range(lags + 1)]).groupBy("i").agg(
            F.count("*").alias("n"), *[F.avg(x[i]).alias(f"m{i}") for i in range(lags + 1)],
            *[F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in range(lags + 1) for j in range(i, lags + 1)]).collect()}
        models = raw.sparkSession.createDataFrame(
            [(i, origins[i], learned[i].n if i in learned else 0, _line(learned.get(i), lags)) for i in places],
            "i int, origin date, n_train bigint, line array<double>")
        asked = each.join(F.broadcast(models.where("line is not null")), "i").where(
            (col(spec.date) == F.date_sub("origin", 2))).dropna(subset=["actual", *[f"w{i}" for i in range(lags)]])
        guess = F.expm1(F.col("line")[0] + sum(F.col("line")[i + 1] * x[i] for i in range(lags)))
        scored = freeze(asked.groupBy("i").agg(F.count("*").alias("forecasts"), F.avg(F.abs(guess - F.col("actual"))).alias("mae_model"),
                                               F.avg(F.abs(F.col("w0") - F.col("actual")).cast("double")).alias("mae_naive")))
    return models.join(scored, "i", "left").select("origin", "n_train", F.coalesce("forecasts", F.lit(0)).cast("bigint").alias("forecasts"),
                                                   "mae_model", "mae_naive")
