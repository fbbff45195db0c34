"""What happened between days and between states of the published panel.

Records are revised after their day, so everything here starts from the latest
version of each jurisdiction-day.  Windows run over one jurisdiction (and policy),
which holds at most one row for each day of the date span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelframe.functions.columns import col, compact_date
from panelframe.operators.stats import exact_quantiles
from panelframe.spec import DEFAULT_SPEC, PanelSpec

#: Policies that restrict contact and movement.
CONTAINMENT_LAGS = (7, 14, 21)


def latest_outcomes(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC, **states: str) -> DataFrame:
    """Latest cases and deaths of each key: struct ``latest`` (ingested_at and the
    outcomes), greatest outcomes first at the same instant, null below every number.

    With ``states`` (name=instant) a struct for each state of the panel instead,
    from the rows loaded before that instant; null if there is none.
    """
    version = F.struct(col(spec.version), *[col(c) for c in spec.outcomes])
    wanted = {name: F.when(col(spec.version) < F.lit(at).cast("timestamp_ntz"), version) for name, at in states.items()}
    return raw.groupBy(*[col(k) for k in spec.key]).agg(
        *[F.max(v).alias(name) for name, v in (wanted or {"latest": version}).items()])


def latest_levels(raw: DataFrame, columns: dict[str, str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Key (Date as a date) and ``columns`` (raw name: new name) of the rows loaded
    last; of several, each column's greatest non-null value.

    The rows of a jurisdiction are brought together once, as they come.  Steps that
    follow its course, even with a row for each policy, then find them in one place.
    """
    newest = Window.partitionBy(*[col(k) for k in spec.key]).orderBy(col(spec.version).desc())
    together = raw.select(*[col(c) for c in dict.fromkeys([*spec.key, spec.version, *columns])]).repartition(col(spec.entity), col(spec.region))
    return (together.withColumn("_rank", F.rank().over(newest)).where(col("_rank") == 1)
            .groupBy(col(spec.entity), col(spec.region), compact_date(col(spec.date)).alias(spec.date))
            .agg(*[F.max(col(c)).alias(name) for c, name in columns.items()]))


def _days(spec: PanelSpec):
    return Window.partitionBy(col(spec.entity), col(spec.region)).orderBy(F.unix_date(col(spec.date)))


def on_day(value: Column, offset: int, spec: PanelSpec) -> Column:
    """The value exactly ``offset`` days from a row's day, null if there is none."""
    return F.max(value).over(_days(spec).rangeBetween(offset, offset))


def daily_new_outcomes(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """New cases and deaths of each jurisdiction-day and their means over seven
    days.  Gaps are not bridged, and corrections may make a day negative."""
    # Brought together once, by jurisdiction: its days are merged and followed in one place.
    together = raw.select(*spec.key, spec.version, *spec.outcomes).repartition(col(spec.entity), col(spec.region))
    rows = latest_outcomes(together, spec).select(
        col(spec.entity), col(spec.region), compact_date(col(spec.date)).alias(spec.date),
        *[col("latest").getField(c).alias(c) for c in spec.outcomes])
    cases, deaths = spec.outcomes
    new = rows.select(*spec.key, (col(cases) - on_day(col(cases), -1, spec)).alias("new_cases"),
                      (col(deaths) - on_day(col(deaths), -1, spec)).alias("new_deaths"))
    week = _days(spec).rangeBetween(-6, 0)
    return new.select("*", F.avg("new_cases").over(week).alias("cases_7d"), F.avg("new_deaths").over(week).alias("deaths_7d"))


def policy_spells(raw: DataFrame, policies: dict[str, str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Longest runs of consecutive days on which a jurisdiction kept a policy at
    one level; a missing level or day ends a run."""
    key = [col(spec.entity), col(spec.region)]
    day = F.unix_date(col(spec.date))
    course = Window.partitionBy(*key).orderBy(spec.date)
    state = F.struct(day.alias("day"), *[col(name) for name in policies.values()])
    days = latest_levels(raw, policies, spec).select("*", F.lag(state).over(course).alias("_before"), F.lead(state).over(course).alias("_after"))

    def differs(side: str, step: int, name: str) -> Column:
        other = F.col(side)
        return ~F.coalesce((other["day"] == day + step) & (other[name] == col(name)), F.lit(False))

    # Only the first and last days of runs get a row for each policy.
    edges = days.select(*key, col(spec.date), F.inline(F.filter(F.array(*[
        F.struct(F.lit(name).alias("policy"), col(name).alias("level"), differs("_before", -1, name).alias("starts"), differs("_after", 1, name).alias("ends"))
        for name in policies.values()]), lambda x: x["level"].isNotNull() & (x["starts"] | x["ends"]))))
    following = F.lead(spec.date).over(Window.partitionBy(*key, "policy").orderBy(spec.date))
    spells = edges.withColumn("end_date", F.when(F.col("ends"), col(spec.date)).otherwise(following)).where("starts")
    return spells.select(*key, "policy", col(spec.date).alias("start_date"), "end_date", "level",
                         (F.datediff("end_date", spec.date) + 1).alias("days"))


def policy_event_study(raw: DataFrame, policies: dict[str, str], lags=CONTAINMENT_LAGS, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Median ratio of the weekly new cases some days after a policy changed to
    those on the day of the change, by policy, direction and lag."""
    cases = spec.outcomes[0]
    rows = latest_levels(raw, {**policies, cases: cases}, spec)
    rows = rows.withColumn("_week", col(cases) - on_day(col(cases), -7, spec))
    rows = rows.select("*", *[on_day(col("_week"), lag, spec).alias(f"_after{lag}") for lag in lags],
                       *[on_day(col(p), -1, spec).alias(f"_{p}") for p in policies.values()]).where(col("_week") > 0)
    step = lambda p: F.when(col(p) > col(f"_{p}"), "up").when(col(p) < col(f"_{p}"), "down")
    events = rows.select(
        *[col(f"_after{lag}") for lag in lags], "_week",
        F.inline(F.array(*[F.struct(F.lit(p).alias("policy"), step(p).alias("direction")) for p in policies.values()]))
    ).where("direction is not null").select("policy", "direction", F.inline(F.array(*[
        F.struct(F.lit(lag).alias("lag"), (col(f"_after{lag}") / col("_week")).alias("ratio")) for lag in lags])))
    found = exact_quantiles(events, ["policy", "direction", "lag"], "ratio", [0.5], ["median_ratio"])
    every = raw.sparkSession.createDataFrame(
        [(p, d, lag) for p in policies.values() for d in ("up", "down") for lag in lags], "policy string, direction string, lag int")
    return (every.join(found, ["policy", "direction", "lag"], "left")
            .select("policy", "direction", "lag", F.coalesce("n", F.lit(0)).cast("bigint").alias("events"), "median_ratio"))


def snapshot_diff(raw: DataFrame, earlier: str, later: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys that the later state of the panel has and the earlier one lacks
    (``added``), or whose cases or deaths differ (``revised``)."""
    states = latest_outcomes(raw, spec, before=earlier, after=later).where("after is not null")
    cases, deaths = spec.outcomes
    same = F.lit(True)
    for c in spec.outcomes:
        same = same & col("before").getField(c).eqNullSafe(col("after").getField(c))
    change = F.when(col("before").isNull(), "added").when(~same, "revised")
    return states.withColumn("change", change).where("change is not null").select(
        *[col(k) for k in spec.key], "change",
        *[col(state).getField(c).alias(f"{name}_{state}") for state in ("before", "after")
          for c, name in ((cases, "cases"), (deaths, "deaths"))])


def policy_durations(raw: DataFrame, policies: dict[str, str], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """How long jurisdictions keep a policy at one level: Kaplan-Meier estimates by policy, level and duration.

    Days without a level are skipped.  The first stay of a jurisdiction has no known
    start and is left out; the last has no end yet and counts as at risk up to its last day.
    """
    key = [col(spec.entity), col(spec.region)]
    course = Window.partitionBy(*key)
    earlier = course.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    names = list(policies.values())
    levels = latest_levels(raw, policies, spec).select(*key, F.unix_date(col(spec.date)).alias("day"), *[col(name) for name in names])
    days = levels.select("*", *[F.last(name, ignorenulls=True).over(earlier).alias(f"_before_{name}") for name in names],
                         *[F.max(F.when(col(name).isNotNull(), F.col("day"))).over(course).alias(f"_last_{name}") for name in names])
    # Only the days of a change get a row for each policy.
    changes = days.select(*key, "day", F.inline(F.filter(F.array(*[
        F.struct(F.lit(name).alias("policy"), col(name).alias("level"), col(f"_before_{name}").alias("before"), col(f"_last_{name}").alias("last"))
        for name in names]), lambda x: x["level"] != x["before"])))
    stays = changes.withColumn("next", F.lead("day").over(Window.partitionBy(*key, "policy").orderBy("day")))
    lasted = stays.groupBy("policy", "level", (F.coalesce("next", "last") - F.col("day")).alias("days")).agg(
        F.count("*").alias("stays"), F.count("next").alias("ended"))
    # One row for each duration, of which the date span allows only so many.
    by_level = Window.partitionBy("policy", "level")
    lasted = lasted.withColumn("at_risk", F.sum("stays").over(by_level.orderBy(F.desc("days")))).where("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_level.orderBy("days"))
    return lasted.select("policy", "level", "days", "at_risk", "ended", survival.alias("survival"))


def version_history(typed: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every version of each key with the time during which it was valid.

    ``typed`` holds valid rows with their load time.  Rows of a key loaded at the same
    instant are one version, each column's greatest value.  A version that repeats the
    one before it is left out.  ``valid_to`` is null for the version in force.

    The rows of a key are brought together once, for both the merging and the comparison.
    """
    key = [col(k) for k in spec.key]
    measures = {short: raw for raw, short, _ in spec.clean_columns if raw not in spec.key}
    versions = typed.repartition(*key).groupBy(*key, col(spec.version).alias("valid_from")).agg(*[F.max(col(raw)).alias(short) for short, raw in measures.items()])
    course = Window.partitionBy(*key).orderBy("valid_from")
    content = F.struct(*map(col, measures))
    changed = versions.withColumn("_before", F.lag(content).over(course)).where(~content.eqNullSafe(F.col("_before")))
    return changed.select(*spec.clean_names, "valid_from", F.lead("valid_from").over(course).alias("valid_to"))
