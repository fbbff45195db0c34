"""Derived features: lags, per-capita rates, the country profile and bins.

Lags use a window over one jurisdiction's days: after cleaning a jurisdiction
holds at most one row per day of the fixed date span, so every window
partition is bounded whatever the size of the panel.  Country-level work
aggregates the panel first (partial aggregation absorbs the hot country) and
only then joins the small covariate table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelframe.functions.columns import col, count_edges_at_or_below, nan_to_null, quartile_label
from panelframe.operators.stats import small_quantiles
from panelframe.session import freeze, sized_broadcast
from panelframe.spec import COVARIATES, DEFAULT_SPEC, INDEX_LABELS, PanelSpec

LAGS = (7, 14, 21)


def lag_features(clean: DataFrame, cols=None, days=LAGS, spec: PanelSpec = DEFAULT_SPEC,
                 keep: bool = False) -> DataFrame:
    """Each column's value exactly ``k`` days earlier in the same jurisdiction
    (null when that day is absent); gaps are never bridged.

    One shuffle by (entity, region) and one sort feed every lag of every
    column: the frames are ``rangeBetween(-k, -k)`` over the day number.
    """
    cols = list(cols or spec.indexes)
    w = (Window.partitionBy(col(spec.entity), col(spec.region))
         .orderBy(F.unix_date(col(spec.date))))
    lags = [F.max(col(c)).over(w.rangeBetween(-k, -k)).alias(f"{c}_lag{k}")
            for c in cols for k in days]
    base = [col(c) for c in clean.columns] if keep else [col(c) for c in spec.key]
    return clean.select(*base, *lags)


def per_capita_rate(clean: DataFrame, covariates: DataFrame, count: str = "ConfirmedDeaths",
                    population: str = "Population", per: float = 1000.0,
                    spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows of the panel with ``rate = count / population * per``; null when
    the population is missing or 0.  The covariates are broadcast after a
    size check."""
    pop = covariates.select(col(spec.entity), col(population).alias("_pop"))
    joined = clean.join(sized_broadcast(pop), spec.entity, "left")
    rate = F.when(col("_pop") != 0, col(count).cast("double") / col("_pop") * F.lit(per))
    return joined.select(*[col(k) for k in spec.key], rate.alias("rate"))


def country_profile(clean: DataFrame, covariates: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                    bins: int = 5):
    """One row per country: covariates, mean indexes, mortality rate (mean of
    deaths per 1,000 people), summed outcomes, quintile bins of each index
    over the countries and the combined category label.

    Returns ``(profile, lost)``: ``lost`` lists the panel's countries that the
    inner join with complete covariates removed.
    """
    e = spec.entity
    per_country = clean.groupBy(col(e)).agg(
        *[F.avg(col(i)).alias(i) for i in spec.indexes],
        F.avg(col("ConfirmedDeaths").cast("double")).alias("_mean_deaths"),
        F.sum(col("ConfirmedCases")).alias("ConfirmedCases"),
        F.sum(col("ConfirmedDeaths")).alias("ConfirmedDeaths"))
    cov = covariates.select(col(e), *[nan_to_null(col(c).cast("double")).alias(c) for c in COVARIATES])
    complete = cov.dropna(how="any", subset=list(COVARIATES))
    joined = per_country.join(complete, e, "inner")
    lost = per_country.select(e).join(complete.select(e), e, "left_anti")
    # One row per country: frozen so the edge and profile passes reuse it.
    joined = freeze(joined.withColumn(
        "Mortality_Rate",
        F.when(col("Population") != 0, col("_mean_deaths") / col("Population") * F.lit(1000.0))))
    probs = [k / bins for k in range(1, bins)]
    # Edges are a handful of numbers per index: computed by Spark over the
    # countries, read on the driver and applied as literals.
    out = joined
    for i in spec.indexes:
        row = small_quantiles(joined, [], i, probs).first()
        edges = F.array(*[F.lit(row[f"q{k}"]).cast("double") for k in range(len(probs))])
        out = out.withColumn(category_column(i), count_edges_at_or_below(col(i), edges))
    cats = [category_column(i) for i in spec.indexes]
    label = F.when(
        F.greatest(*[col(c).isNull() for c in cats]) == F.lit(False),
        F.concat_ws("_", *[F.format_string(f"{INDEX_LABELS[i]}%d.0", col(category_column(i)))
                           for i in spec.indexes]))
    out = out.withColumn("Combined_Category", label)
    cols = [e, *COVARIATES, *spec.indexes, "Mortality_Rate", "ConfirmedCases", "ConfirmedDeaths",
            *cats, "Combined_Category"]
    return out.select(*[col(c) for c in cols]), lost


def lost_countries(clean: DataFrame, covariates: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Countries of the panel without a complete set of covariates: whether they
    have any, which are missing (NaN counts as missing) and their clean rows."""
    known = covariates.select(col(spec.entity), F.lit(True).alias("in_covariates"),
                              *[nan_to_null(col(c).cast("double")).alias(c) for c in COVARIATES])
    missing = F.array_compact(F.array(*[F.when(col(c).isNull(), F.lit(c)) for c in COVARIATES]))
    return (clean.groupBy(col(spec.entity)).agg(F.count("*").alias("clean_rows")).join(known, spec.entity, "left")
            .select(spec.entity, F.coalesce("in_covariates", F.lit(False)).alias("in_covariates"),
                    missing.alias("missing"), "clean_rows").where(F.size("missing") > 0))


def category_column(index: str) -> str:
    """Bin column of an index: ``StringencyIndex_Average`` -> ``StringencyIndex_Category``."""
    base = index[: -len("_Average")] if index.endswith("_Average") else index
    return f"{base}_Category"


def quartile_category(profile: DataFrame, value: str = "StringencyIndex_Average",
                      entity: str = "CountryCode", suffix: str = "SI") -> DataFrame:
    """Low/Medium/High/VeryHigh by the interpolated quartiles over entities;
    an edge value goes down, null stays null."""
    q = small_quantiles(profile, [], value, [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).first()
    qs = [F.lit(q[k]).cast("double") for k in ("q1", "q2", "q3")]
    return profile.select(col(entity), col(value),
                          quartile_label(col(value), *qs, suffix).alias("category"))


def approx_quantile_bins(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC, bins: int = 5,
                         accuracy: int = 10_000) -> DataFrame:
    """Every row's index values binned into quantile bins of the whole panel,
    edges from Spark's quantile sketch (one pass, fixed memory)."""
    probs = [k / bins for k in range(1, bins)]
    row = clean.agg(*[F.percentile_approx(col(i), probs, accuracy).alias(f"_e{n}")
                      for n, i in enumerate(spec.indexes)]).first()
    names = [f"{INDEX_LABELS[i].lower()}_bin" for i in spec.indexes]

    def edges(n):
        vals = row[f"_e{n}"] or [None] * len(probs)
        return F.array(*[F.lit(v).cast("double") for v in vals])
    return clean.select(*[col(k) for k in spec.key],
                        *[count_edges_at_or_below(col(i), edges(n)).alias(names[n])
                          for n, i in enumerate(spec.indexes)])


def mortality_all_countries(clean: DataFrame, covariates: DataFrame, shapes: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean deaths per 1,000 people of every country.  A population that the covariates
    lack comes from the map (``source``), so fewer countries are lost than in the profile."""
    def people(table: DataFrame, code: str, count: str, name: str) -> DataFrame:
        known = nan_to_null(col(count).cast("double"))
        return table.where(known > 0).groupBy(col(code).alias(spec.entity)).agg(F.max(known).alias(name))

    deaths = clean.groupBy(spec.entity).agg(F.avg(col("ConfirmedDeaths").cast("double")).alias("_deaths"))
    found = (deaths.join(people(covariates, spec.entity, "Population", "_listed"), spec.entity, "left")
             .join(people(shapes, "iso_a3", "pop_est", "_mapped"), spec.entity, "left"))
    population = F.coalesce("_listed", "_mapped")
    source = F.when(F.col("_listed").isNotNull(), "covariates").when(F.col("_mapped").isNotNull(), "map").otherwise("none")
    return found.select(spec.entity, population.alias("Population"), source.alias("source"),
                        (F.col("_deaths") / population * 1000).alias("Mortality_Rate"))
