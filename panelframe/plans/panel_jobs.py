"""Jobs over the policy panel: each takes a session and a data folder and
returns a lazy DataFrame (jobs that store tables write below
``spark.checkpoint.dir`` and return what they stored, read back)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.columns import col, compact_date
from panelframe.operators import audit, clean as cleaning, correlate, features, history, impute, order
from panelframe.operators import profile, rollup
from panelframe.plans import tables
from panelframe.session import kept, short_methods
from panelframe.sources.panel import ingest_panel, read_panel, rejected_rows, type_panel, union_all
from panelframe.spec import DEFAULT_SPEC, TOP_LEVEL, short_name

SPEC = DEFAULT_SPEC


# --- ingest and clean ---------------------------------------------------------

def panel_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the raw loads, store typed rows and a quarantine with reasons,
    and return the stored typed panel (raw names, Date as a date)."""
    out = tables.job_folder(spark, "panel_ingest", base_dir)
    valid, _ = ingest_panel(tables.raw_panel(spark, base_dir), out, SPEC)
    return spark.read.parquet(valid)


def clean_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the clean panel and the rows removed per step beside it, and
    return the stored clean panel."""
    raw = tables.raw_panel(spark, base_dir)
    out = tables.job_folder(spark, "clean_panel", base_dir)
    # The steps are counted while the panel is stored, so its wide rows are neither
    # computed twice nor kept.
    counted = Observation()
    flagged = cleaning.step_flags(cleaning.latest_versions(type_panel(raw, SPEC), SPEC), SPEC).observe(counted, *cleaning.step_counts())
    cleaning.clean_from_flags(flagged, SPEC).write.mode("overwrite").parquet(f"{out}/panel")
    cleaning.rows_removed(raw, SPEC, counted=counted.get).write.mode("overwrite").parquet(f"{out}/rows_removed")
    return spark.read.parquet(f"{out}/panel")


def rows_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.rows_removed(tables.raw_panel(spark, base_dir), SPEC)


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.raw_panel(spark, base_dir)
    return profile.table_shape({"raw": raw, "clean": cleaning.clean_panel(raw, SPEC)})


def distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.distinct_keys(tables.raw_panel(spark, base_dir), SPEC)


def lost_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.lost_keys(tables.raw_panel(spark, base_dir), SPEC)


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the audit table, store it beside the clean panel, return it."""
    raw = tables.raw_panel(spark, base_dir)
    out = f"{tables.job_folder(spark, 'clean_panel', base_dir)}/audit"
    with kept() as keep:
        flagged = keep(cleaning.step_flags(cleaning.latest_versions(type_panel(raw, SPEC), SPEC), SPEC))
        audit.cleaning_audit(raw, flagged, SPEC).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- raw-panel profiles ---------------------------------------------------------

def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.schema_profile(tables.raw_panel(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.null_counts(tables.raw_panel(spark, base_dir))


def uninformative_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.uninformative_columns(tables.raw_panel(spark, base_dir))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.value_counts(tables.raw_panel(spark, base_dir), exclude=(SPEC.date, SPEC.version))


def date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.raw_panel(spark, base_dir)
    typed = raw.select(col(SPEC.entity), compact_date(col(SPEC.date)).alias(SPEC.date))
    return profile.date_range(typed, SPEC.entity, SPEC.date)


# --- clean-panel projections and profiles -------------------------------------

def select_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.select_by_type(tables.clean(spark, base_dir), key=SPEC.key)


def select_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.select_by_name(tables.clean(spark, base_dir), suffix="_Flag", key=SPEC.key)


def keep_any_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.keep_any_flag(tables.clean(spark, base_dir), SPEC)


def mark_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw panel with every text column tagged categorical."""
    return cleaning.mark_categorical(tables.raw_panel(spark, base_dir))


def describe_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.from_clean(spark, base_dir, lambda clean: profile.describe_exact(clean, SPEC.date),
                             columns=(SPEC.date, *SPEC.numeric_measures))


def approx_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.over_clean(spark, base_dir, lambda clean: profile.approx_describe(clean, SPEC.date))


def spending_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.over_clean(spark, base_dir, lambda clean: profile.spending_summary(clean, SPEC))


def spending_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.spending_status_counts(tables.clean(spark, base_dir), SPEC)


def entity_at_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.entity_at_max(tables.clean(spark, base_dir), spec=SPEC)


def dictionary_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.dictionary_lookup(tables.dictionary(spark, base_dir))


def level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    kinds = profile.dictionary_lookup(tables.dictionary(spark, base_dir))
    return tables.over_clean(spark, base_dir, lambda clean: profile.level_counts(
        clean, profile.columns_of_kind(kinds, clean, profile.LEVEL_KINDS)))


def histogram_auto(spark: SparkSession, base_dir: str) -> DataFrame:
    kinds = profile.dictionary_lookup(tables.dictionary(spark, base_dir))
    return tables.over_clean(spark, base_dir, lambda clean: profile.histogram(
        clean, profile.columns_of_kind(kinds, clean, profile.NUMBER_KINDS)))


def density_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    kinds = profile.dictionary_lookup(tables.dictionary(spark, base_dir))
    return tables.over_clean(spark, base_dir, lambda clean: profile.density_curve(
        clean, profile.columns_of_kind(kinds, clean, profile.NUMBER_KINDS)))


def profile_by_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    kinds = profile.dictionary_lookup(tables.dictionary(spark, base_dir))
    return tables.over_clean(spark, base_dir, lambda clean: profile.profile_by_dictionary(clean, kinds))


# --- correlation ----------------------------------------------------------------

def _corr(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = tables.clean(spark, base_dir)
    with short_methods(spark):
        return correlate.corr_matrix(clean, profile.numeric_columns(clean))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return _corr(spark, base_dir)


def corr_triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlate.corr_triangle(_corr(spark, base_dir))


def strong_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlate.strong_pairs(_corr(spark, base_dir), 0.4)


# --- rollups and trends ---------------------------------------------------------

def daily_outcome_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.daily_outcome_trend(tables.clean(spark, base_dir), SPEC)


def monthly_policy_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.monthly_trend(tables.clean(spark, base_dir), SPEC)


def monthly_family_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.monthly_family_levels(tables.clean(spark, base_dir), SPEC)


def monthly_index_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.monthly_index_trend(tables.clean(spark, base_dir), SPEC)


def country_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.country_totals_long(tables.clean(spark, base_dir), SPEC)


def country_map_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.country_map_values(tables.clean(spark, base_dir), tables.shapes(spark, base_dir), SPEC)


def latest_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.latest_value(tables.clean(spark, base_dir), SPEC)


# --- order ------------------------------------------------------------------------

def row_index(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = tables.clean(spark, base_dir).select(*[col(k) for k in SPEC.key])
    out = order.row_index(keys, order.panel_order(SPEC))
    return out.select("row_index", *SPEC.key)


def head_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return order.head_rows(tables.clean(spark, base_dir), order.panel_order(SPEC), 5)


def tail_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return order.tail_rows(tables.clean(spark, base_dir), order.panel_order(SPEC),
                           order.panel_order(SPEC, descending=True), 5)


# --- gap filling ------------------------------------------------------------------

def fill_sentinel(spark: SparkSession, base_dir: str) -> DataFrame:
    return impute.fill_sentinel(tables.clean(spark, base_dir), SPEC)


def fill_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    return impute.fill_zero(tables.clean(spark, base_dir), SPEC)


def impute_group_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.from_clean(spark, base_dir, lambda clean: impute.impute_group_median(clean, SPEC))


def impute_group_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.from_clean(spark, base_dir, lambda clean: impute.impute_group_mode(clean, spec=SPEC))


def impute_global_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.from_clean(spark, base_dir, lambda clean: impute.impute_global_mode(clean, SPEC))


def impute_auto(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.from_clean(spark, base_dir, lambda clean: impute.impute_auto(clean, SPEC))


# --- features ---------------------------------------------------------------------

def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.lag_features(tables.clean(spark, base_dir), spec=SPEC)


def per_capita_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.per_capita_rate(tables.clean(spark, base_dir), tables.covariates(spark, base_dir),
                                    spec=SPEC)


def country_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per country; the countries left out are stored beside it."""
    return _country_profile(spark, base_dir, tables.clean(spark, base_dir))


def _country_profile(spark: SparkSession, base_dir: str, clean: DataFrame) -> DataFrame:
    prof, lost = features.country_profile(clean, tables.covariates(spark, base_dir), SPEC)
    lost.write.mode("overwrite").parquet(f"{tables.job_folder(spark, 'country_profile', base_dir)}/lost_countries")
    return prof


def quartile_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.quartile_category(country_profile(spark, base_dir))


def approx_quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.from_clean(spark, base_dir, lambda clean: features.approx_quantile_bins(clean, SPEC),
                             columns=(*SPEC.key, *SPEC.indexes))


def profile_lost_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries that the profile leaves out, with the covariates they lack."""
    return features.lost_countries(tables.clean(spark, base_dir), tables.covariates(spark, base_dir), SPEC)


# --- all loads, and changes over time ---------------------------------------------

def panel_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of the feed and of later loads that validation rejects."""
    loads = [read_panel(spark, tables.table_path(base_dir, name), SPEC) for name in ("policy_panel", "panel_backfill")]
    return rejected_rows(union_all(loads), SPEC)


def country_totals_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals for every country of the raw feed, zeros for those without clean rows."""
    return rollup.country_totals_long(tables.clean(spark, base_dir), SPEC,
                                      universe=tables.raw_panel(spark, base_dir).select(SPEC.entity))


def continent_mortality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mortality rate of each continent, the mean over its countries."""
    return rollup.continent_trend(per_capita_rate(spark, base_dir), tables.shapes(spark, base_dir), SPEC)


def daily_new_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.daily_new_outcomes(tables.raw_panel(spark, base_dir), SPEC)


def _policies(wanted=TOP_LEVEL) -> dict[str, str]:
    return {raw: short_name(raw) for raw in SPEC.raw_names if short_name(raw) in wanted}


def policy_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.policy_spells(tables.raw_panel(spark, base_dir), _policies(), SPEC)


def policy_event_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """How weekly new cases change after a containment policy was tightened or eased."""
    return history.policy_event_study(tables.raw_panel(spark, base_dir), _policies(SPEC.families["containment"]), spec=SPEC)


def panel_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the year 2022 added to the panel or revised."""
    return history.snapshot_diff(tables.raw_panel(spark, base_dir), "2022-01-01", "2023-01-01", SPEC)


#: The study's tables that are built from the clean panel.
STUDY_TABLES = {
    "daily_outcome_trend": lambda spark, base_dir, clean: rollup.daily_outcome_trend(clean, SPEC),
    "monthly_policy_trend": lambda spark, base_dir, clean: rollup.monthly_trend(clean, SPEC),
    "country_totals": lambda spark, base_dir, clean: rollup.country_totals_long(clean, SPEC),
    "country_map_values": lambda spark, base_dir, clean: rollup.country_map_values(clean, tables.shapes(spark, base_dir), SPEC),
    "country_profile": _country_profile,
    "correlation_matrix": lambda spark, base_dir, clean: correlate.corr_matrix(clean, profile.numeric_columns(clean))}


def study_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the study's main tables and list them as stored.  The panel is
    cleaned once; the other tables are built from it as stored."""
    out = tables.job_folder(spark, "study", base_dir)
    clean_panel(spark, base_dir).write.mode("overwrite").parquet(f"{out}/clean_panel")
    clean = spark.read.parquet(f"{out}/clean_panel")
    for name, build in STUDY_TABLES.items():
        build(spark, base_dir, clean).write.mode("overwrite").parquet(f"{out}/{name}")
    listed = []
    for name in ("clean_panel", *STUDY_TABLES):
        stored = spark.read.parquet(f"{out}/{name}")
        listed.append((name, stored.count(), len(stored.columns)))
    return spark.createDataFrame(listed, "table_name string, row_count bigint, column_count int")
