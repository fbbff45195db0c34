"""Reading, typing and validating the raw daily panel feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.functions.columns import col, compact_date, nan_to_null
from panelframe.session import short_methods
from panelframe.spec import DEFAULT_SPEC, MAJORITY_VACCINATED_VALUES, PanelSpec, short_name


def read_panel(spark: SparkSession, path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The raw panel with its declared schema (never inferred)."""
    return spark.read.schema(spec.raw_schema).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Any other Parquet table, with the schema stored in its files."""
    return spark.read.parquet(path)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """NaN becomes null in every double column."""
    return df.select([
        nan_to_null(col(f.name)).alias(f.name) if f.dataType.simpleString() == "double"
        else col(f.name)
        for f in df.schema.fields
    ])


def type_panel(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC, strict: bool = True) -> DataFrame:
    """Raw panel with NaN as null and Date as a date; names are kept.

    ``strict`` raises on a day that does not exist; otherwise it becomes null.
    """
    out = nan_to_null_all(raw)
    return out.withColumn(spec.date, compact_date(col(spec.date), strict=strict))


def rejection_reason(spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """Why a raw row fails validation, or null when it passes.

    Checks: the day exists, the country code is three upper-case letters,
    ordinals lie in their level range, flags are 0 or 1, MajorityVaccinated is
    NV or V and PopulationVaccinated lies in 0-100.  Nulls never fail.
    """
    # A comparison with null is null, which coalesce turns into "passes".
    return F.concat_ws(";", *[F.when(F.coalesce(failed, F.lit(False)), F.lit(reason))
                              for _, failed, reason in panel_checks(spec)])


def fails(spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """Whether a raw row fails any check.  Reasons are text, which is slow to build
    for each row, so only the rows at fault get one."""
    return F.coalesce(reduce(lambda a, b: a | b, [failed for _, failed, _ in panel_checks(spec)]), F.lit(False))


def panel_checks(spec: PanelSpec = DEFAULT_SPEC) -> list[tuple[str, Column, str]]:
    """Every check of a raw row in table order: column, whether it fails, reason."""
    checks: dict[str, tuple[Column, str]] = {}
    d = col(spec.date)
    checks[spec.date] = (d.isNotNull() & compact_date(d, strict=False).isNull(), "bad_date")
    cc = col(spec.entity)
    checks[spec.entity] = (cc.isNotNull() & ~cc.rlike(r"^[A-Z]{3}\z"), "bad_country_code")
    for raw, _ in spec.raw_columns:
        s = short_name(raw)
        c = col(raw)
        if s in spec.top_level:
            checks[raw] = ((c < 0) | (c > spec.top_level[s]), f"level_out_of_range:{s}")
        elif s.endswith("_Flag"):
            checks[raw] = (~c.isin(0, 1), f"bad_flag:{s}")
    mv = col("MajorityVaccinated")
    checks["MajorityVaccinated"] = (~mv.isin(*MAJORITY_VACCINATED_VALUES), "bad_majority_vaccinated")
    pv = nan_to_null(col("PopulationVaccinated"))
    checks["PopulationVaccinated"] = ((pv < 0) | (pv > 100), "population_vaccinated_out_of_range")
    return [(raw, *checks[raw]) for raw in spec.raw_names if raw in checks]


def rejected_rows(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The raw rows that fail validation, unchanged, with ``reasons``: the names
    of the columns at fault in table order."""
    at_fault = F.array_compact(F.array(*[F.when(F.coalesce(failed, F.lit(False)), F.lit(column))
                                         for column, failed, _ in panel_checks(spec)]))
    return raw.withColumn("reasons", at_fault).where(F.size("reasons") > 0)


def ingest_panel(raw: DataFrame, out_path: str, spec: PanelSpec = DEFAULT_SPEC) -> tuple[str, str]:
    """Validate the raw loads and store both parts.

    The typed panel is ``<out_path>/valid``; the quarantine, the rejected input
    rows as they came with a ``reason``, is ``<out_path>/rejected``.  Each write
    overwrites its folder through Spark's commit protocol, so a rerun after a
    stop leaves the same tables and never doubles rows.  Returns the two paths.
    """
    valid, rejected = f"{out_path}/valid", f"{out_path}/rejected"
    at_fault = fails(spec)
    with short_methods(raw.sparkSession):
        type_panel(raw.where(~at_fault), spec, strict=False).write.mode("overwrite").parquet(valid)
        raw.where(at_fault).withColumn("reason", rejection_reason(spec)).write.mode("overwrite").parquet(rejected)
    return valid, rejected


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)
