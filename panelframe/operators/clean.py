"""Cleaning: latest version per record, complete outcomes, short names.

The clean panel has one row per (country, region, day): the latest loaded
version of each record, with cases, deaths and vaccination status present,
under short column names and without descriptive columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelframe.functions.columns import col, inline_rows
from panelframe.sources.panel import type_panel
from panelframe.spec import DEFAULT_SPEC, PanelSpec, short_name

# Names of the cleaning steps, in order.
STEP_LATEST = "latest_version"
STEP_OUTCOMES = "outcomes"
STEP_VACCINATION = "vaccination"
STEPS = (STEP_LATEST, STEP_OUTCOMES, STEP_VACCINATION)

# Rows of the panel that one task sorts; a row takes about 600 bytes of memory.
SORTED_ROWS = 250_000


def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Drop columns by name; an unknown name is an error (Spark ignores them)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*cols)


def shorten_names(df: DataFrame) -> DataFrame:
    """Rename every column by the short-name rule; a collision is an error."""
    names = [short_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"short names collide: {dup}")
    return df.toDF(*names)


def drop_missing(df: DataFrame, subset) -> DataFrame:
    """Drop a row when any listed column is missing."""
    return df.dropna(how="any", subset=list(subset))


def _by_key(typed: DataFrame, key) -> DataFrame:
    """Rows with equal keys brought together.  Long panels get more partitions than the
    session's setting, so that the memory of a task doesn't grow with the panel."""
    keys = [col(k) for k in key]
    partitions = math.ceil(typed.count() / SORTED_ROWS)
    if partitions > int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return typed.repartition(partitions, *keys)
    return typed.repartition(*keys)


def latest_versions(typed: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep one row per (entity, region, date), null region being a value: the
    row with the greatest version timestamp.  Exact repeats collapse.  Of
    different rows loaded at the same instant, the one with the greatest
    outcomes and vaccination measures stays, nulls last, so all queries agree
    on which days are complete; rows equal in those too are interchangeable.

    Planned as ``row_number() == 1`` over the key.  Rows are brought together by
    key before they are sorted, since most keys have one version: sorting them
    in the tasks that read them would take much memory and drop few rows.  The order
    names few columns, so a query's scan and shuffle hold only these and the
    ones that it reads.
    """
    key = list(spec.key)
    if spec.version not in typed.columns:
        return typed.dropDuplicates(key)
    order = [col(c).desc_nulls_last() for c in (spec.version, *spec.outcomes, *spec.vaccination)]
    newest = Window.partitionBy(*[col(k) for k in key]).orderBy(*order)
    return (_by_key(typed, key).withColumn("_version_rank", F.row_number().over(newest))
            .where(col("_version_rank") == 1).drop("_version_rank"))


def to_clean_layout(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Short names, descriptive columns and the version stamp dropped."""
    return shorten_names(drop_columns(df, [c for c in spec.descriptive if c in df.columns]))


def complete_rows(latest: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows with both outcomes and both vaccination measures present."""
    return drop_missing(drop_missing(latest, spec.outcomes), spec.vaccination)


def clean_panel(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean panel from the raw feed (or from a clean panel: cleaning is
    idempotent).

    Steps: NaN to null and YYYYMMDD to date; latest version per key; drop rows
    without cases or deaths; drop rows without vaccination status; short names;
    drop descriptive columns.  One shuffle, for the latest-version step.
    """
    typed = type_panel(raw, spec) if dict(raw.dtypes).get(spec.date) == "int" else raw
    latest = latest_versions(typed, spec)
    return to_clean_layout(complete_rows(latest, spec), spec)


def step_flags(latest: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Latest-version rows with two flags: ``_outcomes_ok`` (cases and deaths
    present) and ``_complete`` (vaccination status present as well)."""
    outcomes_ok = F.lit(True)
    for c in spec.outcomes:
        outcomes_ok = outcomes_ok & col(c).isNotNull()
    complete = outcomes_ok
    for c in spec.vaccination:
        complete = complete & col(c).isNotNull()
    return latest.withColumn("_outcomes_ok", outcomes_ok).withColumn("_complete", complete)


def clean_from_flags(flagged: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean panel from ``step_flags`` rows: the complete ones, laid out."""
    return to_clean_layout(flagged.where(col("_complete")).drop("_outcomes_ok", "_complete"), spec)


def step_counts() -> list[Column]:
    """Counts of ``step_flags`` rows: all, with outcomes, complete."""
    return [F.count(F.lit(1)).alias("n_latest"), F.count_if(col("_outcomes_ok")).alias("n_outcomes"),
            F.count_if(col("_complete")).alias("n_complete")]


def rows_removed(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                 flagged: DataFrame | None = None, counted: dict[str, int] | None = None) -> DataFrame:
    """Rows before and after each cleaning step, and the difference.

    Two passes: a column-free count of the raw rows and one aggregate over the
    latest versions (``flagged``, the ``step_flags`` rows, when already at
    hand), unless these were ``counted`` before.
    """
    if counted is not None:
        counts = raw.sparkSession.range(1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in counted.items()])
    else:
        latest = flagged if flagged is not None else step_flags(
            latest_versions(type_panel(raw, spec), spec), spec)
        counts = latest.agg(*step_counts())
    # The raw count is one column-free pass, carried as a literal.
    n_raw = raw.count()
    both = counts.withColumn("n_raw", F.lit(n_raw).cast("bigint"))
    rows = inline_rows(("step", "rows_before", "rows_after"), [
        (F.lit(STEP_LATEST), col("n_raw"), col("n_latest")),
        (F.lit(STEP_OUTCOMES), col("n_latest"), col("n_outcomes")),
        (F.lit(STEP_VACCINATION), col("n_outcomes"), col("n_complete")),
    ])
    return (both.select(rows)
            .withColumn("removed", col("rows_before") - col("rows_after"))
            .select("step", "rows_before", "rows_after", "removed"))


def keep_any_flag(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows where at least one scope flag equals 1 (general measure); the scope
    flags are then dropped.  Null and 0 never qualify; the sector and cost
    flags are exempt and stay."""
    flags = [f for f in spec.scope_flags if f in clean.columns]
    any_general = F.lit(False)
    for f in flags:
        any_general = any_general | F.coalesce(col(f) == 1, F.lit(False))
    return clean.where(any_general).drop(*flags)


def select_by_type(df: DataFrame, keep_types=("int", "bigint", "double"),
                   key=("CountryCode", "RegionCode", "Date")) -> DataFrame:
    """The key plus every column whose type is one of ``keep_types``, in order."""
    cols = [c for c, t in df.dtypes if c in key or t in keep_types]
    return df.select(*[col(c) for c in cols])


def select_by_name(df: DataFrame, include=None, suffix: str | None = None,
                   exclude=(), key=("CountryCode", "RegionCode", "Date")) -> DataFrame:
    """The key plus columns named in ``include`` (unknown names are an error),
    or ending with ``suffix`` (case-sensitive), minus ``exclude``; table order."""
    if include is not None:
        unknown = [c for c in include if c not in df.columns]
        if unknown:
            raise ValueError(f"unknown columns: {unknown}")
    chosen = []
    for c in df.columns:
        if c in exclude:
            continue
        if c in key or (include is not None and c in include) or (
                suffix is not None and c.endswith(suffix)):
            chosen.append(c)
    return df.select(*[col(c) for c in chosen])


def mark_categorical(df: DataFrame, cols=None) -> DataFrame:
    """Tag text columns (or ``cols``) as categorical in the column metadata, so
    rollups count their non-null values instead of summing them."""
    targets = cols if cols is not None else [c for c, t in df.dtypes if t == "string"]
    out = df
    for c in targets:
        out = out.withMetadata(c, {"categorical": True})
    return out


def is_categorical(df: DataFrame, name: str) -> bool:
    """A column counts (rather than sums) when it is text or tagged categorical."""
    field = df.schema[name]
    return field.dataType.simpleString() == "string" or bool(field.metadata.get("categorical"))
