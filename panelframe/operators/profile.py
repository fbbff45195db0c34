"""Profiling: shapes, schemas, missing values, frequencies, summaries,
histograms and density curves.

Whole-table statistics are computed with one wide aggregate (one pass, one
partial row per task) and only then turned into a long table; per-value
statistics (frequencies, exact quantiles) go through partial aggregation, so
no column or value is ever gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelframe.functions.columns import col, double_text, inline_rows, nan_to_null, spending_status, value_text
from panelframe.operators.stats import exact_quantiles, long_values
from panelframe.session import freeze
from panelframe.sources.panel import union_all
from panelframe.spec import DEFAULT_SPEC, PanelSpec, short_name

# Dictionary kinds that get level counts, and kinds that get a histogram.
LEVEL_KINDS = ("BinaryFlag", "Binary", "Categorical", "Ordinal")
NUMBER_KINDS = ("USD", "Number", "Numeric", "Numerical")

# Upper bound on the number of histogram bins of one column.
MAX_BINS = 10_000
# Points of a density curve.
DENSITY_POINTS = 200
# Bandwidths from a value to the furthest point that it adds to; there its share is below 1e-17.
DENSITY_REACH = 9.0

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [c for c, t in df.dtypes if t in NUMERIC_TYPES and c not in exclude]


def table_shape(frames: dict[str, DataFrame]) -> DataFrame:
    """(stage, rows, columns) for each named frame; rows include repeats."""
    parts = [df.select(F.lit(name).alias("stage"), F.count(F.lit(1)).alias("rows"),
                       F.lit(len(df.columns)).cast("int").alias("columns"))
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and non-null count of every column
    (NaN counts as a value here)."""
    counts = df.agg(*[F.count(col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    rows = [(F.lit(i), F.lit(c), F.lit(t), col(f"_n{i}")) for i, (c, t) in enumerate(df.dtypes)]
    return counts.select(inline_rows(("position", "column_name", "data_type", "non_null"), rows))


def _missing(c, dtype: str):
    return c.isNull() | F.isnan(c) if dtype in ("double", "float") else c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (null, and NaN in doubles) and their share."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(col(c), t)).alias(f"_m{i}") for i, (c, t) in enumerate(df.dtypes)]
    wide = df.agg(*aggs)
    rows = [(F.lit(c), col(f"_m{i}"), F.try_divide(col(f"_m{i}"), col("_rows")))
            for i, c in enumerate(df.columns)]
    return wide.select(inline_rows(("column_name", "missing", "share"), rows))


def uninformative_columns(df: DataFrame) -> DataFrame:
    """Columns that are entirely missing (``all_missing``) or have no gaps and
    a single value (``constant``); NaN counts as missing."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, t) in enumerate(df.dtypes):
        v = nan_to_null(col(c)) if t in ("double", "float") else col(c)
        aggs += [F.count(v).alias(f"_n{i}"), F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(df.columns):
        reason = (F.when(col(f"_n{i}") == 0, F.lit("all_missing"))
                  .when((col(f"_n{i}") == col("_rows")) & (col(f"_lo{i}") == col(f"_hi{i}")),
                        F.lit("constant")))
        rows.append((F.lit(c), reason))
    return (wide.select(inline_rows(("column_name", "reason"), rows))
            .where(col("reason").isNotNull()))


def value_counts(df: DataFrame, exclude=("Date", "ingested_at")) -> DataFrame:
    """Frequency of every value of every column (except ``exclude``), values
    compared as text; null is its own value.

    Numbers are counted as numbers, and only each distinct one is written as
    text.  Equal doubles have equal text, except that -0.0 is apart from 0.0.
    """
    types = {c: t for c, t in df.dtypes if c not in exclude}
    whole = [c for c, t in types.items() if t in ("tinyint", "smallint", "int", "bigint")]
    doubles = [c for c, t in types.items() if t == "double"]
    others = [c for c in types if c not in whole and c not in doubles]

    def counted(long: DataFrame, value) -> DataFrame:
        return long.groupBy(*long.columns).agg(F.count(F.lit(1)).alias("n")).select("column_name", value.alias("value"), "n")

    parts = []
    if whole:
        parts.append(counted(long_values(df, [], whole, "bigint"), col("value").cast("string")))
    if others:
        parts.append(counted(long_values(df.select(*[value_text(col(c), types[c]).alias(c) for c in others]), [], others, "string"), col("value")))
    if doubles:
        below_zero = lambda c: F.coalesce((c == 0) & (F.atan2(c, F.lit(-1.0)) < 0), F.lit(False))
        signed = df.select(inline_rows(("column_name", "number", "below_zero"), [(F.lit(c), col(c), below_zero(col(c))) for c in doubles]))
        parts.append(counted(signed, F.when(col("below_zero"), "-0.0").otherwise(double_text(col("number")))))
    return union_all(parts)


def date_range(typed: DataFrame, entity: str = "CountryCode", date: str = "Date") -> DataFrame:
    """First and last day and the number of distinct days, per entity and for
    the whole table (entity null)."""
    pairs = typed.select(col(entity), col(date)).distinct()
    per_entity = pairs.groupBy(col(entity)).agg(
        F.min(col(date)).alias("first_date"), F.max(col(date)).alias("last_date"),
        F.count(col(date)).alias("days"))
    # Distinct days of the whole table come from the (entity, day) pairs,
    # deduplicated once more by day: partial aggregation keeps both small.
    overall = pairs.select(col(date)).distinct().agg(
        F.min(col(date)).alias("first_date"), F.max(col(date)).alias("last_date"),
        F.count(col(date)).alias("days"))
    return per_entity.unionByName(
        overall.select(F.lit(None).cast("string").alias(entity), "first_date", "last_date", "days"))


def _summary(df: DataFrame, columns: list[str], quartiles, counted_quartiles) -> DataFrame:
    """n, mean, std, min, max and quartiles of each column.

    Columns of type int (levels, flags and days) have few different values.  These are
    counted once, and everything follows from the counts.  The others have one wide
    aggregate and ``quartiles(long)``; ``counted_quartiles(counts)`` takes (column_name,
    value, w) rows.  Both give (column_name, q25, q50, q75).
    """
    types = dict(df.dtypes)
    few = [c for c in columns if types[c] == "int"]
    many = [c for c in columns if types[c] != "int"]
    fields = ("column_name", "n", "mean", "std", "min", "max")
    parts = []
    if few:
        counts = freeze(long_values(df, [], few).where(col("value").isNotNull())
                        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("w")))
        means = counts.groupBy("column_name").agg(F.sum("w").alias("n"), (F.sum(col("value") * col("w")) / F.sum("w")).alias("mean"))
        squares = F.sum(F.pow(col("value") - col("mean"), 2) * col("w"))
        found = (counts.join(F.broadcast(means), "column_name").groupBy("column_name", "n", "mean")
                 .agg(F.when(col("n") >= 2, F.sqrt(squares / F.nullif(col("n") - 1, F.lit(0)))).alias("std"),
                      F.min("value").alias("min"), F.max("value").alias("max")))
        names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in few])).alias("column_name"))
        moments = names.join(found, "column_name", "left").select(*fields).na.fill(0, ["n"])
        parts.append(moments.join(counted_quartiles(counts), "column_name", "left"))
    if many:
        aggs = []
        for i, c in enumerate(many):
            v = col(c).cast("double")
            aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_a{i}"), F.stddev_samp(v).alias(f"_s{i}"),
                     F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
        rows = [(F.lit(c), col(f"_n{i}"), col(f"_a{i}"), F.when(col(f"_n{i}") >= 2, col(f"_s{i}")), col(f"_lo{i}"), col(f"_hi{i}"))
                for i, c in enumerate(many)]
        parts.append(df.agg(*aggs).select(inline_rows(fields, rows)).join(quartiles(long_values(df, [], many)), "column_name", "left"))
    return union_all(parts).select("column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_exact(clean: DataFrame, date: str = "Date") -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of every
    numeric column and of the date (as days since 1970-01-01)."""
    cols = numeric_columns(clean)
    df = clean.select(*[col(c) for c in cols], F.unix_date(col(date)).alias(date))

    def quartiles(long, weight=None):
        return exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75],
                               ["q25", "q50", "q75"], weight=weight).drop("n")
    return _summary(df, [*cols, date], quartiles, lambda counts: quartiles(counts, "w"))


def approx_describe(clean: DataFrame, date: str = "Date", accuracy: int = 10_000) -> DataFrame:
    """As :func:`describe_exact` with quartiles that are values of the column, from
    Spark's quantile sketch (rank error at most 1/``accuracy`` of the count: one pass,
    fixed memory) or, for columns with few different values, from their counts."""
    cols = numeric_columns(clean)
    df = clean.select(*[col(c) for c in cols], F.unix_date(col(date)).alias(date))
    wanted = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

    def quartiles(long):
        p = F.percentile_approx(col("value"), list(wanted.values()), accuracy)
        return (long.groupBy("column_name").agg(p.alias("_q"))
                .select("column_name", *[col("_q")[i].alias(n) for i, n in enumerate(wanted)]))

    def counted_quartiles(counts):
        column = Window.partitionBy("column_name")
        ranked = counts.select("column_name", "value", F.sum("w").over(column.orderBy("value")).alias("upto"), F.sum("w").over(column).alias("n"))
        return ranked.groupBy("column_name").agg(*[F.min(F.when(col("upto") >= col("n") * p, col("value"))).alias(name) for name, p in wanted.items()])
    return _summary(df, [*cols, date], quartiles, counted_quartiles)


def _first_row_struct(value, order_cols):
    """Struct ordering rows by descending value, then panel order (region null
    first); its minimum is the first row holding the maximum."""
    entity, region, date = order_cols
    return F.when(value.isNotNull(), F.struct(
        (-value).alias("k"), col(entity).alias("e"), col(region).isNotNull().alias("r0"),
        col(region).alias("r"), col(date).alias("d")))


def entity_at_max(clean: DataFrame, columns=None, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per column: its maximum and the entity of the first row (panel order)
    that reaches it; nulls for a column without values."""
    columns = columns or numeric_columns(clean)
    wide = clean.agg(*[F.min(_first_row_struct(col(c).cast("double"), spec.order)).alias(f"_m{i}")
                       for i, c in enumerate(columns)])
    rows = [(F.lit(c), -col(f"_m{i}").getField("k"), col(f"_m{i}").getField("e"))
            for i, c in enumerate(columns)]
    return wide.select(inline_rows(("column_name", "max_value", spec.entity), rows))


def spending_summary(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean, exact median and max of each spending column (zeros and negative
    corrections included), with the entity of the first row at the max."""
    cols = [c for c in spec.spending if c in clean.columns]
    aggs = []
    for i, c in enumerate(cols):
        v = col(c).cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.avg(v).alias(f"_a{i}"),
                 F.min(_first_row_struct(v, spec.order)).alias(f"_m{i}")]
    wide = clean.agg(*aggs)
    rows = [(F.lit(c), col(f"_n{i}"), col(f"_a{i}"), -col(f"_m{i}").getField("k"),
             col(f"_m{i}").getField("e")) for i, c in enumerate(cols)]
    main = wide.select(inline_rows(("column_name", "n", "mean", "max", "max_country"), rows))
    med = exact_quantiles(long_values(clean, [], cols), ["column_name"], "value", [0.5],
                          ["median"]).drop("n")
    return (main.join(med, "column_name", "left")
            .select("column_name", "n", "mean", "median", "max", "max_country"))


def spending_status_counts(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows per spending column and status (-1 missing, 0 none, 1 some)."""
    cols = [c for c in spec.spending if c in clean.columns]
    long = clean.select(inline_rows(("column_name", "status"),
                                    [(F.lit(c), spending_status(col(c))) for c in cols]))
    return long.groupBy("column_name", "status").agg(F.count(F.lit(1)).alias("n"))


# --- dictionary-driven profiles ---------------------------------------------

def dictionary_lookup(dictionary: DataFrame) -> DataFrame:
    """(column_name, kind, description): each dictionary name, trailing white
    space removed and cut before its first underscore when it holds a space,
    with the kind and description of its first entry in file order."""
    ordered = dictionary.select(
        "*", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_i"))
    name = F.regexp_replace(col("Column_Name"), r"\s+$", "")
    name = F.when(name.contains(" "), F.substring_index(name, "_", 1)).otherwise(name)
    first = F.min_by(F.struct(col("Measurement_2").alias("kind"),
                              col("Description").alias("description")),
                     F.struct(col("_f"), col("_i")))
    return (ordered.withColumn("column_name", name)
            .groupBy("column_name").agg(first.alias("_e"))
            .select("column_name", col("_e").getField("kind").alias("kind"),
                    col("_e").getField("description").alias("description")))


def columns_of_kind(kinds: DataFrame, df: DataFrame, wanted) -> list[str]:
    """Columns of ``df``, in table order, whose dictionary kind is in ``wanted``
    (the lookup is dictionary-sized, so it is read on the driver)."""
    kind = {r["column_name"]: r["kind"] for r in kinds.where(col("kind").isin(*wanted)).collect()}
    return [c for c in df.columns if c in kind]


def level_counts(clean: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per level of each column; missing is the level -1 (numbers) or
    ``Missing`` (text).  Levels are text, numbers without decimals."""
    dtypes = dict(clean.dtypes)
    rows = []
    for c in columns:
        if dtypes[c] == "string":
            lvl = F.coalesce(col(c), F.lit("Missing"))
        elif dtypes[c] in ("double", "float"):
            lvl = F.coalesce(F.when(col(c) == F.floor(col(c)), col(c).cast("bigint").cast("string"))
                             .otherwise(col(c).cast("string")), F.lit("-1"))
        else:
            lvl = F.coalesce(col(c).cast("string"), F.lit("-1"))
        rows.append((F.lit(c), lvl))
    long = clean.select(inline_rows(("column_name", "level"), rows))
    return long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))


def histogram_layout(clean: DataFrame, columns: list[str]) -> list[dict]:
    """Per column: n, min, max, bin count and width, by the automatic rule.

    Width is the smaller of 2*IQR*n^(-1/3) and range/(log2(n)+1) (the latter
    alone when IQR is 0); bins = ceil(range/width), at most ``MAX_BINS``.  A
    constant column has one bin.  The result has one entry per column, so it
    is read on the driver to build the binning expressions.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = col(c).cast("double")
        aggs += [F.count(v).alias(f"_n{i}"), F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}"),
                 F.stddev_samp(v).alias(f"_s{i}")]
    wide = clean.agg(*aggs).collect()[0]
    q = {r["column_name"]: r for r in exact_quantiles(
        long_values(clean, [], columns), ["column_name"], "value", [0.25, 0.75],
        ["q25", "q75"]).collect()}
    out = []
    for i, c in enumerate(columns):
        n, lo, hi, s = wide[f"_n{i}"], wide[f"_lo{i}"], wide[f"_hi{i}"], wide[f"_s{i}"]
        if not n:
            continue
        rng = hi - lo
        if rng == 0:
            k, width = 1, 0.0
        else:
            sturges = rng / (math.log2(n) + 1)
            iqr = q[c]["q75"] - q[c]["q25"]
            width = min(2 * iqr * n ** (-1 / 3), sturges) if iqr > 0 else sturges
            k = math.ceil(rng / width)
            if k > MAX_BINS:
                k, width = MAX_BINS, rng / MAX_BINS
        out.append(dict(column=c, n=n, lo=lo, hi=hi, bins=k, width=width, std=s))
    return out


def histogram(clean: DataFrame, columns: list[str], layout=None) -> DataFrame:
    """Equal-width bins [lo, hi) (the last closed) of every column, empty
    bins included; counts add to the column's non-null count."""
    spark = clean.sparkSession
    layout = layout if layout is not None else histogram_layout(clean, columns)
    if not layout:
        return spark.createDataFrame([], "column_name string, bin int, lo double, hi double, n bigint")
    rows = []
    for h in layout:
        v = col(h["column"]).cast("double")
        if h["bins"] == 1:
            b = F.lit(0)
        else:
            b = F.least(F.floor((v - F.lit(h["lo"])) / F.lit(h["width"])).cast("int"),
                        F.lit(h["bins"] - 1))
        rows.append((F.lit(h["column"]), F.when(v.isNotNull(), b)))
    counts = (clean.select(inline_rows(("column_name", "bin"), rows))
              .where(col("bin").isNotNull())
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    # All bins of every column, derived from the layout with Spark's sequence.
    bins = spark.range(1).select(inline_rows(
        ("column_name", "bins", "lo0", "width", "top"),
        [(F.lit(h["column"]), F.lit(h["bins"]), F.lit(float(h["lo"])), F.lit(float(h["width"])),
          F.lit(float(h["hi"]))) for h in layout]))
    grid = (bins.select("column_name", "lo0", "width", "top", "bins",
                        F.explode(F.sequence(F.lit(0), col("bins") - 1)).alias("bin"))
            .select("column_name", "bin",
                    (col("lo0") + col("bin") * col("width")).alias("lo"),
                    # The last bin is as wide as the others and holds the maximum, rounding aside.
                    F.when(col("bin") == col("bins") - 1, F.greatest("top", col("lo0") + col("bins") * col("width")))
                    .otherwise(col("lo0") + (col("bin") + 1) * col("width")).alias("hi")))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", col("bin").cast("int"), "lo", "hi",
                    F.coalesce(col("n"), F.lit(0)).alias("n")))


def density_curve(clean: DataFrame, columns: list[str], layout=None,
                  points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of each column on ``points`` evenly spaced
    points from min to max, bandwidth std*n^(-1/5), scaled to the histogram's
    area (times n and the bin width).  Constant or empty columns give no rows.

    Values first collapse to distinct (value, count) pairs.  Each adds only to the
    points within ``DENSITY_REACH`` bandwidths, beyond which its share is below the
    precision of a double.  The bandwidth shrinks as rows grow, and the work for a
    value with it.
    """
    spark = clean.sparkSession
    layout = layout if layout is not None else histogram_layout(clean, columns)
    layout = [h for h in layout if h["hi"] > h["lo"] and h["std"]]
    schema = "column_name string, point int, x double, density double"
    if not layout:
        return spark.createDataFrame([], schema)
    def lookup(key):
        return F.create_map(*[x for h in layout for x in (F.lit(h["column"]), F.lit(float(key(h))))])

    bw = lookup(lambda h: h["std"] * h["n"] ** (-1 / 5))[col("column_name")]
    lo = lookup(lambda h: h["lo"])[col("column_name")]
    step = lookup(lambda h: (h["hi"] - h["lo"]) / (points - 1))[col("column_name")]
    counts = (long_values(clean, [], [h["column"] for h in layout])
              .where(col("value").isNotNull())
              .groupBy("column_name", col("value").alias("v"))
              .agg(F.count(F.lit(1)).alias("w"))
              .select("column_name", "v", "w", bw.alias("bw"), lo.alias("lo"), step.alias("step")))
    offset, reach = (col("v") - col("lo")) / col("step"), DENSITY_REACH * col("bw") / col("step")
    near = F.sequence(F.greatest(F.ceil(offset - reach), F.lit(0)).cast("int"), F.least(F.floor(offset + reach), F.lit(points - 1)).cast("int"))
    # Steps wider than the reach leave values without a point.
    near = F.when(F.ceil(offset - reach) <= F.floor(offset + reach), near)
    kernel = F.exp(F.pow((col("lo") + col("point") * col("step") - col("v")) / col("bw"), 2) * -0.5)
    sums = (counts.select("*", F.explode(near).alias("point"))
            .groupBy("column_name", "point").agg(F.sum(col("w") * kernel).alias("sum")))
    scale = lookup(lambda h: h["width"] / (h["std"] * h["n"] ** (-1 / 5) * math.sqrt(2 * math.pi)))[col("column_name")]
    hi = lookup(lambda h: h["hi"])[col("column_name")]
    grid = (spark.range(1).select(F.explode(F.array(*[F.lit(h["column"]) for h in layout])).alias("column_name"))
            .select("column_name", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")))
    return grid.join(sums, ["column_name", "point"], "left").select(
        "column_name", "point", F.when(col("point") == points - 1, hi).otherwise(lo + col("point") * step).alias("x"),
        (F.coalesce("sum", F.lit(0.0)) * scale).alias("density"))


def profile_by_dictionary(clean: DataFrame, kinds: DataFrame) -> DataFrame:
    """One long profile table: level counts for flag, binary, categorical and
    ordinal columns; histogram and density curve for money and number
    columns.  Columns: column_name, kind, chart, label, x, x_hi, value."""
    kind_of = {r["column_name"]: r["kind"] for r in kinds.collect()}
    levels = columns_of_kind(kinds, clean, LEVEL_KINDS)
    numbers = columns_of_kind(kinds, clean, NUMBER_KINDS)
    layout = histogram_layout(clean, numbers)
    kind_map = F.create_map(*[F.lit(x) for kv in kind_of.items() if kv[1] is not None for x in kv])
    lc = level_counts(clean, levels).select(
        "column_name", F.lit("levels").alias("chart"), col("level").alias("label"),
        F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("x_hi"),
        col("n").cast("double").alias("value"))
    hist = histogram(clean, numbers, layout).select(
        "column_name", F.lit("histogram").alias("chart"), col("bin").cast("string").alias("label"),
        col("lo").alias("x"), col("hi").alias("x_hi"), col("n").cast("double").alias("value"))
    dens = density_curve(clean, numbers, layout).select(
        "column_name", F.lit("density").alias("chart"), col("point").cast("string").alias("label"),
        col("x"), F.lit(None).cast("double").alias("x_hi"), col("density").alias("value"))
    return (lc.unionByName(hist).unionByName(dens)
            .withColumn("kind", kind_map[col("column_name")])
            .select("column_name", "kind", "chart", "label", "x", "x_hi", "value"))
