"""Reference SQL (DuckDB dialect) for the panel jobs whose result plain SQL
states.  Tables are views under their names (``policy_panel``,
``country_covariates``, ``world_shapes``, ``score_cells``,
``policy_dictionary``).  The tests run each statement next to the Spark job
and compare the results; the statements are built from the panel spec so the
column lists live in one place.
"""

from __future__ import annotations

from panelframe.spec import COVARIATES, DEFAULT_SPEC, INDEX_LABELS, short_name

S = DEFAULT_SPEC
_NUM = ("int", "bigint", "double")


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _typed_select() -> str:
    cols = []
    for raw, typ in S.raw_columns:
        if raw == S.date:
            cols.append(f"strptime(CAST({_q(raw)} AS VARCHAR), '%Y%m%d')::DATE AS {_q(raw)}")
        elif typ == "double":
            cols.append(f"CASE WHEN isnan({_q(raw)}) THEN NULL ELSE {_q(raw)} END AS {_q(raw)}")
        else:
            cols.append(_q(raw))
    return ", ".join(cols)


def _clean_ctes() -> str:
    keep = ", ".join(f"{_q(raw)} AS {_q(short)}" for raw, short, _ in S.clean_columns)
    ties = ", ".join(f"{_q(raw)} DESC NULLS LAST" for raw in (*S.outcomes, *S.vaccination))
    return f"""typed AS (SELECT {_typed_select()} FROM policy_panel),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CountryCode, RegionCode, Date
                                 ORDER BY ingested_at DESC, {ties}) AS _rn
    FROM typed) WHERE _rn = 1),
clean AS (
  SELECT {keep} FROM latest
  WHERE ConfirmedCases IS NOT NULL AND ConfirmedDeaths IS NOT NULL
    AND MajorityVaccinated IS NOT NULL AND PopulationVaccinated IS NOT NULL)"""


CLEAN = _clean_ctes()
CLEAN_COLS = [(s, t) for _, s, t in S.clean_columns]
NUMERIC = [s for s, t in CLEAN_COLS if t in _NUM and s not in S.key]
STRINGS = [s for s, t in CLEAN_COLS if t == "string" and s not in S.key]


def _total(c: str, t: str) -> str:
    if t == "string":
        return f"COUNT({_q(c)})"
    if t == "double":
        return f"COALESCE(SUM({_q(c)}), 0)"
    return f"COALESCE(SUM({_q(c)}), 0)::BIGINT"


def _unpivot(src: str, ids: str, cols, name: str, value: str) -> str:
    parts = [f"SELECT {ids}, '{c}' AS {name}, CAST({_q(c)} AS DOUBLE) AS {value} FROM {src}"
             for c in cols]
    return "\nUNION ALL\n".join(parts)


# Clean panel: latest version per key, complete outcomes and vaccination.
CLEAN_PANEL_SQL = f"WITH {CLEAN}\nSELECT * FROM clean"

# Daily sums of the cumulative outcomes and reporting rows.
DAILY_OUTCOME_TREND_SQL = f"""WITH {CLEAN}
SELECT Date, SUM(ConfirmedCases)::BIGINT AS ConfirmedCases,
       SUM(ConfirmedDeaths)::BIGINT AS ConfirmedDeaths, COUNT(*)::BIGINT AS reporting
FROM clean GROUP BY Date"""


def _monthly_ctes(cols) -> str:
    daily = ", ".join(f"{_total(c, t)} AS {_q(c)}" for c, t in cols)
    avg = ", ".join(f"AVG({_q(c)})::DOUBLE AS {_q(c)}" for c, _ in cols)
    return f"""{CLEAN},
daily AS (SELECT Date, {daily} FROM clean GROUP BY Date),
monthly AS (SELECT last_day(Date) AS month_end, {avg} FROM daily GROUP BY 1),
calendar AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end FROM (
    SELECT unnest(generate_series(date_trunc('month', MIN(Date)), date_trunc('month', MAX(Date)),
                                  INTERVAL 1 MONTH)) AS m FROM daily)),
filled AS (SELECT calendar.month_end, monthly.* EXCLUDE (month_end)
           FROM calendar LEFT JOIN monthly USING (month_end))"""


_ALL_BUT_DATE = [(c, t) for c, t in CLEAN_COLS if c != S.date]

# Monthly mean of daily totals of every clean column.
MONTHLY_POLICY_TREND_SQL = f"""WITH {_monthly_ctes(_ALL_BUT_DATE)}
{_unpivot("filled", "month_end", [c for c, _ in _ALL_BUT_DATE], "measure", "value")}"""

_INDEX_COLS = [(c, t) for c, t in CLEAN_COLS if c in S.indexes or c == "ConfirmedCases"]

# Monthly index totals beside monthly cases and their base-10 logarithm.
MONTHLY_INDEX_TREND_SQL = f"""WITH {_monthly_ctes(_INDEX_COLS)}
SELECT month_end, index_name, level, cases,
       CASE WHEN cases > 0 THEN log10(cases) END AS log10_cases FROM (
{_unpivot("filled", "month_end, ConfirmedCases AS cases", list(S.indexes), "index_name", "level")})"""

_FAMILY_MEMBERS = [m for ms in S.families.values() for m in ms]
_FAMILY_COLS = [(c, t) for c, t in CLEAN_COLS if c in _FAMILY_MEMBERS or c == "ConfirmedCases"]
_FAMILY_ROWS = "\nUNION ALL\n".join(
    f"SELECT month_end, '{fam}' AS family, '{m}' AS policy, CAST({_q(m)} AS DOUBLE) AS level, "
    f"ConfirmedCases AS cases FROM filled" for fam, ms in S.families.items() for m in ms)

# Monthly level of every family member beside monthly cases.
MONTHLY_FAMILY_LEVELS_SQL = f"""WITH {_monthly_ctes(_FAMILY_COLS)}
SELECT month_end, family, policy, level, cases,
       CASE WHEN cases > 0 THEN log10(cases) END AS log10_cases FROM (
{_FAMILY_ROWS})"""

_TOTAL_COLS = [(c, t) for c, t in CLEAN_COLS if c not in (S.entity, S.date)]

# Per-country totals of every measure (sums; counts for text).
COUNTRY_TOTALS_SQL = f"""WITH {CLEAN},
totals AS (SELECT CountryCode, {", ".join(f"{_total(c, t)} AS {_q(c)}" for c, t in _TOTAL_COLS)}
           FROM clean GROUP BY CountryCode)
{_unpivot("totals", "CountryCode", [c for c, _ in _TOTAL_COLS], "measure", "value")}"""


def _family_sum(members) -> str:
    return " + ".join(f"COALESCE(CAST({_q(m)} AS DOUBLE), 0)" for m in members)


_MAP_MEMBERS = sorted({m for ms in S.families.values() for m in ms} | set(S.indexes)
                      | {"E1_Flag", "H7_Flag"})
_MAP_TYPES = dict(CLEAN_COLS)
_MAP_MEASURES = {
    "policy_c": _family_sum(S.families["containment"]),
    "policy_e": _family_sum(S.families["economic"]),
    "policy_h": _family_sum(S.families["health"]),
    "policy_v": _family_sum(S.families["vaccination"]),
    **{i: f"CAST({_q(i)} AS DOUBLE)" for i in S.indexes},
    "E1_Flag": "CAST(E1_Flag AS DOUBLE)", "H7_Flag": "CAST(H7_Flag AS DOUBLE)",
}

# Ten map measures per country joined to the country shapes.
COUNTRY_MAP_VALUES_SQL = f"""WITH {CLEAN},
totals AS (SELECT CountryCode, {", ".join(f"{_total(c, _MAP_TYPES[c])} AS {_q(c)}" for c in _MAP_MEMBERS)}
           FROM clean GROUP BY CountryCode),
long AS ({"\nUNION ALL\n".join(f"SELECT CountryCode, '{m}' AS measure, {e} AS value FROM totals"
                               for m, e in _MAP_MEASURES.items())})
SELECT s.iso_a3, s.name, s.geometry, l.measure, l.value
FROM world_shapes s JOIN long l ON s.iso_a3 = l.CountryCode"""

# Outcome sums on the last date.
LATEST_VALUE_SQL = f"""WITH {CLEAN}
SELECT Date, COALESCE(SUM(ConfirmedCases), 0)::BIGINT AS ConfirmedCases,
       COALESCE(SUM(ConfirmedDeaths), 0)::BIGINT AS ConfirmedDeaths
FROM clean WHERE Date = (SELECT MAX(Date) FROM clean) GROUP BY Date"""

# Row and column counts of the raw and clean panel.
TABLE_SHAPE_SQL = f"""WITH {CLEAN}
SELECT 'raw' AS stage, (SELECT COUNT(*) FROM policy_panel)::BIGINT AS rows, {len(S.raw_columns)} AS columns
UNION ALL
SELECT 'clean', (SELECT COUNT(*) FROM clean)::BIGINT, {len(S.clean_columns)}"""

# Missing values (null, and NaN in doubles) per raw column.
NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{raw}' AS column_name, "
    + (f"COUNT(*) FILTER (WHERE {_q(raw)} IS NULL OR isnan({_q(raw)}))::BIGINT"
       if typ == "double" else f"COUNT(*) FILTER (WHERE {_q(raw)} IS NULL)::BIGINT")
    + " AS missing, "
    + (f"COUNT(*) FILTER (WHERE {_q(raw)} IS NULL OR isnan({_q(raw)})) / COUNT(*)"
       if typ == "double" else f"COUNT(*) FILTER (WHERE {_q(raw)} IS NULL) / COUNT(*)")
    + " AS share FROM policy_panel" for raw, typ in S.raw_columns)

_SPARK_TYPE = {"int": "int", "bigint": "bigint", "double": "double", "string": "string",
               "timestamp_ntz": "timestamp_ntz"}

# Position, name, Spark type name and non-null count of every raw column.
SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{raw}' AS column_name, '{_SPARK_TYPE[typ]}' AS data_type, "
    f"COUNT({_q(raw)})::BIGINT AS non_null FROM policy_panel"
    for i, (raw, typ) in enumerate(S.raw_columns))

_STEP_COUNTS = f"""{CLEAN.split(",\nclean AS")[0]},
flags AS (SELECT CountryCode, RegionCode,
  (ConfirmedCases IS NOT NULL AND ConfirmedDeaths IS NOT NULL) AS ok_outcomes,
  (ConfirmedCases IS NOT NULL AND ConfirmedDeaths IS NOT NULL AND MajorityVaccinated IS NOT NULL
   AND PopulationVaccinated IS NOT NULL) AS ok_all FROM latest)"""

# Rows before and after each cleaning step.
ROWS_REMOVED_SQL = f"""WITH {_STEP_COUNTS},
c AS (SELECT (SELECT COUNT(*) FROM policy_panel) AS n_raw, COUNT(*) AS n_latest,
             COUNT(*) FILTER (WHERE ok_outcomes) AS n_out, COUNT(*) FILTER (WHERE ok_all) AS n_all
      FROM flags)
SELECT 'latest_version' AS step, n_raw::BIGINT AS rows_before, n_latest::BIGINT AS rows_after,
       (n_raw - n_latest)::BIGINT AS removed FROM c
UNION ALL SELECT 'outcomes', n_latest::BIGINT, n_out::BIGINT, (n_latest - n_out)::BIGINT FROM c
UNION ALL SELECT 'vaccination', n_out::BIGINT, n_all::BIGINT, (n_out - n_all)::BIGINT FROM c"""

# Raw country codes and whether each keeps clean rows.
DISTINCT_KEYS_SQL = f"""WITH {_STEP_COUNTS}
SELECT CountryCode, bool_or(ok_all) AS in_clean FROM flags GROUP BY CountryCode"""

# Jurisdictions without clean rows and the step that removed their last row.
LOST_KEYS_SQL = f"""WITH {_STEP_COUNTS}
SELECT CountryCode, RegionCode,
       CASE WHEN NOT bool_or(ok_outcomes) THEN 'outcomes' ELSE 'vaccination' END AS step
FROM flags GROUP BY CountryCode, RegionCode HAVING NOT bool_or(ok_all)"""

# First and last day and distinct days per country and overall.
DATE_RANGE_SQL = """WITH d AS (SELECT CountryCode, strptime(CAST(Date AS VARCHAR), '%Y%m%d')::DATE AS Date
                    FROM policy_panel)
SELECT CountryCode, MIN(Date) AS first_date, MAX(Date) AS last_date,
       COUNT(DISTINCT Date)::BIGINT AS days FROM d GROUP BY CountryCode
UNION ALL
SELECT NULL, MIN(Date), MAX(Date), COUNT(DISTINCT Date)::BIGINT FROM d"""

_NUMERIC_ALL = [c for c, t in CLEAN_COLS if t in _NUM]

# Key plus numeric columns of the clean panel.
SELECT_BY_TYPE_SQL = f"""WITH {CLEAN}
SELECT CountryCode, RegionCode, Date, {", ".join(_q(c) for c in _NUMERIC_ALL)} FROM clean"""

# Key plus the _Flag columns.
SELECT_BY_NAME_SQL = f"""WITH {CLEAN}
SELECT CountryCode, RegionCode, Date, {", ".join(_q(c) for c, _ in CLEAN_COLS if c.endswith("_Flag"))}
FROM clean"""

# Rows with a general scope flag, scope flags dropped.
KEEP_ANY_FLAG_SQL = f"""WITH {CLEAN}
SELECT {", ".join(_q(c) for c, _ in CLEAN_COLS if c not in S.scope_flags)} FROM clean
WHERE {" OR ".join(f"COALESCE({_q(f)} = 1, FALSE)" for f in S.scope_flags)}"""


def _sentinel(c: str, t: str) -> str:
    if c in S.key:
        return _q(c)
    if t == "string":
        return f"COALESCE({_q(c)}, 'Missing') AS {_q(c)}"
    if c in S.top_level or c.endswith("_Flag"):
        return f"COALESCE({_q(c)}, -1) AS {_q(c)}"
    return f"COALESCE({_q(c)}, -99) AS {_q(c)}"


# Sentinels for missing values by column kind.
FILL_SENTINEL_SQL = f"""WITH {CLEAN}
SELECT {", ".join(_sentinel(c, t) for c, t in CLEAN_COLS)} FROM clean"""

# Zero (or '0') for every missing measure.
FILL_ZERO_SQL = f"""WITH {CLEAN}
SELECT {", ".join(_q(c) if c in S.key else
                  f"COALESCE({_q(c)}, {chr(39) + '0' + chr(39) if t == 'string' else '0'}) AS {_q(c)}"
                  for c, t in CLEAN_COLS)} FROM clean"""

# First and last five rows in panel order; dense row numbers.
HEAD_ROWS_SQL = f"""WITH {CLEAN}
SELECT * FROM clean ORDER BY CountryCode, RegionCode NULLS FIRST, Date LIMIT 5"""
TAIL_ROWS_SQL = f"""WITH {CLEAN}
SELECT * FROM (SELECT * FROM clean ORDER BY CountryCode DESC, RegionCode DESC NULLS LAST, Date DESC
               LIMIT 5) ORDER BY CountryCode, RegionCode NULLS FIRST, Date"""
ROW_INDEX_SQL = f"""WITH {CLEAN}
SELECT (row_number() OVER (ORDER BY CountryCode, RegionCode NULLS FIRST, Date) - 1)::BIGINT
       AS row_index, CountryCode, RegionCode, Date FROM clean"""

# Each index 7, 14 and 21 days earlier in the same jurisdiction.
LAG_FEATURES_SQL = f"""WITH {CLEAN}
SELECT c.CountryCode, c.RegionCode, c.Date,
{",\n".join(f"  l{k}.{_q(i)} AS {_q(f'{i}_lag{k}')}" for i in S.indexes for k in (7, 14, 21))}
FROM clean c
{chr(10).join(f"LEFT JOIN clean l{k} ON l{k}.CountryCode = c.CountryCode AND l{k}.RegionCode IS NOT DISTINCT FROM c.RegionCode AND l{k}.Date = c.Date - {k}" for k in (7, 14, 21))}"""

# Deaths per thousand people per clean row.
PER_CAPITA_RATE_SQL = f"""WITH {CLEAN}
SELECT c.CountryCode, c.RegionCode, c.Date,
       CASE WHEN v.Population <> 0 THEN c.ConfirmedDeaths / v.Population * 1000 END AS rate
FROM clean c LEFT JOIN country_covariates v ON c.CountryCode = v.CountryCode"""

# Rows per spending column and status.
SPENDING_STATUS_SQL = f"""WITH {CLEAN}
{"\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CASE WHEN {_q(c)} IS NULL THEN -1 WHEN {_q(c)} = 0 THEN 0 ELSE 1 END "
    f"AS status, COUNT(*)::BIGINT AS n FROM clean GROUP BY 2" for c in S.spending)}"""

# Mean, median, max and the first country at the max per spending column.
SPENDING_SUMMARY_SQL = f"""WITH {CLEAN}
{"\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({_q(c)})::BIGINT AS n, AVG({_q(c)}) AS mean, "
    f"quantile_cont({_q(c)}, 0.5) AS median, MAX({_q(c)}) AS max, "
    f"(SELECT CountryCode FROM clean WHERE {_q(c)} = (SELECT MAX({_q(c)}) FROM clean) "
    f"ORDER BY CountryCode, RegionCode NULLS FIRST, Date LIMIT 1) AS max_country FROM clean"
    for c in S.spending)}"""

_DESCRIBE_COLS = [(c, f"CAST({_q(c)} AS DOUBLE)") for c in _NUMERIC_ALL] + \
    [(S.date, f"CAST(date_diff('day', DATE '1970-01-01', {_q(S.date)}) AS DOUBLE)")]

# Count, mean, std, min, quartiles and max of every numeric clean column.
DESCRIBE_EXACT_SQL = f"""WITH {CLEAN}
{"\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({e})::BIGINT AS n, AVG({e}) AS mean, "
    f"CASE WHEN COUNT({e}) >= 2 THEN stddev_samp({e}) END AS std, MIN({e}) AS min, "
    f"quantile_cont({e}, 0.25) AS q25, quantile_cont({e}, 0.5) AS q50, "
    f"quantile_cont({e}, 0.75) AS q75, MAX({e}) AS max FROM clean" for c, e in _DESCRIBE_COLS)}"""

# The country of the first row at each numeric column's maximum.
ENTITY_AT_MAX_SQL = f"""WITH {CLEAN}
{"\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(MAX({_q(c)}) AS DOUBLE) AS max_value, "
    f"(SELECT CountryCode FROM clean WHERE {_q(c)} = (SELECT MAX({_q(c)}) FROM clean) "
    f"ORDER BY CountryCode, RegionCode NULLS FIRST, Date LIMIT 1) AS CountryCode FROM clean"
    for c in NUMERIC)}"""

_REG_LABEL = ("CASE WHEN regexp_extract(source_file, '_lag([0-9]+)', 1) <> '' "
              "THEN 'Lag' || regexp_extract(source_file, '_lag([0-9]+)', 1) ELSE 'NoLag' END")

# Wide regression scores reshaped to one row per run and experiment.
REGRESSION_SCORE_REPORT_SQL = f"""WITH cells AS (
  SELECT run_id, header, value, {_REG_LABEL} AS label,
         CASE WHEN contains(header, '_r2') THEN '_r2' WHEN contains(header, '_mse') THEN '_mse'
              WHEN contains(header, '_rmse') THEN '_rmse' END AS tok
  FROM score_cells WHERE starts_with(source_file, 'reg_scores') AND row_pos = 2),
named AS (
  SELECT run_id, value, tok,
         replace(substr(header, 1, instr(header, tok) - 1) || '_' || label
                 || substr(header, instr(header, tok) + length(tok)), '_', '\\_') AS Experiment
  FROM cells WHERE tok IS NOT NULL)
SELECT run_id, Experiment, MAX(value) FILTER (WHERE tok = '_r2') AS R2,
       MAX(value) FILTER (WHERE tok = '_mse') AS MSE, MAX(value) FILTER (WHERE tok = '_rmse') AS RMSE
FROM named GROUP BY run_id, Experiment"""

# Wide classification scores reshaped to one row per run and model.
CLASSIFICATION_SCORE_REPORT_SQL = """WITH cells AS (
  SELECT run_id, value, split_part(header, '.', 1) AS Experiment,
         lower(trim(substr(header, instr(header, '.') + 1))) AS metric
  FROM score_cells
  WHERE starts_with(source_file, 'cls_scores') AND row_pos = 2 AND instr(header, '.') > 0)
SELECT run_id, Experiment,
       MAX(value) FILTER (WHERE metric = 'f1 weighted') AS F1_Score,
       MAX(value) FILTER (WHERE metric = 'f1 cv') AS F1_Score_CV,
       MAX(value) FILTER (WHERE metric = 'precision') AS Precision_Score,
       MAX(value) FILTER (WHERE metric = 'recall') AS Recall_Score
FROM cells WHERE metric IN ('f1 weighted', 'f1 cv', 'precision', 'recall')
GROUP BY run_id, Experiment"""

# Country profile: covariates, mean indexes, mortality rate, sums, quintile bins.
_PROFILE_CTES = f"""{CLEAN},
per AS (SELECT CountryCode, {", ".join(f"AVG({_q(i)}) AS {_q(i)}" for i in S.indexes)},
               AVG(CAST(ConfirmedDeaths AS DOUBLE)) AS mean_deaths,
               SUM(ConfirmedCases)::BIGINT AS ConfirmedCases, SUM(ConfirmedDeaths)::BIGINT AS ConfirmedDeaths
        FROM clean GROUP BY CountryCode),
joined AS (SELECT p.*, {", ".join(f"CAST(v.{c} AS DOUBLE) AS {c}" for c in COVARIATES)},
                  CASE WHEN v.Population <> 0 THEN p.mean_deaths / v.Population * 1000 END
                    AS Mortality_Rate
           FROM per p JOIN country_covariates v ON p.CountryCode = v.CountryCode
           WHERE {" AND ".join(f"v.{c} IS NOT NULL" for c in COVARIATES)}),
edges AS (SELECT {", ".join(f"quantile_cont({_q(i)}, [0.2, 0.4, 0.6, 0.8]) AS {_q('e_' + i)}" for i in S.indexes)}
          FROM joined),
binned AS (SELECT j.*, {", ".join(
    f"CASE WHEN j.{_q(i)} IS NULL THEN NULL ELSE len(list_filter(e.{_q("e_" + i)}, lambda x: x <= j.{_q(i)})) END::INTEGER AS {_q(i.replace('_Average', '') + '_Category')}"
    for i in S.indexes)}
           FROM joined j, edges e)"""

_CATS = [i.replace("_Average", "") + "_Category" for i in S.indexes]
COUNTRY_PROFILE_SQL = f"""WITH {_PROFILE_CTES}
SELECT CountryCode, {", ".join(COVARIATES)}, {", ".join(_q(i) for i in S.indexes)}, Mortality_Rate,
       ConfirmedCases, ConfirmedDeaths, {", ".join(_CATS)},
       CASE WHEN {" AND ".join(f"{c} IS NOT NULL" for c in _CATS)} THEN
         {" || '_' || ".join(f"'{INDEX_LABELS[i]}' || {c} || '.0'" for i, c in zip(S.indexes, _CATS))}
       END AS Combined_Category
FROM binned"""

# Stringency quartile labels over countries.
QUARTILE_CATEGORY_SQL = f"""WITH {_PROFILE_CTES},
q AS (SELECT quantile_cont(StringencyIndex_Average, [0.25, 0.5, 0.75]) AS e FROM binned)
SELECT CountryCode, StringencyIndex_Average,
       CASE WHEN StringencyIndex_Average IS NULL THEN NULL
            WHEN StringencyIndex_Average <= e[1] THEN 'Low_SI'
            WHEN StringencyIndex_Average <= e[2] THEN 'Medium_SI'
            WHEN StringencyIndex_Average <= e[3] THEN 'High_SI' ELSE 'VeryHigh_SI' END AS category
FROM binned, q"""

# Persistence forecast of stringency (7 days earlier) scored per country.
REGRESSION_METRICS_SQL = f"""WITH {CLEAN},
pairs AS (SELECT c.CountryCode, c.StringencyIndex_Average AS y, l.StringencyIndex_Average AS p
          FROM clean c JOIN clean l ON l.CountryCode = c.CountryCode
           AND l.RegionCode IS NOT DISTINCT FROM c.RegionCode AND l.Date = c.Date - 7
          WHERE c.StringencyIndex_Average IS NOT NULL AND l.StringencyIndex_Average IS NOT NULL)
SELECT CountryCode, COUNT(*)::BIGINT AS n, AVG((y - p) * (y - p)) AS MSE,
       sqrt(AVG((y - p) * (y - p))) AS RMSE,
       CASE WHEN var_pop(y) > 0 THEN 1 - AVG((y - p) * (y - p)) / var_pop(y) END AS R2
FROM pairs GROUP BY CountryCode"""

# Dictionary kinds by short name, first entry in file order.
DICTIONARY_LOOKUP_SQL = """WITH d AS (
  SELECT row_number() OVER () AS pos, Column_Name, Description, Measurement_2
  FROM policy_dictionary),
n AS (SELECT pos, Description, Measurement_2,
             CASE WHEN contains(rtrim(Column_Name, ' \t\n\r'), ' ')
                  THEN split_part(rtrim(Column_Name, ' \t\n\r'), '_', 1)
                  ELSE rtrim(Column_Name, ' \t\n\r') END AS column_name FROM d)
SELECT column_name, first(Measurement_2 ORDER BY pos) AS kind,
       first(Description ORDER BY pos) AS description
FROM n GROUP BY column_name"""


def _level_text(c: str, t: str) -> str:
    """A clean value as a level: text kept, numbers without decimals, missing
    as 'Missing' (text) or -1 (numbers)."""
    if t == "string":
        return f"COALESCE({_q(c)}, 'Missing')"
    if t == "double":
        return (f"COALESCE(CASE WHEN {_q(c)} = floor({_q(c)}) THEN CAST(CAST({_q(c)} AS BIGINT) AS "
                f"VARCHAR) ELSE CAST({_q(c)} AS VARCHAR) END, '-1')")
    return f"COALESCE(CAST({_q(c)} AS VARCHAR), '-1')"


# Rows per level of every clean column (keys included) the dictionary marks as
# a flag, binary, categorical or ordinal measure.
LEVEL_COUNTS_SQL = f"""WITH {CLEAN},
kinds AS ({DICTIONARY_LOOKUP_SQL}),
levels AS ({"\n  UNION ALL\n  ".join(
    f"SELECT '{c}' AS column_name, {_level_text(c, t)} AS level FROM clean"
    for c, t in CLEAN_COLS)})
SELECT l.column_name, l.level, COUNT(*)::BIGINT AS n
FROM levels l JOIN kinds k ON l.column_name = k.column_name
WHERE k.kind IN ('BinaryFlag', 'Binary', 'Categorical', 'Ordinal')
GROUP BY l.column_name, l.level"""


# Pearson r of every ordered pair of numeric clean columns; corr() skips the
# rows where either value is null, so each pair uses its complete rows.
_CORR_PAIRS = [(i, a, j, b) for i, a in enumerate(NUMERIC) for j, b in enumerate(NUMERIC)]
_CORR_WIDE = ", ".join(f"corr(CAST({_q(a)} AS DOUBLE), CAST({_q(b)} AS DOUBLE)) AS r_{i}_{j}"
                       for i, a, j, b in _CORR_PAIRS if i <= j)
CORRELATION_MATRIX_SQL = f"""WITH {CLEAN},
wide AS (SELECT {_CORR_WIDE} FROM clean)
{"\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {i} AS pos_a, {j} AS pos_b, "
    f"r_{min(i, j)}_{max(i, j)} AS r FROM wide" for i, a, j, b in _CORR_PAIRS)}"""

# The strict lower triangle of the matrix in clean-panel column order.
CORR_TRIANGLE_SQL = f"""WITH {CLEAN},
wide AS (SELECT {_CORR_WIDE} FROM clean)
{"\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, r_{j}_{i} AS r FROM wide"
    for i, a, j, b in _CORR_PAIRS if i > j)}"""


# Unordered pairs of different columns with abs(r) >= 0.4, names in code-point
# order, with a printable label.
STRONG_PAIRS_SQL = f"""WITH {CLEAN},
wide AS (SELECT {_CORR_WIDE} FROM clean),
pairs AS ({"\n  UNION ALL\n  ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, r_{min(i, j)}_{max(i, j)} AS r FROM wide"
    for i, a, j, b in _CORR_PAIRS if a.encode() < b.encode())})
SELECT col_a, col_b, r, printf('%s ~ %s: r = %.2f', col_a, col_b, r) AS label
FROM pairs WHERE abs(r) >= 0.4 AND NOT isnan(r)"""

def _missing_raw(raw: str, typ: str) -> str:
    """A raw column with NaN read as missing."""
    return f"CASE WHEN isnan({_q(raw)}) THEN NULL ELSE {_q(raw)} END" if typ == "double" else _q(raw)


# Raw columns that are all missing, or have no missing value and one distinct value.
UNINFORMATIVE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{raw}' AS column_name, CASE WHEN COUNT(v) = 0 THEN 'all_missing' ELSE 'constant' END "
    f"AS reason FROM (SELECT {_missing_raw(raw, typ)} AS v FROM policy_panel) "
    f"HAVING COUNT(v) = 0 OR (COUNT(v) = COUNT(*) AND COUNT(DISTINCT v) = 1)"
    for raw, typ in S.raw_columns)

# Numeric gaps filled with the country's median, else the median of the column.
_MEDIAN_COLS = ", ".join(f"median({_q(c)}) AS {_q(c)}" for c in NUMERIC)
IMPUTE_GROUP_MEDIAN_SQL = f"""WITH {CLEAN},
per_country AS (SELECT CountryCode, {_MEDIAN_COLS} FROM clean GROUP BY CountryCode),
overall AS (SELECT {_MEDIAN_COLS} FROM clean)
SELECT {", ".join(
    f"CAST(COALESCE(c.{_q(s)}, g.{_q(s)}, o.{_q(s)}) AS DOUBLE) AS {_q(s)}" if s in NUMERIC
    else f"c.{_q(s)}" for s, _ in CLEAN_COLS)}
FROM clean c LEFT JOIN per_country g ON c.CountryCode = g.CountryCode CROSS JOIN overall o"""


def _global_mode(c: str) -> str:
    return (f"(SELECT {_q(c)} FROM clean WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)} "
            f"ORDER BY COUNT(*) DESC, {_q(c)} ASC LIMIT 1)")


# Every remaining gap filled with the column's most frequent value, smallest on ties.
IMPUTE_GLOBAL_MODE_SQL = f"""WITH {CLEAN}
SELECT {", ".join(
    _q(s) if s in S.key else f"COALESCE({_q(s)}, {_global_mode(s)}) AS {_q(s)}"
    for s, _ in CLEAN_COLS)}
FROM clean"""


# Latest version per jurisdiction-day of the raw feed, as the upsert store and
# the stream keep it: greatest load time, then cases, then deaths (nulls
# last); version_count counts the distinct raw rows of the key.
_LATEST_STORE = f"""ranked AS (
  SELECT CountryCode, RegionCode, Date, ingested_at, ConfirmedCases, ConfirmedDeaths,
         row_number() OVER (PARTITION BY CountryCode, RegionCode, Date
                            ORDER BY ingested_at DESC, ConfirmedCases DESC NULLS LAST,
                                     ConfirmedDeaths DESC NULLS LAST) AS _rn
  FROM policy_panel),
versions AS (
  SELECT CountryCode, RegionCode, Date, COUNT(*)::BIGINT AS version_count
  FROM (SELECT DISTINCT * FROM policy_panel) GROUP BY CountryCode, RegionCode, Date),
kept AS (
  SELECT r.CountryCode, r.RegionCode, r.Date, r.ingested_at, r.ConfirmedCases,
         r.ConfirmedDeaths, v.version_count
  FROM ranked r JOIN versions v
    ON r.CountryCode = v.CountryCode AND r.RegionCode IS NOT DISTINCT FROM v.RegionCode
   AND r.Date = v.Date
  WHERE r._rn = 1)"""

LATEST_STORE_SQL = f"""WITH {_LATEST_STORE}
SELECT * FROM kept"""

# Daily totals over the kept versions, by raw day.
STREAM_DAILY_ROLLUP_SQL = f"""WITH {_LATEST_STORE}
SELECT Date, COALESCE(SUM(ConfirmedCases), 0)::BIGINT AS cases,
       COALESCE(SUM(ConfirmedDeaths), 0)::BIGINT AS deaths, COUNT(*)::BIGINT AS jurisdictions
FROM kept GROUP BY Date"""


ORACLE = {
    "strong_pairs": STRONG_PAIRS_SQL,
    "level_counts": LEVEL_COUNTS_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "corr_triangle": CORR_TRIANGLE_SQL,
    "uninformative_columns": UNINFORMATIVE_COLUMNS_SQL,
    "impute_group_median": IMPUTE_GROUP_MEDIAN_SQL,
    "impute_global_mode": IMPUTE_GLOBAL_MODE_SQL,
    "panel_upsert_latest": LATEST_STORE_SQL,
    "panel_stream_ingest": LATEST_STORE_SQL,
    "stream_daily_rollup": STREAM_DAILY_ROLLUP_SQL,
    "clean_panel": CLEAN_PANEL_SQL,
    "daily_outcome_trend": DAILY_OUTCOME_TREND_SQL,
    "monthly_policy_trend": MONTHLY_POLICY_TREND_SQL,
    "monthly_index_trend": MONTHLY_INDEX_TREND_SQL,
    "monthly_family_levels": MONTHLY_FAMILY_LEVELS_SQL,
    "country_totals": COUNTRY_TOTALS_SQL,
    "country_map_values": COUNTRY_MAP_VALUES_SQL,
    "latest_value": LATEST_VALUE_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "schema_profile": SCHEMA_PROFILE_SQL,
    "rows_removed": ROWS_REMOVED_SQL,
    "distinct_keys": DISTINCT_KEYS_SQL,
    "lost_keys": LOST_KEYS_SQL,
    "date_range": DATE_RANGE_SQL,
    "select_by_type": SELECT_BY_TYPE_SQL,
    "select_by_name": SELECT_BY_NAME_SQL,
    "keep_any_flag": KEEP_ANY_FLAG_SQL,
    "fill_sentinel": FILL_SENTINEL_SQL,
    "fill_zero": FILL_ZERO_SQL,
    "head_rows": HEAD_ROWS_SQL,
    "tail_rows": TAIL_ROWS_SQL,
    "row_index": ROW_INDEX_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "per_capita_rate": PER_CAPITA_RATE_SQL,
    "spending_status": SPENDING_STATUS_SQL,
    "spending_summary": SPENDING_SUMMARY_SQL,
    "describe_exact": DESCRIBE_EXACT_SQL,
    "entity_at_max": ENTITY_AT_MAX_SQL,
    "regression_score_report": REGRESSION_SCORE_REPORT_SQL,
    "classification_score_report": CLASSIFICATION_SCORE_REPORT_SQL,
    "country_profile": COUNTRY_PROFILE_SQL,
    "quartile_category": QUARTILE_CATEGORY_SQL,
    "dictionary_lookup": DICTIONARY_LOOKUP_SQL,
}
