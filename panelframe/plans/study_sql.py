"""Reference SQL (DuckDB dialect) for the jobs that compare countries, policies and states of the panel.
The tests compare each statement with its Spark job."""

from __future__ import annotations

from panelframe.plans.history_sql import POLICY_SPELLS_SQL
from panelframe.plans.panel_sql import CLEAN

# Populations from the covariates, else from the map.
MORTALITY_ALL_COUNTRIES_SQL = f"""WITH {CLEAN},
listed AS (SELECT CountryCode, Population FROM country_covariates WHERE Population > 0 AND NOT isnan(Population)),
mapped AS (SELECT iso_a3 AS CountryCode, max(pop_est) AS pop FROM world_shapes WHERE pop_est > 0 AND NOT isnan(pop_est) GROUP BY ALL),
people AS (
  SELECT DISTINCT CountryCode, coalesce(Population, pop) AS Population,
         CASE WHEN Population IS NOT NULL THEN 'covariates' WHEN pop IS NOT NULL THEN 'map' ELSE 'none' END AS source
  FROM (SELECT DISTINCT CountryCode FROM clean) LEFT JOIN listed USING (CountryCode) LEFT JOIN mapped USING (CountryCode))
SELECT CountryCode, any_value(Population) AS Population, any_value(source) AS source, avg(ConfirmedDeaths / Population * 1000) AS Mortality_Rate
FROM clean JOIN people USING (CountryCode) GROUP BY CountryCode"""

# Durations of spells that are joined over days without a level.
POLICY_DURATION_CURVE_SQL = f"""WITH spells AS ({POLICY_SPELLS_SQL}),
begins AS (
  SELECT *, lag(level) OVER w AS before, max(end_date) OVER (PARTITION BY CountryCode, RegionCode, policy) AS last
  FROM spells WINDOW w AS (PARTITION BY CountryCode, RegionCode, policy ORDER BY start_date)),
stays AS (
  SELECT policy, level, start_date, last, lead(start_date) OVER (PARTITION BY CountryCode, RegionCode, policy ORDER BY start_date) AS next
  FROM begins WHERE level <> before),
lasted AS (SELECT policy, level, coalesce(next, last) - start_date AS days, next IS NOT NULL AS over FROM stays),
risks AS (
  SELECT a.policy, a.level, a.days, a.ended, count(*) AS at_risk
  FROM (SELECT policy, level, days, count(*) AS ended FROM lasted WHERE over GROUP BY ALL) a
  JOIN lasted b ON a.policy = b.policy AND a.level = b.level AND b.days >= a.days GROUP BY ALL)
SELECT a.policy, a.level, a.days::INT AS days, a.at_risk, a.ended, product(1 - b.ended / b.at_risk) AS survival
FROM risks a JOIN risks b ON a.policy = b.policy AND a.level = b.level AND b.days <= a.days GROUP BY ALL"""

# Root mean square difference of two countries' daily means.
SIMILAR_COUNTRIES_SQL = """WITH newest AS (
  SELECT CountryCode, RegionCode, Date, max(CASE WHEN NOT isnan(StringencyIndex_Average) THEN StringencyIndex_Average END) AS v
  FROM (SELECT * FROM policy_panel QUALIFY rank() OVER (PARTITION BY CountryCode, RegionCode, Date ORDER BY ingested_at DESC) = 1) GROUP BY ALL),
courses AS (SELECT CountryCode, Date, avg(v) AS v FROM newest WHERE v IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT a.CountryCode, b.CountryCode AS "similar", sqrt(avg((a.v - b.v) ** 2)) AS distance, count(*)::INT AS common_days
  FROM courses a JOIN courses b ON a.Date = b.Date AND a.CountryCode <> b.CountryCode GROUP BY ALL HAVING count(*) >= 365)
SELECT CountryCode, row_number() OVER w AS "rank", "similar", distance, common_days
FROM pairs WINDOW w AS (PARTITION BY CountryCode ORDER BY distance, "similar") QUALIFY row_number() OVER w <= 5"""

STUDY = {
    "mortality_all_countries": MORTALITY_ALL_COUNTRIES_SQL,
    "policy_duration_curve": POLICY_DURATION_CURVE_SQL,
    "similar_countries": SIMILAR_COUNTRIES_SQL,
}
