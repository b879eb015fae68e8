"""Reference SQL (DuckDB) for the income jobs; see :mod:`bandscope.plans.sql_parts`."""

from __future__ import annotations

from bandscope.plans.market_sql import COST_COMPARISON_SQL
from bandscope.plans.sql_parts import rnd

STATE_INCOME_SQL = """
SELECT state_usps, CAST(substr(date, 1, 4) AS INTEGER) AS year, v AS median_household_income_usd, series_id FROM (
  SELECT coalesce(state_usps, state) AS state_usps, date, series_id, TRY_CAST(value AS DOUBLE) AS v,
         row_number() OVER (PARTITION BY coalesce(state_usps, state) ORDER BY date DESC, source_file, line) AS rn
  FROM state_figures
  WHERE figure = 'median_household_income' AND TRY_CAST(value AS DOUBLE) IS NOT NULL
    AND isfinite(TRY_CAST(value AS DOUBLE)) AND coalesce(state_usps, state) IS NOT NULL)
WHERE rn = 1
"""

AFFORDABILITY_SQL = f"""
SELECT c.state_usps, c.technology_label, c.monthly_price_usd, i.median_household_income_usd, i.year AS income_year,
       {rnd('c.monthly_price_usd / (i.median_household_income_usd / 12.0) * 100.0', 2)} AS affordability_pct
FROM ({COST_COMPARISON_SQL}) c JOIN ({STATE_INCOME_SQL}) i ON c.state_usps = i.state_usps
WHERE c.monthly_price_usd IS NOT NULL
"""

SITE_INCOME_ROWS_SQL = f"""
SELECT state_usps AS state, median_household_income_usd AS income, year FROM ({STATE_INCOME_SQL}) i
"""

INCOME_YEAR_PROFILE_SQL = f"""
WITH i AS ({STATE_INCOME_SQL})
SELECT year, false AS is_total, CAST(count(DISTINCT state_usps) AS BIGINT) AS states,
       median(median_household_income_usd) AS median_income_usd
FROM i GROUP BY year
UNION ALL
SELECT NULL, true, CAST(count(DISTINCT state_usps) AS BIGINT), median(median_household_income_usd) FROM i
"""
