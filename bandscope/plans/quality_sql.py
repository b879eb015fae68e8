"""Reference SQL (DuckDB) for the data checks; see :mod:`bandscope.plans.sql_parts`."""

from __future__ import annotations

from bandscope.functions.codes import (
    INSTITUTION_TYPE_LABELS,
    NETWORK_TYPES,
    REASON_LABELS,
    STATES_AND_DC,
    TECHNOLOGY_LABELS,
    TERRITORIES,
)
from bandscope.plans.income_sql import STATE_INCOME_SQL
from bandscope.plans.market_sql import AVAILABILITY_SUMMARY_SQL, CHEAPEST_TECHNOLOGY_SQL, COST_COMPARISON_SQL
from bandscope.plans.speed_sql import REGIONAL_SPEED_SQL
from bandscope.plans.subsidy_sql import AWARD_COMPARISON_SQL
from bandscope.sources.tables import INPUT_SCHEMAS


def _in(values) -> str:
    return ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)


_REQUIRED = ", ".join(f"('{t}', '{f.name}')" for t, s in INPUT_SCHEMAS.items() for f in s.fields)

CHECK_REQUIRED_COLUMNS_SQL = f"""
SELECT r.table_name, r.column_name, c.column_name IS NOT NULL AS present
FROM (VALUES {_REQUIRED}) r(table_name, column_name)
LEFT JOIN information_schema.columns c ON c.table_name = r.table_name AND c.column_name = r.column_name
"""


def _domain(table: str, column: str, allowed) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
        f"CAST(count(*) AS BIGINT) AS rows FROM {table} "
        f"WHERE {column} IS NOT NULL AND {column} NOT IN ({_in(allowed)}) GROUP BY {column}"
    )


CHECK_DOMAIN_VALUES_SQL = " UNION ALL ".join(
    [
        _domain("offers", "state_usps", STATES_AND_DC),
        _domain("offers", "technology", TECHNOLOGY_LABELS),
        _domain("locations", "technology", TECHNOLOGY_LABELS),
        _domain("tiles", "type", NETWORK_TYPES),
        _domain("unfunded", "reason", REASON_LABELS),
        _domain("institutions", "type", INSTITUTION_TYPE_LABELS),
    ]
)

_STATES_VALUES = ", ".join(f"('{s}')" for s in STATES_AND_DC)

CHECK_STATE_COVERAGE_SQL = f"""
WITH e AS (SELECT * FROM (VALUES {_STATES_VALUES}) v(state_usps)),
a AS ({AVAILABILITY_SUMMARY_SQL}), s AS ({REGIONAL_SPEED_SQL})
SELECT 'availability' AS check_name, state_usps FROM e WHERE state_usps NOT IN (SELECT state_usps FROM a)
UNION ALL SELECT 'speed_fixed', state_usps FROM e
  WHERE state_usps NOT IN (SELECT state_usps FROM s WHERE network_type = 'fixed')
UNION ALL SELECT 'speed_mobile', state_usps FROM e
  WHERE state_usps NOT IN (SELECT state_usps FROM s WHERE network_type = 'mobile')
"""


def _unique(table: str, key) -> str:
    text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in key)
    cols = ", ".join(key)
    return (
        f"SELECT '{table}' AS table_name, {text} AS key_value, CAST(count(*) AS BIGINT) AS rows "
        f"FROM {table} GROUP BY {cols} HAVING count(*) > 1"
    )


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    [
        _unique("projects", ["project_id"]),
        _unique("institutions", ["cai_id"]),
        _unique("top_providers", ["state_usps", "technology"]),
        _unique("provider_prices", ["provider", "technology"]),
        _unique("locations", ["project_id", "location_id"]),
        _unique("offers", ["location_id", "provider_id", "technology"]),
    ]
)

CHECK_VALUE_RANGES_SQL = f"""
WITH c AS ({COST_COMPARISON_SQL}), s AS ({AVAILABILITY_SUMMARY_SQL}), i AS ({STATE_INCOME_SQL})
SELECT 'monthly_price_usd' AS rule, state_usps, technology_label, monthly_price_usd AS value FROM c
  WHERE monthly_price_usd IS NOT NULL AND NOT (monthly_price_usd BETWEEN 10 AND 200)
UNION ALL SELECT 'cost_per_fcc_median_mbps_usd', state_usps, technology_label, cost_per_fcc_median_mbps_usd FROM c
  WHERE cost_per_fcc_median_mbps_usd IS NOT NULL AND NOT (cost_per_fcc_median_mbps_usd > 0)
UNION ALL SELECT 'median_household_income_usd', state_usps, NULL, median_household_income_usd FROM i
  WHERE median_household_income_usd IS NOT NULL AND NOT (median_household_income_usd BETWEEN 30000 AND 200000)
UNION ALL SELECT 'locations_served', state_usps, technology_label, CAST(locations_served AS DOUBLE) FROM s
  WHERE NOT coalesce(locations_served >= 1, false)
UNION ALL SELECT 'median_max_down_mbps', state_usps, technology_label, median_max_down_mbps FROM s
  WHERE NOT coalesce(median_max_down_mbps >= 0, false)
UNION ALL SELECT 'median_max_up_mbps', state_usps, technology_label, median_max_up_mbps FROM s
  WHERE NOT coalesce(median_max_up_mbps >= 0, false)
"""

CHECK_SATELLITE_ROWS_SQL = f"""
WITH s AS ({AVAILABILITY_SUMMARY_SQL})
SELECT st.state_usps, l.label AS missing_label
FROM (SELECT DISTINCT state_usps FROM s) st, (VALUES ('GSO Satellite'), ('LEO Satellite')) l(label)
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.state_usps = st.state_usps AND s.technology_label = l.label)
"""

CHECK_CONSTANT_BENCHMARK_SQL = f"""
SELECT 'leo_cost' AS check_name, CAST(count(DISTINCT cost_per_fcc_median_mbps_usd) AS BIGINT) AS distinct_values,
       count(DISTINCT cost_per_fcc_median_mbps_usd) <= 1 AS passed
FROM ({COST_COMPARISON_SQL}) c WHERE technology_label = 'LEO Satellite'
UNION ALL
SELECT 'income_year', CAST(count(DISTINCT year) AS BIGINT), count(DISTINCT year) <= 1 FROM ({STATE_INCOME_SQL}) i
"""

CHECK_PRICE_REFERENCES_SQL = """
SELECT DISTINCT 'no_price_row' AS check_name, t.provider, t.technology FROM top_providers t
WHERE NOT EXISTS (SELECT 1 FROM provider_prices p WHERE p.provider = t.provider AND p.technology = t.technology)
UNION ALL
SELECT DISTINCT 'blank_price_no_note', provider, technology FROM provider_prices
WHERE monthly_price_usd IS NULL AND notes IS NULL
"""

STATE_MAP_SQL = f"""
WITH c AS ({COST_COMPARISON_SQL}), ch AS ({CHEAPEST_TECHNOLOGY_SQL}), a AS ({AWARD_COMPARISON_SQL})
SELECT b.stusps AS state_usps, b.name, b.geometry, ch.cheapest_technology, ch.cheapest_cost_per_mbps_usd,
       leo.cost_per_fcc_median_mbps_usd AS leo_cost_per_mbps_usd, leo.locations_served AS leo_locations_served,
       a.provisional_award_usd AS bead_allocation_usd, a.provisional_usd_per_gso_location AS bead_usd_per_gso_location,
       EXISTS (SELECT 1 FROM c WHERE c.state_usps = b.stusps) AS has_data
FROM boundaries b
LEFT JOIN ch ON ch.state_usps = b.stusps
LEFT JOIN (SELECT * FROM c WHERE technology_label = 'LEO Satellite') leo ON leo.state_usps = b.stusps
LEFT JOIN a ON a.state_usps = b.stusps
WHERE b.stusps NOT IN ({_in(TERRITORIES)})
"""

CHECK_MAP_CONSISTENCY_SQL = f"""
SELECT m.state_usps, m.cheapest_technology AS map_value, ch.cheapest_technology AS recomputed_value
FROM ({STATE_MAP_SQL}) m LEFT JOIN ({CHEAPEST_TECHNOLOGY_SQL}) ch ON m.state_usps = ch.state_usps
WHERE m.cheapest_technology IS DISTINCT FROM ch.cheapest_technology
"""

DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS violations, count(*) = 0 AS passed FROM ({sql}) q"
    for name, sql in [
        ("check_required_columns", f"SELECT * FROM ({CHECK_REQUIRED_COLUMNS_SQL}) r WHERE NOT present"),
        ("check_domain_values", CHECK_DOMAIN_VALUES_SQL),
        ("check_state_coverage", CHECK_STATE_COVERAGE_SQL),
        ("check_unique_keys", CHECK_UNIQUE_KEYS_SQL),
        ("check_satellite_rows", CHECK_SATELLITE_ROWS_SQL),
        ("check_value_ranges", CHECK_VALUE_RANGES_SQL),
        ("check_price_references", CHECK_PRICE_REFERENCES_SQL),
        ("check_map_consistency", CHECK_MAP_CONSISTENCY_SQL),
        ("check_constant_benchmark", f"SELECT * FROM ({CHECK_CONSTANT_BENCHMARK_SQL}) c WHERE NOT passed"),
    ]
)
