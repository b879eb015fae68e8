"""Reference SQL (DuckDB) for the site release; see :mod:`bandscope.plans.sql_parts`."""

from __future__ import annotations

from bandscope.plans.exclusions_sql import EXCLUSIONS_BY_STATE_SQL
from bandscope.plans.income_sql import STATE_INCOME_SQL
from bandscope.plans.institutions_sql import INSTITUTION_POINTS_SQL
from bandscope.plans.market_sql import COST_COMPARISON_SQL
from bandscope.plans.quality_sql import (
    CHECK_MAP_CONSISTENCY_SQL,
    CHECK_SATELLITE_ROWS_SQL,
    CHECK_STATE_COVERAGE_SQL,
    STATE_MAP_SQL,
)
from bandscope.plans.speed_sql import REGIONAL_SPEED_SQL, SPEED_TREND_SQL
from bandscope.plans.subsidy_sql import AWARD_COMPARISON_SQL, FUNDING_SQL

_TABLES = {
    "cost_comparison_job": COST_COMPARISON_SQL,
    "regional_speed_job": REGIONAL_SPEED_SQL,
    "speed_trend_job": SPEED_TREND_SQL,
    "state_income_job": STATE_INCOME_SQL,
    "funding_allocation_job": FUNDING_SQL,
    "award_comparison_job": AWARD_COMPARISON_SQL,
    "exclusion_summary_job": EXCLUSIONS_BY_STATE_SQL,
    "institution_points_job": INSTITUTION_POINTS_SQL,
    "state_map_job": STATE_MAP_SQL,
}
_COUNTS = " UNION ALL ".join(f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}) t) AS n" for name, sql in _TABLES.items())
_CHECKS = " + ".join(
    f"(SELECT count(*) FROM ({sql}) t)" for sql in (CHECK_STATE_COVERAGE_SQL, CHECK_SATELLITE_ROWS_SQL, CHECK_MAP_CONSISTENCY_SQL)
)

SITE_RELEASE_SQL = f"""
SELECT table_name, n AS rows, violations, violations = 0 AS published
FROM ({_COUNTS}) c, (SELECT {_CHECKS} AS violations) v
"""
