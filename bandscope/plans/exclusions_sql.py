"""Reference SQL (DuckDB) for the unfunded-location jobs; see :mod:`bandscope.plans.sql_parts`."""

from __future__ import annotations

from bandscope.functions.codes import (
    REASON_GROUPS,
    REASON_LABELS,
    UNRECOGNIZED_REASON,
    UNRECOGNIZED_REASON_GROUP,
)
from bandscope.plans.sql_parts import case, div, rnd

REASON_LABEL = case("reason", REASON_LABELS, f"'{UNRECOGNIZED_REASON}'")
REASON_GROUP = case(
    "reason",
    {code: group for group, codes in REASON_GROUPS.items() for code in codes},
    f"'{UNRECOGNIZED_REASON_GROUP}'",
)

EXCLUSIONS_BY_STATE_SQL = f"""
SELECT state AS state_usps, reason, {REASON_LABEL} AS reason_label,
       CAST(count(location_id) AS BIGINT) AS location_count,
       {rnd('avg(classification)', 3)} AS underserved_share
FROM unfunded WHERE state IS NOT NULL GROUP BY state, reason
"""

EXCLUSIONS_OVERALL_SQL = f"""
SELECT reason, {REASON_LABEL} AS reason_label, CAST(count(location_id) AS BIGINT) AS location_count,
       {rnd(div('count(location_id)', '(SELECT count(*) FROM unfunded)') + ' * 100.0', 1)} AS pct_of_total
FROM unfunded GROUP BY reason
"""

REASON_GROUPS_SQL = f"""
SELECT {REASON_GROUP} AS reason_group, CAST(count(location_id) AS BIGINT) AS location_count,
       {rnd(div('count(location_id)', '(SELECT count(*) FROM unfunded)') + ' * 100.0', 2)} AS pct_of_total,
       CAST(count(DISTINCT state) AS BIGINT) AS states
FROM unfunded GROUP BY 1
"""
