"""Reference SQL (DuckDB) for the subsidy jobs; see :mod:`bandscope.plans.sql_parts`."""

from __future__ import annotations

from bandscope.functions.codes import TECHNOLOGY_LABELS, UNKNOWN_PROJECT_LABEL
from bandscope.plans.market_sql import AVAILABILITY_SUMMARY_SQL, BENCHMARK_PRICE_SQL
from bandscope.plans.sql_parts import case, div, rnd

PROJECT_TECHNOLOGY_SPLIT_SQL = f"""
WITH counts AS (SELECT project_id, technology, count(*) AS locations FROM locations GROUP BY project_id, technology),
tot AS (SELECT project_id, sum(locations) AS total FROM counts GROUP BY project_id),
known AS (
  SELECT c.project_id, p.state AS state_usps, c.technology,
         {case('c.technology', TECHNOLOGY_LABELS, "'Other'")} AS technology_label,
         CAST(c.locations AS BIGINT) AS locations,
         CAST(c.locations AS DOUBLE) / CAST(t.total AS DOUBLE) AS location_share,
         coalesce(p.bead_support, 0.0) * (CAST(c.locations AS DOUBLE) / CAST(t.total AS DOUBLE)) AS bead_support_share_usd
  FROM counts c JOIN tot t ON c.project_id = t.project_id JOIN projects p ON c.project_id = p.project_id),
unknown AS (
  SELECT p.project_id, p.state AS state_usps, CAST(NULL AS INTEGER) AS technology,
         '{UNKNOWN_PROJECT_LABEL}' AS technology_label, CAST(0 AS BIGINT) AS locations,
         1.0::DOUBLE AS location_share, coalesce(p.bead_support, 0.0) AS bead_support_share_usd
  FROM projects p WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.project_id = p.project_id))
SELECT * FROM known UNION ALL SELECT * FROM unknown
"""

FUNDING_SQL = f"""
WITH e AS ({PROJECT_TECHNOLOGY_SPLIT_SQL}),
g AS (
  SELECT state_usps, technology_label,
         CAST(count(DISTINCT project_id) AS BIGINT) AS project_count,
         CAST(sum(locations) AS BIGINT) AS locations_funded,
         round_even(CAST(sum(CAST(round_even(bead_support_share_usd * 1000000.0, 0) AS BIGINT)) AS DOUBLE) / 10000.0, 0) / 100.0
           AS bead_support_usd
  FROM e GROUP BY state_usps, technology_label)
SELECT state_usps, technology_label, project_count, locations_funded, bead_support_usd,
       CASE WHEN technology_label <> '{UNKNOWN_PROJECT_LABEL}'
            THEN {rnd(div('bead_support_usd', 'locations_funded'), 2)} END AS usd_per_funded_location
FROM g
"""

UNATTRIBUTED_PROJECTS_SQL = """
SELECT p.project_id, p.state AS state_usps, p.bead_support
FROM projects p WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.project_id = p.project_id)
"""

MULTI_PROJECT_LOCATIONS_SQL = """
SELECT location_id, CAST(count(DISTINCT project_id) AS BIGINT) AS project_count
FROM locations GROUP BY location_id HAVING count(DISTINCT project_id) > 1
"""

REGION_TOTALS_SQL = f"""
SELECT state_usps, CAST(sum(CAST(round_even(bead_support_usd * 100.0, 0) AS BIGINT)) AS DOUBLE) / 100.0 AS total_usd
FROM ({FUNDING_SQL}) f GROUP BY state_usps
"""

VERIFIED_COSTS_SQL = """
SELECT state_usps, ntia_total_deployment_cost, ntia_updated_date, source_file FROM (
  SELECT coalesce(state, state_usps) AS state_usps, CAST(value AS DOUBLE) AS ntia_total_deployment_cost,
         date AS ntia_updated_date, source_file,
         row_number() OVER (PARTITION BY coalesce(state, state_usps) ORDER BY source_file, line) AS rn
  FROM state_figures WHERE figure = 'verified_deployment_cost' AND value <> '?')
WHERE rn = 1
"""

PROVISIONAL_AWARDS_SQL = f"""
WITH v AS ({VERIFIED_COSTS_SQL}),
t AS ({REGION_TOTALS_SQL}),
legacy AS (
  SELECT state_usps, amount FROM (
    SELECT coalesce(state_usps, state) AS state_usps, TRY_CAST(value AS DOUBLE) AS amount,
           row_number() OVER (PARTITION BY coalesce(state_usps, state) ORDER BY source_file, line) AS rn
    FROM state_figures WHERE figure = 'legacy_award') WHERE rn = 1),
tiers AS (
  SELECT state_usps, 1 AS tier, {rnd('ntia_total_deployment_cost', 2)} AS amount, 'ntia_pdf' AS source, ntia_updated_date FROM v
  UNION ALL SELECT state_usps, 2, total_usd, 'granular_fallback', NULL FROM t
  UNION ALL SELECT state_usps, 3, amount, 'legacy_unverified', NULL FROM legacy),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state_usps ORDER BY tier) AS rn FROM tiers) WHERE rn = 1),
req AS (SELECT DISTINCT coalesce(state_usps, state) AS state_usps FROM state_figures
        WHERE figure = 'original_allocation' AND coalesce(state_usps, state) IS NOT NULL)
SELECT req.state_usps, best.amount AS provisional_award_usd, best.source, best.ntia_updated_date
FROM req LEFT JOIN best ON req.state_usps = best.state_usps
"""

AWARD_COMPARISON_SQL = f"""
WITH a AS ({PROVISIONAL_AWARDS_SQL}),
s AS ({AVAILABILITY_SUMMARY_SQL}),
b AS ({BENCHMARK_PRICE_SQL}),
alloc AS (SELECT coalesce(state_usps, state) AS state_usps, TRY_CAST(value AS DOUBLE) AS original_allocation_usd
          FROM state_figures WHERE figure = 'original_allocation' AND coalesce(state_usps, state) IS NOT NULL),
j AS (
  SELECT alloc.state_usps, alloc.original_allocation_usd, a.provisional_award_usd, a.source AS provisional_award_source,
         g.locations_served AS gso_satellite_locations, b.benchmark_monthly_usd
  FROM alloc LEFT JOIN a ON alloc.state_usps = a.state_usps
             LEFT JOIN (SELECT state_usps, locations_served FROM s WHERE technology_label = 'GSO Satellite') g
                    ON alloc.state_usps = g.state_usps
             LEFT JOIN b ON TRUE),
k AS (SELECT *, {rnd(div('provisional_award_usd', 'gso_satellite_locations'), 2)} AS provisional_usd_per_gso_location FROM j)
SELECT state_usps, original_allocation_usd, provisional_award_usd, provisional_award_source,
       {rnd(div('provisional_award_usd - original_allocation_usd', 'original_allocation_usd') + ' * 100.0', 1)} AS pct_change_vs_original,
       gso_satellite_locations, provisional_usd_per_gso_location,
       {rnd(div('provisional_usd_per_gso_location', 'benchmark_monthly_usd'), 1)} AS provisional_per_location_months_of_benchmark
FROM k
"""

FUNDING_RECONCILIATION_SQL = f"""
WITH t AS ({REGION_TOTALS_SQL}), c AS ({AWARD_COMPARISON_SQL}),
j AS (SELECT t.state_usps, t.total_usd AS granular_project_total_usd, c.provisional_award_usd AS site_state_total_usd
      FROM t JOIN c ON t.state_usps = c.state_usps
      WHERE t.total_usd IS NOT NULL AND c.provisional_award_usd IS NOT NULL),
p AS (SELECT *, {rnd(div('granular_project_total_usd - site_state_total_usd', 'site_state_total_usd') + ' * 100.0', 1)} AS pct_diff FROM j)
SELECT state_usps, granular_project_total_usd, site_state_total_usd, pct_diff,
       CASE WHEN site_state_total_usd = 0 THEN granular_project_total_usd <> 0 ELSE abs(pct_diff) >= 15 END AS flagged
FROM p
"""

FUNDING_BY_TECHNOLOGY_SQL = f"""
WITH f AS ({FUNDING_SQL}),
g AS (SELECT technology_label, CAST(sum(locations_funded) AS BIGINT) AS locations_funded,
             CAST(sum(CAST(round_even(bead_support_usd * 100.0, 0) AS BIGINT)) AS DOUBLE) / 100.0 AS bead_support_usd
      FROM f GROUP BY technology_label),
h AS (SELECT *,
        {rnd(div('locations_funded', 'sum(locations_funded) OVER ()') + ' * 100.0', 1)} AS location_share_pct,
        CASE WHEN technology_label <> '{UNKNOWN_PROJECT_LABEL}' THEN {rnd(div('bead_support_usd', 'locations_funded'), 2)} END
          AS usd_per_location
      FROM g)
SELECT technology_label, locations_funded, bead_support_usd, location_share_pct, usd_per_location,
       CASE WHEN usd_per_location <> 0 THEN
         {div('usd_per_location', "max(CASE WHEN technology_label = 'LEO Satellite' THEN usd_per_location END) OVER ()")}
       END AS vs_leo
FROM h
"""

AWARD_PER_LOCATION_SPREAD_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS states,
       min(provisional_usd_per_gso_location) AS min_value,
       first(state_usps ORDER BY provisional_usd_per_gso_location ASC, state_usps ASC) AS min_state,
       max(provisional_usd_per_gso_location) AS max_value,
       first(state_usps ORDER BY provisional_usd_per_gso_location DESC, state_usps ASC) AS max_state,
       {div('max(provisional_usd_per_gso_location)', 'min(provisional_usd_per_gso_location)')} AS spread
FROM ({AWARD_COMPARISON_SQL}) c WHERE provisional_usd_per_gso_location IS NOT NULL
"""

AWARD_SOURCE_PROFILE_SQL = f"""
WITH c AS ({AWARD_COMPARISON_SQL})
SELECT provisional_award_source AS source, false AS is_total, CAST(count(*) AS BIGINT) AS states,
       median(pct_change_vs_original) AS median_pct_change
FROM c GROUP BY provisional_award_source
UNION ALL
SELECT NULL, true, CAST(count(*) AS BIGINT), median(pct_change_vs_original) FROM c
"""

RECONCILIATION_PROFILE_SQL = f"""
WITH r AS ({FUNDING_RECONCILIATION_SQL})
SELECT flagged, false AS is_total, CAST(count(DISTINCT state_usps) AS BIGINT) AS states, median(pct_diff) AS median_pct_diff
FROM r GROUP BY flagged
UNION ALL
SELECT NULL, true, CAST(count(DISTINCT state_usps) AS BIGINT), median(pct_diff) FROM r
"""

RECONCILIATION_CAUSES_SQL = f"""
WITH r AS (SELECT * FROM ({FUNDING_RECONCILIATION_SQL}) x WHERE flagged),
legacy AS (SELECT coalesce(state_usps, state) AS state_usps, arg_min(TRY_CAST(value AS DOUBLE), (source_file, line)) AS usd
           FROM state_figures WHERE figure = 'legacy_award' GROUP BY 1),
lost AS (SELECT state_usps, count(*) AS n FROM ({UNATTRIBUTED_PROJECTS_SQL}) u GROUP BY state_usps),
dollars AS (SELECT state_usps, bead_support_usd AS usd FROM ({FUNDING_SQL}) f WHERE technology_label = '{UNKNOWN_PROJECT_LABEL}'),
twice AS (SELECT p.state AS state_usps, count(DISTINCT l.location_id) AS n
          FROM locations l JOIN projects p ON l.project_id = p.project_id
          WHERE l.location_id IN (SELECT location_id FROM ({MULTI_PROJECT_LOCATIONS_SQL}) m) GROUP BY 1)
SELECT r.* EXCLUDE (flagged), a.source AS award_source, legacy.usd AS legacy_award_usd,
       abs(granular_project_total_usd - legacy.usd) < 1 AS superseded, coalesce(lost.n, 0) AS unattributed_projects,
       coalesce(dollars.usd, 0.0) AS unattributed_usd,
       {rnd(div('granular_project_total_usd - coalesce(dollars.usd, 0) - site_state_total_usd', 'site_state_total_usd') + ' * 100.0', 1)}
         AS pct_diff_attributed,
       coalesce(twice.n, 0) AS shared_locations
FROM r LEFT JOIN ({PROVISIONAL_AWARDS_SQL}) a ON r.state_usps = a.state_usps
LEFT JOIN legacy ON r.state_usps = legacy.state_usps LEFT JOIN lost ON r.state_usps = lost.state_usps
LEFT JOIN dollars ON r.state_usps = dollars.state_usps LEFT JOIN twice ON r.state_usps = twice.state_usps
"""
