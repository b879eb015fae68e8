"""Reference SQL (DuckDB) for the market jobs; see :mod:`bandscope.plans.sql_parts`."""

from __future__ import annotations

from bandscope.functions.codes import PLAN_SLUG_LABELS, TECHNOLOGY_LABELS
from bandscope.plans.sql_parts import case, div, finite, nan_null, rnd

TECH_LABEL = case("technology", TECHNOLOGY_LABELS, "'Other'")

OFFERS_RESOLVED_SQL = f"""
SELECT coalesce(state_usps, upper(split_part(source_file, '_', 1))) AS state_usps,
       provider_id, brand_name, location_id, technology,
       {TECH_LABEL} AS technology_label,
       {nan_null('max_advertised_download_speed')} AS max_advertised_download_speed,
       {nan_null('max_advertised_upload_speed')} AS max_advertised_upload_speed
FROM offers
"""

AVAILABILITY_SUMMARY_SQL = f"""
SELECT state_usps, technology_label,
       CAST(count(*) AS BIGINT) AS locations_served,
       CAST(count(DISTINCT brand_name) AS BIGINT) AS unique_providers,
       median(max_advertised_download_speed) AS median_max_down_mbps,
       median(max_advertised_upload_speed) AS median_max_up_mbps
FROM ({OFFERS_RESOLVED_SQL}) o
GROUP BY state_usps, technology_label
"""

CHEAPEST_PLAN_SQL = f"""
SELECT technology_label, provider, plan, monthly_price_usd, advertised_mbps_down FROM (
  SELECT *, row_number() OVER (PARTITION BY technology_label ORDER BY monthly_price_usd, ord) AS rn
  FROM (SELECT {case('technology', PLAN_SLUG_LABELS)} AS technology_label, provider, plan,
               monthly_price_usd, advertised_mbps_down, row_number() OVER () AS ord
        FROM plans) p
  WHERE technology_label IS NOT NULL AND monthly_price_usd IS NOT NULL AND advertised_mbps_down IS NOT NULL
) WHERE rn = 1
"""

LOCAL_PRICES_SQL = """
SELECT DISTINCT t.state_usps, t.technology AS technology_label, t.provider,
       p.plan, p.monthly_price_usd, p.advertised_mbps_down
FROM top_providers t JOIN provider_prices p ON t.provider = p.provider AND t.technology = p.technology
WHERE t.technology IN ('Fiber', 'Cable', 'DSL (Copper)') AND p.monthly_price_usd IS NOT NULL
"""

BENCHMARK_PRICE_SQL = """
SELECT CAST(min(monthly_price_usd) AS DOUBLE) AS benchmark_monthly_usd
FROM plans
WHERE technology = 'leo_satellite' AND provider = 'Lumora Orbital' AND monthly_price_usd IS NOT NULL
"""

COST_COMPARISON_SQL = f"""
WITH s AS ({AVAILABILITY_SUMMARY_SQL}),
     n AS ({CHEAPEST_PLAN_SQL}),
     l AS ({LOCAL_PRICES_SQL}),
     j AS (
  SELECT s.*, l.state_usps IS NOT NULL AS has_local, n.technology_label IS NOT NULL AS has_national,
         CASE WHEN l.state_usps IS NOT NULL THEN l.provider ELSE n.provider END AS provider,
         CASE WHEN l.state_usps IS NOT NULL THEN l.plan ELSE n.plan END AS plan,
         CASE WHEN l.state_usps IS NOT NULL THEN l.monthly_price_usd ELSE n.monthly_price_usd END AS monthly_price_usd,
         CASE WHEN l.state_usps IS NOT NULL THEN l.advertised_mbps_down ELSE n.advertised_mbps_down END AS advertised_mbps_down
  FROM s LEFT JOIN n ON s.technology_label = n.technology_label
         LEFT JOIN l ON s.state_usps = l.state_usps AND s.technology_label = l.technology_label)
SELECT state_usps, technology_label, locations_served, unique_providers, median_max_down_mbps, median_max_up_mbps,
       provider, plan, monthly_price_usd, advertised_mbps_down,
       {rnd(div('monthly_price_usd', 'advertised_mbps_down'), 3)} AS cost_per_advertised_mbps_usd,
       CASE WHEN has_local THEN 'state_provider' WHEN has_national THEN 'national' END AS price_basis,
       {rnd(div('monthly_price_usd', 'median_max_down_mbps'), 3)} AS cost_per_fcc_median_mbps_usd
FROM j
"""

CHEAPEST_TECHNOLOGY_SQL = f"""
SELECT state_usps, technology_label AS cheapest_technology, cost_per_fcc_median_mbps_usd AS cheapest_cost_per_mbps_usd
FROM (SELECT *, row_number() OVER (PARTITION BY state_usps
        ORDER BY cost_per_fcc_median_mbps_usd, locations_served DESC, technology_label) AS rn
      FROM ({COST_COMPARISON_SQL}) c WHERE cost_per_fcc_median_mbps_usd IS NOT NULL)
WHERE rn = 1
"""

COST_PREMIUM_SQL = f"""
WITH c AS ({COST_COMPARISON_SQL}),
per AS (
  SELECT state_usps,
         min(CASE WHEN technology_label = 'Licensed Fixed Wireless' THEN cost_per_fcc_median_mbps_usd END) AS lic,
         min(CASE WHEN technology_label = 'LEO Satellite' THEN cost_per_fcc_median_mbps_usd END) AS leo,
         min(CASE WHEN technology_label IN ('Fiber', 'Cable') THEN cost_per_fcc_median_mbps_usd END) AS wired
  FROM c GROUP BY state_usps),
r AS (
  SELECT 'licensed_vs_leo' AS comparison, state_usps, lic / leo AS ratio FROM per
   WHERE lic IS NOT NULL AND leo IS NOT NULL AND leo > 0
  UNION ALL
  SELECT 'leo_vs_wired', state_usps, leo / wired FROM per
   WHERE leo IS NOT NULL AND wired IS NOT NULL AND wired > 0),
names AS (SELECT * FROM (VALUES ('licensed_vs_leo'), ('leo_vs_wired')) v(comparison))
SELECT names.comparison,
       CAST(count(r.ratio) AS BIGINT) AS states,
       min(r.ratio) AS min_ratio,
       first(r.state_usps ORDER BY r.ratio ASC, r.state_usps ASC) FILTER (WHERE r.ratio IS NOT NULL) AS min_state,
       median(r.ratio) AS median_ratio,
       max(r.ratio) AS max_ratio,
       first(r.state_usps ORDER BY r.ratio DESC, r.state_usps ASC) FILTER (WHERE r.ratio IS NOT NULL) AS max_state,
       CAST(count(*) FILTER (WHERE r.ratio > 1) AS BIGINT) AS wins
FROM names LEFT JOIN r ON names.comparison = r.comparison
GROUP BY names.comparison
"""

SPEED_STANDARD_CHECK_SQL = f"""
SELECT technology_label,
       CAST(count(*) FILTER (WHERE median_max_down_mbps >= 100 AND median_max_up_mbps >= 20) AS BIGINT) AS states_meeting,
       CAST(count(*) AS BIGINT) AS states_total
FROM ({AVAILABILITY_SUMMARY_SQL}) s GROUP BY technology_label
"""

CHEAPER_THAN_BENCHMARK_SQL = f"""
WITH c AS ({COST_COMPARISON_SQL}),
b AS (SELECT state_usps, cost_per_fcc_median_mbps_usd AS leo FROM c WHERE technology_label = 'LEO Satellite')
SELECT c.state_usps, c.technology_label, c.cost_per_fcc_median_mbps_usd, b.leo AS leo_cost_per_mbps_usd
FROM c JOIN b ON c.state_usps = b.state_usps
WHERE c.technology_label <> 'LEO Satellite' AND c.cost_per_fcc_median_mbps_usd IS NOT NULL
  AND b.leo IS NOT NULL AND c.cost_per_fcc_median_mbps_usd < b.leo
"""

METRIC_SPREAD_SQL = f"""
SELECT technology_label,
       CAST(count(*) AS BIGINT) AS states,
       min(cost_per_fcc_median_mbps_usd) AS min_cost,
       first(state_usps ORDER BY cost_per_fcc_median_mbps_usd ASC, state_usps ASC) AS min_state,
       max(cost_per_fcc_median_mbps_usd) AS max_cost,
       first(state_usps ORDER BY cost_per_fcc_median_mbps_usd DESC, state_usps ASC) AS max_state,
       {div('max(cost_per_fcc_median_mbps_usd)', 'min(cost_per_fcc_median_mbps_usd)')} AS spread
FROM ({COST_COMPARISON_SQL}) c
WHERE cost_per_fcc_median_mbps_usd IS NOT NULL
GROUP BY technology_label
"""

COMPARE_REGIONS_SQL = f"""
SELECT technology_label,
       max(CASE WHEN state_usps = 'AR' THEN locations_served END) AS a_locations_served,
       max(CASE WHEN state_usps = 'MA' THEN locations_served END) AS b_locations_served,
       max(CASE WHEN state_usps = 'AR' THEN median_max_down_mbps END) AS a_median_max_down_mbps,
       max(CASE WHEN state_usps = 'MA' THEN median_max_down_mbps END) AS b_median_max_down_mbps,
       max(CASE WHEN state_usps = 'AR' THEN cost_per_fcc_median_mbps_usd END) AS a_cost_per_mbps_usd,
       max(CASE WHEN state_usps = 'MA' THEN cost_per_fcc_median_mbps_usd END) AS b_cost_per_mbps_usd
FROM ({COST_COMPARISON_SQL}) c
WHERE state_usps IN ('AR', 'MA')
GROUP BY technology_label
"""

ORDERED_COST_REPORT_SQL = f"""
SELECT state_usps, technology_label, cost_per_fcc_median_mbps_usd,
       CAST(row_number() OVER (PARTITION BY state_usps
            ORDER BY cost_per_fcc_median_mbps_usd ASC NULLS LAST, technology_label ASC) AS INTEGER) AS cost_rank
FROM ({COST_COMPARISON_SQL}) c
"""

SITE_COST_ROWS_SQL = f"""
SELECT state_usps AS state, technology_label AS tech, provider,
       {rnd(finite('monthly_price_usd'), 3)} AS price,
       {rnd(finite('median_max_down_mbps'), 3)} AS mbps,
       {rnd(finite('median_max_up_mbps'), 3)} AS up,
       {rnd(finite('cost_per_fcc_median_mbps_usd'), 3)} AS cpm,
       unique_providers AS providers, locations_served AS locations, price_basis AS basis
FROM ({COST_COMPARISON_SQL}) c
"""


SATELLITE_ONLY_COST_SQL = f"""
WITH l AS (
  SELECT state_usps, location_id, list(DISTINCT technology) FILTER (
           WHERE max_advertised_download_speed >= 100 AND max_advertised_upload_speed >= 20) AS codes
  FROM ({OFFERS_RESOLVED_SQL}) o GROUP BY state_usps, location_id),
n AS (SELECT state_usps, count(*) AS locations, count(*) FILTER (WHERE list_has_any(codes, [40, 50])) AS wired_locations,
             count(*) FILTER (WHERE len(codes) > 0 AND list_has_all([60, 61], codes)) AS satellite_only_locations
      FROM l GROUP BY state_usps),
c AS (SELECT state_usps, min(monthly_price_usd) FILTER (WHERE technology_label = 'LEO Satellite') AS satellite_monthly_usd,
             min(monthly_price_usd) FILTER (WHERE technology_label IN ('Fiber', 'Cable')) AS wired_monthly_usd
      FROM ({COST_COMPARISON_SQL}) k GROUP BY state_usps)
SELECT n.*, satellite_monthly_usd, wired_monthly_usd, satellite_monthly_usd - wired_monthly_usd AS extra_monthly_usd,
       (satellite_monthly_usd - wired_monthly_usd) * 12 * satellite_only_locations AS extra_yearly_usd
FROM n LEFT JOIN c ON n.state_usps = c.state_usps
"""
