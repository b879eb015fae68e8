"""Reference SQL (DuckDB) for the coverage jobs; see :mod:`bandscope.plans.sql_parts`."""

from __future__ import annotations

from bandscope.plans.market_sql import OFFERS_RESOLVED_SQL, TECH_LABEL
from bandscope.plans.sql_parts import div, nan_null, rnd
from bandscope.plans.subsidy_sql import PROVISIONAL_AWARDS_SQL

_MEETS = "coalesce(max_advertised_download_speed >= 100 AND max_advertised_upload_speed >= 20, false)"

COVERAGE_GAP_SQL = f"""
WITH gap AS (
  SELECT state_usps, location_id, NOT bool_or({_MEETS}) AS open,
         location_id IN (SELECT location_id FROM locations WHERE project_id IN (SELECT project_id FROM projects)) AS funded,
         location_id IN (SELECT location_id FROM unfunded WHERE location_id IS NOT NULL) AS excluded
  FROM ({OFFERS_RESOLVED_SQL}) o GROUP BY state_usps, location_id),
n AS (
  SELECT state_usps, count(*) AS locations, count(*) FILTER (WHERE open) AS gap_locations,
         count(*) FILTER (WHERE open AND funded) AS gap_funded,
         count(*) FILTER (WHERE open AND NOT funded AND excluded) AS gap_excluded,
         count(*) FILTER (WHERE open AND NOT funded AND NOT excluded) AS gap_open
  FROM gap GROUP BY state_usps),
a AS (SELECT coalesce(state_usps, state) AS state_usps, min(TRY_CAST(value AS DOUBLE)) AS original_allocation_usd
      FROM state_figures WHERE figure = 'original_allocation' GROUP BY 1)
SELECT n.*, {rnd('gap_locations / locations * 100', 1)} AS gap_pct, original_allocation_usd, provisional_award_usd,
       {rnd(div('original_allocation_usd', 'gap_locations'), 2)} AS allocation_usd_per_gap_location,
       {rnd(div('provisional_award_usd', 'gap_locations'), 2)} AS award_usd_per_gap_location
FROM n LEFT JOIN a ON n.state_usps = a.state_usps LEFT JOIN ({PROVISIONAL_AWARDS_SQL}) w ON n.state_usps = w.state_usps
"""

FUNDED_OVERLAP_SQL = f"""
WITH served AS (SELECT location_id, bool_and(technology = 61) AS leo_only
                FROM ({OFFERS_RESOLVED_SQL}) o WHERE {_MEETS} GROUP BY location_id),
rows AS (SELECT l.location_id, {TECH_LABEL} AS technology_label, p.state AS state_usps,
                coalesce(p.bead_support, 0) / count(*) OVER (PARTITION BY l.project_id) AS usd
         FROM locations l JOIN projects p ON l.project_id = p.project_id)
SELECT state_usps, technology_label, count(DISTINCT r.location_id) AS funded_locations,
       count(DISTINCT s.location_id) AS served_locations,
       count(DISTINCT s.location_id) FILTER (WHERE leo_only) AS leo_only_locations,
       sum(usd) AS support_usd, coalesce(sum(usd) FILTER (WHERE s.location_id IS NOT NULL), 0.0) AS served_support_usd
FROM rows r LEFT JOIN served s ON r.location_id = s.location_id
GROUP BY state_usps, technology_label
"""

_PLAIN = "lower(trim(regexp_replace({}, ' +', ' ', 'g')))"

TOP_PROVIDER_SQL = f"""
WITH o AS ({OFFERS_RESOLVED_SQL}),
w AS (SELECT * FROM o WHERE technology IN (10, 40, 50)),
top AS (
  SELECT *, row_number() OVER (PARTITION BY state_usps, technology_label ORDER BY n DESC, provider_id) AS place
  FROM (SELECT state_usps, technology_label, provider_id, count(DISTINCT location_id) AS n FROM w GROUP BY ALL)),
brand AS (
  SELECT *, row_number() OVER (PARTITION BY state_usps, technology_label, provider_id ORDER BY filed DESC, brand_name) AS place
  FROM (SELECT state_usps, technology_label, provider_id, brand_name, count(*) AS filed FROM w GROUP BY ALL)),
everywhere AS (SELECT state_usps, count(DISTINCT location_id) AS n FROM o GROUP BY state_usps),
known AS (SELECT DISTINCT state_usps, technology AS technology_label, provider FROM top_providers)
SELECT t.state_usps, t.technology_label, t.provider_id, b.brand_name AS provider, t.n AS provider_locations,
       {rnd('t.n / e.n * 100', 1)} AS coverage_pct, k.provider AS researched_provider,
       CASE WHEN k.provider IS NOT NULL THEN EXISTS (
         SELECT 1 FROM w WHERE w.state_usps = t.state_usps AND w.technology_label = t.technology_label
           AND w.provider_id = t.provider_id AND {_PLAIN.format('w.brand_name')} = {_PLAIN.format('k.provider')}) END AS agrees
FROM top t JOIN brand b ON b.state_usps = t.state_usps AND b.technology_label = t.technology_label
                       AND b.provider_id = t.provider_id AND b.place = 1
           JOIN everywhere e ON e.state_usps = t.state_usps
           LEFT JOIN known k ON k.state_usps = t.state_usps AND k.technology_label = t.technology_label
WHERE t.place = 1
"""

EXCLUSION_CLAIMS_SQL = f"""
WITH u AS (SELECT DISTINCT state AS state_usps, reason, location_id FROM unfunded
           WHERE location_id IS NOT NULL AND state IS NOT NULL),
good AS (SELECT location_id, bool_and(technology IN (60, 61)) AS satellite FROM ({OFFERS_RESOLVED_SQL}) o
         WHERE {_MEETS} GROUP BY location_id),
f AS (SELECT u.*, u.location_id IN (SELECT location_id FROM offers) AS filed, g.location_id IS NOT NULL AS served, satellite,
             u.location_id IN (SELECT location_id FROM locations WHERE project_id IN (SELECT project_id FROM projects)) AS funded
      FROM u LEFT JOIN good g ON u.location_id = g.location_id),
d AS (SELECT *, funded OR (reason = 3 AND filed) OR (reason IN (5, 6) AND NOT served) AS doubtful FROM f)
SELECT state_usps, reason, count(*) AS locations, count(*) FILTER (WHERE filed) AS filed_locations,
       count(*) FILTER (WHERE served) AS served_locations, count(*) FILTER (WHERE satellite) AS satellite_only_locations,
       count(*) FILTER (WHERE funded) AS funded_locations, count(*) FILTER (WHERE doubtful) AS doubtful_locations,
       count(*) FILTER (WHERE doubtful) / count(*) * 100 AS doubtful_pct
FROM d GROUP BY state_usps, reason
"""

_PLAIN_COMPANY = "trim(regexp_replace(regexp_replace(lower({}), '[.,]', '', 'g'), '\\s+', ' ', 'g'))"
_COMPANY = f"regexp_replace({_PLAIN_COMPANY}, '( (llc|inc|holdings|cooperative|electric membership corporation))+$', '')"

AWARD_WINNER_SQL = f"""
WITH p AS (SELECT {_COMPANY.format('subgrantee')} AS company, state AS state_usps, project_id,
                  coalesce({nan_null('bead_support')}, 0) AS usd FROM projects),
o AS (SELECT {_COMPANY.format('brand_name')} AS company, * FROM ({OFFERS_RESOLVED_SQL}) r),
total AS (SELECT state_usps, sum(usd) AS usd FROM p GROUP BY state_usps),
won AS (SELECT company, state_usps, count(*) AS projects, sum(usd) AS support_usd FROM p GROUP BY ALL),
funded AS (SELECT DISTINCT company, state_usps, location_id FROM locations l JOIN p ON l.project_id = p.project_id),
served AS (SELECT DISTINCT company, location_id FROM o WHERE {_MEETS}),
fl AS (SELECT f.company, f.state_usps, count(*) AS n, count(s.location_id) AS own
       FROM funded f LEFT JOIN served s ON f.company = s.company AND f.location_id = s.location_id GROUP BY ALL),
filed AS (SELECT company, state_usps, count(DISTINCT location_id) AS n FROM o GROUP BY ALL)
SELECT won.company, won.state_usps, projects, support_usd, {div('support_usd', 'total.usd')} * 100 AS state_support_pct,
       coalesce(fl.n, 0) AS funded_locations, coalesce(filed.n, 0) AS filed_locations, filed.n IS NULL AS newcomer,
       coalesce(own, 0) AS self_served_locations
FROM won JOIN total ON won.state_usps = total.state_usps
LEFT JOIN fl ON won.company = fl.company AND won.state_usps = fl.state_usps
LEFT JOIN filed ON won.company = filed.company AND won.state_usps = filed.state_usps
"""
