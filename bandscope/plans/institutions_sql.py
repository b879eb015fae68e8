"""Reference SQL (DuckDB) for the institution jobs; see :mod:`bandscope.plans.sql_parts`."""

from __future__ import annotations

from bandscope.functions.codes import INSTITUTION_TYPE_LABELS
from bandscope.plans.speed_sql import LATEST_TILES_SQL
from bandscope.plans.sql_parts import case, is_nan, rnd

USABLE = "latitude IS NOT NULL AND longitude IS NOT NULL AND type IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)"
MAPPED = f"{USABLE} AND state NOT IN ('AS', 'GU')"

INSTITUTION_POINTS_SQL = f"""
SELECT cai_id, {rnd('latitude', 4)} AS latitude, {rnd('longitude', 4)} AS longitude, type, state
FROM institutions WHERE {MAPPED}
"""

INSTITUTION_SUMMARY_SQL = f"""
SELECT 'total_usable' AS metric, CAST(NULL AS VARCHAR) AS item, CAST(count(*) AS BIGINT) AS value FROM institutions WHERE {USABLE}
UNION ALL SELECT 'mapped', NULL, CAST(count(*) AS BIGINT) FROM institutions WHERE {MAPPED}
UNION ALL SELECT 'rejected', NULL, CAST((SELECT count(*) FROM institutions) - count(*) AS BIGINT) FROM institutions WHERE {USABLE}
UNION ALL SELECT 'type_count', {case('type', INSTITUTION_TYPE_LABELS, 'type')}, CAST(count(*) AS BIGINT)
          FROM institutions WHERE {USABLE} GROUP BY 2
UNION ALL SELECT 'territory_excluded', state, CAST(count(*) AS BIGINT)
          FROM institutions WHERE {USABLE} AND state IN ('AS', 'GU') GROUP BY state
UNION ALL SELECT DISTINCT 'state_covered', state, CAST(1 AS BIGINT) FROM institutions WHERE {USABLE}
"""

POINT_DENSITY_SQL = f"""
SELECT CAST(floor(latitude / 0.5) AS INTEGER) AS lat_cell, CAST(floor(longitude / 0.5) AS INTEGER) AS lon_cell,
       type, CAST(count(*) AS BIGINT) AS institutions
FROM institutions WHERE {MAPPED} GROUP BY 1, 2, 3
"""

INSTITUTION_SPEED_SQL = f"""
SELECT cai_id, state, type, quadkey, distance_km, avg_d_kbps / 1000 AS down_mbps, avg_u_kbps / 1000 AS up_mbps,
       avg_lat_ms AS latency_ms, avg_d_kbps >= 100000 AND avg_u_kbps >= 20000 AS meets_standard
FROM (
  SELECT *, row_number() OVER (PARTITION BY cai_id ORDER BY distance_km, quadkey, avg_d_kbps, avg_u_kbps, avg_lat_ms) AS place
  FROM (SELECT i.cai_id, i.state, i.type, t.quadkey, t.avg_d_kbps, t.avg_u_kbps, t.avg_lat_ms,
               2 * 6371 * asin(least(1, sqrt(pow(sin(radians(t.tile_y - i.latitude) / 2), 2)
                 + cos(radians(i.latitude)) * cos(radians(t.tile_y)) * pow(sin(radians(t.tile_x - i.longitude) / 2), 2)))) AS distance_km
        FROM institutions i, ({LATEST_TILES_SQL}) t
        WHERE t.type = 'fixed' AND {USABLE.replace('type', 'i.type')} AND i.state NOT IN ('AS', 'GU')
          AND NOT {is_nan('latitude')} AND NOT {is_nan('longitude')}))
WHERE place = 1
"""
