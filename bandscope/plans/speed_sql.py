"""Reference SQL (DuckDB) for the speed jobs; see :mod:`bandscope.plans.sql_parts`.

Containment is stated directly: a tile is in a region part when a ray from
the point towards +x crosses the part's edges an odd number of times (which
puts it inside the outer ring and outside every hole) and the point lies on
no edge.  Each (tile, part) pair is tested against the part's bounding box
first.
"""

from __future__ import annotations

from bandscope.functions.codes import STATES_AND_DC
from bandscope.plans.market_sql import AVAILABILITY_SUMMARY_SQL
from bandscope.plans.sql_parts import div, finite, rnd

_STATES = ", ".join(f"'{s}'" for s in STATES_AND_DC)

_PARTS = """
SELECT stusps, es,
       list_min(list_transform(es, lambda e: least(e.x1, e.x2))) AS xmin,
       list_max(list_transform(es, lambda e: greatest(e.x1, e.x2))) AS xmax,
       list_min(list_transform(es, lambda e: least(e.y1, e.y2))) AS ymin,
       list_max(list_transform(es, lambda e: greatest(e.y1, e.y2))) AS ymax
FROM (
  SELECT stusps,
         flatten(list_transform(rings, lambda ring: list_transform(range(1, len(ring) + 1), lambda i:
           {'x1': ring[i].x, 'y1': ring[i].y, 'x2': ring[(i % len(ring)) + 1].x, 'y2': ring[(i % len(ring)) + 1].y}))) AS es
  FROM (SELECT stusps, unnest(geometry) AS rings FROM boundaries {where}))
"""

_SIDE = "((e.x2 - e.x1) * (t.tile_y - e.y1) - (e.y2 - e.y1) * (t.tile_x - e.x1))"

_MATCH = f"""
SELECT t.*, p.stusps AS state_usps
FROM {{tiles}} t JOIN ({{parts}}) p
  ON t.tile_x BETWEEN p.xmin AND p.xmax AND t.tile_y BETWEEN p.ymin AND p.ymax
WHERE len(list_filter(p.es, lambda e: ((e.y1 > t.tile_y) <> (e.y2 > t.tile_y))
                                      AND ({_SIDE} > 0) = (e.y2 > e.y1) AND {_SIDE} <> 0)) % 2 = 1
  AND NOT list_bool_or(list_transform(p.es, lambda e: {_SIDE} = 0
        AND t.tile_x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
        AND t.tile_y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)))
"""

TILE_REGION_MATCH_SQL = f"""
SELECT quadkey, type, year, quarter, tile_x, tile_y, state_usps FROM (
{_MATCH.format(tiles='(SELECT quadkey, type, year, quarter, tile_x, tile_y FROM tiles)', parts=_PARTS.replace('{where}', ''))})
"""

LATEST_TILE_QUARTER_SQL = """
SELECT type, CAST(latest // 4 AS INTEGER) AS year, CAST(latest % 4 + 1 AS INTEGER) AS quarter FROM (
  SELECT type, max(CASE WHEN year * 4 + quarter - 1 BETWEEN 2026 * 4 + 2 - 5 AND 2026 * 4 + 2
                        THEN year * 4 + quarter - 1 END) AS latest
  FROM tiles GROUP BY type)
"""

TILE_SCAN_SQL = """
SELECT tile_x, tile_y, avg_d_kbps, avg_u_kbps, avg_lat_ms, tests, type, year, quarter
FROM tiles WHERE type IN ('fixed', 'mobile') AND year = 2026 AND quarter IN (1, 2)
"""

BOUNDARY_SCAN_SQL = f"""
SELECT stusps AS state_usps, name, geometry, CAST(len(geometry) AS INTEGER) AS parts,
       CAST(list_sum(list_transform(geometry, lambda p: len(p))) AS INTEGER) AS rings
FROM boundaries WHERE stusps IN ({_STATES})
"""

_STATE_PARTS = _PARTS.replace("{where}", f"WHERE stusps IN ({_STATES})")

_SUMMARY = """
SELECT state_usps, type AS network_type, year, quarter, CAST(count(*) AS BIGINT) AS tiles,
       CAST(sum(tests) AS BIGINT) AS total_tests,
       median(avg_d_kbps / 1000.0) AS median_down_mbps, median(avg_u_kbps / 1000.0) AS median_up_mbps,
       median(CAST(avg_lat_ms AS DOUBLE)) AS median_latency_ms
FROM ({matched}) m GROUP BY state_usps, type, year, quarter
"""

LATEST_TILES_SQL = (
    f"SELECT tiles.* FROM tiles JOIN ({LATEST_TILE_QUARTER_SQL}) l "
    "ON tiles.type = l.type AND tiles.year = l.year AND tiles.quarter = l.quarter"
)
LATEST_STATE_TILES_SQL = _MATCH.format(tiles=f"({LATEST_TILES_SQL})", parts=_STATE_PARTS)

REGIONAL_SPEED_SQL = _SUMMARY.format(matched=LATEST_STATE_TILES_SQL)

SPEED_TREND_SQL = f"""
SELECT *, {rnd(div('median_down_mbps - prev_median_down_mbps', 'prev_median_down_mbps') + ' * 100.0', 1)}
          AS down_mbps_qoq_change_pct
FROM (SELECT *, lag(median_down_mbps) OVER (PARTITION BY state_usps, network_type ORDER BY year, quarter)
                  AS prev_median_down_mbps
      FROM ({_SUMMARY.format(matched=_MATCH.format(tiles='tiles', parts=_STATE_PARTS))}) s)
"""

TREND_PIVOT_SQL = f"""
SELECT * FROM (
SELECT *, {rnd(div('q2_median_down_mbps - q1_median_down_mbps', 'q1_median_down_mbps') + ' * 100.0', 1)} AS pct_12,
          {rnd(div('q3_median_down_mbps - q2_median_down_mbps', 'q2_median_down_mbps') + ' * 100.0', 1)} AS pct_23
FROM (SELECT state_usps, network_type,
             max(CASE WHEN year = 2026 AND quarter = 1 THEN median_down_mbps END) AS q1_median_down_mbps,
             max(CASE WHEN year = 2026 AND quarter = 2 THEN median_down_mbps END) AS q2_median_down_mbps,
             max(CASE WHEN year = 2026 AND quarter = 3 THEN median_down_mbps END) AS q3_median_down_mbps
      FROM ({SPEED_TREND_SQL}) t GROUP BY state_usps, network_type))
WHERE pct_12 IS NOT NULL AND pct_23 IS NOT NULL
"""

MEASURED_VS_ADVERTISED_SQL = f"""
SELECT a.state_usps, a.technology_label, m.median_down_mbps AS measured_median_down_mbps,
       a.median_max_down_mbps AS advertised_median_down_mbps,
       {div('m.median_down_mbps', 'a.median_max_down_mbps')} AS ratio
FROM ({AVAILABILITY_SUMMARY_SQL}) a JOIN ({REGIONAL_SPEED_SQL}) m
  ON a.state_usps = m.state_usps AND m.network_type = 'fixed'
"""

SITE_SPEED_ROWS_SQL = f"""
SELECT state_usps AS state, upper(substr(network_type, 1, 1)) || substr(network_type, 2) AS net,
       {rnd(finite('median_down_mbps'), 1)} AS down, {rnd(finite('median_up_mbps'), 1)} AS up,
       {rnd(finite('median_latency_ms'), 0)} AS lat, total_tests AS tests
FROM ({REGIONAL_SPEED_SQL}) s
"""

SITE_TREND_ROWS_SQL = f"""
SELECT state_usps AS state, upper(substr(network_type, 1, 1)) || substr(network_type, 2) AS net,
       {rnd(finite('q1_median_down_mbps'), 1)} AS q1, {rnd(finite('q2_median_down_mbps'), 1)} AS q2,
       {rnd(finite('q3_median_down_mbps'), 1)} AS q3, {finite('pct_12')} AS pct12, {finite('pct_23')} AS pct
FROM ({TREND_PIVOT_SQL}) p
"""

SLOW_AREA_SQL = """
WITH q AS (SELECT substr(quadkey, 1, 9) AS area, type AS network_type, year, quarter,
                  median(avg_d_kbps) / 1000 AS d, median(avg_u_kbps) / 1000 AS u
           FROM tiles GROUP BY ALL),
s AS (SELECT *, coalesce(d < 100 OR u < 20, false) AS slow,
             row_number() OVER (PARTITION BY area, network_type ORDER BY year DESC, quarter DESC) AS age FROM q),
r AS (SELECT *, count(*) FILTER (WHERE NOT slow) OVER (PARTITION BY area, network_type ORDER BY age) AS later_fast,
             count(*) FILTER (WHERE NOT slow) OVER (PARTITION BY area, network_type ORDER BY age DESC) AS run FROM s),
longest AS (SELECT area, network_type, max(n) AS n
            FROM (SELECT area, network_type, run, count(*) FILTER (WHERE slow) AS n FROM r GROUP BY ALL) GROUP BY ALL)
SELECT r.area, r.network_type, count(*) AS quarters, count(*) FILTER (WHERE slow) AS slow_quarters,
       any_value(n) AS longest_slow_run, count(*) FILTER (WHERE later_fast = 0) AS current_slow_run,
       arg_max(year, age) FILTER (WHERE later_fast = 0) AS slow_since_year,
       arg_max(quarter, age) FILTER (WHERE later_fast = 0) AS slow_since_quarter,
       max(year) FILTER (WHERE age = 1) AS latest_year, max(quarter) FILTER (WHERE age = 1) AS latest_quarter,
       max(d) FILTER (WHERE age = 1) AS latest_down_mbps, max(u) FILTER (WHERE age = 1) AS latest_up_mbps
FROM r JOIN longest l ON r.area = l.area AND r.network_type = l.network_type
GROUP BY r.area, r.network_type
"""
