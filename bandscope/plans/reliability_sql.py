"""Reference SQL (DuckDB) for the reliability jobs; see :mod:`bandscope.plans.sql_parts`."""

from __future__ import annotations

from bandscope.operators.reliability import LOSS_UNIX, LOSS_WINDOWS, METRICS, REPLY_TIME
from bandscope.plans.speed_sql import LATEST_STATE_TILES_SQL
from bandscope.plans.sql_parts import rnd

_LATENCY_AVG = f"CASE WHEN n > 0 THEN {rnd('list_avg(times)', 2)} END"
_JITTER_STD = rnd("list_aggregate(times, 'stddev_samp')", 2)
_LATENCY_JITTER = f"CASE WHEN n = 1 THEN 0.0 WHEN n > 1 THEN {_JITTER_STD} END"
_PACKET_LOSS = rnd(
    f"coalesce(TRY_CAST(nullif(regexp_extract(ping_output, '{LOSS_WINDOWS}', 1), '') AS DOUBLE), "
    f"TRY_CAST(nullif(regexp_extract(ping_output, '{LOSS_UNIX}', 1), '') AS DOUBLE))",
    2,
)
_DOWNLOAD = f"CASE WHEN down_ok AND down_seconds IS NOT NULL AND down_seconds > 0 THEN {rnd('CAST(down_bytes AS DOUBLE) * 8.0 / down_seconds / 1000000.0', 2)} END"
_UPLOAD = f"CASE WHEN up_ok AND up_seconds IS NOT NULL AND up_seconds > 0 THEN {rnd('CAST(up_bytes AS DOUBLE) * 8.0 / up_seconds / 1000000.0', 2)} END"

_PARSED = f"""
SELECT *, coalesce(len(times), 0) AS n FROM (
  SELECT *, list_transform(regexp_extract_all(ping_output, '{REPLY_TIME}', 1), lambda t: CAST(t AS DOUBLE)) AS times
  FROM probe_logs)
"""

PROBE_PARSE_SQL = f"""
SELECT ts, label, {_LATENCY_AVG} AS latency_avg_ms, {_LATENCY_JITTER} AS latency_jitter_ms, {_PACKET_LOSS} AS packet_loss_pct
FROM ({_PARSED})
"""

TRANSFER_THROUGHPUT_SQL = f"""
SELECT ts, label, {_DOWNLOAD} AS download_mbps, {_UPLOAD} AS upload_mbps FROM probe_logs
"""

SAMPLES_SQL = f"""
SELECT ts, label, {_DOWNLOAD} AS download_mbps, {_UPLOAD} AS upload_mbps,
       {_LATENCY_AVG} AS latency_avg_ms, {_LATENCY_JITTER} AS latency_jitter_ms, {_PACKET_LOSS} AS packet_loss_pct
FROM ({_PARSED})
"""

_STATS = ", ".join(
    f"{rnd(f'avg({m})', 2)} AS {m}_mean, {rnd(f'median({m})', 2)} AS {m}_median, "
    f"{rnd(f'min({m})', 2)} AS {m}_min, {rnd(f'max({m})', 2)} AS {m}_max, {rnd(f'stddev_samp({m})', 2)} AS {m}_std"
    for m in METRICS
)

RELIABILITY_SUMMARY_SQL = f"""
SELECT label, {_STATS}, CAST(count(*) AS BIGINT) AS sample_count,
       {rnd('min(ts)', 2)} AS first_sample_ts, {rnd('max(ts)', 2)} AS last_sample_ts
FROM ({SAMPLES_SQL}) s GROUP BY label
"""

MARKET_OVERLAY_SQL = f"""
WITH own AS (SELECT label, download_mbps_median AS d, upload_mbps_median AS u, latency_avg_ms_median AS l
             FROM ({RELIABILITY_SUMMARY_SQL}) r),
t AS (SELECT DISTINCT * EXCLUDE (state_usps) FROM ({LATEST_STATE_TILES_SQL}) m)
SELECT label, type AS network_type, d AS personal_down_mbps, u AS personal_up_mbps, l AS personal_latency_ms,
       median(avg_d_kbps / 1000) AS market_down_mbps, median(avg_u_kbps / 1000) AS market_up_mbps,
       median(CAST(avg_lat_ms AS DOUBLE)) AS market_latency_ms,
       CASE WHEN d IS NOT NULL THEN 100.0 * count(*) FILTER (WHERE avg_d_kbps / 1000 < d) / count(*) END AS down_ahead_pct,
       CASE WHEN u IS NOT NULL THEN 100.0 * count(*) FILTER (WHERE avg_u_kbps / 1000 < u) / count(*) END AS up_ahead_pct,
       CASE WHEN l IS NOT NULL THEN 100.0 * count(*) FILTER (WHERE avg_lat_ms > l) / count(*) END AS latency_ahead_pct
FROM own, t GROUP BY label, type, d, u, l
"""

INCIDENT_LOG_SQL = f"""
WITH s AS (SELECT label, ts, bool_and(download_mbps IS NULL) AS d, bool_and(upload_mbps IS NULL) AS u,
                  bool_and(latency_avg_ms IS NULL) AS p
           FROM ({SAMPLES_SQL}) r GROUP BY label, ts),
n AS (SELECT *, lead(ts) OVER w AS next_ts, count(*) FILTER (WHERE NOT (d OR u OR p)) OVER w AS run
      FROM s WINDOW w AS (PARTITION BY label ORDER BY ts ROWS UNBOUNDED PRECEDING))
SELECT label, min(ts) AS start_ts, max(ts) AS last_ts, arg_max_null(next_ts, ts) AS recovered_ts,
       arg_max_null(next_ts, ts) - min(ts) AS duration_s, count(*) AS samples, count(*) FILTER (WHERE d) AS download_failures,
       count(*) FILTER (WHERE u) AS upload_failures, count(*) FILTER (WHERE p) AS ping_failures
FROM n WHERE d OR u OR p GROUP BY label, run
"""
