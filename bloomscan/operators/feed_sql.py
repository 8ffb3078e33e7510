"""DuckDB SQL stating what the feed and region jobs return, used to test them."""

from __future__ import annotations

from bloomscan.operators.clean_sql import STORE_ROWS_SQL

_NUMBER = "[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?"
_INSTANT = "\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _decimal(x: str) -> str:
    t = f"replace({_strip(x)}, ',', '.')"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"


CITIZEN_REPORT_LATEST_SQL = f"""
SELECT id, reported_at, level, status, upkeep, description, latitude, longitude, fetched_at FROM (
  SELECT service_request_id AS id,
    CASE WHEN regexp_full_match({_strip('requested_datetime')}, '{_INSTANT}')
         THEN timezone('UTC', TRY_CAST({_strip('requested_datetime')} AS TIMESTAMPTZ)) END AS reported_at,
    CASE WHEN NOT map_contains(attributes, 'algae_level') THEN 0
         WHEN attributes['algae_level'] IN ('0', '1', '2', '3') THEN CAST(attributes['algae_level'] AS INTEGER)
    END AS level,
    status, agency_responsible AS upkeep, description,
    {_decimal('lat')} AS latitude, {_decimal('long')} AS longitude,
    timezone('UTC', fetched_at) AS fetched_at,
    row_number() OVER (PARTITION BY service_request_id ORDER BY fetched_at DESC) AS rn
  FROM citizen_reports
) WHERE rn = 1
"""

# The merged feed without its ids (stored ids are assigned at load time).
UNIFIED_FEED_WITHOUT_IDS_SQL = f"""
SELECT 'citizen' AS source, '' AS location, '' AS operator, CAST(NULL AS INTEGER) AS region_id,
       reported_at AS date_time, level, status AS txt, '' AS tracking, upkeep, description, latitude, longitude
FROM ({CITIZEN_REPORT_LATEST_SQL}) c
UNION ALL
SELECT 'official', s.location, s.operator, r.region_id, CAST(s.date AS TIMESTAMP), s.level, s.txt, s.tracking,
       s.upkeep, s.description, s.latitude, s.longitude
FROM ({STORE_ROWS_SQL}) s LEFT JOIN regions r ON r.region = s.operator
"""

REGION_DAY_LOOKUP_SQL = f"""
SELECT q.request_id, q.province, q.date, s.location, s.level, s.txt, s.description, s.latitude, s.longitude
FROM region_requests q
JOIN regions r ON r.region_id = q.province AND r.region IS NOT NULL
JOIN ({STORE_ROWS_SQL}) s ON s.operator = r.region AND s.date = q.date
"""

DAILY_COUNTS_SQL = f"""
SELECT CAST(date_time AS DATE) AS day, count(*) AS n
FROM ({UNIFIED_FEED_WITHOUT_IDS_SQL}) f
WHERE date_time IS NOT NULL GROUP BY 1
"""

DAY_STATUS_SQL = f"""
WITH d AS ({DAILY_COUNTS_SQL}), s AS ({STORE_ROWS_SQL})
SELECT q.request_id, (SELECT max(day) FROM d) AS latest_day,
  coalesce((SELECT n FROM d WHERE d.day = q.date), 0) AS national,
  coalesce((SELECT count(*) FROM s JOIN regions r ON r.region = s.operator
            WHERE r.region_id = q.province AND s.date = q.date), 0) AS regional
FROM region_requests q
"""

CITIZEN_DAILY_COUNTS_SQL = f"""
SELECT CAST(reported_at AS DATE) AS day, count(*) AS n
FROM ({CITIZEN_REPORT_LATEST_SQL}) c WHERE reported_at IS NOT NULL GROUP BY 1
"""

FEED_SAMPLE_SQL = f"""
SELECT * FROM ({CITIZEN_REPORT_LATEST_SQL}) c ORDER BY id LIMIT 101
"""
