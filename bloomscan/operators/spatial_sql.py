"""DuckDB SQL stating what the radius and local-report jobs return (brute force)."""

from __future__ import annotations

from bloomscan.operators.clean_sql import INGEST_OBSERVATIONS_SQL


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(sin((radians({lat2}) - radians({lat1})) / 2) * sin((radians({lat2}) - radians({lat1})) / 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * (sin((radians({lon2}) - radians({lon1})) / 2) * sin((radians({lon2}) - radians({lon1})) / 2)))"
    )
    return f"(2 * 6371.0 * asin(sqrt(least({a}, 1.0))))"


RADIUS_JOIN_SQL = f"""
SELECT click_id, site, obs_date, level, notes, lat, lon, dist_km FROM (
  SELECT k.click_id, c.site, c.obs_date, c.level, c.notes, c.lat, c.lon,
         {haversine_sql('k.lat', 'k.lon', 'c.lat', 'c.lon')} AS dist_km
  FROM (SELECT click_id, lat, lon FROM map_clicks WHERE kind = 'local') k
  CROSS JOIN ({INGEST_OBSERVATIONS_SQL}) c
) WHERE dist_km <= 10
"""

NEAREST_SITE_NAME_SQL = f"""
SELECT click_id,
  regexp_replace(regexp_replace(site, '\\s*\\([\\d.]+\\)', '', 'g'), '^\\s+|\\s+$', '', 'g') AS name,
  dist_km
FROM (
  SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY dist_km, site NULLS LAST) AS rn
  FROM ({RADIUS_JOIN_SQL}) p
) WHERE rn = 1
"""

# The parts of the local history that are fixed: positions and their dates.
LOCAL_HISTORY_DATES_SQL = f"""
SELECT click_id, CAST(rn AS INTEGER) AS rank, obs_date FROM (
  SELECT click_id, obs_date, row_number() OVER (PARTITION BY click_id ORDER BY obs_date DESC) AS rn
  FROM ({RADIUS_JOIN_SQL}) p
) WHERE rn <= 10
"""

LOCAL_SUMMARY_COUNTS_SQL = f"""
SELECT click_id, count(*) AS rows, max(obs_date) AS latest_date FROM ({RADIUS_JOIN_SQL}) p GROUP BY click_id
"""

LOCAL_HISTORY_SQL = f"""
SELECT click_id, CAST(rn AS INTEGER) AS rank, obs_date, level FROM (
  SELECT click_id, obs_date, level,
         row_number() OVER (PARTITION BY click_id ORDER BY obs_date DESC, level DESC NULLS LAST) AS rn
  FROM ({RADIUS_JOIN_SQL}) p
) WHERE rn <= 10
"""
