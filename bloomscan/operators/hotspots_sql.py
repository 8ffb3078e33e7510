"""DuckDB SQL stating what the hotspot jobs return, used to test them."""

from __future__ import annotations

from bloomscan.operators.clean_sql import level_sql, lenient_sql, obs_date_sql

_TAGGED = "(?:^|/)(havainto|Havainto)(2[1-5])\\.csv$"

YEAR_TAGGED_OBSERVATIONS_SQL = f"""
WITH files AS (
  SELECT DISTINCT source_file,
    regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS folder,
    regexp_extract(source_file, '{_TAGGED}', 2) AS yy,
    regexp_extract(source_file, '{_TAGGED}', 1) = 'havainto' AS is_lower
  FROM raw_observations WHERE regexp_matches(source_file, '{_TAGGED}')
), keep AS (
  SELECT source_file, yy FROM files f
  WHERE is_lower OR NOT EXISTS (
    SELECT 1 FROM files g WHERE g.folder = f.folder AND g.yy = f.yy AND g.is_lower)
), parsed AS (
  SELECT r.source_file, r.site, r.region, {obs_date_sql('r.obs_date')} AS obs_date,
         {level_sql('r.level')} AS level,
         {lenient_sql('r.coords', 1)} AS lat, {lenient_sql('r.coords', 2)} AS lon,
         CAST(k.yy AS INTEGER) AS yy
  FROM raw_observations r JOIN keep k ON r.source_file = k.source_file
)
SELECT source_file, site, region, obs_date, level, lat, lon,
       CAST(coalesce(year(obs_date), 2000 + yy) AS INTEGER) AS year
FROM parsed WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

YEARLY_MAX_SQL = f"""
SELECT site, lat, lon, year, max(level) AS max_level
FROM ({YEAR_TAGGED_OBSERVATIONS_SQL}) t
WHERE site IS NOT NULL
GROUP BY site, lat, lon, year
HAVING max(level) IS NOT NULL
"""

SITE_YEAR_PIVOT_SQL = f"""
SELECT site, lat, lon,
  coalesce(max(CASE WHEN year = 2021 THEN max_level END), 0) AS y2021,
  coalesce(max(CASE WHEN year = 2022 THEN max_level END), 0) AS y2022,
  coalesce(max(CASE WHEN year = 2023 THEN max_level END), 0) AS y2023,
  coalesce(max(CASE WHEN year = 2024 THEN max_level END), 0) AS y2024,
  coalesce(max(CASE WHEN year = 2025 THEN max_level END), 0) AS y2025
FROM ({YEARLY_MAX_SQL}) m GROUP BY site, lat, lon
"""

SITE_RISK_SQL = f"""
SELECT site, lat, lon,
  CAST(sum(max_level) AS INTEGER) AS risk_score,
  CAST(count(*) FILTER (WHERE max_level > 0) AS INTEGER) AS bloom_years,
  coalesce(max(CASE WHEN year = 2025 THEN max_level END), 0) AS focus_max,
  coalesce(max(CASE WHEN year BETWEEN 2021 AND 2025 THEN max_level END), 0) AS peak_recent
FROM ({YEARLY_MAX_SQL}) m GROUP BY site, lat, lon
"""

HOTSPOT_MAP_SQL = f"""
SELECT site, lat, lon, risk_score, bloom_years, focus_max,
  CASE WHEN risk_score >= 12 THEN '#8B0000' WHEN risk_score >= 8 THEN 'red'
       WHEN risk_score >= 4 THEN 'orange' ELSE '#FCFC07' END AS band
FROM ({SITE_RISK_SQL}) r
WHERE risk_score >= 4 OR peak_recent >= 3
"""

NEAREST_HOTSPOT_SQL = f"""
WITH h AS ({HOTSPOT_MAP_SQL}),
c AS (SELECT click_id, lat AS c_lat, lon AS c_lon FROM map_clicks WHERE kind = 'hotspot'),
d AS (
  SELECT c.click_id, h.*, (h.lat - c.c_lat) * (h.lat - c.c_lat) + (h.lon - c.c_lon) * (h.lon - c.c_lon) AS dist2
  FROM c, h
)
SELECT click_id, site, lat, lon, risk_score, bloom_years, focus_max, band, dist2
FROM (SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY dist2, site, lat, lon) AS rn FROM d)
WHERE rn = 1
"""

SITE_HISTORY_SQL = f"""
WITH n AS ({NEAREST_HOTSPOT_SQL}),
e AS (SELECT DISTINCT site, obs_date, level FROM ({YEAR_TAGGED_OBSERVATIONS_SQL}) t WHERE obs_date IS NOT NULL)
SELECT n.click_id, n.site, e.obs_date, e.level,
  CAST(row_number() OVER (PARTITION BY n.click_id ORDER BY e.obs_date DESC, e.level DESC NULLS LAST) AS INTEGER) AS rank
FROM n JOIN e ON e.site = n.site
"""
