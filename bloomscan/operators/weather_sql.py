"""DuckDB SQL stating what the weather jobs return, used to test them."""

from __future__ import annotations

from bloomscan.operators.clean_sql import INGEST_OBSERVATIONS_SQL
from bloomscan.operators.hotspots_sql import NEAREST_HOTSPOT_SQL, SITE_HISTORY_SQL


def _no_nan(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


WEATHER_DAILY_SQL = f"""
WITH counted AS (
  SELECT * FROM weather_responses
  WHERE daily IS NOT NULL AND daily.time IS NOT NULL AND daily.temperature_2m_mean IS NOT NULL
    AND daily.temperature_2m_max IS NOT NULL AND daily.precipitation_sum IS NOT NULL
    AND daily.wind_speed_10m_mean IS NOT NULL
), rows AS (
  SELECT response_id, cell_lat, cell_lon, fetched_at,
    TRY_CAST(daily.time[i] AS DATE) AS day,
    {_no_nan('daily.temperature_2m_mean[i]')} AS temp_mean,
    {_no_nan('daily.temperature_2m_max[i]')} AS temp_max,
    {_no_nan('daily.precipitation_sum[i]')} AS precip,
    {_no_nan('daily.wind_speed_10m_mean[i]')} AS wind
  FROM (SELECT *, generate_subscripts(daily.time, 1) AS i FROM counted)
)
SELECT cell_lat, cell_lon, day, temp_mean, temp_max, precip, wind FROM (
  SELECT *, row_number() OVER (PARTITION BY cell_lat, cell_lon, day ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM rows WHERE day IS NOT NULL
) WHERE rn = 1
"""

_KEYED_CLEAN = f"""
SELECT *, floor(lat / 0.5) * 0.5 AS cell_lat, floor(lon / 0.5) * 0.5 AS cell_lon
FROM ({INGEST_OBSERVATIONS_SQL}) c
"""

ENRICH_OBSERVATIONS_SQL = f"""
WITH ck AS ({_KEYED_CLEAN}), w AS ({WEATHER_DAILY_SQL}),
keys AS (SELECT DISTINCT cell_lat, cell_lon, obs_date FROM ck),
m AS (
  SELECT k.cell_lat, k.cell_lon, k.obs_date, avg(w.temp_mean) AS temp_7d,
         coalesce(sum(w.precip), 0) AS precip_7d, avg(w.wind) AS wind_7d
  FROM keys k JOIN w ON w.cell_lat = k.cell_lat AND w.cell_lon = k.cell_lon
    AND w.day BETWEEN k.obs_date - 6 AND k.obs_date
  GROUP BY k.cell_lat, k.cell_lon, k.obs_date
)
SELECT site, region, obs_date, level, level_text, tracking, upkeep, notes, lat, lon, year, doy, source_file,
       m.temp_7d, m.precip_7d, m.wind_7d
FROM ck LEFT JOIN m USING (cell_lat, cell_lon, obs_date)
"""

WEATHER_DETAIL_SQL = f"""
WITH ck AS ({_KEYED_CLEAN}), w AS ({WEATHER_DAILY_SQL})
SELECT ck.site, ck.obs_date, ck.lat, ck.lon, w.day, w.temp_mean, w.precip, w.wind
FROM ck JOIN w ON w.cell_lat = ck.cell_lat AND w.cell_lon = ck.cell_lon
  AND w.day BETWEEN ck.obs_date - 6 AND ck.obs_date
"""

INGEST_COVERAGE_SQL = f"""
WITH e AS ({ENRICH_OBSERVATIONS_SQL})
SELECT (SELECT count(*) FROM raw_observations) AS raw_rows,
       (SELECT count(*) FROM e) AS kept_rows,
       (SELECT count(*) FROM raw_observations) - (SELECT count(*) FROM e) AS rejected_rows,
       count(*) FILTER (WHERE temp_7d IS NOT NULL) AS weather_rows,
       count(*) FILTER (WHERE temp_7d IS NOT NULL AND precip_7d IS NOT NULL AND wind_7d IS NOT NULL) AS full_weather_rows,
       count(*) FILTER (WHERE temp_7d IS NULL AND precip_7d IS NULL AND wind_7d IS NULL) AS no_weather_rows
FROM e
"""

EVENT_WEATHER_SQL = f"""
WITH w AS ({WEATHER_DAILY_SQL}),
c AS (
  SELECT click_id, chosen_date, floor(lat / 0.5) * 0.5 AS cell_lat, floor(lon / 0.5) * 0.5 AS cell_lon
  FROM map_clicks WHERE kind = 'hotspot' AND chosen_date IS NOT NULL
),
s AS (SELECT c.*, CAST(n AS INTEGER) AS day_no, CAST(c.chosen_date - 30 + CAST(n AS INTEGER) AS DATE) AS day
      FROM c CROSS JOIN range(36) t(n))
SELECT s.click_id, s.day_no, s.day, w.temp_max
FROM s LEFT JOIN w ON w.cell_lat = s.cell_lat AND w.cell_lon = s.cell_lon AND w.day = s.day
"""

WATER_TEMPERATURE_SQL = f"""
WITH RECURSIVE ew AS ({EVENT_WEATHER_SQL}),
r AS (
  SELECT click_id, day_no, day, temp_max AS air, 0.9 * (temp_max - 4.0) + 0.1 * (temp_max - 3.5) AS water
  FROM ew WHERE day_no = 0
  UNION ALL
  SELECT e.click_id, e.day_no, e.day, e.temp_max, 0.9 * r.water + 0.1 * (e.temp_max - 3.5)
  FROM r JOIN ew e ON e.click_id = r.click_id AND e.day_no = r.day_no + 1
)
SELECT click_id, day_no, day, air, water FROM r
"""

BLOOM_DRIVER_SQL = f"""
SELECT click_id, max(water) FILTER (WHERE day_no <= 30) AS peak_water,
  CASE WHEN max(water) FILTER (WHERE day_no <= 30) > 19 THEN 'warm'
       WHEN max(water) FILTER (WHERE day_no <= 30) <= 19 THEN 'nutrients' END AS driver
FROM ({WATER_TEMPERATURE_SQL}) t GROUP BY click_id
"""

HIGH_SEVERITY_SQL = f"""
SELECT obs_date, doy, temp_7d, level, strftime(obs_date, '%m-%d') AS month_day
FROM ({ENRICH_OBSERVATIONS_SQL}) e WHERE level >= 2
"""

YEAR_LEVEL_COUNTS_SQL = f"""
SELECT year, level,
  CASE level WHEN 0 THEN 'Ei levää/Hyvä' WHEN 1 THEN 'Vähäinen levä' WHEN 2 THEN 'Kohtalainen levä'
             WHEN 3 THEN 'Runsasta levää' ELSE 'Tuntematon riski' END AS label,
  count(*) AS n
FROM ({ENRICH_OBSERVATIONS_SQL}) e GROUP BY year, level
"""

SEASONAL_HISTOGRAM_SQL = f"""
WITH h AS ({HIGH_SEVERITY_SQL}),
b AS (SELECT min(doy) AS lo, max(doy) AS hi FROM h),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE least(CAST(floor((h.doy - b.lo) * 180.0 / (b.hi - b.lo)) AS INTEGER) + 1, 180) END AS bin
  FROM h, b
)
SELECT CAST(i AS INTEGER) AS bin,
       b.lo + (i - 1) * ((b.hi - b.lo) / 180.0) AS bin_lo,
       b.lo + i * ((b.hi - b.lo) / 180.0) AS bin_hi,
       (SELECT count(*) FROM binned WHERE binned.bin = i) AS n
FROM range(1, 181) t(i), b
WHERE b.lo IS NOT NULL
"""

HOTSPOT_DRILLDOWN_SQL = f"""
WITH n AS ({NEAREST_HOTSPOT_SQL}),
h AS (SELECT click_id, count(*) AS history_rows, max(obs_date) AS latest_obs FROM ({SITE_HISTORY_SQL}) x GROUP BY click_id),
d AS ({BLOOM_DRIVER_SQL})
SELECT n.click_id, n.site, n.lat, n.lon, n.risk_score, n.bloom_years, n.focus_max, n.band,
       coalesce(h.history_rows, 0) AS history_rows, h.latest_obs, d.peak_water, d.driver
FROM n LEFT JOIN h ON h.click_id = n.click_id LEFT JOIN d ON d.click_id = n.click_id
"""

WEATHER_FETCH_PLAN_SQL = f"""
WITH asked AS (
  SELECT row_number() OVER () AS row, 'o' AS kind, lat, lon, obs_date - 6 AS first, obs_date AS last FROM ({INGEST_OBSERVATIONS_SQL}) i
  UNION ALL
  SELECT click_id, 'c', lat, lon, chosen_date - 30, chosen_date + 5 FROM map_clicks WHERE kind = 'hotspot' AND chosen_date IS NOT NULL
), needed AS (
  SELECT row, kind, floor(lat / 0.5) * 0.5 AS cell_lat, floor(lon / 0.5) * 0.5 AS cell_lon, CAST(first + CAST(i AS INTEGER) AS DATE) AS day
  FROM asked, range(0, 36) t(i) WHERE i <= last - first
), missing AS (
  SELECT * FROM needed ANTI JOIN ({WEATHER_DAILY_SQL}) w USING (cell_lat, cell_lon, day)
)
SELECT cell_lat, cell_lon, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT day) AS missing_days,
       min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT CASE WHEN kind = 'o' THEN row END) AS observations,
       count(DISTINCT CASE WHEN kind = 'c' THEN row END) AS clicks
FROM missing GROUP BY ALL
"""
