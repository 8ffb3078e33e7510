"""DuckDB SQL stating what the forecast-feature jobs return, used to test them."""

from __future__ import annotations

from bloomscan.operators.weather_sql import ENRICH_OBSERVATIONS_SQL


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def request_date_sql(text: str) -> str:
    t = _strip(text)
    dmy = "(\\d{1,2})\\.(\\d{1,2})\\.(\\d{4})"
    return f"""(CASE
      WHEN regexp_full_match({t}, '{dmy}')
        THEN TRY_CAST(printf('%04d-%02d-%02d',
               CAST(regexp_extract({t}, '{dmy}', 3) AS INTEGER),
               CAST(regexp_extract({t}, '{dmy}', 2) AS INTEGER),
               CAST(regexp_extract({t}, '{dmy}', 1) AS INTEGER)) AS DATE)
      WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({t} AS DATE)
    END)"""


VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, target_date, lat, lon, name,
  CASE WHEN lat IS NULL OR lon IS NULL OR name IS NULL OR {_strip('name')} = '' THEN 'invalid request'
       WHEN target_date IS NULL THEN 'bad date' END AS error
FROM (SELECT *, {request_date_sql('date')} AS target_date FROM forecast_requests)
"""

TRAINING_ROWS_SQL = f"""
SELECT *, month(obs_date) AS month FROM ({ENRICH_OBSERVATIONS_SQL}) e
WHERE temp_7d IS NOT NULL AND precip_7d IS NOT NULL AND wind_7d IS NOT NULL
"""

DISTINCT_SITES_SQL = f"""
SELECT lat, lon, count(*) AS rows FROM ({TRAINING_ROWS_SQL}) t GROUP BY lat, lon
"""

ENCODE_LABELS_SQL = f"""
SELECT level, CAST(row_number() OVER (ORDER BY level) - 1 AS INTEGER) AS class_index, rows
FROM (SELECT level, count(*) AS rows FROM ({TRAINING_ROWS_SQL}) t GROUP BY level)
"""

MONTHLY_CLIMATOLOGY_SQL = f"""
SELECT CAST(month AS INTEGER) AS month, count(*) AS rows, avg(temp_7d) AS temp_7d,
       avg(precip_7d) AS precip_7d, avg(wind_7d) AS wind_7d
FROM ({TRAINING_ROWS_SQL}) t GROUP BY month
"""

KNN_SITES_SQL = f"""
SELECT request_id, CAST(rn AS INTEGER) AS rank, lat, lon, dist FROM (
  SELECT q.request_id, s.lat, s.lon,
         sqrt((s.lat - q.lat) * (s.lat - q.lat) + (s.lon - q.lon) * (s.lon - q.lon)) AS dist,
         row_number() OVER (PARTITION BY q.request_id ORDER BY
           sqrt((s.lat - q.lat) * (s.lat - q.lat) + (s.lon - q.lon) * (s.lon - q.lon)), s.lat, s.lon) AS rn
  FROM ({VALIDATE_REQUESTS_SQL}) q CROSS JOIN ({DISTINCT_SITES_SQL}) s
  WHERE q.error IS NULL
) WHERE rn <= 5
"""

NEIGHBOUR_OBSERVATIONS_SQL = f"""
SELECT k.request_id, t.lat, t.lon, t.obs_date, t.temp_7d, t.precip_7d, t.wind_7d
FROM ({KNN_SITES_SQL}) k
JOIN ({VALIDATE_REQUESTS_SQL}) q ON q.request_id = k.request_id
JOIN ({TRAINING_ROWS_SQL}) t ON t.lat = k.lat AND t.lon = k.lon AND t.month = month(q.target_date)
"""

TYPICAL_WEATHER_SQL = f"""
WITH q AS (SELECT request_id, CAST(month(target_date) AS INTEGER) AS month
           FROM ({VALIDATE_REQUESTS_SQL}) v WHERE error IS NULL),
n AS (SELECT request_id, count(*) AS n_local, avg(temp_7d) AS t, avg(precip_7d) AS p, avg(wind_7d) AS w
      FROM ({NEIGHBOUR_OBSERVATIONS_SQL}) x GROUP BY request_id),
g AS ({MONTHLY_CLIMATOLOGY_SQL}),
s AS (SELECT count(*) AS n_sites FROM ({DISTINCT_SITES_SQL}) d),
j AS (
  SELECT q.request_id, q.month, coalesce(n.n_local, 0) AS n_local, n.t, n.p, n.w,
         g.temp_7d AS gt, g.precip_7d AS gp, g.wind_7d AS gw, g.month IS NOT NULL AS has_month,
         CASE WHEN (SELECT n_sites FROM s) < 5 THEN 'too few sites'
              WHEN coalesce(n.n_local, 0) < 5 AND g.month IS NULL THEN 'no data for month' END AS error
  FROM q LEFT JOIN n ON n.request_id = q.request_id LEFT JOIN g ON g.month = q.month
)
SELECT request_id, month, n_local, n_local < 5 AS used_fallback,
  CASE WHEN error IS NULL THEN CASE WHEN n_local >= 5 THEN t ELSE gt END END AS temp_7d,
  CASE WHEN error IS NULL THEN CASE WHEN n_local >= 5 THEN p ELSE gp END END AS precip_7d,
  CASE WHEN error IS NULL THEN CASE WHEN n_local >= 5 THEN w ELSE gw END END AS wind_7d,
  error
FROM j
"""

SCENARIO_WEATHER_SQL = f"""
SELECT month, temp_7d * 1.02 AS temp_7d, precip_7d * 1.2 AS precip_7d, wind_7d * 1.0 AS wind_7d
FROM ({MONTHLY_CLIMATOLOGY_SQL}) g
"""

SCENARIO_GRID_SQL = f"""
WITH g AS (
  SELECT s.lat, s.lon, CAST(m AS INTEGER) AS month, make_date(2026, CAST(m AS INTEGER), 15) AS date
  FROM ({DISTINCT_SITES_SQL}) s CROSS JOIN (SELECT unnest([5, 6, 7, 8, 9]) AS m)
)
SELECT g.lat, g.lon, g.month, g.date, CAST(dayofyear(g.date) AS INTEGER) AS doy,
  sin(2 * pi() * dayofyear(g.date) / 365) AS doy_sin, cos(2 * pi() * dayofyear(g.date) / 365) AS doy_cos,
  2026 AS year,
  coalesce(w.temp_7d, 0.0) AS temp_7d, coalesce(w.precip_7d, 0.0) AS precip_7d,
  coalesce(w.wind_7d, 0.0) AS wind_7d, w.month IS NULL AS weather_imputed,
  'Lat: ' || CAST(round_even(g.lat, 4) AS VARCHAR) || ', Lon: ' || CAST(round_even(g.lon, 4) AS VARCHAR) AS place
FROM g LEFT JOIN ({SCENARIO_WEATHER_SQL}) w ON w.month = g.month
"""

TRAINING_ROWS_OUTPUT_SQL = f"""
SELECT site, obs_date,
  [lat, lon, temp_7d, precip_7d, wind_7d, sin(2 * pi() * doy / 365), cos(2 * pi() * doy / 365),
   CAST(year AS DOUBLE)] AS features,
  level AS label
FROM ({TRAINING_ROWS_SQL}) t
"""

SCAN_BOUNDARIES_SQL = """
SELECT feature_no, properties.name AS name, geometry.type AS geom_type,
  CASE geometry.type
    WHEN 'Polygon' THEN [CAST(json(geometry.coordinates) AS DOUBLE[][][])]
    WHEN 'MultiPolygon' THEN CAST(json(geometry.coordinates) AS DOUBLE[][][][])
  END AS polygons
FROM boundaries
"""
