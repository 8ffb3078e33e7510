"""DuckDB SQL stating what the cleaning jobs return, used to test them.

The statements read the landed tables as views named after the tables
(``raw_observations``, ...).  They re-state the rules independently of the
Spark code: same patterns, different engine.
"""

from __future__ import annotations

from bloomscan.functions.coords import LENIENT_DMS, STRICT_DMS


def _q(pattern: str) -> str:
    return pattern.replace("'", "''")


def dms_sql(part: str, pattern: str) -> str:
    """Decimal degrees of a coordinate part by one of the two rules."""
    p = _q(pattern)
    value = (
        f"(TRY_CAST(regexp_extract({part}, '{p}', 1) AS DOUBLE)"
        f" + TRY_CAST(regexp_extract({part}, '{p}', 2) AS DOUBLE) / 60.0"
        f" + TRY_CAST(regexp_extract({part}, '{p}', 3) AS DOUBLE) / 3600.0)"
    )
    return (
        f"(CASE WHEN regexp_matches({part}, '{p}') THEN "
        f"CASE WHEN regexp_extract({part}, '{p}', 4) IN ('S', 's', 'W', 'w') THEN -{value} ELSE {value} END END)"
    )


def strict_sql(coords: str, index: int) -> str:
    return dms_sql(f"string_split(replace({coords}, '\"', ''), ',')[{index}]", STRICT_DMS)


def lenient_sql(coords: str, index: int) -> str:
    return dms_sql(f"replace(string_split({coords}, ',')[{index}], '\"', '')", LENIENT_DMS)


def obs_date_sql(text: str) -> str:
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    iso = "(\\d{4})-(\\d{2})-(\\d{2})( \\d{2}:\\d{2}:\\d{2})?"
    dmy = "(\\d{1,2})\\.(\\d{1,2})\\.(\\d{4})"
    return f"""(CASE
      WHEN regexp_full_match({t}, '{iso}')
           AND (length({t}) = 10 OR try_strptime({t}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
        THEN TRY_CAST(substr({t}, 1, 10) AS DATE)
      WHEN regexp_full_match({t}, '{dmy}')
        THEN TRY_CAST(printf('%04d-%02d-%02d',
               CAST(regexp_extract({t}, '{dmy}', 3) AS INTEGER),
               CAST(regexp_extract({t}, '{dmy}', 2) AS INTEGER),
               CAST(regexp_extract({t}, '{dmy}', 1) AS INTEGER)) AS DATE)
    END)"""


def level_sql(text: str) -> str:
    t = f"regexp_replace({text}, '^[ \\t]+|[ \\t]+$', '', 'g')"
    number = "[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?"
    v = f"(CASE WHEN regexp_full_match({t}, '{number}') THEN TRY_CAST({t} AS DOUBLE) END)"
    return f"(CASE WHEN {v} IN (0, 1, 2, 3) THEN CAST({v} AS INTEGER) END)"


# Every landed row with its parsed date, level and strict coordinates.
PARSED_ROWS_SQL = f"""
SELECT *,
  {obs_date_sql('obs_date')} AS p_date,
  {level_sql('level')} AS p_level,
  {strict_sql('coords', 1)} AS p_lat,
  {strict_sql('coords', 2)} AS p_lon
FROM raw_observations
WHERE regexp_matches(source_file, '(?i)havainto\\d{{2}}\\.csv$')
"""

INGEST_OBSERVATIONS_SQL = f"""
SELECT site, region, p_date AS obs_date, p_level AS level, level_text, tracking, upkeep, notes,
       p_lat AS lat, p_lon AS lon, CAST(year(p_date) AS INTEGER) AS year,
       CAST(dayofyear(p_date) AS INTEGER) AS doy, source_file
FROM ({PARSED_ROWS_SQL}) p
WHERE p_date IS NOT NULL AND p_level IS NOT NULL AND p_lat IS NOT NULL AND p_lon IS NOT NULL
"""

REJECTED_OBSERVATIONS_SQL = f"""
SELECT source_file, site, region, obs_date, level, coords,
       list_sort(list_filter([
         CASE WHEN p_date IS NULL THEN 'bad_date' END,
         CASE WHEN p_level IS NULL THEN 'bad_level' END,
         CASE WHEN p_lat IS NULL OR p_lon IS NULL THEN 'bad_coords' END], lambda x: x IS NOT NULL)) AS reasons
FROM ({PARSED_ROWS_SQL}) p
WHERE p_date IS NULL OR p_level IS NULL OR p_lat IS NULL OR p_lon IS NULL
"""

NORMALIZE_COORDINATES_SQL = f"""
SELECT coords,
  {strict_sql('coords', 1)} AS lat_strict, {strict_sql('coords', 2)} AS lon_strict,
  {lenient_sql('coords', 1)} AS lat_lenient, {lenient_sql('coords', 2)} AS lon_lenient
FROM (SELECT DISTINCT coords FROM raw_observations WHERE coords IS NOT NULL)
"""

LEVEL_LABELS_SQL = f"""
SELECT site, obs_date, level,
  CASE level WHEN 0 THEN 'Ei levää/Hyvä' WHEN 1 THEN 'Vähäinen levä' WHEN 2 THEN 'Kohtalainen levä'
             WHEN 3 THEN 'Runsasta levää' ELSE 'Tuntematon riski' END AS model_label,
  CASE level WHEN 0 THEN 'Ei levää' WHEN 1 THEN 'Vähäinen määrä levää' WHEN 2 THEN 'Runsaasti levää'
             WHEN 3 THEN 'Erittäin runsaasti levää' ELSE 'Tuntematon' END AS report_label
FROM ({INGEST_OBSERVATIONS_SQL}) c
"""

CALENDAR_FEATURES_SQL = f"""
SELECT site, obs_date, year, doy, sin(2 * pi() * doy / 365) AS doy_sin, cos(2 * pi() * doy / 365) AS doy_cos
FROM ({INGEST_OBSERVATIONS_SQL}) c
"""

STORE_ROWS_SQL = f"""
SELECT coalesce(site, '') AS location, coalesce(region, '') AS operator, p_date AS date,
       coalesce(p_level, 0) AS level, coalesce(level_text, '') AS txt, coalesce(tracking, '') AS tracking,
       coalesce(upkeep, '') AS upkeep, coalesce(notes, '') AS description,
       p_lat AS latitude, p_lon AS longitude
FROM ({PARSED_ROWS_SQL}) p
WHERE p_date IS NOT NULL AND p_lat IS NOT NULL AND p_lon IS NOT NULL
"""

REGION_CODES_SQL = f"""
SELECT c.region, r.region_id, r.map_name, count(*) AS rows
FROM ({INGEST_OBSERVATIONS_SQL}) c
LEFT JOIN regions r ON r.region = c.region
GROUP BY c.region, r.region_id, r.map_name
"""

RECENT_WINDOW_SQL = f"""
WITH c AS ({INGEST_OBSERVATIONS_SQL})
SELECT site, region, obs_date, level, notes, lat, lon FROM c
WHERE obs_date BETWEEN (SELECT max(obs_date) FROM c) - INTERVAL 20 DAY AND (SELECT max(obs_date) FROM c)
"""

BLOOM_ONSET_SQL = f"""
SELECT site, year, min(obs_date) AS first_bloom, max(obs_date) AS last_bloom,
       count(DISTINCT obs_date) AS bloom_days, max(level) AS peak_level
FROM ({INGEST_OBSERVATIONS_SQL}) c
WHERE level >= 2 AND site IS NOT NULL
GROUP BY site, year
"""

BULLETIN_STATS_SQL = f"""
WITH c AS ({INGEST_OBSERVATIONS_SQL}),
l AS (SELECT max(obs_date) AS m FROM c),
r AS (SELECT c.* FROM c, l WHERE c.obs_date BETWEEN l.m - 20 AND l.m),
t AS (SELECT count(*) AS rows, count(*) FILTER (WHERE level >= 1) AS algae_rows,
             count(*) FILTER (WHERE level >= 2) AS high_rows FROM r),
g AS (SELECT region, count(*) AS region_high_rows,
             list_sort(list_distinct(list(site) FILTER (WHERE site IS NOT NULL))) AS sites
      FROM r WHERE level >= 2 AND region IS NOT NULL GROUP BY region),
k AS (SELECT CAST(row_number() OVER (ORDER BY region_high_rows DESC, region) AS INTEGER) AS region_rank, *
      FROM g QUALIFY region_rank <= 3)
SELECT CAST(l.m - 20 AS DATE) AS period_start, l.m AS period_end, t.rows, t.algae_rows, t.high_rows,
       k.region_rank, k.region, k.region_high_rows, k.sites
FROM l CROSS JOIN t LEFT JOIN k ON TRUE
"""
