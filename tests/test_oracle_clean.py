"""Cleaning, hotspot and weather jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from bloomscan.operators import clean_sql as CS
from bloomscan.operators import hotspots_sql as HS
from bloomscan.operators import weather_sql as WS
from bloomscan.plans import jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    ("normalize_coordinates", CS.NORMALIZE_COORDINATES_SQL),
    ("ingest_observations", CS.INGEST_OBSERVATIONS_SQL),
    ("rejected_observations", CS.REJECTED_OBSERVATIONS_SQL),
    ("level_labels", CS.LEVEL_LABELS_SQL),
    ("calendar_features", CS.CALENDAR_FEATURES_SQL),
    ("region_codes", CS.REGION_CODES_SQL),
    ("recent_window", CS.RECENT_WINDOW_SQL),
    ("bloom_onset", CS.BLOOM_ONSET_SQL),
    ("bulletin_stats", CS.BULLETIN_STATS_SQL),
    ("year_tagged_observations", HS.YEAR_TAGGED_OBSERVATIONS_SQL),
    ("yearly_max", HS.YEARLY_MAX_SQL),
    ("site_year_pivot", HS.SITE_YEAR_PIVOT_SQL),
    ("site_risk", HS.SITE_RISK_SQL),
    ("hotspot_map", HS.HOTSPOT_MAP_SQL),
    ("nearest_hotspot", HS.NEAREST_HOTSPOT_SQL),
    ("site_history", HS.SITE_HISTORY_SQL),
    ("weather_daily", WS.WEATHER_DAILY_SQL),
    ("enrich_observations", WS.ENRICH_OBSERVATIONS_SQL),
    ("weather_detail", WS.WEATHER_DETAIL_SQL),
    ("weather_fetch_plan", WS.WEATHER_FETCH_PLAN_SQL),
    ("ingest_coverage", WS.INGEST_COVERAGE_SQL),
    ("event_weather", WS.EVENT_WEATHER_SQL),
    ("water_temperature", WS.WATER_TEMPERATURE_SQL),
    ("bloom_driver", WS.BLOOM_DRIVER_SQL),
    ("high_severity", WS.HIGH_SEVERITY_SQL),
    ("year_level_counts", WS.YEAR_LEVEL_COUNTS_SQL),
    ("seasonal_histogram", WS.SEASONAL_HISTOGRAM_SQL),
    ("hotspot_drilldown", WS.HOTSPOT_DRILLDOWN_SQL),
]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), sql)
