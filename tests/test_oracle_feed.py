"""Feed, region, spatial and forecast-feature jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from bloomscan.operators import features_sql as FS
from bloomscan.operators import feed_sql as DS
from bloomscan.operators import spatial_sql as SS
from bloomscan.plans import jobs
from tests.conftest import assert_same_rows, duck

CASES = [
    ("citizen_report_latest", DS.CITIZEN_REPORT_LATEST_SQL, None),
    ("region_day_lookup", DS.REGION_DAY_LOOKUP_SQL, None),
    ("daily_counts", DS.DAILY_COUNTS_SQL, None),
    ("feed_sample", DS.FEED_SAMPLE_SQL, None),
    ("day_status", DS.DAY_STATUS_SQL, None),
    ("unified_feed", DS.UNIFIED_FEED_WITHOUT_IDS_SQL,
     ["source", "location", "operator", "region_id", "date_time", "level", "txt", "tracking", "upkeep",
      "description", "latitude", "longitude"]),
    ("radius_join", SS.RADIUS_JOIN_SQL, None),
    ("nearest_site_name", SS.NEAREST_SITE_NAME_SQL, None),
    ("local_history", SS.LOCAL_HISTORY_DATES_SQL, ["click_id", "rank", "obs_date"]),
    ("local_history", SS.LOCAL_HISTORY_SQL, None),
    ("local_summary", SS.LOCAL_SUMMARY_COUNTS_SQL, ["click_id", "rows", "latest_date"]),
    ("validate_requests", FS.VALIDATE_REQUESTS_SQL, None),
    ("distinct_sites", FS.DISTINCT_SITES_SQL, None),
    ("encode_labels", FS.ENCODE_LABELS_SQL, None),
    ("monthly_climatology", FS.MONTHLY_CLIMATOLOGY_SQL, None),
    ("knn_sites", FS.KNN_SITES_SQL, None),
    ("neighbour_observations", FS.NEIGHBOUR_OBSERVATIONS_SQL, None),
    ("typical_weather", FS.TYPICAL_WEATHER_SQL, None),
    ("scenario_weather", FS.SCENARIO_WEATHER_SQL, None),
    ("scenario_grid", FS.SCENARIO_GRID_SQL, None),
    ("training_rows", FS.TRAINING_ROWS_OUTPUT_SQL, None),
    ("scan_boundaries", FS.SCAN_BOUNDARIES_SQL, None),
]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, which, name, sql, cols):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    if cols:
        df = df.select(*cols)
    assert_same_rows(df, duck(data_dir), sql)
