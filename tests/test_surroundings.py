"""Trends, exceptions and citizen levels, by looking at every observation near every place."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bloomscan.plans import jobs
from bloomscan.sources.tables import read_table


def near(a, b):
    (y1, x1), (y2, x2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h)) <= 10


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return jobs.ingest_observations(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def around(rows):
    by_point = {}
    for r in rows:
        by_point.setdefault((r.lat, r.lon), []).append(r)
    return {p: [r for q, found in by_point.items() if near(p, q) for r in found] for p in by_point}


def test_trend_of_abundant_algae(spark, odd_dir, around):
    got = {(r.lat, r.lon): r for r in jobs.rising_risk(spark, odd_dir).collect()}
    assert set(got) == set(around)
    for point, area in around.items():
        years = sorted({r.obs_date.year for r in area})
        shares = [np.mean([r.level >= 2 for r in area if r.obs_date.year == y]) for y in years]
        r = got[point]
        assert (r.years, r.rows, r.last_year) == (len(years), len(area), years[-1])
        assert r.last_share == pytest.approx(shares[-1])
        assert r.trend is None if len(years) == 1 else r.trend == pytest.approx(np.polyfit(np.array(years) - 2020, shares, 1)[0], abs=1e-9)


def test_latest_level_against_the_season(spark, odd_dir, around):
    got = {(r.lat, r.lon): r for r in jobs.current_situation(spark, odd_dir).collect()}
    assert set(got) == set(around)
    for point, area in around.items():
        own = [r for r in area if (r.lat, r.lon) == point]
        day = max(r.obs_date for r in own)
        now = max(r.level for r in own if r.obs_date == day)
        doy = day.timetuple().tm_yday
        past = [r.level for r in area if r.obs_date.year < day.year and abs(r.obs_date.timetuple().tm_yday - doy) <= 10]
        r = got[point]
        assert (r.latest_date, r.level, r.history_rows) == (day, now, len(past))
        assert r.site in ({x.site for x in own if x.obs_date == day and x.site is not None} or {None})
        if past:
            assert (r.higher_share, r.lower_share) == pytest.approx((np.mean([x > now for x in past]), np.mean([x < now for x in past])))
        else:
            assert r.higher_share is None and r.lower_share is None


def test_levels_stated_by_citizens(spark, odd_dir, rows):
    by_day = {}
    for r in rows:
        by_day.setdefault(r.obs_date, []).append(r)
    landed = read_table(spark, odd_dir, "citizen_reports")
    newest = {}
    for r in landed.select("service_request_id", "fetched_at", F.col("attributes")["algae_level"].alias("level")).collect():
        newest[r[0]] = max(newest.get(r[0], (r[1], r[2])), (r[1], r[2]), key=lambda x: x[0])
    want = Counter()
    for r in jobs.citizen_report_latest(spark, odd_dir).withColumn("day", F.to_date("reported_at")).collect():
        stated = newest[r.id][1]
        if stated in ("0", "1", "2", "3") and None not in (r.day, r.latitude, r.longitude):
            levels = [o.level for o in by_day.get(r.day, []) if near((r.latitude, r.longitude), (o.lat, o.lon))]
            want[int(stated), max(levels, default=None)] += 1
    assert {(r.citizen_level, r.official_level): r.reports for r in jobs.citizen_agreement(spark, odd_dir).collect()} == want
    assert any(official is not None for _, official in want)
