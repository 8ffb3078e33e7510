"""Points in map areas, against a ray from every point through every edge."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bloomscan.operators import boundaries as BD
from bloomscan.operators.areas import areas_of_points
from bloomscan.plans import jobs
from bloomscan.sources.tables import read_table


def holds(polygons, lat, lon):
    for rings in polygons:
        crossed = 0
        for ring in rings:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
                if (y1 > lat) != (y2 > lat) and x1 + (lat - y1) * (x2 - x1) / (y2 - y1) > lon:
                    crossed += 1
        if crossed % 2:
            return True
    return False


def star(rng, x, y, radius, corners, closed=True):
    turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(corners))
    ring = [[x + math.cos(t) * radius * rng.uniform(0.4, 1), y + math.sin(t) * radius * rng.uniform(0.4, 1)] for t in turns]
    return ring + ring[:1] if closed else ring


@pytest.fixture(scope="module")
def areas():
    rng = random.Random(8)
    box = [[25.0, 61.0], [26.0, 61.0], [26.0, 62.0], [25.0, 62.0], [25.0, 61.0]]
    hole = [[25.2, 61.2], [25.2, 61.8], [25.8, 61.8], [25.8, 61.2]]
    return [
        (1, [[box, hole]]),
        (2, [[star(rng, 25.5, 61.5, 0.7, 40)], [star(rng, 27.0, 61.0, 0.3, 5, closed=False)]]),
        (3, [[star(rng, 26, 61.5, 1.4, 300), star(rng, 26, 61.5, 0.4, 9)[::-1]]]),
        (4, [[[[25.31, 61.31], [25.34, 61.31], [25.32, 61.33]]]]), (5, None), (6, []), (7, [[box[:2]]]), (8, [[box, box]]),
    ]


def test_equals_a_ray_through_every_edge(spark, areas):
    rng = random.Random(9)
    points = [(rng.uniform(60, 63), rng.uniform(24, 28)) for _ in range(1500)]
    points += [(61 + k / 10 + 1e-7, 25 + k / 7) for k in range(10)] + [(rng.uniform(61.3, 61.34), rng.uniform(25.3, 25.35)) for _ in range(40)]
    table = spark.createDataFrame(areas, f"feature_no int, polygons {BD.POLYGONS}")
    frame = spark.createDataFrame(points * 2, "lat double, lon double")
    got = {(r.lat, r.lon, r.feature_no) for r in areas_of_points(frame, table).collect()}
    want = {(lat, lon, n) for lat, lon in points for n, polygons in areas if polygons and holds(polygons, lat, lon)}
    assert got == want
    assert {n for _, _, n in got} == {1, 2, 3, 4}


def test_counts_of_all_items(spark, odd_dir):
    shapes = [(r.feature_no, r.name, r.polygons) for r in BD.scan_boundaries(read_table(spark, odd_dir, "boundaries")).collect() if r.polygons]
    want = Counter()
    official = [(r.date, r.latitude, r.longitude, r.level, 1) for r in jobs.load_observation_store(spark, odd_dir).collect()]
    citizen = [
        (r.day, r.latitude, r.longitude, r.level, 0)
        for r in jobs.citizen_report_latest(spark, odd_dir).withColumn("day", F.to_date("reported_at")).collect()
    ]
    cache = {}
    for day, lat, lon, level, kind in official + citizen:
        if None in (day, lat, lon):
            continue
        if (lat, lon) not in cache:
            cache[lat, lon] = [(n, name) for n, name, polygons in shapes if holds(polygons, lat, lon)] or [(None, None)]
        for area in cache[lat, lon]:
            want[(*area, day, kind)] += 1
            want[(*area, day, 2)] += (level or 0) >= 2
    got = Counter()
    for r in jobs.area_day_counts(spark, odd_dir).collect():
        got.update({(r.feature_no, r.name, r.day, k): n for k, n in enumerate((r.citizen, r.official, r.high))})
    assert {k: n for k, n in got.items() if n} == {k: n for k, n in want.items() if n}
    assert len({k[0] for k in want}) > 3
