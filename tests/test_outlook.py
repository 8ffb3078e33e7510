"""Season map, climate impact and nutrient sites, recomputed point by point."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bloomscan.operators import features as FE
from bloomscan.operators import outlook
from bloomscan.plans import jobs, training, workspace


def cell(lat, lon):
    return math.floor(lat / 0.5) * 0.5, math.floor(lon / 0.5) * 0.5


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_blooms_in_warm_and_cool_water(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    air = {(r.cell_lat, r.cell_lon, r.day): r.temp_max for r in jobs.weather_daily(spark, data_dir).collect()}
    blooms, names = {}, {}
    for r in jobs.ingest_observations(spark, data_dir).where("level >= 2").collect():
        series = [air.get((*cell(r.lat, r.lon), r.obs_date + dt.timedelta(days=n))) for n in range(-30, 1)]
        water, peak = None, None
        for i, a in enumerate(series):
            if a is None or i and water is None:
                water = None
                continue
            water = 0.9 * (water if i else a - 4) + 0.1 * (a - 3.5)
            peak = water if peak is None else max(peak, water)
        driver = None if peak is None else "warm" if peak > 19 else "nutrients"
        blooms.setdefault((r.lat, r.lon), {})[r.obs_date] = driver
        names.setdefault((r.lat, r.lon), set()).add(r.site)
    got = {(r.lat, r.lon): r for r in jobs.nutrient_sites(spark, data_dir).collect()}
    assert set(got) == set(blooms) and blooms
    for point, found in blooms.items():
        r, drivers = got[point], list(found.values())
        counts = [drivers.count(d) for d in ("warm", "nutrients", None)]
        assert [r.blooms, r.warm, r.nutrients, r.unknown] == [len(drivers), *counts]
        assert r.nutrient_share == (counts[1] / (counts[0] + counts[1]) if counts[0] + counts[1] else None)
        assert r.site in names[point] and (r.site is not None or names[point] == {None})


def test_the_season_map_holds_what_a_request_would_get(spark, tiny_dir):
    ws = workspace.workspace_for(spark, tiny_dir)
    season = jobs.season_risk_map(spark, tiny_dir)
    points = ws.sites().orderBy("lat", "lon").collect()
    assert season.count() == season.select("lat", "lon", "date").distinct().count() == len(points) * 153
    asked = [(i, p.lat, p.lon, dt.date(2026, 5 + i % 5, 1 + 7 * i % 30)) for i, p in enumerate(points[:40])]
    requests = spark.createDataFrame(
        [(*a, None) for a in asked], "request_id long, lat double, lon double, target_date date, error string"
    )
    typical = {r.request_id: r for r in FE.typical_weather(
        requests, FE.knn_sites(requests, ws.sites()), ws.training(), ws.climatology(), len(points)
    ).collect()}
    model, mapping = ws.model()
    got = {(r.lat, r.lon, r.date): r for r in season.collect()}
    for i, *place in asked:
        r, usual = got[tuple(place)], typical[i]
        assert (r.temp_7d, r.precip_7d, r.wind_7d) == pytest.approx((usual.temp_7d, usual.precip_7d, usual.wind_7d))
        assert r.error is None and r.p0 + r.p1 + r.p2 + r.p3 == pytest.approx(1, abs=1e-6)
        chances = [r.p0, r.p1, r.p2, r.p3]
        assert r.pred_level == chances.index(max(chances))
        doy = r.date.timetuple().tm_yday
        angle = 2 * math.pi * doy / 365
        expected = model.probabilities(np.array([[r.lat, r.lon, r.temp_7d, r.precip_7d, r.wind_7d, math.sin(angle), math.cos(angle), 2026]]))
        assert [chances[level] for level, _ in mapping] == pytest.approx([expected[0][index] for _, index in mapping])


def test_months_without_history_have_no_forecast(spark, tiny_dir):
    ws = workspace.workspace_for(spark, tiny_dir)
    july = ws.training().where("month = 7")
    places = spark.createDataFrame([(0, 62.0, 25.0), (1, 10.0, 10.0)], "place_id long, lat double, lon double")
    typical = outlook.typical_season(places, FE.distinct_sites(july), july, FE.monthly_climatology(july))
    assert {(r.month, r.error) for r in typical.collect()} == {(7, None), *((m, FE.NO_MONTH_DATA) for m in (5, 6, 8, 9))}
    season = outlook.season_forecast(typical, *ws.model()).collect()
    assert len(season) == 2 * 153
    assert all((r.p0 is None) == (r.temp_7d is None) == (r.date.month != 7) for r in season)


def test_climate_impact_per_cell_and_month(spark, tiny_dir):
    ws = workspace.workspace_for(spark, tiny_dir)
    scored = training.scores(ws)
    same = outlook.climate_impact(scored, *ws.model(), temp_factor=1, precip_factor=1)
    assert same.where(F.abs("change") > 1e-12).count() == 0
    model, mapping = ws.model()
    groups, rows = {}, scored.collect()
    features = np.array([r.features for r in rows])
    features[:, 2:4] *= 1.02, 1.2
    for r, chances in zip(rows, model.probabilities(features)):
        pair = (r.p1 + 2 * r.p2 + 3 * r.p3, sum(level * chances[index] for level, index in mapping))
        groups.setdefault((*cell(r.lat, r.lon), r.obs_date.month), []).append(pair)
    rows = jobs.climate_impact(spark, tiny_dir).collect()
    assert {(r.cell_lat, r.cell_lon, r.month) for r in rows} == set(groups) and len(rows) == len(groups)
    for r in rows:
        pairs = groups[r.cell_lat, r.cell_lon, r.month]
        now, then = (sum(values) / len(pairs) for values in zip(*pairs))
        assert (r.rows, r.level_now, r.level_scenario, r.change) == (len(pairs), *(pytest.approx(v, abs=1e-6) for v in (now, then, then - now)))
