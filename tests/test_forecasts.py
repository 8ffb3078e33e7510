"""Contents of the forecasts: recomputed from the model, the typical weather and earlier years alone."""

from __future__ import annotations

import functools

import numpy as np
import pytest
from pyspark.sql import functions as F

from bloomscan.operators import features as FE
from bloomscan.operators import model as MD
from bloomscan.operators import weather as WE
from bloomscan.plans import jobs, workspace
from bloomscan.plans.backtest import forecast_season, season_accuracy, split_season
from bloomscan.sources.tables import read_table

LABELS = ["Ei levää/Hyvä", "Vähäinen levä", "Kohtalainen levä", "Runsasta levää"]


def predicted(ws, lat, lon, weather, day):
    """Level and probabilities by level, from the fitted trees."""
    doy = day.timetuple().tm_yday
    angle = 2 * np.pi * doy / 365
    model, mapping = ws.model()
    features = [lat, lon, *weather, np.sin(angle), np.cos(angle), day.year]
    chances = dict.fromkeys(range(4), 0.0)
    for (level, index), in zip(mapping):
        chances[level] = float(model.probabilities(np.array([features], float))[0, index])
    return max(chances, key=lambda lv: (chances[lv], -lv)), [chances[lv] for lv in range(4)]


def test_point_forecasts_and_cards(spark, odd_dir):
    ws = workspace.workspace_for(spark, odd_dir)
    requests = {r.request_id: r for r in jobs.validate_requests(spark, odd_dir).collect()}
    typical = {r.request_id: r for r in jobs.typical_weather(spark, odd_dir).collect()}
    rows = jobs.point_forecast(spark, odd_dir).collect()
    assert len(rows) == len(requests) and {r.error is None for r in rows} == {True, False}
    for r in rows:
        request, usual = requests[r.request_id], typical.get(r.request_id)
        assert r.error == (request.error or usual.error) and (r.name, r.target_date) == (request.name, request.target_date)
        if r.error:
            assert {r.temp_7d, r.precip_7d, r.wind_7d, r.pred_level, r.label, r.p0, r.p3} == {None}
            continue
        weather = [r.temp_7d, r.precip_7d, r.wind_7d]
        assert weather == [usual.temp_7d, usual.precip_7d, usual.wind_7d]
        level, chances = predicted(ws, request.lat, request.lon, weather, r.target_date)
        assert (r.pred_level, r.label) == (level, LABELS[level])
        assert [r.p0, r.p1, r.p2, r.p3] == pytest.approx(chances, abs=1e-9)
    cards = {r.request_id: r for r in jobs.forecast_cards(spark, odd_dir).collect()}
    assert set(cards) == set(requests)


def test_scenario_forecast_is_the_top_of_the_whole_grid(spark, tiny_dir):
    ws = workspace.workspace_for(spark, tiny_dir)
    scores = []
    for r in jobs.scenario_grid(spark, tiny_dir).collect():
        level, chances = predicted(ws, r.lat, r.lon, [r.temp_7d, r.precip_7d, r.wind_7d], r.date)
        scores.append(level + chances[level])
    top = jobs.scenario_forecast(spark, tiny_dir).orderBy("rank").collect()
    assert [r.score for r in top] == pytest.approx(sorted(scores, reverse=True)[:10], abs=1e-9)


def test_the_season_is_forecast_without_its_own_weather(spark, tiny_dir):
    training = workspace.workspace_for(spark, tiny_dir).training()
    fit = functools.partial(MD.fit_model, rounds=5)
    history, season = split_season(training)
    assert history.agg(F.max(F.year("obs_date"))).first()[0] < season.agg(F.min(F.year("obs_date"))).first()[0]
    got = forecast_season(training, fit)
    assert got.count() == season.count()
    other = history.unionByName(season.withColumns({c: F.lit(99.0) for c in FE.WEATHER} | {"features": F.array(*[F.lit(9.0)] * 8)}))
    columns = ["lat", "lon", "obs_date", "label", "error", "used_fallback", "pred_level", "usual"]
    assert sorted(map(repr, got.select(columns).collect())) == sorted(map(repr, forecast_season(other, fit).select(columns).collect()))
    rows = got.collect()
    for r in season_accuracy(got).collect():
        month = [x for x in rows if x.month == r.month]
        made = [x for x in month if x.error is None]
        assert (r.rows, r.no_forecast) == (len(month), len(month) - len(made))
        assert r.fallback == sum(x.used_fallback for x in made)
        assert r.accuracy == pytest.approx(sum(x.label == x.pred_level for x in made) / len(made))


def test_a_first_season_has_no_forecast(spark, tiny_dir):
    _, season = split_season(workspace.workspace_for(spark, tiny_dir).training())
    for r in season_accuracy(forecast_season(season)).collect():
        assert r.no_forecast == r.rows and r.accuracy is None and r.base_share is None
    assert season_accuracy(forecast_season(season.limit(0))).count() == 0


def test_nothing_is_left_to_fetch_once_all_listed_months_have_landed(spark, tiny_dir):
    obs, clicks = jobs.ingest_observations(spark, tiny_dir), read_table(spark, tiny_dir, "map_clicks")
    daily = jobs.weather_daily(spark, tiny_dir).where(F.month("day") != 7)
    plan = WE.weather_fetch_plan(obs, clicks, daily)
    assert plan.count() > 0
    months = plan.select("cell_lat", "cell_lon", F.explode(F.sequence("month", F.last_day("month"))).alias("day"))
    landed = daily.unionByName(months, allowMissingColumns=True)
    assert WE.weather_fetch_plan(obs, clicks, landed).count() == 0
