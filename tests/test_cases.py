"""Hand-worked cases for thresholds and rules, on small rows built here.

Site names, dates and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from bloomscan.functions import coords as C
from bloomscan.functions.parsing import observation_date, request_date, severity_level
from bloomscan.operators import boundaries as BD
from bloomscan.operators import features as FE
from bloomscan.operators import feed as FD
from bloomscan.operators import hotspots as HS
from bloomscan.operators import model as MD
from bloomscan.operators import reports as RP
from bloomscan.operators import spatial as SP
from bloomscan.operators import weather as WE


def test_coordinates_strict_and_lenient(spark):
    rows = [
        ("63° 15' 0\" N, 26° 45' 0\" W",),
        ("63°15'0\"N, 26°45'0\"E",),
        ("63 15 0, 26 45 0",),
        ("62.24, 25.68",),
        ("1.2.3, 4.5.6",),
        ("\"60° 45' 12.4\" N, 26° 46' 36.6\" E, 12 m\"",),
        ("63° 15' N",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "c string").select(
        C.strict_lat(F.col("c")).alias("sl"), C.strict_lon(F.col("c")).alias("so"),
        C.lenient_lat(F.col("c")).alias("ll"), C.lenient_lon(F.col("c")).alias("lo"),
    )
    got = [tuple(None if v is None else round(v, 6) for v in r) for r in df.collect()]
    assert got[0] == (63.25, -26.75, 63.25, -26.75)
    assert got[1][:2] == (None, None) and got[1][2] == 63.25
    assert got[2][:2] == (None, None) and got[2][2:] == (63.25, 26.75)
    assert got[3] == (None, None, None, None)
    assert got[4][:2] == (None, None)
    assert got[5][0] == round(60 + 45 / 60 + 12.4 / 3600, 6)
    assert got[6][:2] == (None, None)
    assert got[7] == (None, None, None, None)


def test_dates_and_levels(spark):
    texts = ["2025-07-02", " 2.7.2025 ", "2025-07-02 00:00:00", "31.2.2026", "32.7.2023", "n/a", "", None, "2023-7-5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(observation_date(F.col("t")))
    got = [r[0] for r in df.collect()]
    assert got == [dt.date(2025, 7, 2), dt.date(2025, 7, 2), dt.date(2025, 7, 2), None, None, None, None, None, None]
    req = spark.createDataFrame([("15.7.2026",), ("2026-07-15",), ("31.2.2026",), ("2026-07-15 00:00:00",)], "t string")
    assert [r[0] for r in req.select(request_date(F.col("t"))).collect()] == [
        dt.date(2026, 7, 15), dt.date(2026, 7, 15), None, None,
    ]
    levels = ["2", "2.0", " 3\t", "x", "?", "-", "4", "1.5", "", None]
    lv = spark.createDataFrame([(t,) for t in levels], "t string").select(severity_level(F.col("t")))
    assert [r[0] for r in lv.collect()] == [2, 2, 3, None, None, None, None, None, None, None]


def _maxima(spark, yearly):
    rows = [("Testijärvi", 60.0, 25.0, 2021 + i, m) for i, m in enumerate(yearly)]
    return spark.createDataFrame(rows, "site string, lat double, lon double, year int, max_level int")


@pytest.mark.parametrize(
    "yearly,expected",
    [
        ([1, 1, 1, 1, 0], (4, 4, 0, "orange")),
        ([0, 0, 3, 0, 0], (3, 1, 0, "#FCFC07")),
        ([2, 1, 0, 0, 0], None),
        ([3, 3, 3, 3, 3], (15, 5, 3, "#8B0000")),
        ([2, 2, 2, 2, 0], (8, 4, 0, "red")),
    ],
)
def test_hotspot_rules(spark, yearly, expected):
    rows = HS.hotspots(HS.site_risk(_maxima(spark, yearly))).collect()
    if expected is None:
        assert rows == []
    else:
        r = rows[0]
        assert (r["risk_score"], r["bloom_years"], r["focus_max"], r["band"]) == expected


def test_trailing_weather_window_and_gaps(spark):
    d = dt.date(2025, 7, 20)
    daily = [(60.0, 25.0, d - dt.timedelta(days=6 - i), 10.0 + i, 0.0, 1.0, 2.0) for i in range(7)]
    daily.append((60.0, 25.0, d - dt.timedelta(days=7), 99.0, 0.0, 99.0, 99.0))
    # A second cell with days present but no precipitation values.
    daily += [(61.0, 25.0, d - dt.timedelta(days=i), 5.0, 0.0, None, 1.0) for i in range(3)]
    daily_df = spark.createDataFrame(
        daily, "cell_lat double, cell_lon double, day date, temp_mean double, temp_max double, precip double, wind double"
    )
    obs = spark.createDataFrame(
        [("a", 60.2, 25.3, d), ("b", 61.1, 25.1, d), ("c", 62.1, 25.1, d), ("a", 60.2, 25.3, d)],
        "site string, lat double, lon double, obs_date date",
    )
    got = {(r["site"], r["temp_7d"], r["precip_7d"], r["wind_7d"]) for r in WE.trailing_weather(obs, daily_df).collect()}
    assert got == {("a", 13.0, 7.0, 2.0), ("b", 5.0, 0.0, 1.0), ("c", None, None, None)}
    assert WE.trailing_weather(obs, daily_df).count() == 4


def test_water_temperature_and_driver(spark):
    series = spark.createDataFrame(
        [(1, 0, dt.date(2025, 7, 1), 20.0), (1, 1, dt.date(2025, 7, 2), 20.0), (1, 2, dt.date(2025, 7, 3), 30.0),
         (2, 0, dt.date(2025, 7, 1), 25.0), (2, 1, dt.date(2025, 7, 2), None), (2, 2, dt.date(2025, 7, 3), 25.0)],
        "click_id long, day_no int, day date, temp_max double",
    )
    water = {(r["click_id"], r["day_no"]): r["water"] for r in WE.water_temperature(series).collect()}
    assert water[(1, 0)] == pytest.approx(16.05)
    assert water[(1, 1)] == pytest.approx(16.095)
    assert water[(1, 2)] == pytest.approx(17.1355)
    assert water[(2, 1)] is None and water[(2, 2)] is None
    drv = {r["click_id"]: r["driver"] for r in WE.bloom_driver(WE.water_temperature(series), 2).collect()}
    assert drv[1] == "nutrients"


def test_weather_daily_latest_fetch_wins(spark):
    daily = (["2025-07-01", "2025-07-02"], [10.0, float("nan")], [12.0, 13.0], [1.0, 2.0], [3.0, 4.0])
    newer = (["2025-07-01"], [11.0], [13.0], [None], [3.5])
    partial = (["2025-07-03"], [10.0], None, [1.0], [3.0])
    rows = [
        (1, 60.0, 25.0, dt.datetime(2025, 8, 1), daily),
        (2, 60.0, 25.0, dt.datetime(2025, 8, 2), newer),
        (3, 60.0, 25.0, dt.datetime(2025, 8, 3), partial),
    ]
    schema = (
        "response_id long, cell_lat double, cell_lon double, fetched_at timestamp, daily struct<time: array<string>,"
        " temperature_2m_mean: array<double>, temperature_2m_max: array<double>, precipitation_sum: array<double>,"
        " wind_speed_10m_mean: array<double>>"
    )
    got = {r["day"]: (r["temp_mean"], r["precip"]) for r in WE.weather_daily(spark.createDataFrame(rows, schema)).collect()}
    assert got == {dt.date(2025, 7, 1): (11.0, None), dt.date(2025, 7, 2): (None, 2.0)}


def test_radius_edges_and_brute_force(spark):
    clicks = spark.createDataFrame([(1, 60.0, 25.0), (2, 89.99, 10.0), (3, 61.0, 179.99)], "click_id long, lat double, lon double")
    pts = spark.createDataFrame(
        [("near", 60.089, 25.0), ("far", 60.090, 25.0), ("pole", 89.995, -170.0), ("wrap", 61.0, -179.99)],
        "site string, lat double, lon double",
    )
    got = {(r["click_id"], r["site"]) for r in SP.radius_join(clicks, pts).collect()}
    assert got == {(1, "near"), (2, "pole"), (3, "wrap")}


def test_knn_in_degrees_and_against_brute_force(spark):
    probes = spark.createDataFrame([(1, 60.0, 25.0)], "request_id long, lat double, lon double")
    sites = spark.createDataFrame([(60.1, 25.0), (60.0, 25.15)], "lat double, lon double")
    near = SP.nearest_points(probes, sites, 1, "request_id", ["lat", "lon"]).collect()
    assert (near[0]["lat"], near[0]["lon"]) == (60.1, 25.0)
    # Random points spread wide, probes near and far: equal to a full scan.
    import random

    rnd = random.Random(7)
    pts = [(round(rnd.uniform(59, 70), 4), round(rnd.uniform(19, 32), 4)) for _ in range(300)]
    qs = [(i, rnd.uniform(50, 75), rnd.uniform(0, 40)) for i in range(40)]
    got = SP.nearest_points(
        spark.createDataFrame(qs, "request_id long, lat double, lon double"),
        spark.createDataFrame(pts, "lat double, lon double"), 5, "request_id", ["lat", "lon"],
    ).collect()
    want = {}
    for i, la, lo in qs:
        ranked = sorted(pts, key=lambda p: (((p[0] - la) ** 2 + (p[1] - lo) ** 2) ** 0.5, p[0], p[1]))[:5]
        want[i] = ranked
    got_by = {}
    for r in got:
        got_by.setdefault(r["request_id"], []).append((r["rank"], (r["lat"], r["lon"])))
    assert {i: [p for _, p in sorted(v)] for i, v in got_by.items()} == want


def test_site_name_and_summary(spark):
    pairs = spark.createDataFrame(
        [(1, "Testijärvi (14.731.1.001)", dt.date(2025, 7, 1), 2, None, 60.0, 25.0, 3.0),
         (1, "Toinen ranta", dt.date(2025, 7, 5), 1, "ok", 60.0, 25.0, 5.0)],
        "click_id long, site string, obs_date date, level int, notes string, lat double, lon double, dist_km double",
    )
    assert SP.nearest_site_name(pairs).first()["name"] == "Testijärvi"
    points = SP.point_summaries(pairs, by=("click_id", "lat", "lon", "dist_km"))
    s = SP.local_summary(points).first()
    assert (s["rows"], s["latest_site"], s["latest_label"], s["latest_notes"]) == (2, "Toinen ranta", "Vähäinen määrä levää", "ok")


def test_typical_weather_fallback(spark):
    valid = spark.createDataFrame(
        [(1, dt.date(2026, 7, 1), None), (2, dt.date(2026, 7, 1), None), (3, dt.date(2026, 1, 1), None)],
        "request_id long, target_date date, error string",
    )
    knn = spark.createDataFrame([(1, 60.0, 25.0), (2, 61.0, 25.0), (3, 60.0, 25.0)], "request_id long, lat double, lon double")
    training = spark.createDataFrame(
        [(60.0, 25.0, 7, 20.0, 1.0, 2.0)] * 5 + [(61.0, 25.0, 7, 10.0, 1.0, 2.0)] * 4,
        "lat double, lon double, month int, temp_7d double, precip_7d double, wind_7d double",
    )
    clim = FE.monthly_climatology(training)
    got = {r["request_id"]: r for r in FE.typical_weather(valid, knn, training, clim, n_sites=5).collect()}
    assert (got[1]["used_fallback"], got[1]["temp_7d"]) == (False, 20.0)
    assert got[2]["used_fallback"] and got[2]["temp_7d"] == pytest.approx((5 * 20.0 + 4 * 10.0) / 9)
    assert got[3]["error"] == "no data for month" and got[3]["temp_7d"] is None
    few = FE.typical_weather(valid, knn, training, clim, n_sites=4).collect()
    assert {r["error"] for r in few} == {"too few sites"}


def test_scenario_factors_and_ranking(spark):
    clim = spark.createDataFrame([(7, 9, 20.0, 10.0, 3.0)], "month int, rows long, temp_7d double, precip_7d double, wind_7d double")
    r = FE.scenario_weather(clim).first()
    assert (r["temp_7d"], r["precip_7d"], r["wind_7d"]) == pytest.approx((20.4, 12.0, 3.0))
    scored = spark.createDataFrame(
        [("Lat: 60.0, Lon: 25.0", dt.date(2026, 7, 15), 3, 0.25, 0.2, 0.25, 0.30),
         ("Lat: 61.0, Lon: 25.0", dt.date(2026, 7, 15), 2, 0.0, 0.01, 0.99, 0.0)],
        "place string, date date, pred_level int, p0 double, p1 double, p2 double, p3 double",
    )
    top = MD.top_risk(scored, 10).orderBy("rank").collect()
    assert [t["place"] for t in top] == ["Lat: 60.0, Lon: 25.0", "Lat: 61.0, Lon: 25.0"]
    assert top[0]["score"] == pytest.approx(3.30)


def test_stratified_split_counts(spark):
    rows = [(i, 0) for i in range(100)] + [(100 + i, 1) for i in range(20)]
    df = spark.createDataFrame(rows, "obs_key long, label int")
    split = MD.stratified_split(df)
    counts = {(r["label"], r["split"]): r["n"] for r in split.groupBy("label", "split").agg(F.count("*").alias("n")).collect()}
    assert counts == {(0, "train"): 60, (0, "validation"): 20, (0, "test"): 20,
                      (1, "train"): 12, (1, "validation"): 4, (1, "test"): 4}
    again = {r["obs_key"]: r["split"] for r in MD.stratified_split(df.repartition(3)).collect()}
    assert again == {r["obs_key"]: r["split"] for r in split.collect()}


def test_daily_counts_use_utc_days(spark):
    reports = spark.createDataFrame(
        [("r1", "2025-07-02T01:30:00+03:00", "open", "x", "d", "60,5", "25.1", {"algae_level": "2"}, dt.datetime(2025, 7, 3)),
         ("r1", "2025-07-02T01:30:00+03:00", "closed", "x", "d", "60,5", "25.1", {"algae_level": "unknown"}, dt.datetime(2025, 7, 4)),
         ("r2", None, "open", "x", "d", "", None, {}, dt.datetime(2025, 7, 3))],
        "service_request_id string, requested_datetime string, status string, agency_responsible string,"
        " description string, lat string, long string, attributes map<string,string>, fetched_at timestamp",
    )
    latest = {r["id"]: r for r in FD.citizen_report_latest(reports).collect()}
    assert latest["r1"]["status"] == "closed" and latest["r1"]["level"] is None and latest["r1"]["latitude"] == 60.5
    assert latest["r2"]["level"] == 0 and latest["r2"]["latitude"] is None
    feed = FD.citizen_report_latest(reports).select(F.col("reported_at").alias("date_time"))
    counts = FD.daily_counts(feed).collect()
    assert [(c["day"], c["n"]) for c in counts] == [(dt.date(2025, 7, 1), 1)]


def test_merge_rules_chain_and_concatenate(spark):
    square = "[[[0,0],[1,0],[1,1],[0,0]]]"
    multi = "[[[[2,2],[3,2],[3,3],[2,2]]],[[[4,4],[5,4],[5,5],[4,4]]]]"
    feats = spark.createDataFrame(
        [(0, "Feature", ("A",), ("Polygon", square)), (1, "Feature", ("B",), ("MultiPolygon", multi)),
         (2, "Feature", ("C",), ("Point", "[1,2]")), (3, "Feature", ("D",), None)],
        "feature_no int, type string, properties struct<name:string>, geometry struct<type:string, coordinates:string>",
    )
    scanned = BD.scan_boundaries(feats)
    rules = spark.createDataFrame(
        [(2, "ABC", ["AB", "C"]), (1, "AB", ["B", "A", "Missing"])], "rule_no int, new_name string, areas array<string>"
    )
    got = {r["name"]: r for r in BD.merge_boundaries(scanned, rules).collect()}
    assert set(got) == {"ABC", "D"}
    abc = got["ABC"]
    assert abc["geom_type"] == "MultiPolygon" and len(abc["polygons"]) == 3 and abc["merged"]
    assert abc["original_areas"] == ["AB", "C"]
    assert abc["polygons"][0][0][0] == [2.0, 2.0]
    assert not got["D"]["merged"] and got["D"]["polygons"] is None


def test_histogram_edges(spark):
    one = spark.createDataFrame([(200,), (200,)], "doy int")
    rows = RP.seasonal_histogram(one).collect()
    assert len(rows) == 180 and {r["bin"]: r["n"] for r in rows}[1] == 2
    spread = spark.createDataFrame([(100,), (280,), (190,)], "doy int")
    by_bin = {r["bin"]: r["n"] for r in RP.seasonal_histogram(spread).collect()}
    assert by_bin[1] == 1 and by_bin[180] == 1 and by_bin[91] == 1 and sum(by_bin.values()) == 3


def test_bulletin_top_regions(spark):
    d = dt.date(2025, 7, 31)
    rows = [
        ("Järvi A", "R1", d, 3, None), ("Järvi B", "R1", d, 2, None), ("Järvi A", "R1", d, 2, None),
        ("Järvi C", "R2", d - dt.timedelta(days=20), 2, ""), ("Järvi D", "R2", d, 2, "n"),
        ("Järvi E", "R3", d, 2, None), ("Järvi F", "R4", d, 2, None), (None, None, d, 3, None),
        ("Järvi G", "R5", d - dt.timedelta(days=21), 3, None), ("Järvi H", "R1", d, 1, None),
    ]
    clean = spark.createDataFrame(rows, "site string, region string, obs_date date, level int, notes string").withColumns(
        {"lat": F.lit(60.0), "lon": F.lit(25.0)}
    )
    stats = RP.bulletin_stats(clean).orderBy("region_rank").collect()
    assert [(r["region_rank"], r["region"], r["region_high_rows"], r["sites"]) for r in stats] == [
        (1, "R1", 3, ["Järvi A", "Järvi B"]), (2, "R2", 2, ["Järvi C", "Järvi D"]), (3, "R3", 1, ["Järvi E"]),
    ]
    assert {(r["rows"], r["algae_rows"], r["high_rows"]) for r in stats} == {(9, 9, 8)}
    assert stats[0]["period_start"] == dt.date(2025, 7, 11)
    ranked = RP.bulletin_rows(RP.recent_window(clean)).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 10))
    assert all(a["obs_date"] >= b["obs_date"] for a, b in zip(
        sorted(ranked, key=lambda r: r["rank"]), sorted(ranked, key=lambda r: r["rank"])[1:]))
    assert {r["notes"] for r in ranked} == {"Ei lisätietoja.", "", "n"}
    block = RP.national_bulletin(RP.bulletin_rows(RP.recent_window(clean)), RP.bulletin_stats(clean)).first()
    assert block["period"] == "11.07.2025 - 31.07.2025" and block["top_regions"] == ["R1", "R2", "R3"]
    assert len(block["lines"].split("\n")) == 9


def test_radius_join_equals_brute_force_anywhere(spark):
    import math
    import random

    rnd = random.Random(11)
    # Points cluster around a few centres, including near a pole and across the antimeridian.
    centres = [(61.5, 25.0), (89.95, 0.0), (-89.95, 100.0), (10.0, 179.98), (10.0, -179.98), (0.0, 0.0)]
    pts = []
    for i in range(600):
        la, lo = centres[i % len(centres)]
        lat = max(-90.0, min(90.0, la + rnd.uniform(-0.2, 0.2)))
        lon = (lo + rnd.uniform(-0.3, 0.3) + 180.0) % 360.0 - 180.0
        pts.append((f"p{i}", lat, lon))
    probes = [(j, *centres[j % len(centres)]) for j in range(len(centres))]
    probes += [(100 + j, rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for j in range(10)]

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(x, 1.0)))

    want = {(j, s) for j, la, lo in probes for s, pa, po in pts if hav(la, lo, pa, po) <= 10.0}
    got = SP.radius_join(
        spark.createDataFrame(probes, "click_id long, lat double, lon double"),
        spark.createDataFrame(pts, "site string, lat double, lon double"),
    ).collect()
    assert {(r["click_id"], r["site"]) for r in got} == want
    assert len(got) == len(want) and len(want) > 100


def test_file_name_rules(spark):
    from bloomscan.operators import clean as CL

    coords = "61° 0' 0\" N, 25° 0' 0\" E"
    rows = [
        ("a/Havainto23.csv", "S1", "R", "2023-07-01", "1", "t", "u", "k", "n", coords),
        ("a/havainto23.csv", "S1", "R", "2023-07-02", "2", "t", "u", "k", "n", coords),
        ("b/Havainto23.csv", "S1", "R", "junk", "3", "t", "u", "k", "n", coords),
        ("b/havainto22.csv", "S1", "R", "2021-07-02", "0", "t", "u", "k", "n", coords),
        ("c/HAVAINTO24.CSV", "S1", "R", "2024-07-02", "2", "t", "u", "k", "n", coords),
        ("c/Havainto26.csv", "S1", "R", "2026-07-02", "2", "t", "u", "k", "n", coords),
        ("c/notes.csv", "S1", "R", "2024-07-02", "2", "t", "u", "k", "n", coords),
    ]
    raw = spark.createDataFrame(
        rows, "source_file string, site string, region string, obs_date string, level string, level_text string,"
        " tracking string, upkeep string, notes string, coords string",
    )
    tagged = {(r["source_file"], r["year"]) for r in HS.year_tagged_observations(raw).collect()}
    # Lower case wins in folder a; b keeps both years (no twin); upper-case-only and year 26 files are not tagged.
    assert tagged == {("a/havainto23.csv", 2023), ("b/Havainto23.csv", 2023), ("b/havainto22.csv", 2021)}
    ingested = {r["source_file"] for r in CL.clean_observations(raw).collect()}
    assert ingested == {"a/Havainto23.csv", "a/havainto23.csv", "b/havainto22.csv", "c/HAVAINTO24.CSV", "c/Havainto26.csv"}
    typed_path = {(r["source_file"], r["year"]) for r in HS.year_tagged_from_typed(CL.classified_rows(raw)).collect()}
    assert typed_path == tagged


def test_profiles_keep_or_drop_a_bad_level(spark):
    from bloomscan.operators import clean as CL

    raw = spark.createDataFrame(
        [("x/Havainto23.csv", "Järvi", "R", "2023-07-01", "x", "t", "u", "k", None, "61° 0' 0\" N, 25° 0' 0\" E")],
        "source_file string, site string, region string, obs_date string, level string, level_text string,"
        " tracking string, upkeep string, notes string, coords string",
    )
    assert CL.clean_observations(raw).count() == 0
    assert [r["reasons"] for r in CL.rejected_observations(raw).collect()] == [["bad_level"]]
    stored = CL.storage_rows(raw).collect()
    assert len(stored) == 1 and stored[0]["level"] == 0 and stored[0]["description"] == ""
    tagged = HS.year_tagged_observations(raw).collect()
    assert len(tagged) == 1 and tagged[0]["level"] is None and tagged[0]["year"] == 2023
    typed = CL.classified_rows(raw)
    assert CL.store_rows_from_typed(typed).collect() == stored


def _python_dms(part, pattern):
    import re

    if part is None:
        return None
    m = re.search(pattern, part)
    if not m:
        return None
    try:
        sec = float(m.group(3))
    except ValueError:
        return None
    value = float(m.group(1)) + float(m.group(2)) / 60 + sec / 3600
    return -value if m.group(4) in ("S", "s", "W", "w") else value


def test_coordinate_parsing_matches_a_direct_regex_search(spark):
    import random

    rnd = random.Random(5)
    layouts = [
        "{d}° {m}' {s}\" {h}", "{d}°{m}'{s}\"{h}", "{d} {m} {s}", "{d}° {m}' {s}\"", "{d}.{m}.{s}",
        "{d}:{m}:{s} {h}", "\"{d}° {m}' {s}\" {h}", "{d}° {m}'", "x{d}y{m}z{s}w{h}", "{d}",
    ]
    texts = []
    for _ in range(3000):
        parts = []
        for hemis in ("NS", "EW"):
            lay = rnd.choice(layouts)
            sec = rnd.choice([str(rnd.randint(0, 59)), f"{rnd.uniform(0, 60):.1f}", "1.2.3", "."])
            parts.append(lay.format(d=rnd.randint(0, 89), m=rnd.randint(0, 59), s=sec, h=rnd.choice(hemis + hemis.lower())))
        extra = rnd.choice(["", ", 12 m", ",", ", x"])
        texts.append(rnd.choice(["", " "]) + ", ".join(parts) + extra)
    texts += ["", ",", "junk", "1 2 3", None]
    df = spark.createDataFrame([(t,) for t in texts], "coords string")
    staged = C.with_coordinates(df, "coords", ("sl", "so"), ("ll", "lo")).collect()
    columns = df.select(
        "coords", C.strict_lat(F.col("coords")).alias("sl"), C.strict_lon(F.col("coords")).alias("so"),
        C.lenient_lat(F.col("coords")).alias("ll"), C.lenient_lon(F.col("coords")).alias("lo"),
    ).collect()

    def expected(t):
        if t is None:
            return (None, None, None, None)
        strict_parts = t.replace('"', "").split(",")
        lenient_parts = t.split(",")
        def get(ps, i):
            return ps[i] if i < len(ps) else None
        return (
            _python_dms(get(strict_parts, 0), C.STRICT_DMS), _python_dms(get(strict_parts, 1), C.STRICT_DMS),
            _python_dms(None if get(lenient_parts, 0) is None else get(lenient_parts, 0).replace('"', ""), C.LENIENT_DMS),
            _python_dms(None if get(lenient_parts, 1) is None else get(lenient_parts, 1).replace('"', ""), C.LENIENT_DMS),
        )

    def same(a, b):
        return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)

    for rows in (staged, columns):
        for r in rows:
            want = expected(r["coords"])
            got = (r["sl"], r["so"], r["ll"], r["lo"])
            assert all(same(g, w) for g, w in zip(got, want)), (r["coords"], got, want)


def test_request_date_formats_are_configurable(spark):
    df = spark.createDataFrame([("15.7.2026",), ("2026/07/15",), ("2026-07-15",)], "t string")
    default = [r[0] for r in df.select(request_date(F.col("t"))).collect()]
    assert default == [dt.date(2026, 7, 15), None, dt.date(2026, 7, 15)]
    slashes = (("yyyy/MM/dd", r"^\d{4}/\d{2}/\d{2}$"),)
    assert [r[0] for r in df.select(request_date(F.col("t"), slashes)).collect()] == [None, dt.date(2026, 7, 15), None]


def test_split_shares_hold_for_each_level_and_overall(spark):
    df = spark.range(52).select(F.col("id").alias("obs_key"), (F.col("id") % 4).cast("int").alias("label"))
    split = MD.stratified_split(df)
    total = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert abs(total["test"] - 10.4) <= 1 and abs(total["validation"] - 10.4) <= 1 and abs(total["train"] - 31.2) <= 2
    for r in split.groupBy("label").pivot("split").count().collect():
        assert abs(r["test"] - 2.6) <= 1 and abs(r["validation"] - 2.6) <= 1


def test_split_moves_only_rows_near_its_limits(spark):
    df = spark.range(0, 20_000, numPartitions=4).select(
        F.col("id").alias("obs_key"), (F.col("id") % 4).cast("int").alias("label"), F.spark_partition_id().alias("origin")
    )
    split = MD.stratified_split(df).withColumn("at", F.spark_partition_id())
    stayed = split.groupBy("at").agg(F.count("*").alias("n"), F.countDistinct("origin").alias("origins")).where("origins = 1")
    assert stayed.agg(F.sum("n")).first()[0] > 19_000


def test_nearest_points_with_one_far_away(spark):
    points = [(60.0 + i / 10, 25.0) for i in range(4)] + [(-60.0, -170.0)]
    probes = [(i, 61.0 + i, 24.0) for i in range(5)]
    got = SP.nearest_points(
        spark.createDataFrame(probes, "request_id long, lat double, lon double"),
        spark.createDataFrame(points, "lat double, lon double"), 5, "request_id", ["lat", "lon"],
    ).collect()
    for i, lat, lon in probes:
        want = sorted(points, key=lambda p: math.dist(p, (lat, lon)))
        assert [(r["lat"], r["lon"]) for r in sorted(got, key=lambda r: r["rank"]) if r["request_id"] == i] == want
