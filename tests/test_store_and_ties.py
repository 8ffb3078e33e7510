"""Ids across loads, ties with missing names, bin edges and empty input, on rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bloomscan.operators import feed, reports, spatial
from bloomscan.plans import workspace
from bloomscan.plans.materialize import readable_table


def test_two_loads_of_one_row_get_different_ids(spark, tmp_path):
    columns = [F.lit(None).alias(c) for c in feed.STORE_COLUMNS if c not in ("id", "date")]
    row = spark.range(1).select(F.lit(dt.date(2024, 7, 1)).alias("date"), *[c.cast("string") for c in columns])
    ids = [workspace.append_to_store(row, str(tmp_path / "store")).first()["id"] for _ in range(3)]
    assert len(set(ids)) == 3


def test_a_named_site_wins_over_a_missing_name(spark):
    pairs = spark.createDataFrame([(1, None, 2.0), (1, "Lake (1.2)", 2.0), (2, None, 1.0)], "click_id long, site string, dist_km double")
    assert {r.click_id: r.name for r in spatial.nearest_site_name(pairs).collect()} == {1: "Lake", 2: None}


@pytest.mark.parametrize("days", [55, 84, 180, 364])
def test_days_on_bin_edges(spark, days):
    high = spark.range(days + 1).select((F.col("id") + 1).cast("int").alias("doy"))
    want = [0] * 180
    for day in range(days + 1):
        want[min(day * 180 // days, 179)] += 1
    got = reports.seasonal_histogram(high).orderBy("bin").collect()
    assert [r.n for r in got] == want


def test_an_unreadable_table_is_not_a_missing_one(spark, tmp_path):
    assert readable_table(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception):
        readable_table(spark, str(tmp_path / "broken"))


def test_ingest_without_a_valid_row(spark, tmp_path):
    raw = spark.createDataFrame([("landing/Havainto23.csv", "x", 1)], "source_file string, site string, obs_key long")
    for field in workspace.CL_EMPTY_RAW.split(", "):
        name, kind = field.strip().split(" ")
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast(kind))
    counts = workspace.ingest(raw, str(tmp_path / "out"))
    assert counts == {"raw_rows": 1, "kept_rows": 0, "rejected_rows": 1}
    assert workspace.clean_table(spark, str(tmp_path / "out")).count() == 0
