"""Streaming jobs reach the batch results across batches, restarts and late data."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bloomscan.operators import feed as FD
from bloomscan.operators import hotspots as HS
from bloomscan.operators import weather as WE
from bloomscan.operators import clean as CL
from bloomscan.plans import jobs
from bloomscan.plans.bucket_table import report_table
from bloomscan.sources.tables import read_raw_observations, read_table
from bloomscan.streaming import enrichment as SE
from bloomscan.streaming import hotspots as SH
from bloomscan.streaming import observations as SO
from bloomscan.streaming import reports as SR
from tests.conftest import rows_of_spark


def _land(src: str, name: str, landing: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Copy table ``name`` into ``landing`` as ``parts`` slices (slices start..stop)."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    for i in range(start, parts if stop is None else stop):
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"{name}-{i:03d}.parquet"))
        time.sleep(0.02)


def test_observation_stream_resumes_without_loss_or_repeats(spark, tiny_dir):
    work = tempfile.mkdtemp(prefix="stream-obs-")
    landing, out, ck = f"{work}/landing", f"{work}/out", f"{work}/ck"
    os.makedirs(landing)
    _land(tiny_dir, "raw_observations", landing, 4, 0, 2)
    SO.stream_observation_files(spark, landing, out, ck, max_files_per_trigger=1)
    first = spark.read.parquet(f"{out}/kind=clean").count()
    _land(tiny_dir, "raw_observations", landing, 4, 2, 4)
    SO.stream_observation_files(spark, landing, out, ck, max_files_per_trigger=1)
    # A rerun with nothing new changes nothing.
    SO.stream_observation_files(spark, landing, out, ck, max_files_per_trigger=1)
    streamed = spark.read.parquet(f"{out}/kind=clean").select(*CL.CLEAN_COLUMNS)
    batch = CL.clean_observations(read_raw_observations(spark, tiny_dir)).select(*CL.CLEAN_COLUMNS)
    assert 0 < first < streamed.count()
    assert rows_of_spark(streamed) == rows_of_spark(batch)
    quarantined = spark.read.parquet(f"{out}/kind=quarantine").count()
    assert quarantined == CL.rejected_observations(read_raw_observations(spark, tiny_dir)).count()


def test_report_stream_keeps_latest_state_and_day_counts(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-rep-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    # Land the snapshots newest-first so older snapshots arrive late.
    table = pq.read_table(os.path.join(odd_dir, "citizen_reports.parquet")).sort_by([("fetched_at", "descending")])
    size = -(-table.num_rows // 3)
    for i in range(3):
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"citizen_reports-{i:03d}.parquet"))
        time.sleep(0.02)
    SR.stream_citizen_reports(spark, landing, f"{work}/table", f"{work}/ck1", max_files_per_trigger=1)
    SR.stream_feed_daily_counts(spark, landing, f"{work}/days", f"{work}/ck2", max_files_per_trigger=1)
    latest = FD.citizen_report_latest(read_table(spark, odd_dir, "citizen_reports"))
    assert rows_of_spark(report_table(spark, f"{work}/table")) == rows_of_spark(latest)
    want = FD.citizen_report_latest(read_table(spark, odd_dir, "citizen_reports")).where(
        F.col("reported_at").isNotNull()
    ).groupBy(F.to_date("reported_at").alias("day")).agg(F.count("*").alias("n"))
    got = SR.day_counts(spark, f"{work}/days")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_hotspot_stream_equals_batch_map(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-hot-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    _land(odd_dir, "raw_observations", landing, 3)
    SH.stream_hotspot_map(spark, landing, f"{work}/maxima", f"{work}/ck", max_files_per_trigger=1)
    want = HS.hotspot_map(read_raw_observations(spark, odd_dir))
    assert rows_of_spark(SH.hotspot_table(spark, f"{work}/maxima")) == rows_of_spark(want)


def test_enrichment_stream_updates_rows_when_weather_lands_late(spark, tiny_dir):
    work = tempfile.mkdtemp(prefix="stream-enr-")
    landing, out, ck = f"{work}/landing", f"{work}/out", f"{work}/ck"
    os.makedirs(landing)
    # Observations first: no weather yet.
    _land(tiny_dir, "raw_observations", landing, 2)
    SE.stream_enrich_observations(spark, landing, out, ck, max_files_per_trigger=1)
    early = SE.enriched_view(spark, out)
    assert early.where(F.col("temp_7d").isNotNull()).count() == 0
    # Weather lands afterwards, in two parts; the run resumes from the checkpoint.
    _land(tiny_dir, "weather_responses", landing, 2)
    SE.stream_enrich_observations(spark, landing, out, ck, max_files_per_trigger=1)
    got = SE.enriched_view(spark, out)
    raw = read_raw_observations(spark, tiny_dir)
    daily = WE.weather_daily(read_table(spark, tiny_dir, "weather_responses"))
    want = WE.trailing_weather(CL.clean_observations(raw), daily).select(*got.columns)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_hotspot_stream_resumes_after_a_stop(spark, tiny_dir):
    work = tempfile.mkdtemp(prefix="stream-hot2-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    _land(tiny_dir, "raw_observations", landing, 3, 0, 2)
    SH.stream_hotspot_map(spark, landing, f"{work}/maxima", f"{work}/ck", max_files_per_trigger=1)
    _land(tiny_dir, "raw_observations", landing, 3, 2, 3)
    SH.stream_hotspot_map(spark, landing, f"{work}/maxima", f"{work}/ck", max_files_per_trigger=1)
    want = HS.hotspot_map(read_raw_observations(spark, tiny_dir))
    assert rows_of_spark(SH.hotspot_table(spark, f"{work}/maxima")) == rows_of_spark(want)


STREAM_JOBS = {
    "stream_observation_files": "raw_observations", "stream_hotspot_map": "raw_observations",
    "stream_enrich_observations": "raw_observations", "stream_citizen_reports": "citizen_reports",
    "stream_feed_daily_counts": "citizen_reports", "refresh_observation_table": "observation_files",
}


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_streams_follow_the_part_files_of_a_table_folder(spark, tiny_dir, tmp_path, name):
    run, table = getattr(jobs, name), STREAM_JOBS[name]
    others = ["weather_responses"] if name == "stream_enrich_observations" else []
    (tmp_path / "other.txt").write_text("not a table")
    assert run(spark, str(tmp_path)).count() == 0
    rows = read_table(spark, tiny_dir, table)
    for other in others:
        read_table(spark, tiny_dir, other).repartition(2).write.parquet(str(tmp_path / f"{other}.parquet"))
    first = F.coalesce(F.xxhash64(*[c for c in rows.columns if c != "attributes"]) % 2 == 0, F.lit(False))
    folder = str(tmp_path / f"{table}.parquet")
    rows.where(first).repartition(2).write.parquet(folder)
    early = run(spark, str(tmp_path))
    assert not early.isEmpty()
    rows.where(~first).repartition(2).write.mode("append").parquet(folder)
    got, want = run(spark, str(tmp_path)), run(spark, tiny_dir)
    assert got.columns == want.columns
    assert rows_of_spark(got) == rows_of_spark(want)
