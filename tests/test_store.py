"""Loads into the observation store: counted once, appended whole; tables rebuilt only where needed."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bloomscan.operators import clean as CL
from bloomscan.operators import feed as FD
from bloomscan.plans import jobs, store, workspace
from bloomscan.plans.bucket_table import report_table, upsert_reports
from bloomscan.sources.csv_files import parse_observation_files
from bloomscan.sources.tables import OBSERVATION_FILE_SCHEMA, read_table
from tests.conftest import rows_of_spark
from tests.test_deliveries import delivery, line


def test_each_call_loads_another_copy(spark, tiny_dir):
    first, second = (jobs.load_observation_store(spark, tiny_dir) for _ in range(2))
    assert first.join(second, "id").count() == 0
    assert first.select("id").distinct().count() == first.count() > 0
    assert rows_of_spark(first.drop("id")) == rows_of_spark(second.drop("id"))
    # The feed reads one copy.
    assert workspace.workspace_for(spark, tiny_dir).store().count() == first.count()


def test_a_retried_load_adds_nothing(spark, tiny_dir, tmp_path, monkeypatch):
    rows = CL.storage_rows(read_table(spark, tiny_dir, "raw_observations")).limit(50)
    path = str(tmp_path / "store")
    with monkeypatch.context() as broken:
        broken.setattr("pyspark.sql.classic.dataframe.DataFrame.fillna", None)
        with pytest.raises(TypeError):
            store.append_to_store(rows, path, "one")
    assert store.stored_rows(spark, path).count() == 0
    ids = [sorted(r.id for r in store.append_to_store(rows, path, "one").collect()) for _ in range(2)]
    assert ids[0] == ids[1] and store.stored_rows(spark, path).count() == len(ids[0]) == 50
    assert store.append_to_store(rows.limit(0), path, "none").count() == 0


def test_deliveries_load_once_in_any_order(spark, tmp_path):
    # Files made up here, some broken on purpose.
    files = [
        delivery(1, "a/Havainto23.csv", line("old", "1"), line("old", "x"), line("old", "1", "never")),
        delivery(2, "a/Havainto23.csv", line("new", "2", "2023-08-02"), line("new", "2"), day=2),
        delivery(3, "b/Havainto23.csv", '"never closed'),
        delivery(4, "b/havainto24.CSV"),
        (5, "b/Havainto25.csv", dt.datetime(2024, 1, 1), b""),
        delivery(6, "b/notes.csv", line("none", "1")),
    ]
    july = dt.date(2023, 7, 1)
    want = {
        1: (True, 3, 2, july, july), 2: (True, 2, 2, july, dt.date(2023, 8, 2)), 3: (False, 0, 0, None, None),
        4: (True, 0, 0, None, None), 5: (False, 0, 0, None, None),
    }
    stores = []
    for number, order in enumerate([[(0, 1, 2, 3, 4, 5)], [(5, 4), (1, 2), (0, 1, 2, 3, 4, 5), (3,)]]):
        path = str(tmp_path / str(number))
        for run in order:
            loads = store.load_deliveries(spark.createDataFrame([files[i] for i in run], OBSERVATION_FILE_SCHEMA), path)
        assert {r.file_id: tuple(r[3:]) for r in loads.collect()} == want
        rows = store.stored_rows(spark, path)
        assert rows.select("id").distinct().count() == rows.count() == 4
        stores.append(rows_of_spark(rows.drop("id")))
    assert stores[0] == stores[1]


def test_loaded_deliveries_follow_the_storage_rules(spark, odd_dir):
    loads = jobs.load_deliveries(spark, odd_dir)
    records = parse_observation_files(read_table(spark, odd_dir, "observation_files"))
    kept = CL.storage_rows(records.drop("obs_key"))
    totals = loads.agg(F.sum("records"), F.sum("stored"), F.count_if(~F.col("readable"))).first()
    assert tuple(totals)[:2] == (records.count(), kept.count()) and totals[2] > 0
    assert rows_of_spark(jobs.load_deliveries(spark, odd_dir)) == rows_of_spark(loads)


def test_a_new_request_rebuilds_only_what_reads_it(spark, tiny_dir, tmp_path, monkeypatch):
    names = ["raw_observations", "weather_responses", "forecast_requests", "map_clicks"]
    for name in names:
        shutil.copyfile(f"{tiny_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    first = jobs.point_forecast(spark, str(tmp_path)).count()
    monkeypatch.setattr(workspace, "ingest", None)
    monkeypatch.setattr("bloomscan.operators.model.fit_model", None)
    requests = pq.read_table(tmp_path / "forecast_requests.parquet")
    extra = requests.slice(0, 1).set_column(0, "request_id", pa.array([10**9]))
    pq.write_table(pa.concat_tables([requests, extra]), tmp_path / "forecast_requests.parquet")
    assert jobs.point_forecast(spark, str(tmp_path)).count() == first + 1


def test_models_of_different_length_lie_apart(spark, tiny_dir):
    spaces = [workspace.workspace_for(spark, tiny_dir, rounds) for rounds in (2, 3)]
    assert [ws.model()[0].rounds for ws in spaces] == [2, 3]
    assert [ws.model()[0].rounds for ws in spaces] == [2, 3]


def test_a_build_that_was_cut_short_is_in_nobodys_way(spark, tiny_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(workspace, "_WORKSPACES", {})
    spark.conf.set(workspace.WORK_SETTING, str(tmp_path))
    try:
        with monkeypatch.context() as broken:
            broken.setattr("bloomscan.plans.workspace.clean_table", None)
            with pytest.raises(TypeError):
                jobs.ingest_observations(spark, tiny_dir)
        assert jobs.ingest_observations(spark, tiny_dir).count() > 0
    finally:
        spark.conf.unset(workspace.WORK_SETTING)


def test_an_upsert_that_stops_leaves_the_report_table_as_it_was(spark, odd_dir, tmp_path, monkeypatch):
    reports = FD.flatten_reports(read_table(spark, odd_dir, "citizen_reports"))
    path, half = str(tmp_path / "reports"), F.xxhash64("id", "fetched_at") % 2 == 0
    assert report_table(spark, path).count() == 0
    upsert_reports(reports.where(half), path, buckets=5)
    before = rows_of_spark(report_table(spark, path))
    with monkeypatch.context() as broken:
        broken.setattr("pyspark.sql.classic.dataframe.DataFrame.coalesce", None)
        with pytest.raises(TypeError):
            upsert_reports(reports.where(~half), path)
    assert rows_of_spark(report_table(spark, path)) == before
    for _ in range(2):
        upsert_reports(reports.where(~half), path)
        assert rows_of_spark(report_table(spark, path)) == rows_of_spark(FD.latest_state(reports).select(*FD.REPORT_COLUMNS))
