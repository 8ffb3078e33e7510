"""Yearly files as delivered: encodings, broken files and redeliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bloomscan.sources.csv_files import parse_observation_files, scan_observation_files
from bloomscan.sources.tables import OBSERVATION_FILE_SCHEMA
from bloomscan.plans import workspace
from bloomscan.plans.bucket_table import current_table
from bloomscan.streaming.deliveries import current_rows, stream_deliveries

HEADER = "Havaintopaikka;Päivämäärä;LevätilanneNum;Koordinaatit"
COORDS = "62° 14' 31.2\"\" N, 25° 41' 7.8\"\" E"


def line(site: str, level: str, date: str = "2023-07-01") -> str:
    return f'{site};{date};{level};"{COORDS}"'


def delivery(number: int, path: str, *lines: str, day: int = 1, encoding: str = "utf-8", head: str = HEADER):
    text = "\r\n".join([head, *lines])
    return (number, path, dt.datetime(2024, 1, day), text.encode(encoding))


def test_records_of_odd_files(spark):
    # Files made up here, some broken on purpose.
    files = [
        delivery(1, "a/Havainto23.csv", '"J;ä ""x""\n";2023-07-01;1', "", " ;;", encoding="iso-8859-1"),
        (2, "a/havainto24.CSV", dt.datetime(2024, 1, 1), b"\xef\xbb\xbfLis\xc3\xa4tiedot;Extra;Havaintopaikka\nn;e;s\nn;e;s"),
        delivery(3, "b/Havainto23.csv", 'ok;2023-07-01;1', '"open;2023-07-01'),
        delivery(4, "b/Havainto24.csv", "a;b;c;d;too long"),
        (5, "b/Havainto25.csv", dt.datetime(2024, 1, 1), b""),
        delivery(6, "b/notes.csv", "x;y;z"),
    ]
    got = parse_observation_files(spark.createDataFrame(files, OBSERVATION_FILE_SCHEMA)).collect()
    assert sorted((r.file_id, r.site, r.level or "", r.notes or "") for r in got) == [
        (1, " ", "", ""), (1, 'J;ä "x"\n', "1", ""), (2, "s", "", "n"), (2, "s", "", "n"),
    ]
    assert len({r.obs_key for r in got}) == 4


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 2, 0)])
def test_newest_delivery_counts_in_any_order(spark, tmp_path, order):
    files = [
        delivery(1, "a/Havainto23.csv", line("old", "1"), day=1),
        delivery(2, "a/Havainto23.csv", line("new", "2"), line("new", "2"), line("new", "x"), day=2),
        delivery(3, "b/Havainto23.csv", line("gone", "1"), day=1),
        delivery(4, "b/Havainto23.csv", '"never closed', day=2),
    ]
    landing, table, progress = (str(tmp_path / name) for name in ("landing", "table", "progress"))
    for i in order:
        one = spark.createDataFrame([files[i]], OBSERVATION_FILE_SCHEMA).coalesce(1)
        one.write.mode("append").parquet(landing)
        stream_deliveries(spark, landing, table, progress, pattern="*.parquet")
    stream_deliveries(spark, landing, table, progress, pattern="*.parquet")
    assert [(r.file_id, r.site, r.level) for r in current_rows(spark, table).collect()] == [(2, "new", 2)] * 2
    assert [r.reasons for r in current_rows(spark, table, "quarantine").collect()] == [["bad_level"]]
    # What older deliveries brought is gone from the table itself: 3 records and 2 deliveries are left.
    assert current_table(spark, table).count() == 5


def test_ingest_of_a_folder_of_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "Havainto23.csv").write_text("\n".join([HEADER, line("Järvi", "2")]), encoding="iso-8859-1")
    (tmp_path / "in" / "havainto24.csv").write_text("\n".join([HEADER, line("Lampi", "1"), line("x", "?")]), encoding="utf-8")
    counts = workspace.ingest(scan_observation_files(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    assert counts == {"raw_rows": 3, "kept_rows": 2, "rejected_rows": 1}
    sites = workspace.clean_table(spark, str(tmp_path / "out")).select(F.sort_array(F.collect_set("site"))).first()[0]
    assert sites == ["Järvi", "Lampi"]


def test_jobs_see_files_that_land_later(spark, tmp_path, tiny_dir):
    from bloomscan.plans import jobs
    from bloomscan.sources.tables import read_table

    raw = read_table(spark, tiny_dir, "raw_observations")
    half = F.xxhash64("source_file", "site", "obs_date") % 2 == 0
    folder = tmp_path / "raw_observations.parquet"
    raw.where(half).write.parquet(str(folder))
    first = jobs.ingest_observations(spark, str(tmp_path)).count()
    raw.where(~F.coalesce(half, F.lit(False))).write.mode("append").parquet(str(folder))
    assert 0 < first < jobs.ingest_observations(spark, str(tmp_path)).count()
    assert jobs.ingest_observations(spark, str(tmp_path)).count() == jobs.ingest_observations(spark, tiny_dir).count()


def test_a_later_process_continues_in_the_work_folder(spark, tmp_path, tiny_dir, monkeypatch):
    spark.conf.set(workspace.WORK_SETTING, str(tmp_path))
    try:
        counts = []
        for _ in range(2):
            # As a new process starts: nothing remembered in memory.
            monkeypatch.setattr(workspace, "_WORKSPACES", {})
            counts.append(workspace.workspace_for(spark, tiny_dir).enriched().count())
            monkeypatch.setattr(workspace, "ingest", None)
        assert counts[0] == counts[1] > 0
    finally:
        spark.conf.unset(workspace.WORK_SETTING)
