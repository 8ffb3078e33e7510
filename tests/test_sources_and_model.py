"""Sources, sinks, model laws and sketch accuracy.

Files and rows written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bloomscan.operators import boundaries as BD
from bloomscan.operators import clean as CL
from bloomscan.plans import jobs
from bloomscan.plans.materialize import materialize_or_reuse
from bloomscan.plans.workspace import append_to_store
from bloomscan.sources.csv_files import read_csv, scan_observation_files, write_csv
from tests.conftest import rows_of_spark

HEADER = ["Havaintopaikka", "ELY-keskus", "Päivämäärä", "LevätilanneNum", "LevätilanneTxt", "Seuranta", "Ylläpito",
          "Lisätiedot", "Koordinaatit"]


def _write(path, header, rows, encoding):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(";".join(header) + "\n")
        for r in rows:
            f.write(";".join(f'"{v}"' if (";" in v or "\n" in v) else v for v in r) + "\n")


def test_scan_files_mixed_encodings_and_column_orders(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    row = ["Järvi (1.2.3)", "Keskus", "2.7.2025", "2", "runsaasti levää", "viikko", "kunta", "huom; ä\nrivi",
           "63° 15' 0\" N, 26° 45' 0\" E"]
    _write(os.path.join(folder, "Havainto24.csv"), HEADER, [row], "utf-8")
    _write(os.path.join(folder, "havainto25.csv"), HEADER, [row], "iso-8859-1")
    order = [8, 0, 2, 1, 3, 4, 5, 6, 7]
    _write(os.path.join(folder, "HAVAINTO23.CSV"), [HEADER[i] for i in order], [[row[i] for i in order]], "utf-8")
    _write(os.path.join(folder, "other.csv"), HEADER, [row], "utf-8")
    df = scan_observation_files(spark, folder)
    got = df.orderBy("source_file").collect()
    assert len(got) == 3
    for r in got:
        assert (r["site"], r["notes"], r["coords"]) == (row[0], row[7], row[8])
    assert CL.clean_observations(df).count() == 3


def test_csv_roundtrip_keeps_text_and_types(spark):
    schema = T.StructType([
        T.StructField("t", T.StringType()), T.StructField("d", T.DateType()), T.StructField("x", T.DoubleType()),
        T.StructField("n", T.IntegerType()),
    ])
    texts = ['a;b', 'quote " inside', "line\nbreak", "tab\there", "emoji 🌊", "  padded  ", "back\\slash", None]
    rows = [(t, None if i % 3 == 0 else dt.date(2025, 7, i + 1), 1 / (i + 3), i)
            for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, schema)
    assert rows_of_spark(back, 12) == rows_of_spark(df, 12)


def test_csv_files_stay_small_enough_for_one_task(spark, monkeypatch):
    monkeypatch.setattr("bloomscan.sources.csv_files.FILE_RECORDS", 100)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    rows = spark.range(1000).coalesce(1)
    write_csv(rows, path)
    back = read_csv(spark, path, rows.schema)
    assert len(back.inputFiles()) == 10
    assert sorted(r["id"] for r in back.collect()) == list(range(1000))


def test_geojson_lines_parse_back(spark):
    feats = spark.createDataFrame(
        [(0, "Feature", ("A",), ("Polygon", "[[[0,0],[1,0],[1,1],[0,0]]]")), (1, "Feature", ("B",), None)],
        "feature_no int, type string, properties struct<name:string>, geometry struct<type:string, coordinates:string>",
    )
    no_rules = spark.createDataFrame([], "rule_no int, new_name string, areas array<string>")
    merged = BD.merge_boundaries(BD.scan_boundaries(feats), no_rules)
    lines = [json.loads(r["value"]) for r in BD.geojson_lines(merged).collect()]
    by_name = {f["properties"]["name"]: f for f in lines}
    assert by_name["A"]["geometry"] == {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}
    assert by_name["B"]["geometry"] is None and by_name["B"]["type"] == "Feature"


def test_store_ids_unique_across_appends(spark, tiny_dir):
    from bloomscan.plans.store import stored_rows
    from bloomscan.sources.tables import read_raw_observations

    store = tempfile.mkdtemp(prefix="store-") + "/store"
    rows = CL.storage_rows(read_raw_observations(spark, tiny_dir))
    first = append_to_store(rows, store)
    second = append_to_store(rows, store)
    n = rows.count()
    assert first.count() == n and second.count() == n
    all_rows = stored_rows(spark, store)
    assert all_rows.count() == 2 * n
    assert all_rows.select("id").distinct().count() == 2 * n


def test_materialize_reuses_non_empty_table(spark):
    path = tempfile.mkdtemp(prefix="mat-") + "/t"
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    materialize_or_reuse(spark, path, build)
    materialize_or_reuse(spark, path, build)
    assert len(calls) == 1


def test_model_laws(spark, tiny_dir):
    scores = jobs.batch_score(spark, tiny_dir)
    sums = scores.select((F.col("p0") + F.col("p1") + F.col("p2") + F.col("p3")).alias("s")).agg(
        F.min("s"), F.max("s")
    ).first()
    assert sums[0] == pytest.approx(1.0, abs=1e-6) and sums[1] == pytest.approx(1.0, abs=1e-6)
    assert scores.count() == jobs.training_rows(spark, tiny_dir).count()
    metrics = {r["split"]: r for r in jobs.train_severity_model(spark, tiny_dir).collect()}
    assert set(metrics) == {"validation", "test"}
    for r in metrics.values():
        assert r["accuracy"] > r["majority"]
    conf = jobs.model_accuracy(spark, tiny_dir)
    for split, r in metrics.items():
        diag = conf.where((F.col("split") == split) & (F.col("label") == F.col("predicted"))).agg(F.sum("n")).first()[0]
        assert diag / r["rows"] == pytest.approx(r["accuracy"])
    same = jobs.model_roundtrip(spark, tiny_dir).agg(F.min(F.col("same_as_saved").cast("int"))).first()[0]
    assert same == 1
    imp = jobs.feature_importance(spark, tiny_dir).collect()
    assert len(imp) == 8 and sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-6)


def test_calibration_law(spark, tiny_dir):
    cal = jobs.model_calibration(spark, tiny_dir).collect()
    metrics = {r["split"]: r for r in jobs.train_severity_model(spark, tiny_dir).collect()}
    for split, m in metrics.items():
        rows = [r for r in cal if r["split"] == split]
        assert sum(r["rows"] for r in rows) == m["rows"]
        assert sum(r["rows"] * r["accuracy"] for r in rows) / m["rows"] == pytest.approx(m["accuracy"])
        for r in rows:
            assert r["band_lo"] <= r["mean_confidence"] <= r["band_hi"] and 0.0 <= r["accuracy"] <= 1.0


def test_split_law(spark, tiny_dir):
    split = jobs.stratified_split(spark, tiny_dir)
    assert split.count() == jobs.training_rows(spark, tiny_dir).count()
    assert {r["split"] for r in split.select("split").distinct().collect()} == {"train", "validation", "test"}
    per = split.groupBy("label").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("split") == "test").alias("test"),
        F.count_if(F.col("split") == "validation").alias("val"),
    ).collect()
    for r in per:
        assert abs(r["test"] - 0.2 * r["n"]) <= 1 and abs(r["val"] - 0.2 * r["n"]) <= 1


def test_sketches_within_bounds(spark, odd_dir):
    approx = jobs.approx_distinct_sites(spark, odd_dir)
    clean = jobs.ingest_observations(spark, odd_dir).where(F.col("site").isNotNull())
    exact = clean.groupBy("region", "year").agg(F.count("*").alias("rows"), F.countDistinct("site").alias("d"))
    a, e = approx.alias("a"), exact.alias("e")
    cond = F.col("a.region").eqNullSafe(F.col("e.region")) & (F.col("a.year") == F.col("e.year"))
    joined = a.join(e, cond, "full").select(
        F.col("a.rows").alias("approx_rows"), F.col("e.rows").alias("exact_rows"), "approx_sites", "d"
    ).collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert r["approx_sites"] is not None and r["d"] is not None
        assert r["approx_rows"] == r["exact_rows"]
        assert abs(r["approx_sites"] - r["d"]) <= 0.15 * r["d"]
    q = jobs.bloom_temperature_quantiles(spark, odd_dir).collect()
    enriched = jobs.enrich_observations(spark, odd_dir).where(F.col("temp_7d").isNotNull())
    for r in q:
        assert r["q25"] <= r["q50"] <= r["q75"]
        vals = sorted(x[0] for x in enriched.where(F.col("level") == r["level"]).select("temp_7d").collect())
        n = len(vals)
        for p, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_feed_sample_rows_are_latest_states(spark, odd_dir):
    sample = jobs.feed_sample(spark, odd_dir)
    latest = jobs.citizen_report_latest(spark, odd_dir)
    rows = rows_of_spark(sample)
    assert len(rows) == min(101, latest.count())
    assert sample.select("id").distinct().count() == len(rows)
    assert set(rows) <= set(rows_of_spark(latest))


def test_writers_never_delete_a_callers_folder(spark):
    from bloomscan.operators import boundaries as BD2

    folder = tempfile.mkdtemp(prefix="keep-")
    marker = os.path.join(folder, "keep.txt")
    with open(marker, "w") as f:
        f.write("made up for the test")
    with pytest.raises(Exception):
        materialize_or_reuse(spark, folder, lambda: spark.range(3))
    with pytest.raises(Exception):
        write_csv(spark.range(3), folder)
    feats = spark.createDataFrame([], "name string, geom_type string, polygons array<array<array<array<double>>>>,"
                                  " merged boolean, original_areas array<string>")
    with pytest.raises(Exception):
        BD2.write_geojson(feats, folder)
    assert os.path.exists(marker)


def test_split_exact_with_a_third_of_rows_identical(spark):
    from bloomscan.operators import model as MD

    rows = [(0, "Järvi", 0)] * 300 + [(i, f"s{i}", i % 2) for i in range(1, 601)]
    df = spark.createDataFrame(rows, "n int, site string, label int")
    split = MD.stratified_split(df, buckets=16)
    counts = {(r["label"], r["split"]): r["c"] for r in split.groupBy("label", "split").agg(F.count("*").alias("c")).collect()}
    for label, n in ((0, 600), (1, 300)):
        assert abs(counts[(label, "test")] - 0.2 * n) <= 1 and abs(counts[(label, "validation")] - 0.2 * n) <= 1
        assert counts[(label, "train")] + counts[(label, "test")] + counts[(label, "validation")] == n
