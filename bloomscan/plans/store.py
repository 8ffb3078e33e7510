"""The observation store: loads that are appended whole and counted once.

Every run writes the rows of its loads to a folder of its own and then, as the last
step, a list of these loads.  Readers see only folders with a finished list, so
a run that fails leaves nothing behind that counts, and a load on the list is not
loaded again.  One run at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.operators import feed as FD
from bloomscan.operators.clean import classified_rows, store_rows_from_typed
from bloomscan.plans.materialize import finished_folders, readable_table
from bloomscan.sources.csv_files import YEARLY_NAME, parse_observation_files, unreadable_files

DELIVERY_COLUMNS = ["file_id", "path", "landed_at", "readable", "records", "stored", "first_date", "last_date"]


def finished_loads(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """All loads that the store holds, with what each brought."""
    lists = [f"{run}/loads" for run in finished_folders(spark, store_dir, "loads")]
    return spark.read.option("mergeSchema", "true").parquet(*lists) if lists else None


def stored_rows(spark: SparkSession, store_dir: str, load_id: str | None = None) -> DataFrame:
    """The store's rows: of all finished loads, or of one."""
    tables = [readable_table(spark, f"{run}/rows/kept=true") for run in finished_folders(spark, store_dir, "loads")]
    tables = [t for t in tables if t is not None]
    if not tables:
        empty = "id long, location string, operator string, date date, level int, txt string, tracking string, " \
            "upkeep string, description string, latitude double, longitude double"
        return spark.createDataFrame([], empty)
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    return (rows if load_id is None else rows.where(F.col("load_id") == load_id)).select(*FD.STORE_COLUMNS)


def _write_run(records: DataFrame, store_dir: str) -> tuple[str, DataFrame]:
    """Write records with fresh ids; returns the run's folder and the counts of each load.

    Ids continue above the highest of all finished loads.  Records that are not
    ``kept`` are written too, for the counts, but without their texts.
    """
    spark, run = records.sparkSession, f"{store_dir}/{uuid.uuid4().hex}"
    loads = finished_loads(spark, store_dir)
    highest = None if loads is None else loads.agg(F.max("last_id")).first()[0]
    start = 0 if highest is None else highest + 1
    columns = [c for c in FD.STORE_COLUMNS if c != "id"]
    records.select(
        "load_id", "kept", (F.lit(start) + F.monotonically_increasing_id()).alias("id"),
        *[F.when(F.col("kept"), F.col(c)).alias(c) for c in columns], F.when(F.col("kept"), F.year("date")).alias("year"),
    ).write.partitionBy("kept", "year").parquet(f"{run}/rows")
    written = readable_table(spark, f"{run}/rows")
    if written is None:
        written = spark.createDataFrame([], "load_id string, kept boolean, id long, date date")
    return run, written.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("kept").alias("stored"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.max("id").alias("last_id"),
    )


def append_to_store(rows: DataFrame, store_dir: str, load_id: str | None = None) -> DataFrame:
    """Append store rows as one load; returns them as stored, with their ids.

    A load that the store holds already adds nothing and keeps its ids.  Without
    ``load_id`` every call is a new load, also of the same rows.
    """
    spark, load_id = rows.sparkSession, load_id or uuid.uuid4().hex
    loads = finished_loads(spark, store_dir)
    if loads is None or loads.where(F.col("load_id") == load_id).isEmpty():
        run, counts = _write_run(rows.select("*", F.lit(load_id).alias("load_id"), F.lit(True).alias("kept")), store_dir)
        # A load without rows is finished too.
        one = spark.range(1).select(F.lit(load_id).alias("load_id")).join(counts, "load_id", "left")
        one.fillna(0, ["records", "stored"]).coalesce(1).write.parquet(f"{run}/loads")
    return stored_rows(spark, store_dir, load_id)


def load_deliveries(files: DataFrame, store_dir: str) -> DataFrame:
    """Load every delivery of a yearly file that the store does not hold yet.

    Each delivery is one load, all or none of its rows; a later delivery of the
    same path adds its rows and replaces nothing.  Returns all loads of deliveries
    with ``DELIVERY_COLUMNS``.
    """
    spark = files.sparkSession
    yearly = files.where(F.col("path").rlike(YEARLY_NAME)).withColumn("load_id", F.col("file_id").cast("string"))
    loads = finished_loads(spark, store_dir)
    new = yearly if loads is None else yearly.join(loads.select("load_id"), "load_id", "left_anti")
    if loads is None or not new.isEmpty():
        typed = classified_rows(parse_observation_files(new)).withColumn("load_id", F.col("file_id").cast("string"))
        run, counts = _write_run(store_rows_from_typed(typed, keep_all=True), store_dir)
        listed = new.select("load_id", "file_id", "path", "landed_at").join(counts, "load_id", "left")
        # Only files without a record can be unreadable.
        silent = new.join(counts, "load_id", "left_anti")
        broken = unreadable_files(silent).select("file_id", F.lit(False).alias("readable"))
        listed.join(broken, "file_id", "left").fillna(True, ["readable"]).fillna(0, ["records", "stored"]).write.parquet(f"{run}/loads")
        loads = finished_loads(spark, store_dir)
    return loads.select(*DELIVERY_COLUMNS)
