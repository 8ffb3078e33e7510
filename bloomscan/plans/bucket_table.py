"""Tables kept current by merging updates into hash buckets of their key.

An update writes the buckets that it changes to a folder of its own and lists them as
its last step.  A bucket's rows are those of the latest finished update that lists
it, so readers see the table as before until an update is complete, and one that
stops on the way changes nothing.  Replaced buckets stay on disk, unread.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.operators import feed as FD
from bloomscan.plans.materialize import finished_folders
from bloomscan.sources.tables import CITIZEN_REPORT_SCHEMA

# Buckets of a new table; about one file of 128 MB each is a good size.
BUCKETS = 64


def _current_buckets(spark: SparkSession, table_dir: str) -> tuple[int, int, dict[int, str]]:
    """The number of the latest update, of the table's buckets, and each bucket's folder."""
    lists = [f"{update}/list" for update in finished_folders(spark, table_dir, "list")]
    if not lists:
        return 0, 0, {}
    latest = F.max_by(F.struct("folder", "buckets", "number"), "number").alias("of")
    # One row per bucket.
    rows = spark.read.parquet(*lists).groupBy("bucket").agg(latest).select("bucket", "of.*").collect()
    if not rows:
        return 0, 0, {}
    folders = {r.bucket: f"{table_dir}/{r.folder}/rows/bucket={r.bucket}" for r in rows}
    return max(r.number for r in rows), rows[0].buckets, folders


def merge_into_buckets(
    updates: DataFrame, table_dir: str, key: str, merge: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS
) -> None:
    """Merge rows into the table: ``merge`` gets the old and new rows of all touched buckets.

    It must keep the columns and work per ``key``.  If it gives the same result when it
    sees a row twice, a replayed micro-batch changes nothing.  ``buckets`` holds for a
    new table, which then keeps its number.  One update at a time may run.
    """
    spark = updates.sparkSession
    number, existing, folders = _current_buckets(spark, table_dir)
    buckets = existing or buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    updates = updates.persist()
    touched = [r.bucket for r in updates.select(bucket.alias("bucket")).distinct().collect()]
    before = [folders[b] for b in touched if b in folders]
    rows = spark.read.schema(updates.schema).parquet(*before).unionByName(updates) if before else updates
    folder = uuid.uuid4().hex
    # One task and so one file per bucket.
    merge(rows).select(*updates.columns, bucket.alias("bucket")).repartition("bucket").write.partitionBy("bucket").parquet(
        f"{table_dir}/{folder}/rows"
    )
    updates.unpersist()
    listed = [(number + 1, buckets, b, folder) for b in touched]
    spark.createDataFrame(listed, "number int, buckets int, bucket int, folder string").coalesce(1).write.parquet(
        f"{table_dir}/{folder}/list"
    )


def current_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table's rows; None before the first update."""
    _, _, folders = _current_buckets(spark, table_dir)
    return spark.read.parquet(*folders.values()) if folders else None


def upsert_reports(updates: DataFrame, table_dir: str, buckets: int = BUCKETS) -> None:
    """Keep the latest state of every citizen report; the newer ``fetched_at`` wins."""
    merge_into_buckets(updates.select(*FD.REPORT_COLUMNS), table_dir, "id", FD.latest_state, buckets)


def report_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The citizen report table in the feed's report columns."""
    table = current_table(spark, table_dir)
    if table is None:
        table = FD.flatten_reports(spark.createDataFrame([], CITIZEN_REPORT_SCHEMA))
    return table.select(*FD.REPORT_COLUMNS)
