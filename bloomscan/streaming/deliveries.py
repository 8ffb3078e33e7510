"""The clean observation table kept in step with redelivered yearly files.

The table is bucketed by file path.  A micro-batch's deliveries are merged into the
buckets of their paths, where only the records of each path's newest delivery stay,
clean and rejected ones.  So the order of arrival does not matter, a replayed batch
changes nothing, and files that were not delivered anew are mostly left untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.operators.clean import classified_rows
from bloomscan.plans.bucket_table import current_table, merge_into_buckets
from bloomscan.sources.csv_files import parse_observation_files
from bloomscan.sources.tables import OBSERVATION_FILE_SCHEMA
from bloomscan.streaming.common import run_until_caught_up, stream_table


def stream_deliveries(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    pattern: str = "observation_files*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Take in all deliveries that have landed since the last run."""
    source = stream_table(spark, landing_dir, pattern, OBSERVATION_FILE_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A row for each delivery too: one without records replaces its path's earlier rows as well.
        listed = batch.select("file_id", F.col("path").alias("source_file"), "landed_at", F.lit("delivery").alias("kind"))
        records = classified_rows(parse_observation_files(batch)).join(listed.select("file_id", "landed_at"), "file_id")
        merge_into_buckets(records.unionByName(listed, allowMissingColumns=True), table_dir, "source_file", _newest_deliveries)

    run_until_caught_up(source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir))


def _newest_deliveries(rows: DataFrame) -> DataFrame:
    """The rows of each path's newest delivery; those of the same moment rank by ``file_id``."""
    newest = rows.where("kind = 'delivery'").groupBy("source_file").agg(
        F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id")
    )
    kept = rows.join(newest.select("file_id"), "file_id", "left_semi")
    # A replayed delivery brings its records again.
    return kept.dropDuplicates(["file_id", "kind", "obs_key"])


def current_rows(spark: SparkSession, table_dir: str, kind: str = "clean") -> DataFrame:
    """Records of each path's newest delivery: the ``clean`` ones or the ``quarantine``.

    A path whose newest delivery is unreadable has no rows.
    """
    table = current_table(spark, table_dir)
    if table is None:
        table = classified_rows(parse_observation_files(spark.createDataFrame([], OBSERVATION_FILE_SCHEMA)))
    return table.where(F.col("kind") == kind)
