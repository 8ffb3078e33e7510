"""Citizen-report snapshots as a stream: latest state per report, per-day counts.

Latest state is a streaming aggregation (``max_by`` on fetch time) whose
per-report state lives in the query checkpoint; each micro-batch's changed
reports are merged into the report table, touching only the hash buckets they
fall in.  Day counts keep a table of each report's day in the same way, so a
report that moves moves its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.operators import feed as FD
from bloomscan.plans.bucket_table import current_table, merge_into_buckets, upsert_reports
from bloomscan.sources.tables import CITIZEN_REPORT_SCHEMA
from bloomscan.streaming.common import run_until_caught_up, stream_table


def stream_citizen_reports(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    pattern: str = "citizen_reports*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the report stream until caught up, upserting the report table."""
    source = stream_table(spark, landing_dir, pattern, CITIZEN_REPORT_SCHEMA, max_files_per_trigger)
    value_cols = [c for c in FD.REPORT_COLUMNS if c != "id"]
    latest = (
        FD.flatten_reports(source)
        .groupBy("id")
        .agg(F.max_by(F.struct(*value_cols), F.col("fetched_at")).alias("v"))
        .select("id", *[F.col("v")[c].alias(c) for c in value_cols])
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_reports(batch, table_dir)

    run_until_caught_up(
        latest.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    )


def stream_feed_daily_counts(
    spark: SparkSession,
    landing_dir: str,
    days_dir: str,
    checkpoint_dir: str,
    pattern: str = "citizen_reports*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the day-count stream until caught up, keeping each report's day."""
    source = stream_table(spark, landing_dir, pattern, CITIZEN_REPORT_SCHEMA, max_files_per_trigger)
    changes = _newest_days(FD.flatten_reports(source).select("id", "fetched_at", F.to_date("reported_at").alias("day")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_into_buckets(batch, days_dir, "id", _newest_days)

    run_until_caught_up(
        changes.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    )


def _newest_days(days: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("fetched_at", "day"), F.col("fetched_at")).alias("v")
    return days.groupBy("id").agg(newest).select("id", "v.fetched_at", "v.day")


def day_counts(spark: SparkSession, days_dir: str) -> DataFrame:
    """Current per-day report counts; reports without a readable time count nowhere."""
    days = current_table(spark, days_dir)
    if days is None:
        return spark.createDataFrame([], "day date, n bigint")
    return days.where(F.col("day").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
