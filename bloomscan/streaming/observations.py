"""Continuous ingest of landed observation rows with the batch cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bloomscan.operators.clean import classified_rows
from bloomscan.sources.tables import RAW_COLUMNS, RAW_OBSERVATION_SCHEMA, spread_small_scan
from bloomscan.streaming.common import run_until_caught_up, stream_table, with_row_key, write_batch


def stream_observation_files(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    pattern: str = "raw_observations*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Clean every landed row once; clean rows by year, rejected rows to quarantine.

    Output layout equals the batch ingest: ``out_dir/kind=clean/year=...`` and
    ``out_dir/kind=quarantine``, with a ``batch_id`` level below, so late rows
    land in their own date's year.
    """
    source = with_row_key(
        stream_table(spark, landing_dir, pattern, RAW_OBSERVATION_SCHEMA, max_files_per_trigger), RAW_COLUMNS
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(classified_rows(spread_small_scan(batch)), out_dir, batch_id, ("kind", "year"))

    run_until_caught_up(
        source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    )
