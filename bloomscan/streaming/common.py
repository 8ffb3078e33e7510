"""Stream sources, idempotent micro-batch sinks and a run-to-completion helper.

Sinks write each micro-batch into its own ``batch_id`` partition with
dynamic partition overwrite.  If a batch is replayed after a failure (its
offsets were logged but its commit was not), the replay rewrites exactly the
partitions of the first attempt, so rows are neither lost nor repeated.
Progress (offsets, commits) and operator state live in each query's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stream_table(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """What lands in ``folder`` under names like ``pattern``, read as a stream.

    A name may stand for a file or for a table folder, whose part files count as
    they land.  Names that appear later are found too.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def with_row_key(stream: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` plus ``obs_key`` (file path and row position hash)."""
    return stream.select(
        *columns,
        F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("obs_key"),
    )


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch into its own partitions; a replay overwrites them."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def run_until_caught_up(writer) -> None:
    """Start a query that processes everything available, then stops.

    Restarting the same query later (same checkpoint) resumes after the last
    committed batch.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
