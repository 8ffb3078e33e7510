"""Write-once tables: reuse a readable, non-empty table, else rebuild it."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def readable_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path`` if it exists and has a row."""
    try:
        df = spark.read.parquet(path)
        return None if df.isEmpty() else df
    except AnalysisException as error:
        # Missing or without a file; any other failure may pass and must not
        # be taken for an empty table.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_mode(replace: bool) -> str:
    """Spark save mode: replace only folders the caller owns, else never delete."""
    return "overwrite" if replace else "errorifexists"


def _finished(spark: SparkSession, path: str) -> bool:
    """Whether Spark's marker of a completed write lies in the folder."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def materialize_or_reuse(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Reuse the table at ``path`` when usable; otherwise build, write, re-read.

    Re-reading the written files cuts the lineage, so later jobs start from
    the table rather than recomputing its plan.  Nothing is ever deleted: an
    earlier table without rows is written into, and any other folder at ``path``,
    such as a write that was cut short, raises an error.
    """
    existing, finished = readable_table(spark, path), _finished(spark, path)
    if existing is not None:
        if not finished:
            raise RuntimeError(f"unfinished table: remove {path} to have it built again")
        return existing
    writer = build().write.mode("append" if finished else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def finished_folders(spark: SparkSession, path: str, last: str = "") -> list[str]:
    """Folders below ``path`` whose table ``last`` (or that themselves) was written to the end, oldest first."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, f"*/{last}/_SUCCESS" if last else "*/_SUCCESS")
    done = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker) or []
    found = []
    for file in done:
        folder = file.getPath().getParent()
        found.append((file.getModificationTime(), (folder.getParent() if last else folder).toString()))
    return [folder for _, folder in sorted(found)]


def finished_attempt(spark: SparkSession, path: str) -> str | None:
    """The first folder below ``path`` whose write was completed."""
    return next(iter(finished_folders(spark, path)), None)


def build_once(
    spark: SparkSession, path: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None
) -> DataFrame:
    """The table kept at ``path``, built if no attempt to write it was completed.

    Every attempt writes to a folder of its own, so one that was cut short is in
    nobody's way, and of two at the same time readers agree on one.
    """
    done = finished_attempt(spark, path)
    if done is None:
        writer = build().write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/{uuid.uuid4().hex}")
        done = finished_attempt(spark, path)
    table = readable_table(spark, done)
    # A partitioned table without rows has no file that could tell its columns.
    return spark.createDataFrame([], build().schema) if table is None else table
