"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomscan.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path below the shared checkpoint folder; nothing exists there yet."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder.

    Later jobs start from the stored rows, so an expensive input is computed
    once and a lost executor costs one partition, not the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def number_rows(
    rows: DataFrame, groups: list[str], order: list[str], into: str, buckets: int = 256
) -> DataFrame:
    """Add ``into``: gapless numbers from 0 within each group, however large it is.

    Rows are numbered inside (group, hash bucket) and shifted by the sizes of
    the group's earlier buckets, so no task sorts a whole group.  ``order``
    names the columns that tell rows apart; rows equal in all of them are
    interchangeable.  ``rows`` is evaluated twice: pass a stored or cheap one.
    """
    cells = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cells.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
        .select(*groups, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (
        cells.withColumn("_rank", F.row_number().over(inside) - 1)
        .join(offsets, [*groups, "_bucket"])
        .withColumn(into, (F.col("_before") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_rank", "_before")
    )


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))
