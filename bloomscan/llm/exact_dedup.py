"""Exact deduplication against a persistent digest index."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.llm.common import cut_lineage, new_folder, read_table, text_or_empty


class DigestIndex:
    """A table of text digests, bucketed and sorted by digest.

    One row per distinct text seen so far: ``digest``, ``keep_id`` (the row
    that stays), ``batch`` (the load that brought it) and ``buckets`` (how many the
    files are dealt into).  New data is compared by a sort-merge anti-join, for
    which the stored side needs no shuffle, and its unseen digests are appended.

    The files at ``path`` are the index: a session whose catalog does not know the
    table registers it again with the stored number of buckets.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 64):
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def _register(self, digests: DataFrame) -> None:
        """Make the table known to the catalog, with all that is stored at its path."""
        columns = digests.select("digest", "keep_id", F.lit("").alias("batch"), F.lit(0).alias("buckets")).schema
        try:
            stored = self.spark.read.parquet(self.path)
            first = stored.select("buckets").first()
            columns, self.buckets = stored.schema, first["buckets"] if first else self.buckets
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns)
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {self.table} ({fields}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def append(self, digests: DataFrame, batch: str) -> None:
        """Add the digests (``digest``, ``keep_id``) that the index does not hold yet."""
        if not self.spark.catalog.tableExists(self.table):
            self._register(digests)
        digests = digests.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        (
            digests.select("digest", "keep_id", F.lit(batch).alias("batch"), F.lit(self.buckets).alias("buckets"))
            .repartition(self.buckets, "digest").write.mode("append").format("parquet")
            .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path)
            .saveAsTable(self.table)
        )


def new_index(spark: SparkSession, buckets: int | None = None) -> DigestIndex:
    """An empty index below the shared folder, with as many buckets as shuffles have partitions."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}", new_folder(spark, "text-digests"), buckets)


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Decide for every row whether it stays, and add new texts to the index.

    Reads ``doc_id`` and ``text`` (null counts as empty) and ignores other
    columns.  Of equal texts the row with the largest ``doc_id`` stays (a null
    id only if all are null); rows that repeat the staying id all stay.  A text
    that an earlier batch brought keeps the row chosen then, so all its new
    copies go.  ``group_size`` counts the copies in this batch.

    The index learns the texts at once.  Give a batch that may have to be repeated,
    because its result could be lost, a name: under the same name it is decided as before.
    """
    batch = batch or uuid.uuid4().hex
    rows = docs.select("doc_id", F.sha2(text_or_empty().cast("binary"), 256).alias("text_sha256"))
    rows = rows.withColumn("digest", F.unhex("text_sha256"))
    groups = cut_lineage(
        rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    index.append(groups, batch)
    # Stored apart from the buckets, so that rows of a very common text can be split among tasks.
    decided = cut_lineage(groups.drop("keep_id").join(index.read(), "digest"))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("batch") == batch)
    return rows.join(decided, "digest").select(
        "doc_id", "keep_id", "group_size", stays.alias("kept"), "text_sha256"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    return deduplicate(read_table(spark, data_dir, "documents"), new_index(spark))
