"""Spark session settings shared by every job."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar days, ANSI casts (bad text goes
# through explicit try_* functions), and adaptive execution so shuffle
# partition counts, join strategies and skewed partitions are re-planned
# from runtime sizes.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files of datasets that are no longer referenced are removed
    # by Spark (they were written by this session's own jobs).
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "bloomscan",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128-256 MB at the target scale; AQE then
    coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut long lineages, keep streaming progress and write their work
    tables under this folder, so on a cluster it must be visible to every
    executor (HDFS, object store, shared mount) and is read from
    ``spark.checkpoint.dir``.  Only a local-mode session without a setting
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and sc.master.startswith("local"):
            path = tempfile.mkdtemp(prefix="bloomscan-checkpoints-")
        if not path:
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
            )
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")
