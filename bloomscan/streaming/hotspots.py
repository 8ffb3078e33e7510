"""The hotspot map kept current as observation files land.

The stream keeps, in its checkpoint state, the maximum severity per
(file, site, lat, lon, year).  Each micro-batch merges the changed maxima into
a small maxima table, from which the hotspots are derived on reading.  Keeping the
file in the key lets a later lower-case file displace its capitalised twin,
as in the batch rules; the maxima table is tiny next to the observations, so
deriving the map from it stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.functions import coords as C
from bloomscan.functions.parsing import observation_date, severity_level
from bloomscan.operators import hotspots as HS
from bloomscan.plans.bucket_table import current_table, merge_into_buckets
from bloomscan.sources.tables import RAW_OBSERVATION_SCHEMA
from bloomscan.streaming.common import run_until_caught_up, stream_table

KEY = ["source_file", "site", "lat", "lon", "year"]
MAXIMA_SCHEMA = "source_file string, site string, lat double, lon double, year int, max_level int"


def _tagged(raw: DataFrame) -> DataFrame:
    tagged = raw.where(F.col("source_file").rlike(HS.TAGGED_FILE)).select(
        "source_file", "site",
        observation_date(F.col("obs_date")).alias("obs_date"),
        severity_level(F.col("level")).alias("level"),
        C.lenient_lat(F.col("coords")).alias("lat"),
        C.lenient_lon(F.col("coords")).alias("lon"),
        F.regexp_extract("source_file", HS.TAGGED_FILE, 2).cast("int").alias("yy"),
    )
    return tagged.select(
        "source_file", "site", "lat", "lon",
        F.coalesce(F.year("obs_date"), F.col("yy") + 2000).alias("year"),
        "level",
    )


def hotspots_from_maxima(maxima: DataFrame, focus_year: int = HS.DEFAULT_FOCUS_YEAR, years=HS.DEFAULT_YEARS) -> DataFrame:
    """Hotspot rows from per-file maxima, with the batch file-selection rule."""
    files = maxima.select("source_file").distinct()
    kept_files = HS.tagged_files(files)
    yearly = (
        maxima.join(kept_files, "source_file", "left_semi")
        .where(F.col("site").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("site", "lat", "lon", "year")
        .agg(F.max("max_level").alias("max_level"))
        .where(F.col("max_level").isNotNull())
    )
    return HS.hotspots(HS.site_risk(yearly, focus_year, years))


def _highest(maxima: DataFrame) -> DataFrame:
    return maxima.groupBy(*KEY).agg(F.max("max_level").alias("max_level"))


def hotspot_table(spark: SparkSession, maxima_dir: str) -> DataFrame:
    """The hotspots of all observations that the stream has seen."""
    maxima = current_table(spark, maxima_dir)
    return hotspots_from_maxima(spark.createDataFrame([], MAXIMA_SCHEMA) if maxima is None else maxima)


def stream_hotspot_map(
    spark: SparkSession,
    landing_dir: str,
    maxima_dir: str,
    checkpoint_dir: str,
    pattern: str = "raw_observations*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the hotspot stream over ``landing_dir`` until it has caught up."""
    source = stream_table(spark, landing_dir, pattern, RAW_OBSERVATION_SCHEMA, max_files_per_trigger)
    maxima = _tagged(source).groupBy(*KEY).agg(F.max("level").alias("max_level"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_into_buckets(batch, maxima_dir, "site", _highest)

    run_until_caught_up(
        maxima.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    )
