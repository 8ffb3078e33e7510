"""Declared schemas and readers for the landed tables.

Landed data is read with declared schemas so a drifting file never changes a
column's type silently.  Each reader takes the folder that holds the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

# Official observation rows exactly as landed: every value is the file's text.
RAW_OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField(name, S)
        for name in (
            "source_file", "site", "region", "obs_date", "level", "level_text",
            "tracking", "upkeep", "notes", "coords",
        )
    ]
)
RAW_COLUMNS = [f.name for f in RAW_OBSERVATION_SCHEMA.fields]

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("time", T.ArrayType(S)),
        T.StructField("temperature_2m_mean", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
        T.StructField("wind_speed_10m_mean", T.ArrayType(T.DoubleType())),
    ]
)

WEATHER_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("cell_lat", T.DoubleType()),
        T.StructField("cell_lon", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("daily", DAILY_SCHEMA),
    ]
)

CITIZEN_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("service_request_id", S),
        T.StructField("requested_datetime", S),
        T.StructField("status", S),
        T.StructField("agency_responsible", S),
        T.StructField("description", S),
        T.StructField("lat", S),
        T.StructField("long", S),
        T.StructField("attributes", T.MapType(S, S)),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

FORECAST_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("date", S),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("name", S),
    ]
)

MAP_CLICK_SCHEMA = T.StructType(
    [
        T.StructField("click_id", T.LongType()),
        T.StructField("clicked_at", T.TimestampType()),
        T.StructField("kind", S),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("chosen_date", T.DateType()),
    ]
)

REGION_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("province", T.IntegerType()),
        T.StructField("date", T.DateType()),
    ]
)

REGION_SCHEMA = T.StructType(
    [
        T.StructField("region_id", T.IntegerType()),
        T.StructField("region", S),
        T.StructField("map_name", S),
    ]
)

BOUNDARY_SCHEMA = T.StructType(
    [
        T.StructField("feature_no", T.IntegerType()),
        T.StructField("type", S),
        T.StructField("properties", T.StructType([T.StructField("name", S)])),
        T.StructField(
            "geometry",
            T.StructType([T.StructField("type", S), T.StructField("coordinates", S)]),
        ),
    ]
)

MERGE_RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("new_name", S),
        T.StructField("areas", T.ArrayType(S)),
    ]
)

# Yearly files of single districts, delivered with their original bytes.
OBSERVATION_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", S),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "observation_files": OBSERVATION_FILE_SCHEMA,
    "raw_observations": RAW_OBSERVATION_SCHEMA,
    "weather_responses": WEATHER_RESPONSE_SCHEMA,
    "citizen_reports": CITIZEN_REPORT_SCHEMA,
    "forecast_requests": FORECAST_REQUEST_SCHEMA,
    "map_clicks": MAP_CLICK_SCHEMA,
    "region_requests": REGION_REQUEST_SCHEMA,
    "regions": REGION_SCHEMA,
    "boundaries": BOUNDARY_SCHEMA,
    "merge_rules": MERGE_RULE_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` inside ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_raw_observations(spark: SparkSession, base: str) -> DataFrame:
    """Landed observation rows plus ``obs_key``, a stable per-row key.

    The key hashes the Parquet file path and the row's position in that file,
    so repeated rows get different keys and a re-read gives the same keys.
    """
    df = spark.read.schema(RAW_OBSERVATION_SCHEMA).parquet(table_path(base, "raw_observations"))
    return df.select(
        *RAW_COLUMNS,
        F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias("obs_key"),
    )


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer partitions than task slots over all slots.

    A small landed file can scan into a handful of row-group partitions,
    which leaves most cores idle during CPU-heavy parsing.  Large inputs
    already have more partitions than slots and pass through untouched, so
    the round-robin shuffle is only paid on small data.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
