"""Citizen reports, the observation store and the merged public feed.

Latest-state selection is an aggregate (``max_by`` on fetch time), so Spark
combines map-side before the shuffle: a report fetched in many snapshots
costs one partial row per task, never a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomscan.functions.parsing import decimal_text, iso_instant
from bloomscan.operators.joins import broadcast_if_small

# Attribute key holding the citizen's severity answer.
LEVEL_ATTRIBUTE = "algae_level"

REPORT_COLUMNS = [
    "id", "reported_at", "level", "status", "upkeep", "description",
    "latitude", "longitude", "fetched_at",
]

STORE_COLUMNS = [
    "id", "location", "operator", "date", "level", "txt", "tracking", "upkeep",
    "description", "latitude", "longitude",
]

FEED_COLUMNS = [
    "source", "id", "location", "operator", "region_id", "date_time", "level", "txt",
    "tracking", "upkeep", "description", "latitude", "longitude",
]


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Landed report snapshots in the feed's field names and types."""
    answer = F.col("attributes")[LEVEL_ATTRIBUTE]
    has_key = F.map_contains_key("attributes", LEVEL_ATTRIBUTE)
    level = (
        F.when(~has_key | F.col("attributes").isNull(), F.lit(0))
        .when(answer.isin("0", "1", "2", "3"), answer.cast("int"))
    )
    return reports.select(
        F.col("service_request_id").alias("id"),
        iso_instant(F.col("requested_datetime")).alias("reported_at"),
        level.alias("level"),
        "status",
        F.col("agency_responsible").alias("upkeep"),
        "description",
        decimal_text(F.col("lat")).alias("latitude"),
        decimal_text(F.col("long")).alias("longitude"),
        "fetched_at",
    )


def latest_state(flat: DataFrame) -> DataFrame:
    """One row per report id: the snapshot with the latest fetch time.

    Equal (id, fetched_at) rows are copies, so which copy wins is irrelevant.
    """
    value_cols = [c for c in REPORT_COLUMNS if c != "id"]
    latest = flat.groupBy("id").agg(
        F.max_by(F.struct(*value_cols), F.col("fetched_at")).alias("v")
    )
    return latest.select("id", *[F.col("v")[c].alias(c) for c in value_cols])


def citizen_report_latest(reports: DataFrame) -> DataFrame:
    """Latest snapshot of every report, in the feed's fields."""
    return latest_state(flatten_reports(reports))


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by id: the row with the newer ``fetched_at`` wins."""
    return latest_state(current.select(*REPORT_COLUMNS).unionByName(updates.select(*REPORT_COLUMNS)))


def region_codes(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct region texts with their id and map name; exact text match only."""
    counts = clean.groupBy("region").agg(F.count("*").alias("rows"))
    ref = regions.where(F.col("region").isNotNull()).select("region", "region_id", "map_name")
    return counts.join(ref, "region", "left").select("region", "region_id", "map_name", "rows")


def unified_feed(latest_reports: DataFrame, store: DataFrame, regions: DataFrame) -> DataFrame:
    """Citizen reports and stored official rows in one feed, duplicates kept."""
    citizen = latest_reports.select(
        F.lit("citizen").alias("source"),
        "id",
        F.lit("").alias("location"),
        F.lit("").alias("operator"),
        F.lit(None).cast("int").alias("region_id"),
        F.col("reported_at").alias("date_time"),
        "level",
        F.col("status").alias("txt"),
        F.lit("").alias("tracking"),
        "upkeep", "description", "latitude", "longitude",
    )
    ref = regions.where(F.col("region").isNotNull()).select(
        F.col("region").alias("operator"), "region_id"
    )
    official = store.join(ref, "operator", "left").select(
        F.lit("official").alias("source"),
        F.col("id").cast("string").alias("id"),
        "location", "operator", "region_id",
        F.col("date").cast("timestamp").alias("date_time"),
        "level", "txt", "tracking", "upkeep", "description", "latitude", "longitude",
    )
    return citizen.unionByName(official)


def region_day_lookup(requests: DataFrame, regions: DataFrame, store: DataFrame) -> DataFrame:
    """Stored rows of the requested region (exact text) on the requested day."""
    probes = requests.join(
        regions.where(F.col("region").isNotNull()).select(
            F.col("region_id").alias("province"), F.col("region").alias("operator")
        ),
        "province",
    ).where(F.col("date").isNotNull())
    return broadcast_if_small(probes).join(store, ["operator", "date"]).select(
        "request_id", "province", "date", "location", "level", "txt", "description",
        "latitude", "longitude",
    )


def daily_counts(feed: DataFrame) -> DataFrame:
    """Feed items per UTC calendar day; undated items are skipped."""
    return (
        feed.where(F.col("date_time").isNotNull())
        .groupBy(F.to_date("date_time").alias("day"))
        .agg(F.count("*").alias("n"))
    )


def day_status(counts: DataFrame, requests: DataFrame, regions: DataFrame, store: DataFrame) -> DataFrame:
    """Latest day plus national (feed) and regional (store) counts per request."""
    latest = counts.select(F.max("day")).scalar()
    region_text = regions.where(F.col("region").isNotNull()).select(
        F.col("region_id").alias("province"), F.col("region").alias("operator")
    )
    regional = (
        store.groupBy("operator", "date").agg(F.count("*").alias("regional"))
        .join(region_text, "operator")
        .select("province", "date", "regional")
    )
    national = counts.select(F.col("day").alias("date"), F.col("n").alias("national"))
    return (
        requests.join(national, "date", "left")
        .join(regional, ["province", "date"], "left")
        .select(
            "request_id", latest.alias("latest_day"),
            F.coalesce("national", F.lit(0)).cast("long").alias("national"),
            F.coalesce("regional", F.lit(0)).cast("long").alias("regional"),
        )
    )
