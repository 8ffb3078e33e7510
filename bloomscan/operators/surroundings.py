"""What observations within a radius tell about a place: trends, exceptions and the trust in citizen reports.

Observations are summed up per measurement point first.  Which points lie near which is
found once between distinct points, so a site with very many rows costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomscan.operators import feed as FD
from bloomscan.operators.spatial import radius_join

#: Days of the year that count as the same time of year, on either side.
SEASON_DAYS = 10
ABUNDANT = 2


def nearby_points(places: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs of a distinct place (``at``: its lat and lon) and a point (``lat``, ``lon``) within 10 km."""
    probes = places.select(F.struct("lat", "lon").alias("at"), "lat", "lon").distinct()
    return radius_join(probes, points.select("lat", "lon").distinct(), probe_id="at").select("at", "lat", "lon")


def rising_risk(clean: DataFrame) -> DataFrame:
    """For each point, the trend of the share of abundant algae within 10 km over the years.

    Every year with rows weighs once; a single year has no trend.
    """
    yearly = clean.groupBy("lat", "lon", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("level") >= ABUNDANT).alias("high")
    )
    around = nearby_points(yearly, yearly).join(yearly, ["lat", "lon"]).groupBy("at", "year").agg(
        F.sum("rows").alias("rows"), (F.sum("high") / F.sum("rows")).alias("share")
    )
    return around.groupBy("at").agg(
        F.count(F.lit(1)).cast("int").alias("years"), F.sum("rows").alias("rows"), F.max("year").alias("last_year"),
        F.max_by("share", "year").alias("last_share"),
        F.when(F.count(F.lit(1)) > 1, F.regr_slope("share", F.col("year").cast("double"))).alias("trend"),
    ).select("at.lat", "at.lon", "years", "rows", "last_year", "last_share", "trend")


def current_situation(clean: DataFrame) -> DataFrame:
    """Each point's latest level against earlier years' levels within 10 km at the same time of year."""
    latest = clean.groupBy("lat", "lon").agg(
        F.max(F.struct("obs_date", "level")).alias("top"), F.max(F.struct("obs_date", "site"))["site"].alias("site")
    ).select(F.struct("lat", "lon").alias("at"), "site", F.col("top.obs_date").alias("latest_date"), F.col("top.level").alias("now"))
    history = clean.groupBy("lat", "lon", F.year("obs_date").alias("year"), F.dayofyear("obs_date").alias("doy"), "level").agg(
        F.count(F.lit(1)).alias("n")
    )
    season = F.abs(F.col("doy") - F.dayofyear("latest_date")) <= SEASON_DAYS
    earlier = (
        nearby_points(clean, clean).join(latest.drop("site"), "at").join(history, ["lat", "lon"])
        .where(season & (F.col("year") < F.year("latest_date"))).groupBy("at").agg(
            F.sum("n").alias("history_rows"),
            *((F.sum(F.when(beats, F.col("n")).otherwise(0)) / F.sum("n")).alias(name) for name, beats in (
                ("higher_share", F.col("level") > F.col("now")), ("lower_share", F.col("level") < F.col("now")),
            )),
        )
    )
    return latest.join(earlier, "at", "left").select(
        "at.lat", "at.lon", "site", "latest_date", F.col("now").alias("level"),
        F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"), "higher_share", "lower_share",
    )


def citizen_agreement(reports: DataFrame, clean: DataFrame) -> DataFrame:
    """Citizen reports by the level they state and the highest official one within 10 km that day.

    Takes landed snapshots; only the latest of each report counts, and only if it
    states a level from 0 to 3, a time and a place.
    """
    snapshot = F.max_by(F.struct(*reports.columns), "fetched_at").alias("latest")
    latest = reports.groupBy("service_request_id").agg(snapshot).select("latest.*")
    stated = FD.flatten_reports(latest.where(F.col("attributes")["algae_level"].isin("0", "1", "2", "3"))).select(
        "id", F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).alias("at"),
        F.to_date("reported_at").alias("day"), F.col("level").cast("int").alias("citizen_level"),
    ).where("day IS NOT NULL AND at.lat IS NOT NULL AND at.lon IS NOT NULL")
    daily = clean.groupBy("lat", "lon", F.col("obs_date").alias("day")).agg(F.max("level").alias("level"))
    official = (
        stated.join(nearby_points(stated.select("at.*"), clean), "at").join(daily, ["lat", "lon", "day"])
        .groupBy("id").agg(F.max("level").cast("int").alias("official_level"))
    )
    return stated.join(official, "id", "left").groupBy("citizen_level", "official_level").agg(F.count(F.lit(1)).alias("reports"))
