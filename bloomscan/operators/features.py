"""Model features, request validation, typical weather and the climate scenario.

Requests are answered in bulk: a table of forecast requests is one probe
table, joined to pre-aggregated history instead of being looped over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomscan.functions.geo import doy_cos, doy_sin
from bloomscan.functions.parsing import REQUEST_DATE_FORMATS, request_date, strip_ws
from bloomscan.operators.joins import broadcast_if_small
from bloomscan.operators.spatial import nearest_points

WEATHER = ["temp_7d", "precip_7d", "wind_7d"]
# Model feature order.
FEATURES = ["lat", "lon", "temp_7d", "precip_7d", "wind_7d", "doy_sin", "doy_cos", "year"]

K_NEAREST = 5
MIN_LOCAL_ROWS = 5

INVALID_REQUEST = "invalid request"
BAD_DATE = "bad date"
TOO_FEW_SITES = "too few sites"
NO_MONTH_DATA = "no data for month"

# Climate scenario: multiply monthly temperature (Celsius as is) and precipitation.
SCENARIO_TEMP_FACTOR = 1.02
SCENARIO_PRECIP_FACTOR = 1.2
SCENARIO_WIND_FACTOR = 1.0
SCENARIO_MONTHS = (5, 6, 7, 8, 9)
SCENARIO_DAY = 15
SCENARIO_YEAR = 2026


def calendar_features(clean: DataFrame) -> DataFrame:
    """Year, day of year and its seasonal sine and cosine per clean observation."""
    return clean.select(
        "site", "obs_date",
        F.year("obs_date").alias("year"),
        F.dayofyear("obs_date").alias("doy"),
        doy_sin(F.dayofyear("obs_date")).alias("doy_sin"),
        doy_cos(F.dayofyear("obs_date")).alias("doy_cos"),
    )


def feature_array(lat, lon, temp, precip, wind, day) -> F.Column:
    """The eight model features as array<double>, in model order."""
    doy = F.dayofyear(day)
    return F.array(
        lat.cast("double"), lon.cast("double"), temp.cast("double"), precip.cast("double"),
        wind.cast("double"), doy_sin(doy), doy_cos(doy), F.year(day).cast("double"),
    )


def training_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows with complete weather as (features, label).

    Keeps lat, lon, month and the weather for the forecast lookups, and
    ``obs_key`` when present for reproducible splits.
    """
    full = enriched.where(
        F.col("temp_7d").isNotNull() & F.col("precip_7d").isNotNull() & F.col("wind_7d").isNotNull()
    )
    keep = ["obs_key"] if "obs_key" in enriched.columns else []
    return full.select(
        "site", "obs_date",
        feature_array(F.col("lat"), F.col("lon"), F.col("temp_7d"), F.col("precip_7d"), F.col("wind_7d"), F.col("obs_date")).alias("features"),
        F.col("level").alias("label"),
        "lat", "lon", F.month("obs_date").alias("month"), *WEATHER, *keep,
    )


def distinct_sites(training: DataFrame) -> DataFrame:
    """Distinct (lat, lon) points of the training rows with their row counts."""
    return training.groupBy("lat", "lon").agg(F.count("*").alias("rows"))


def monthly_climatology(training: DataFrame) -> DataFrame:
    """Row count and mean 7-day weather per calendar month."""
    return training.groupBy("month").agg(
        F.count("*").alias("rows"), *[F.avg(c).alias(c) for c in WEATHER]
    )


def validate_requests(requests: DataFrame, formats=REQUEST_DATE_FORMATS) -> DataFrame:
    """Parsed target date (first matching format) and an error for unusable requests."""
    target = request_date(F.col("date"), formats)
    bad = F.col("lat").isNull() | F.col("lon").isNull() | F.col("name").isNull() | (strip_ws(F.col("name")) == "")
    return requests.select(
        "request_id", target.alias("target_date"), "lat", "lon", "name",
        F.when(bad, F.lit(INVALID_REQUEST)).when(target.isNull(), F.lit(BAD_DATE)).alias("error"),
    )


def knn_sites(valid: DataFrame, sites: DataFrame, k: int = K_NEAREST) -> DataFrame:
    """k nearest distinct measurement points per valid request (degrees)."""
    probes = valid.where(F.col("error").isNull()).select("request_id", "lat", "lon")
    near = nearest_points(probes, sites.select("lat", "lon"), k, "request_id", ["lat", "lon"], "dist")
    return near.select("request_id", F.col("rank").cast("int").alias("rank"), "lat", "lon", "dist")


def neighbour_observations(knn: DataFrame, valid: DataFrame, training: DataFrame) -> DataFrame:
    """Training rows at each request's nearest points in the request's month."""
    probes = knn.join(
        valid.select("request_id", F.month("target_date").alias("month")), "request_id"
    ).select("request_id", "lat", "lon", "month")
    return broadcast_if_small(probes).join(training, ["lat", "lon", "month"]).select(
        "request_id", "lat", "lon", "obs_date", *WEATHER
    )


def typical_weather(
    valid: DataFrame,
    knn: DataFrame,
    training: DataFrame,
    climatology: DataFrame,
    n_sites: int,
    k: int = K_NEAREST,
    min_rows: int = MIN_LOCAL_ROWS,
) -> DataFrame:
    """Nearby means when at least ``min_rows`` rows exist, else the month's means.

    History is pre-aggregated per (lat, lon, month) before it meets the
    requests, so a request next to a very busy site costs one row per point.
    """
    history = training.groupBy("lat", "lon", "month").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(f"s_{c}") for c in WEATHER]
    )
    probes = valid.where(F.col("error").isNull()).select(
        "request_id", F.month("target_date").alias("month")
    )
    local = (
        knn.select("request_id", "lat", "lon")
        .join(probes, "request_id")
        .join(history, ["lat", "lon", "month"])
        .groupBy("request_id")
        .agg(F.sum("n").alias("n_local"), *[F.sum(f"s_{c}").alias(f"s_{c}") for c in WEATHER])
    )
    clim = climatology.select("month", *[F.col(c).alias(f"g_{c}") for c in WEATHER], F.lit(True).alias("has_month"))
    joined = probes.join(local, "request_id", "left").join(clim, "month", "left")
    n_local = F.coalesce(F.col("n_local"), F.lit(0)).cast("long")
    use_local = n_local >= min_rows
    error = (
        F.when(F.lit(n_sites < k), F.lit(TOO_FEW_SITES))
        .when(~use_local & F.col("has_month").isNull(), F.lit(NO_MONTH_DATA))
    )
    values = {
        c: F.when(error.isNull(), F.when(use_local, F.col(f"s_{c}") / F.col("n_local")).otherwise(F.col(f"g_{c}")))
        for c in WEATHER
    }
    return joined.select(
        "request_id", F.col("month").cast("int").alias("month"), n_local.alias("n_local"),
        (~use_local).alias("used_fallback"),
        *[values[c].alias(c) for c in WEATHER],
        error.alias("error"),
    )


def scenario_weather(
    climatology: DataFrame,
    temp_factor: float = SCENARIO_TEMP_FACTOR,
    precip_factor: float = SCENARIO_PRECIP_FACTOR,
    wind_factor: float = SCENARIO_WIND_FACTOR,
) -> DataFrame:
    """Monthly climatology scaled by the scenario factors (Celsius scaled as is)."""
    return climatology.select(
        "month",
        (F.col("temp_7d") * temp_factor).alias("temp_7d"),
        (F.col("precip_7d") * precip_factor).alias("precip_7d"),
        (F.col("wind_7d") * wind_factor).alias("wind_7d"),
    )


def round_half_even(value, places: int = 4) -> F.Column:
    """Half-even rounding of the scaled value, as array libraries round floats.

    The value is multiplied by 10^places, rounded half to even and divided
    back; 61.19975 gives 61.1998 even though its binary value lies just below
    the half.
    """
    scale = float(10 ** places)
    return F.bround(value * scale, 0) / scale


def place_label(lat, lon) -> F.Column:
    """``Lat: x, Lon: y`` with half-even rounding to 4 places, shortest text."""
    return F.concat(
        F.lit("Lat: "), round_half_even(lat).cast("string"), F.lit(", Lon: "), round_half_even(lon).cast("string")
    )


def scenario_grid(
    sites: DataFrame,
    scenario: DataFrame,
    year: int = SCENARIO_YEAR,
    months=SCENARIO_MONTHS,
    day: int = SCENARIO_DAY,
) -> DataFrame:
    """Every distinct point for each scenario month, with scenario weather.

    The scenario table has at most twelve rows, so joining it is a broadcast.
    """
    grid = sites.select(
        "lat", "lon", F.explode(F.array(*[F.lit(m) for m in months])).alias("month")
    ).withColumn("date", F.make_date(F.lit(year), F.col("month"), F.lit(day)))
    weather = F.broadcast(scenario.select("month", *WEATHER, F.lit(False).alias("weather_imputed")))
    joined = grid.join(weather, "month", "left")
    doy = F.dayofyear("date")
    return joined.select(
        "lat", "lon", F.col("month").cast("int").alias("month"), "date",
        doy.alias("doy"), doy_sin(doy).alias("doy_sin"), doy_cos(doy).alias("doy_cos"),
        F.lit(year).alias("year"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in WEATHER],
        F.coalesce(F.col("weather_imputed"), F.lit(True)).alias("weather_imputed"),
        place_label(F.col("lat"), F.col("lon")).alias("place"),
    )
