"""What to expect: blooms fed by nutrients, the coming season day by day, and a changed climate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomscan.operators import features as FE
from bloomscan.operators import model as MD
from bloomscan.operators import weather as WE
from bloomscan.operators.boosting import BoostedTrees

BLOOM_LEVEL = 2
SEASON_YEAR = 2026
SEASON_MONTHS = (5, 6, 7, 8, 9)
FORECAST_COLUMNS = ["pred_level", "p0", "p1", "p2", "p3"]


def nutrient_sites(obs: DataFrame, daily: DataFrame) -> DataFrame:
    """Per point with abundant algae: how many blooms came in warm and how many in cool water.

    Blooms are distinct (lat, lon, obs_date).  The water of a bloom depends on its weather
    cell and date only, so it is simulated once per pair, however many points share it.
    A bloom whose air temperatures have gaps counts as unknown.
    """
    blooms = WE.with_cell(
        obs.where(F.col("level") >= BLOOM_LEVEL).groupBy("lat", "lon", "obs_date").agg(F.min("site").alias("site"))
    )
    key = F.struct(*WE.CELL_KEYS, "obs_date")
    events = blooms.select(*WE.CELL_KEYS, "obs_date").distinct().select(
        key.alias("click_id"), F.lit("hotspot").alias("kind"), F.col("obs_date").alias("chosen_date"),
        F.col("cell_lat").alias("lat"), F.col("cell_lon").alias("lon"),
    )
    drivers = WE.bloom_driver(WE.water_temperature(WE.event_weather(events, daily))).select("click_id.*", "driver")
    warm, nutrients = (F.count_if(F.col("driver") == name) for name in ("warm", "nutrients"))
    return blooms.join(drivers, [*WE.CELL_KEYS, "obs_date"], "left").groupBy("lat", "lon").agg(
        F.min("site").alias("site"), F.count(F.lit(1)).alias("blooms"), warm.alias("warm"), nutrients.alias("nutrients"),
        F.count_if(F.col("driver").isNull()).alias("unknown"),
    ).withColumn("nutrient_share", F.try_divide("nutrients", F.col("warm") + F.col("nutrients")))


def typical_season(
    places: DataFrame, sites: DataFrame, training: DataFrame, climatology: DataFrame, months=SEASON_MONTHS
) -> DataFrame:
    """Typical weather, or an error, at every place in each of ``months``.

    ``places`` is a stored table of ``place_id``, ``lat`` and ``lon``.  The nearest points of
    a place are the same all year, so they are searched once, not once a month.
    """
    request = (F.col("place_id") * 12 + F.col("month")).alias("request_id")
    no_error = F.lit(None).cast("string").alias("error")
    asked = places.withColumn("month", F.explode(F.array(*map(F.lit, months)))).select(
        request, "lat", "lon", F.make_date(F.lit(SEASON_YEAR), "month", F.lit(1)).alias("target_date"), no_error
    )
    near = FE.knn_sites(places.select(F.col("place_id").alias("request_id"), "lat", "lon", no_error), sites)
    near = near.withColumnRenamed("request_id", "place_id").withColumn("month", F.explode(F.array(*map(F.lit, months))))
    typical = FE.typical_weather(asked, near.select(request, "lat", "lon"), training, climatology, sites.count())
    return asked.select("request_id", "lat", "lon").join(
        typical.select("request_id", "month", *FE.WEATHER, "error"), "request_id"
    ).drop("request_id")


def season_forecast(
    typical: DataFrame, model: BoostedTrees, mapping: list[tuple[int, int]], year: int = SEASON_YEAR
) -> DataFrame:
    """A forecast for every day of the months in ``typical``; rows with an error have none."""
    first = F.make_date(F.lit(year), "month", F.lit(1))
    days = typical.withColumn("date", F.explode(F.sequence(first, F.last_day(first))))
    features = FE.feature_array(*map(F.col, ("lat", "lon", *FE.WEATHER, "date")))
    scored = MD.score(model, days.where(F.col("error").isNull()).withColumn("features", features), mapping)
    columns = ["lat", "lon", "date", *FE.WEATHER]
    return scored.select(*columns, *FORECAST_COLUMNS, "error").unionByName(
        days.where(F.col("error").isNotNull()).select(*columns, "error"), allowMissingColumns=True
    )


def expected_level() -> Column:
    return F.col("p1") + 2 * F.col("p2") + 3 * F.col("p3")


def climate_impact(
    scored: DataFrame, model: BoostedTrees, mapping: list[tuple[int, int]],
    temp_factor: float = FE.SCENARIO_TEMP_FACTOR, precip_factor: float = FE.SCENARIO_PRECIP_FACTOR,
    wind_factor: float = FE.SCENARIO_WIND_FACTOR,
) -> DataFrame:
    """Mean expected level per weather cell and month, as it is and with the weather scaled.

    ``scored`` has training rows with the model's scores; only the changed weather is scored anew.
    """
    factors = dict(zip(FE.WEATHER, (temp_factor, precip_factor, wind_factor)))
    now = scored.select("lat", "lon", "obs_date", *[(F.col(c) * f).alias(c) for c, f in factors.items()], expected_level().alias("now"))
    features = FE.feature_array(*map(F.col, ("lat", "lon", *FE.WEATHER, "obs_date")))
    changed = WE.with_cell(MD.score(model, now.withColumn("features", features), mapping))
    return changed.groupBy(*WE.CELL_KEYS, F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("now").alias("level_now"), F.avg(expected_level()).alias("level_scenario")
    ).withColumn("change", F.col("level_scenario") - F.col("level_now"))
