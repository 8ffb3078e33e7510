"""Replay the last season's forecasts with what was known before it began."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomscan.operators import features as FE
from bloomscan.operators import model as MD
from bloomscan.operators.boosting import BoostedTrees
from bloomscan.session import checkpoint_root


def split_season(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows before the latest year, and those of that year."""
    year = F.year("obs_date")
    latest = training.agg(F.max(year)).first()[0]
    return training.where(year < F.lit(latest)), training.where(year == F.lit(latest))


def forecast_season(
    training: DataFrame, fit: Callable[[DataFrame, DataFrame], BoostedTrees] = MD.fit_model
) -> DataFrame:
    """The season's rows, each with the forecast that a request for its place and date would have got.

    Measurement points, typical weather, monthly means and the model come from the
    earlier years; of a season row only place, date and label are read.  Adds
    ``error``, ``used_fallback``, ``pred_level`` (null without a forecast) and
    ``usual``, history's most frequent level.
    """
    history, season = split_season(training)
    checkpoint_root(training.sparkSession)
    asked = season.select("lat", "lon", "obs_date", F.month("obs_date").alias("month"), "label")
    # Typical weather depends on place and month only.  Stored, so that the ids stay as they are.
    places = asked.groupBy("lat", "lon", "month").agg(F.min("obs_date").alias("target_date")).select(
        F.monotonically_increasing_id().alias("request_id"), "*", F.lit(None).cast("string").alias("error")
    ).checkpoint()
    sites = FE.distinct_sites(history)
    typical = FE.typical_weather(places, FE.knn_sites(places, sites), history, FE.monthly_climatology(history), sites.count())
    weather = places.select("request_id", "lat", "lon", "month").join(
        typical.select("request_id", "used_fallback", *FE.WEATHER, "error"), "request_id"
    ).drop("request_id").checkpoint()
    rows = asked.join(weather, ["lat", "lon", "month"])
    possible = rows.where(F.col("error").isNull())
    if possible.isEmpty():
        return rows.select("*", F.lit(None).cast("int").alias("pred_level"), F.lit(None).cast("int").alias("usual"))
    mapping = MD.encode_labels(history).checkpoint()
    levels = [(r["level"], r["class_index"], r["rows"]) for r in mapping.collect()]
    usual = min(levels, key=lambda r: (-r[2], r[0]))[0]
    features = FE.feature_array(*(F.col(c) for c in ("lat", "lon", *FE.WEATHER, "obs_date")))
    scored = MD.score(fit(history, mapping), possible.withColumn("features", features), [r[:2] for r in levels])
    return scored.select(*rows.columns, "pred_level").unionByName(
        rows.where(F.col("error").isNotNull()), allowMissingColumns=True
    ).withColumn("usual", F.lit(usual))


def season_accuracy(forecasts: DataFrame) -> DataFrame:
    """Per calendar month: how many rows had a forecast, and how often it and the usual level were right."""
    made = F.col("error").isNull()

    def share(right: F.Column) -> F.Column:
        return F.avg(F.when(made, right.cast("double")))

    return forecasts.groupBy(F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~made).alias("no_forecast"),
        F.count_if(made & F.col("used_fallback")).alias("fallback"),
        share(F.col("label") == F.col("usual")).alias("base_share"), share(F.col("label") == F.col("pred_level")).alias("accuracy"),
    )
