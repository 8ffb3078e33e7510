"""Weather: daily rows from archive responses, trailing-window enrichment,
event series around a date and the water-temperature fold.

Range joins are rewritten as equi-joins: each distinct (cell, date) key is
expanded to the days of its window and joined to the daily table on
(cell, day).  The expansion runs on distinct keys, not on observation rows,
so a hot site adds no extra work; the per-key results are joined back to the
observations once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomscan.functions.geo import cell_floor

CELL_KEYS = ["cell_lat", "cell_lon"]
MEASURES = ["temp_mean", "temp_max", "precip", "wind"]

# Daily arrays of a response, in the order of MEASURES.
RESPONSE_ARRAYS = ["temperature_2m_mean", "temperature_2m_max", "precipitation_sum", "wind_speed_10m_mean"]

TRAILING_DAYS = 7
EVENT_DAYS_BEFORE = 30
EVENT_DAYS_AFTER = 5

# Surface water model: start below air, then relax towards air minus an offset.
WATER_START_OFFSET = 4.0
WATER_AIR_OFFSET = 3.5
WATER_KEEP = 0.9
WATER_MIX = 0.1
WARM_WATER_LIMIT = 19.0


def _no_nan(c):
    return F.when(~F.isnan(c), c)


def response_days(responses: DataFrame) -> DataFrame:
    """Daily rows of every counted response, before choosing the latest fetch."""
    d = F.col("daily")
    present = d.isNotNull() & d["time"].isNotNull()
    for a in RESPONSE_ARRAYS:
        present = present & d[a].isNotNull()
    return responses.where(present).select(
        "response_id", *CELL_KEYS, "fetched_at", "daily",
        F.posexplode(d["time"]).alias("i", "t"),
    ).select(
        "response_id", *CELL_KEYS, "fetched_at",
        F.try_to_date("t", "yyyy-MM-dd").alias("day"),
        *[
            _no_nan(F.try_element_at(F.col("daily")[a], F.col("i") + 1)).alias(m)
            for a, m in zip(RESPONSE_ARRAYS, MEASURES)
        ],
    ).where(F.col("day").isNotNull())


def latest_days(rows: DataFrame) -> DataFrame:
    """One row per (cell, day): the latest fetch, ties to the larger response id."""
    latest = rows.groupBy(*CELL_KEYS, "day").agg(
        F.max_by(F.struct(*MEASURES), F.struct("fetched_at", "response_id")).alias("v")
    )
    return latest.select(*CELL_KEYS, "day", *[F.col("v")[m].alias(m) for m in MEASURES])


def weather_daily(responses: DataFrame) -> DataFrame:
    """One clean row per (cell, day); the latest fetch of a cell-day wins.

    A response counts only if its time array and all four measure arrays are
    present.  NaN becomes NULL.  Ties on fetch time go to the larger
    response id.
    """
    return latest_days(response_days(responses))


def with_cell(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add the weather grid cell (south-west corner) of each row's point."""
    return df.withColumns({"cell_lat": cell_floor(F.col(lat)), "cell_lon": cell_floor(F.col(lon))})


def observation_keys(obs: DataFrame) -> DataFrame:
    """Distinct (cell, obs_date) keys of dated observations."""
    return with_cell(obs).select(*CELL_KEYS, "obs_date").where(F.col("obs_date").isNotNull()).distinct()


def _window_days(keys: DataFrame, days: int) -> DataFrame:
    """(cell, obs_date) keys expanded to the days of their window."""
    return keys.select(
        *CELL_KEYS, "obs_date",
        F.explode(F.sequence(F.date_sub("obs_date", days - 1), F.col("obs_date"))).alias("day"),
    )


def key_measures(keys: DataFrame, daily: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Trailing measures per (cell, obs_date) key that has any window day.

    Means and sums skip NULL values and absent days; precip_7d is 0 when
    window days exist but all precipitation is NULL.
    """
    matched = _window_days(keys, days).join(daily, CELL_KEYS + ["day"])
    return matched.groupBy(*CELL_KEYS, "obs_date").agg(
        F.avg("temp_mean").alias("temp_7d"),
        F.coalesce(F.sum("precip"), F.lit(0.0)).alias("precip_7d"),
        F.avg("wind").alias("wind_7d"),
    )


def attach_measures(obs: DataFrame, per_key: DataFrame) -> DataFrame:
    """Join per-key measures back to every observation row (NULL when none).

    ``per_key`` is bounded by grid cells x days, not by observations; pass it
    through ``joins.broadcast_if_small`` so the observations are not shuffled.
    """
    return with_cell(obs).join(per_key, CELL_KEYS + ["obs_date"], "left").drop(*CELL_KEYS)


def trailing_weather(obs: DataFrame, daily: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Add temp_7d, precip_7d and wind_7d over obs_date-6 .. obs_date.

    With no day in the window all three are NULL; every observation row is
    kept.  The window expansion runs on distinct keys, then the per-key
    measures are joined back to the rows.
    """
    return attach_measures(obs, key_measures(observation_keys(obs), daily, days))


def key_days(keys: DataFrame, daily: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """The daily weather rows inside each (cell, obs_date) key's window."""
    return _window_days(keys, days).join(daily, CELL_KEYS + ["day"]).select(
        *CELL_KEYS, "obs_date", "day", "temp_mean", "precip", "wind"
    )


def weather_detail(obs: DataFrame, daily: DataFrame, days: int = TRAILING_DAYS, per_key: DataFrame | None = None) -> DataFrame:
    """The daily rows behind each observation's trailing measures.

    ``per_key`` may carry precomputed ``key_days`` rows.
    """
    if per_key is None:
        per_key = key_days(observation_keys(obs), daily, days)
    return (
        with_cell(obs)
        .select("site", "obs_date", "lat", "lon", *CELL_KEYS)
        .join(per_key, CELL_KEYS + ["obs_date"])
        .select("site", "obs_date", "lat", "lon", "day", "temp_mean", "precip", "wind")
    )


def event_weather(
    clicks: DataFrame,
    daily: DataFrame,
    before: int = EVENT_DAYS_BEFORE,
    after: int = EVENT_DAYS_AFTER,
) -> DataFrame:
    """Daily maximum air temperature from ``before`` days before to ``after`` after."""
    chosen = clicks.where((F.col("kind") == "hotspot") & F.col("chosen_date").isNotNull())
    series = with_cell(chosen).select(
        "click_id", *CELL_KEYS, "chosen_date",
        F.posexplode(
            F.sequence(F.date_sub("chosen_date", before), F.date_add("chosen_date", after))
        ).alias("day_no", "day"),
    )
    return series.join(daily.select(*CELL_KEYS, "day", "temp_max"), CELL_KEYS + ["day"], "left").select(
        "click_id", F.col("day_no").cast("int").alias("day_no"), "day", "temp_max"
    )


def water_temperature(series: DataFrame) -> DataFrame:
    """Exponential smoothing of each click's air series, restarted per click.

    w0 = 0.9 (a0 - 4) + 0.1 (a0 - 3.5); wi = 0.9 w(i-1) + 0.1 (ai - 3.5).
    A NULL air value makes that and every later value NULL.  Each click's
    series is short and bounded (one value per day of its window).
    """
    grouped = series.groupBy("click_id").agg(
        F.array_sort(F.collect_list(F.struct("day_no", "day", F.col("temp_max").alias("air")))).alias("s")
    )
    keep, mix, start, offset = WATER_KEEP, WATER_MIX, WATER_START_OFFSET, WATER_AIR_OFFSET

    def step(acc, x):
        prev = F.when(
            F.size(acc) == 0, F.lit(keep) * (x["air"] - F.lit(start))
        ).otherwise(F.lit(keep) * F.element_at(acc, -1))
        return F.concat(acc, F.array(prev + F.lit(mix) * (x["air"] - F.lit(offset))))

    folded = grouped.select(
        "click_id", "s",
        F.aggregate("s", F.array().cast("array<double>"), step).alias("w"),
    )
    rows = folded.select("click_id", "s", F.posexplode("w").alias("i", "water"))
    item = F.col("s")[F.col("i")]
    return rows.select(
        "click_id", item["day_no"].alias("day_no"), item["day"].alias("day"),
        item["air"].alias("air"), "water",
    )


def bloom_driver(water: DataFrame, chosen_day_no: int = EVENT_DAYS_BEFORE) -> DataFrame:
    """Peak water temperature up to the chosen day: warm above 19, else nutrients."""
    peak = water.groupBy("click_id").agg(
        F.max(F.when(F.col("day_no") <= chosen_day_no, F.col("water"))).alias("peak_water")
    )
    return peak.select(
        "click_id", "peak_water",
        F.when(F.col("peak_water") > WARM_WATER_LIMIT, F.lit("warm"))
        .when(F.col("peak_water") <= WARM_WATER_LIMIT, F.lit("nutrients"))
        .alias("driver"),
    )


def weather_fetch_plan(obs: DataFrame, clicks: DataFrame, daily: DataFrame) -> DataFrame:
    """Cells and months whose daily weather must still be fetched, and who waits for it.

    Observations need the days of their trailing window, hotspot clicks those around
    their chosen date; a day is missing when ``daily`` has no row for the cell.  Rows are
    counted per cell and date before their days are listed.
    """
    asked = clicks.where((F.col("kind") == "hotspot") & F.col("chosen_date").isNotNull())

    def needed(rows: DataFrame, date: str, before: int, after: int, observed: bool) -> DataFrame:
        counted = with_cell(rows).groupBy(*CELL_KEYS, F.col(date).alias("date")).agg(F.count(F.lit(1)).alias("n"))
        days = F.sequence(F.date_sub("date", before), F.date_add("date", after))
        return counted.select(*CELL_KEYS, F.lit(observed).alias("observed"), "date", "n", F.explode(days).alias("day"))

    both = needed(obs, "obs_date", TRAILING_DAYS - 1, 0, True).union(
        needed(asked, "chosen_date", EVENT_DAYS_BEFORE, EVENT_DAYS_AFTER, False)
    )
    missing = both.join(daily.select(*CELL_KEYS, "day"), [*CELL_KEYS, "day"], "left_anti").withColumn(
        "month", F.trunc("day", "month")
    )
    month = [*CELL_KEYS, "month"]
    days = missing.groupBy(*month).agg(
        F.countDistinct("day").alias("missing_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    # A date counts once in each month that it misses days of.
    waiting = missing.groupBy(*month, "observed", "date").agg(F.max("n").alias("n")).groupBy(*month).agg(*(
        F.sum(F.when(F.col("observed") == of, F.col("n")).otherwise(0)).alias(name)
        for name, of in (("observations", True), ("clicks", False))
    ))
    return days.join(waiting, month).select(*month, "missing_days", "first_day", "last_day", "observations", "clicks")
