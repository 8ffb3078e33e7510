"""Enrichment as observations and weather responses land, in either order.

One stream carries both inputs (a tagged union).  Each micro-batch
1. appends its clean observations and its daily weather rows to two tables
   (the pending observations and the weather seen so far),
2. finds the (cell, obs_date) keys whose 7-day window it touched: keys of the
   new observations, and keys of earlier observations whose window holds a
   newly landed or corrected cell-day,
3. recomputes the trailing measures of just those keys from all weather seen
   so far (latest fetch per cell-day) and appends them under the batch id.

The enriched rows are the observations joined to the newest measures of
their key, so weather that lands late, or a corrected fetch, updates every
affected row.  All writes go to the batch's own partitions, so a replayed
batch rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.operators import clean as CL
from bloomscan.operators import weather as WE
from bloomscan.plans.materialize import readable_table
from bloomscan.sources.tables import RAW_COLUMNS, RAW_OBSERVATION_SCHEMA, WEATHER_RESPONSE_SCHEMA, spread_small_scan
from bloomscan.streaming.common import run_until_caught_up, stream_table, with_row_key, write_batch

WEATHER_FIELDS = [f.name for f in WEATHER_RESPONSE_SCHEMA.fields]
KEYS = WE.CELL_KEYS + ["obs_date"]


def _ym(day) -> F.Column:
    return (F.year(day) * 100 + F.month(day)).cast("int")


def _previous_month(ym: int) -> int:
    year, month = divmod(ym, 100)
    return ym - 1 if month > 1 else (year - 1) * 100 + 12


def _months(df: DataFrame, col: str) -> list[int]:
    # Distinct months of a micro-batch: a handful of values.
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def process_batch(batch: DataFrame, batch_id: int, out_dir: str, days: int = WE.TRAILING_DAYS) -> None:
    """One micro-batch: store its rows, then refresh the measures it affects.

    Observations, weather rows and measures are partitioned by month
    (``ym``), so a batch reads only the months its rows can reach: an
    observation needs the weather of its own and the previous month, a
    weather day affects observations of its own and the next month.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    obs_dir, wx_dir, measures_dir = f"{out_dir}/observations", f"{out_dir}/weather_rows", f"{out_dir}/measures"

    # Classify once into a cached frame: a filter on parsed values placed on
    # the lazy plan would be pushed below the parse and repeat its regexes.
    landed = spread_small_scan(batch.where(F.col("kind") == "obs").select(*RAW_COLUMNS, "obs_key"))
    typed = CL.classified_rows(landed).persist()
    new_obs = typed.where(F.col("kind") == "clean").select(*CL.CLEAN_COLUMNS, "obs_key")
    write_batch(WE.with_cell(new_obs).withColumn("ym", _ym(F.col("obs_date"))), obs_dir, batch_id, ("ym",))
    typed.unpersist()
    new_rows = WE.response_days(batch.where(F.col("kind") == "weather").select(*WEATHER_FIELDS))
    write_batch(new_rows.withColumn("ym", _ym(F.col("day"))), wx_dir, batch_id, ("ym",))
    batch.unpersist()

    obs_table = readable_table(spark, obs_dir)
    wx_table = readable_table(spark, wx_dir)
    if obs_table is None or wx_table is None:
        return
    this_obs = obs_table.where(F.col("batch_id") == batch_id).select(*KEYS).distinct()
    touched = wx_table.where(F.col("batch_id") == batch_id).select(*WE.CELL_KEYS, "day").distinct()
    reach = touched.select(
        *WE.CELL_KEYS,
        F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("obs_date"),
    ).distinct().withColumn("ym", _ym(F.col("obs_date")))
    reach_months = _months(reach, "ym")
    earlier = obs_table.where(F.col("ym").isin(reach_months)).select(*KEYS, "ym").join(reach, KEYS + ["ym"], "left_semi")
    keys = this_obs.unionByName(earlier.select(*KEYS)).distinct().persist()
    # A window of ``days`` (at most a month) reaches back into the previous
    # month at most; the keys' months are this batch's and the reached ones.
    key_months = set(_months(obs_table.where(F.col("batch_id") == batch_id), "ym")) | set(reach_months)
    window_months = sorted(key_months | {_previous_month(m) for m in key_months})
    cells = keys.select(*WE.CELL_KEYS).distinct()
    rows = wx_table.where(F.col("ym").isin(window_months)).join(cells, WE.CELL_KEYS, "left_semi")
    write_batch(WE.key_measures(keys, WE.latest_days(rows), days), measures_dir, batch_id)
    keys.unpersist()


def stream_enrich_observations(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    obs_pattern: str = "raw_observations*.parquet",
    weather_pattern: str = "weather_responses*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the enrichment stream over ``landing_dir`` until it has caught up."""
    obs = with_row_key(
        stream_table(spark, landing_dir, obs_pattern, RAW_OBSERVATION_SCHEMA, max_files_per_trigger), RAW_COLUMNS
    ).withColumn("kind", F.lit("obs"))
    wx = stream_table(spark, landing_dir, weather_pattern, WEATHER_RESPONSE_SCHEMA, max_files_per_trigger).withColumn(
        "kind", F.lit("weather")
    )
    events = obs.unionByName(wx, allowMissingColumns=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, out_dir)

    run_until_caught_up(events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir))


def enriched_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Observations with the newest measures of their key (NULL when none)."""
    obs = readable_table(spark, f"{out_dir}/observations")
    if obs is None:
        obs = CL.classified_rows(spark.createDataFrame([], RAW_OBSERVATION_SCHEMA).withColumn("obs_key", F.lit(0).cast("long")))
    measures = readable_table(spark, f"{out_dir}/measures")
    cols = CL.CLEAN_COLUMNS + ["temp_7d", "precip_7d", "wind_7d"]
    if measures is None:
        return obs.select(*CL.CLEAN_COLUMNS, *[F.lit(None).cast("double").alias(c) for c in ["temp_7d", "precip_7d", "wind_7d"]])
    newest = measures.groupBy(*KEYS).agg(
        F.max_by(F.struct("temp_7d", "precip_7d", "wind_7d"), F.col("batch_id")).alias("m")
    ).select(*KEYS, "m.temp_7d", "m.precip_7d", "m.wind_7d")
    return obs.join(newest, KEYS, "left").select(*cols)
