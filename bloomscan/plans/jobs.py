"""One job per report or table, each a function of (spark, data_dir).

``data_dir`` is the folder holding the landed tables.  Shared inputs (clean
observations, daily weather, enriched rows, store, model, ...) come from the
folder's workspace, which builds them once on the session's checkpoint
storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomscan.functions.labels import model_label, report_label
from bloomscan.operators import areas as AR
from bloomscan.operators import boundaries as BD
from bloomscan.operators import clean as CL
from bloomscan.operators import features as FE
from bloomscan.operators import feed as FD
from bloomscan.operators import hotspots as HS
from bloomscan.operators import model as MD
from bloomscan.operators import outlook as OU
from bloomscan.operators import reports as RP
from bloomscan.operators import spatial as SP
from bloomscan.operators import stats as ST
from bloomscan.operators import surroundings as SU
from bloomscan.operators import weather as WE
from bloomscan.operators.joins import broadcast_if_small
from bloomscan.plans import store
from bloomscan.plans import training as TR
from bloomscan.plans.backtest import forecast_season, season_accuracy
from bloomscan.plans.bucket_table import report_table
from bloomscan.plans.workspace import Workspace, clean_table, workspace_for
from bloomscan.sources.csv_files import parse_observation_files, read_csv, write_csv
from bloomscan.sources.tables import RAW_COLUMNS, read_table

ENRICHED_COLUMNS = CL.CLEAN_COLUMNS + ["temp_7d", "precip_7d", "wind_7d"]
SCORE_COLUMNS = ["pred_level", "p0", "p1", "p2", "p3"]


def _ws(spark: SparkSession, data_dir: str) -> Workspace:
    return workspace_for(spark, data_dir)


# Ingest and clean --------------------------------------------------------


def scan_observation_files(spark, data_dir) -> DataFrame:
    """Records of all landed yearly files, whatever their encoding and column order."""
    files = read_table(spark, data_dir, "observation_files")
    return parse_observation_files(files).select("file_id", *[c for c in RAW_COLUMNS if c != "source_file"], "source_file")


def ingest_observations(spark, data_dir) -> DataFrame:
    """Validated, typed observation rows (the clean table, by year)."""
    return _ws(spark, data_dir).clean().select(*CL.CLEAN_COLUMNS)


def rejected_observations(spark, data_dir) -> DataFrame:
    """Landed rows rejected by the analysis rules, with their reasons."""
    return _ws(spark, data_dir).quarantine().drop("obs_key")


def normalize_coordinates(spark, data_dir) -> DataFrame:
    """Every distinct coordinate text with strict and lenient decimal degrees."""
    return CL.coordinate_forms(_ws(spark, data_dir).raw())


def ingest_coverage(spark, data_dir) -> DataFrame:
    """Raw, kept and rejected row counts plus weather coverage of clean rows."""
    ws = _ws(spark, data_dir)
    counts = ws.ingest_counts()
    t, p, w = F.col("temp_7d"), F.col("precip_7d"), F.col("wind_7d")
    return ws.enriched().agg(
        F.count_if(t.isNotNull()).alias("weather_rows"),
        F.count_if(t.isNotNull() & p.isNotNull() & w.isNotNull()).alias("full_weather_rows"),
        F.count_if(t.isNull() & p.isNull() & w.isNull()).alias("no_weather_rows"),
    ).select(
        F.lit(counts["raw_rows"]).cast("long").alias("raw_rows"),
        F.lit(counts["kept_rows"]).cast("long").alias("kept_rows"),
        F.lit(counts["raw_rows"] - counts["kept_rows"]).cast("long").alias("rejected_rows"),
        "weather_rows", "full_weather_rows", "no_weather_rows",
    )


def level_labels(spark, data_dir) -> DataFrame:
    """Clean observations with the model's and the bulletin's label for their level."""
    return _ws(spark, data_dir).clean().select(
        "site", "obs_date", "level",
        model_label(F.col("level")).alias("model_label"),
        report_label(F.col("level")).alias("report_label"),
    )


def calendar_features(spark, data_dir) -> DataFrame:
    """Year, day of year and its seasonal sine and cosine for each clean observation."""
    return FE.calendar_features(_ws(spark, data_dir).clean())


def approx_distinct_sites(spark, data_dir) -> DataFrame:
    """Rows and an estimate of distinct sites per region and year."""
    return ST.approx_distinct_sites(_ws(spark, data_dir).clean())


def load_observation_store(spark, data_dir) -> DataFrame:
    """Load the landed rows into the observation store and return them with their ids.

    Every call is a load of its own: it appends another copy with new ids.
    """
    return _ws(spark, data_dir).load_store()


def load_deliveries(spark, data_dir) -> DataFrame:
    """Load every delivered yearly file into its store once; what each load brought."""
    ws = _ws(spark, data_dir)
    return store.load_deliveries(ws.table("observation_files"), ws.stream_path("delivery_store"))


# Weather -------------------------------------------------------------------


def weather_daily(spark, data_dir) -> DataFrame:
    """One row per weather grid cell and day, from the latest fetch."""
    return _ws(spark, data_dir).weather_daily()


def enrich_observations(spark, data_dir) -> DataFrame:
    """Clean observations with trailing 7-day weather; reused once written."""
    ws = _ws(spark, data_dir)
    ws.weather_detail()
    return ws.enriched().select(*ENRICHED_COLUMNS)


def weather_detail(spark, data_dir) -> DataFrame:
    """The daily weather rows behind each observation's 7-day measures."""
    return _ws(spark, data_dir).weather_detail()


def weather_fetch_plan(spark, data_dir) -> DataFrame:
    """Grid cells and months whose weather is still missing for observations or drill-downs."""
    ws = _ws(spark, data_dir)
    return WE.weather_fetch_plan(ws.clean(), ws.table("map_clicks"), ws.weather_daily())


def enriched_csv_roundtrip(spark, data_dir) -> DataFrame:
    """The enriched table written as ``;`` CSV and read back with its types."""
    ws = _ws(spark, data_dir)
    enriched = ws.enriched().select(*ENRICHED_COLUMNS)
    path = ws.once("csv_export", lambda: ws.new_path("export/enriched_csv"))
    ws.once("csv_written", lambda: write_csv(enriched, path))
    return read_csv(spark, path, enriched.schema)


def bloom_temperature_quantiles(spark, data_dir) -> DataFrame:
    """Quartiles of the 7-day temperature for each severity level."""
    return ST.bloom_temperature_quantiles(_ws(spark, data_dir).enriched())


def year_level_counts(spark, data_dir) -> DataFrame:
    """Observations per year and level with the model's label."""
    return RP.year_level_counts(_ws(spark, data_dir).enriched())


def high_severity(spark, data_dir) -> DataFrame:
    """Observations of abundant algae with day of year, 7-day temperature and MM-dd."""
    return RP.high_severity(_ws(spark, data_dir).enriched())


def seasonal_histogram(spark, data_dir) -> DataFrame:
    """Abundant-algae days of year in 180 equal bins between the first and last."""
    return RP.seasonal_histogram(RP.high_severity(_ws(spark, data_dir).enriched()))


# Hotspots ------------------------------------------------------------------


def year_tagged_observations(spark, data_dir) -> DataFrame:
    """Rows of the yearly files with a year tag and lenient coordinates."""
    return _ws(spark, data_dir).year_tagged()


def yearly_max(spark, data_dir) -> DataFrame:
    """Highest level per site, coordinates and year."""
    return HS.yearly_max(_ws(spark, data_dir).year_tagged())


def site_year_pivot(spark, data_dir) -> DataFrame:
    """Each site's yearly maxima for 2021-2025 side by side."""
    return HS.site_year_pivot(HS.yearly_max(_ws(spark, data_dir).year_tagged()))


def site_risk(spark, data_dir) -> DataFrame:
    """Risk score, bloom years, focus-year maximum and recent peak per site."""
    return HS.site_risk(HS.yearly_max(_ws(spark, data_dir).year_tagged()))


def hotspot_map(spark, data_dir) -> DataFrame:
    """Banded hotspot table, written to the workspace for the map."""
    return _ws(spark, data_dir).hotspots()


def _hotspot_clicks(ws: Workspace) -> DataFrame:
    return ws.table("map_clicks").where(F.col("kind") == "hotspot")


def nearest_hotspot(spark, data_dir) -> DataFrame:
    """For each hotspot click, the nearest hotspot (squared degrees, no limit)."""
    ws = _ws(spark, data_dir)

    def build():
        near = SP.nearest_points(
            _hotspot_clicks(ws).select("click_id", "lat", "lon"),
            ws.hotspots(), 1, "click_id", ["site", "lat", "lon"], "dist2", squared=True,
        )
        return near.select("click_id", "site", "lat", "lon", "risk_score", "bloom_years", "focus_max", "band", "dist2")

    return ws.once("nearest_hotspot", lambda: ws.materialize(spark, ws.path("nearest_hotspot"), build))


def site_history(spark, data_dir) -> DataFrame:
    """Distinct (date, level) history of each clicked hotspot's site name."""
    ws = _ws(spark, data_dir)
    # Reduce the history to distinct entries per site before meeting the clicks.
    entries = (
        ws.year_tagged().where(F.col("obs_date").isNotNull())
        .select("site", "obs_date", "level").distinct()
    )
    clicked = broadcast_if_small(nearest_hotspot(spark, data_dir).select("click_id", "site"))
    pairs = clicked.join(entries, "site")
    w = F.row_number().over(
        Window.partitionBy("click_id").orderBy(
            F.col("obs_date").desc(), F.col("level").desc_nulls_last()
        )
    )
    return pairs.select("click_id", "site", "obs_date", "level", w.cast("int").alias("rank"))


def event_weather(spark, data_dir) -> DataFrame:
    """Daily maximum air temperature from 30 days before to 5 after each chosen date."""
    ws = _ws(spark, data_dir)
    return WE.event_weather(ws.table("map_clicks"), ws.weather_daily())


def water_temperature(spark, data_dir) -> DataFrame:
    """Smoothed surface water temperature along each click's air temperature series."""
    return WE.water_temperature(event_weather(spark, data_dir))


def bloom_driver(spark, data_dir) -> DataFrame:
    """Whether each drilled-down bloom looks driven by warm water or by nutrients."""
    return WE.bloom_driver(water_temperature(spark, data_dir))


def hotspot_drilldown(spark, data_dir) -> DataFrame:
    """Per hotspot click: nearest hotspot, its history size and latest date, and the verdict."""
    near = nearest_hotspot(spark, data_dir)
    hist = site_history(spark, data_dir).groupBy("click_id").agg(
        F.count("*").alias("history_rows"), F.max("obs_date").alias("latest_obs")
    )
    drv = bloom_driver(spark, data_dir)
    return (
        near.join(hist, "click_id", "left")
        .join(drv, "click_id", "left")
        .select(
            "click_id", "site", "lat", "lon", "risk_score", "bloom_years", "focus_max", "band",
            F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"),
            "latest_obs", "peak_water", "driver",
        )
    )


# Feed ----------------------------------------------------------------------


def citizen_report_latest(spark, data_dir) -> DataFrame:
    """Latest state of every citizen report, upserted into the report table by id."""
    return _ws(spark, data_dir).citizen_latest()


def unified_feed(spark, data_dir) -> DataFrame:
    """Latest citizen reports and stored official rows in one feed, duplicates kept."""
    ws = _ws(spark, data_dir)
    return FD.unified_feed(ws.citizen_latest(), ws.store(), ws.table("regions"))


def region_codes(spark, data_dir) -> DataFrame:
    """Each distinct region text with its id and map name (exact match) and row count."""
    ws = _ws(spark, data_dir)
    return FD.region_codes(ws.clean(), ws.table("regions"))


def region_day_lookup(spark, data_dir) -> DataFrame:
    """For each region-and-day request, the stored rows of that region on that day."""
    ws = _ws(spark, data_dir)
    return FD.region_day_lookup(ws.table("region_requests"), ws.table("regions"), ws.store())


def daily_counts(spark, data_dir) -> DataFrame:
    """Feed items per UTC calendar day."""
    return FD.daily_counts(unified_feed(spark, data_dir))


def day_status(spark, data_dir) -> DataFrame:
    """Per region-and-day request: latest day, national and regional counts."""
    ws = _ws(spark, data_dir)
    return FD.day_status(daily_counts(spark, data_dir), ws.table("region_requests"), ws.table("regions"), ws.store())


def feed_sample(spark, data_dir, n: int = 101) -> DataFrame:
    """A bounded preview: ``n`` latest-state reports, the ones with the smallest ids.

    Ordering before the limit makes the preview the same on every run; Spark
    plans it as a distributed top-n that keeps ``n`` rows per task.
    """
    return _ws(spark, data_dir).citizen_latest().orderBy("id").limit(n)


# Boundaries ----------------------------------------------------------------


def scan_boundaries(spark, data_dir) -> DataFrame:
    """Map-area features as rows with parsed polygon coordinates."""
    return BD.scan_boundaries(_ws(spark, data_dir).table("boundaries"))


def merge_boundaries(spark, data_dir) -> DataFrame:
    """Merged map areas, also written as GeoJSON (one Feature per line)."""
    ws = _ws(spark, data_dir)
    merged = BD.merge_boundaries(BD.scan_boundaries(ws.table("boundaries")), ws.table("merge_rules"))
    ws.once("geojson_export", lambda: BD.write_geojson(merged, ws.new_path("export/boundaries_geojson")))
    return merged


def area_day_counts(spark, data_dir) -> DataFrame:
    """Citizen reports and official observations per map area and day, by where they lie."""
    ws = _ws(spark, data_dir)
    return AR.area_day_counts(ws.citizen_latest(), ws.store(), BD.scan_boundaries(ws.table("boundaries")))


# Forecast features -----------------------------------------------------------


def validate_requests(spark, data_dir) -> DataFrame:
    """Forecast requests with their parsed target date and an error where unusable."""
    return _ws(spark, data_dir).requests()


def training_rows(spark, data_dir) -> DataFrame:
    """Feature rows (eight doubles) and labels of enriched rows with complete weather."""
    return _ws(spark, data_dir).training().select("site", "obs_date", "features", "label")


def distinct_sites(spark, data_dir) -> DataFrame:
    """Distinct measurement points of the training rows with their row counts."""
    return _ws(spark, data_dir).sites()


def knn_sites(spark, data_dir) -> DataFrame:
    """The five nearest measurement points (degrees) of each valid forecast request."""
    return _ws(spark, data_dir).knn()


def neighbour_observations(spark, data_dir) -> DataFrame:
    """Training rows at each request's nearest points in the request's month."""
    ws = _ws(spark, data_dir)
    return FE.neighbour_observations(ws.knn(), ws.requests(), ws.training())


def monthly_climatology(spark, data_dir) -> DataFrame:
    """Mean 7-day weather of the training rows per calendar month."""
    return _ws(spark, data_dir).climatology()


def typical_weather(spark, data_dir) -> DataFrame:
    """Each valid request's typical weather: nearby means or the month's means."""
    ws = _ws(spark, data_dir)
    return ws.once(
        "typical",
        lambda: ws.materialize(
            spark, ws.path("typical_weather"),
            lambda: FE.typical_weather(
                ws.requests(), ws.knn(), ws.training(), ws.climatology(), ws.sites().count()
            ),
        ),
    )


def scenario_weather(spark, data_dir) -> DataFrame:
    """Monthly climatology projected onto the climate scenario."""
    return FE.scenario_weather(_ws(spark, data_dir).climatology())


def scenario_grid(spark, data_dir) -> DataFrame:
    """Every measurement point x scenario month with scenario weather and calendar features."""
    ws = _ws(spark, data_dir)
    return FE.scenario_grid(ws.sites(), FE.scenario_weather(ws.climatology()))


# Model -----------------------------------------------------------------------


def encode_labels(spark, data_dir) -> DataFrame:
    """Distinct training levels mapped to consecutive class indices."""
    return _ws(spark, data_dir).label_mapping()


def stratified_split(spark, data_dir) -> DataFrame:
    """Each training row's split (train, validation, test), stratified by level."""
    return _ws(spark, data_dir).training().select("site", "obs_date", "label", "split")


def train_severity_model(spark, data_dir) -> DataFrame:
    """Validation and test accuracy of the saved model, with its boosting rounds."""
    return TR.metrics(_ws(spark, data_dir)).select("split", "rows", "accuracy", "majority", "rounds")


def model_accuracy(spark, data_dir) -> DataFrame:
    """Confusion counts of the model on the validation and test splits."""
    return MD.confusion_counts(TR.scores(_ws(spark, data_dir)))


def feature_importance(spark, data_dir) -> DataFrame:
    """The eight features ranked by the model's importance."""
    return TR.importance(_ws(spark, data_dir))


def model_calibration(spark, data_dir) -> DataFrame:
    """Per confidence band on validation and test: rows, mean stated probability, observed accuracy."""
    return MD.calibration(TR.scores(_ws(spark, data_dir)))


def batch_score(spark, data_dir) -> DataFrame:
    """Predicted level and class probabilities for every training row."""
    return TR.scores(_ws(spark, data_dir)).select("site", "obs_date", "label", "split", *SCORE_COLUMNS)


def model_roundtrip(spark, data_dir) -> DataFrame:
    """Reload the saved model and mapping in a fresh reader and re-score.

    Returns the re-scored rows with ``same_as_saved``: whether the reloaded
    model reproduces the saved scores.
    """
    ws = _ws(spark, data_dir)
    reloaded, mapping = TR.reloaded_model(ws), ws.mapping_rows()
    fresh = ws.materialize(spark, ws.new_path("rescored"), lambda: MD.score(reloaded, ws.training(), mapping))
    saved = TR.scores(ws)
    pairs = fresh.select("site", "obs_date", "label", "split", "obs_key", *SCORE_COLUMNS).join(
        saved.select("obs_key", *[F.col(c).alias(f"s_{c}") for c in SCORE_COLUMNS]), "obs_key"
    )
    same = F.lit(True)
    for c in SCORE_COLUMNS:
        same = same & (F.abs(F.col(c) - F.col(f"s_{c}")) <= 1e-12)
    return pairs.select("site", "obs_date", "label", "split", *SCORE_COLUMNS, same.alias("same_as_saved"))


def point_forecast(spark, data_dir) -> DataFrame:
    """Typical weather, predicted level and probabilities per request, or an error."""
    ws = _ws(spark, data_dir)

    def build():
        model, mapping = ws.model()
        req = ws.requests()
        typ = typical_weather(spark, data_dir)
        ok = (
            req.where(F.col("error").isNull()).select("request_id", "lat", "lon", "target_date")
            .join(typ.where(F.col("error").isNull()), "request_id")
            .withColumn(
                "features",
                FE.feature_array(F.col("lat"), F.col("lon"), F.col("temp_7d"), F.col("precip_7d"), F.col("wind_7d"), F.col("target_date")),
            )
        )
        scored = MD.score(model, ok, mapping).select("request_id", "temp_7d", "precip_7d", "wind_7d", *SCORE_COLUMNS)
        errors = typ.select("request_id", F.col("error").alias("t_error"))
        out = (
            req.join(errors, "request_id", "left")
            .join(scored, "request_id", "left")
            .withColumn("err", F.coalesce("error", "t_error"))
        )
        return out.select(
            "request_id", "name", "target_date",
            *[F.when(F.col("err").isNull(), F.col(c)).alias(c) for c in FE.WEATHER],
            F.when(F.col("err").isNull(), F.col("pred_level")).alias("pred_level"),
            F.when(F.col("err").isNull(), model_label(F.col("pred_level"))).alias("label"),
            *[F.when(F.col("err").isNull(), F.col(f"p{i}")).alias(f"p{i}") for i in range(4)],
            F.col("err").alias("error"),
        )

    return ws.once("point_forecast", lambda: ws.materialize(spark, ws.path("point_forecast"), build))


def forecast_cards(spark, data_dir) -> DataFrame:
    """Point forecasts formatted for display."""
    return RP.forecast_cards(point_forecast(spark, data_dir))


def scenario_forecast(spark, data_dir, n: int = 10) -> DataFrame:
    """Top ``n`` site-months by predicted level plus its probability.

    Written next to the model, so the whole grid is scored once per model.
    """
    ws = _ws(spark, data_dir)

    def build():
        model, mapping = ws.model()
        features = F.array(*[F.col(c).cast("double") for c in FE.FEATURES])
        return MD.top_risk(MD.score(model, scenario_grid(spark, data_dir).withColumn("features", features), mapping), n)

    return ws.materialize(spark, ws.model_path(f"scenario_top_{n}"), build)


def season_risk_map(spark, data_dir) -> DataFrame:
    """Forecast for every measurement point and day from May to September, written for the map."""
    ws = _ws(spark, data_dir)

    def build():
        model, mapping = ws.model()
        places = ws.materialize(spark, ws.path("season_places"), lambda: ws.sites().select(
            F.monotonically_increasing_id().alias("place_id"), "lat", "lon"
        ))
        typical = ws.materialize(spark, ws.path("season_weather"), lambda: OU.typical_season(
            places, ws.sites(), ws.training(), ws.climatology()
        ))
        return OU.season_forecast(typical, model, mapping)

    return ws.materialize(spark, ws.model_path("season_risk_map"), build)


def climate_impact(spark, data_dir) -> DataFrame:
    """Where and when a warmer and wetter climate would raise the expected algae level."""
    ws = _ws(spark, data_dir)
    return ws.materialize(spark, ws.model_path("climate_impact"), lambda: OU.climate_impact(TR.scores(ws), *ws.model()))


def nutrient_sites(spark, data_dir) -> DataFrame:
    """Points whose abundant algae come in cool water, which points to nutrients."""
    ws = _ws(spark, data_dir)
    return OU.nutrient_sites(ws.clean(), ws.weather_daily())


def season_backtest(spark, data_dir) -> DataFrame:
    """How well forecasts from earlier years alone predict the last season, per month."""
    ws = _ws(spark, data_dir)
    return ws.materialize(spark, ws.model_path("season_backtest"), lambda: season_accuracy(
        forecast_season(ws.training(), lambda rows, mapping: TR.fit(ws, rows, mapping))
    ))


# Reports -----------------------------------------------------------------------


def bloom_onset(spark, data_dir) -> DataFrame:
    """First abundant-bloom date, last date, bloom days and peak per site and year."""
    return RP.bloom_onset(_ws(spark, data_dir).clean())


def recent_window(spark, data_dir) -> DataFrame:
    """Clean observations of the latest 21 days of data."""
    return RP.recent_window(_ws(spark, data_dir).clean())


def bulletin_rows(spark, data_dir) -> DataFrame:
    """The national bulletin's observations with report labels, newest first."""
    return RP.bulletin_rows(RP.recent_window(_ws(spark, data_dir).clean()))


def bulletin_stats(spark, data_dir) -> DataFrame:
    """Counts for the latest 21 days and the top regions by abundant blooms, with sites."""
    return RP.bulletin_stats(_ws(spark, data_dir).clean())


def national_bulletin(spark, data_dir) -> DataFrame:
    """The bulletin's data block, handed to the text-writing service as a table."""
    ws = _ws(spark, data_dir)
    block = RP.national_bulletin(bulletin_rows(spark, data_dir), bulletin_stats(spark, data_dir))
    return ws.materialize(spark, ws.path("national_bulletin"), lambda: block)


def _local_clicks(ws: Workspace) -> DataFrame:
    return ws.table("map_clicks").where(F.col("kind") == "local").select("click_id", "lat", "lon")


def _local_points(ws: Workspace) -> DataFrame:
    """Summaries of the measurement points within 10 km of each local click."""

    def build():
        points = ws.materialize(ws.spark, ws.path("point_summaries"), lambda: SP.point_summaries(ws.clean()))
        return SP.radius_join(_local_clicks(ws), points)

    return ws.once("local_points", lambda: ws.materialize(ws.spark, ws.path("local_points"), build))


def radius_join(spark, data_dir) -> DataFrame:
    """Clean observations within 10 km of each local-report click."""
    ws = _ws(spark, data_dir)
    return SP.radius_join(_local_clicks(ws), ws.clean().select("site", "obs_date", "level", "notes", "lat", "lon"))


def nearest_site_name(spark, data_dir) -> DataFrame:
    """Each local click named after its nearest observation's site, without the code."""
    return SP.nearest_site_name(_local_points(_ws(spark, data_dir)))


def local_summary(spark, data_dir) -> DataFrame:
    """Per local click: count, nearest name and the latest observation within 10 km."""
    return SP.local_summary(_local_points(_ws(spark, data_dir)))


def local_history(spark, data_dir) -> DataFrame:
    """The ten latest observations within 10 km of each local click."""
    return SP.local_history(_local_points(_ws(spark, data_dir)))


def local_report(spark, data_dir) -> DataFrame:
    """One block per local click, handed to the text-writing service as a table."""
    ws = _ws(spark, data_dir)
    points = _local_points(ws)
    block = RP.local_report(ws.table("map_clicks"), SP.local_summary(points), SP.local_history(points))
    return ws.materialize(spark, ws.path("local_report"), lambda: block)


def rising_risk(spark, data_dir) -> DataFrame:
    """Where abundant algae become more frequent from year to year."""
    return SU.rising_risk(_ws(spark, data_dir).clean())


def current_situation(spark, data_dir) -> DataFrame:
    """Whether each point's latest level is usual for the place and the time of year."""
    return SU.current_situation(_ws(spark, data_dir).clean())


def citizen_agreement(spark, data_dir) -> DataFrame:
    """Levels stated by citizens against official ones nearby on the same day."""
    ws = _ws(spark, data_dir)
    return SU.citizen_agreement(ws.table("citizen_reports"), ws.clean())


# Streaming -----------------------------------------------------------------------
# Each job streams the landed files of ``data_dir`` until it has caught up and
# returns the resulting table.  Progress and state stay in the job's
# checkpoint folder, so calling it again after more files land resumes.


def stream_observation_files(spark, data_dir) -> DataFrame:
    """Clean rows ingested by the observation stream (same rules as the batch ingest)."""
    from bloomscan.streaming.observations import stream_observation_files as run

    ws = _ws(spark, data_dir)
    out = ws.stream_path("observations")
    run(spark, data_dir, out, ws.stream_path("_checkpoints/observations"))
    return clean_table(spark, out).select(*CL.CLEAN_COLUMNS)


def refresh_observation_table(spark, data_dir) -> DataFrame:
    """Clean rows of the newest delivery of every yearly file, kept by a stream of deliveries."""
    from bloomscan.streaming.deliveries import current_rows, stream_deliveries

    ws = _ws(spark, data_dir)
    table = ws.stream_path("delivered")
    stream_deliveries(spark, data_dir, table, ws.stream_path("_checkpoints/delivered"))
    return current_rows(spark, table).select("file_id", *CL.CLEAN_COLUMNS)


def stream_citizen_reports(spark, data_dir) -> DataFrame:
    """The report table maintained by the snapshot stream."""
    from bloomscan.streaming.reports import stream_citizen_reports as run

    ws = _ws(spark, data_dir)
    table = ws.stream_path("report_table")
    run(spark, data_dir, table, ws.stream_path("_checkpoints/reports"))
    return report_table(spark, table)


def stream_feed_daily_counts(spark, data_dir) -> DataFrame:
    """Per-day report counts maintained by the snapshot stream."""
    from bloomscan.streaming.reports import day_counts, stream_feed_daily_counts as run

    ws = _ws(spark, data_dir)
    days = ws.stream_path("report_days")
    run(spark, data_dir, days, ws.stream_path("_checkpoints/report_days"))
    return day_counts(spark, days)


def stream_hotspot_map(spark, data_dir) -> DataFrame:
    """The hotspot table kept current by the observation stream."""
    from bloomscan.streaming.hotspots import hotspot_table, stream_hotspot_map as run

    ws = _ws(spark, data_dir)
    maxima = ws.stream_path("site_year_maxima")
    run(spark, data_dir, maxima, ws.stream_path("_checkpoints/hotspots"))
    return hotspot_table(spark, maxima)


def stream_enrich_observations(spark, data_dir) -> DataFrame:
    """Observations enriched by the stream as observations and weather land."""
    from bloomscan.streaming.enrichment import enriched_view, stream_enrich_observations as run

    ws = _ws(spark, data_dir)
    out = ws.stream_path("enrichment")
    run(spark, data_dir, out, ws.stream_path("_checkpoints/enrichment"))
    return enriched_view(spark, out)
