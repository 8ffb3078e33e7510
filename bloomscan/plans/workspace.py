"""Shared tables of one data folder, materialized once per workspace.

Many jobs start from the same clean, weather, enriched, store and model
tables.  A workspace builds each of them once under its work folder (on the
shared storage named by ``spark.checkpoint.dir``), re-reads them from there,
and hands the same tables to every job, so lineage stays short and no job
recomputes another job's input.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomscan.operators import clean as CL
from bloomscan.operators import features as FE
from bloomscan.operators import feed as FD
from bloomscan.operators import hotspots as HS
from bloomscan.operators import model as MD
from bloomscan.operators import weather as WE
from bloomscan.operators.joins import broadcast_if_small
from bloomscan.plans.materialize import build_once, finished_attempt, readable_table, write_mode
from bloomscan.plans.bucket_table import report_table, upsert_reports
from bloomscan.plans.store import append_to_store
from bloomscan.session import checkpoint_root
from bloomscan.sources.tables import SCHEMAS, read_raw_observations, read_table, spread_small_scan

def ingest(raw: DataFrame, out_dir: str, replace: bool = False) -> dict[str, int]:
    """Validate and type the landed rows; write clean and quarantine tables.

    One scan and one parse feed both outputs: rows are written once,
    partitioned by ``kind`` (``clean`` / ``quarantine``) and ``year``, so the
    clean table is ``out_dir/kind=clean`` (by year; late rows land in their
    own date's year) and the quarantine is ``out_dir/kind=quarantine``.
    With ``replace=True`` a rerun replaces earlier output in ``out_dir``.
    Returns the raw, kept and rejected counts, which are also written to
    ``out_dir/_counts``.
    """
    spark = raw.sparkSession
    both = CL.classified_rows(spread_small_scan(raw))
    both.write.mode(write_mode(replace)).partitionBy("kind", "year").parquet(out_dir)
    kept = clean_table(spark, out_dir).count()
    rejected = readable_table(spark, f"{out_dir}/kind=quarantine")
    counts = {
        "raw_rows": raw.count(),
        "kept_rows": kept,
        "rejected_rows": 0 if rejected is None else rejected.count(),
    }
    spark.createDataFrame([counts]).select("raw_rows", "kept_rows", "rejected_rows").write.mode(
        write_mode(replace)
    ).json(f"{out_dir}/_counts")
    return counts


def typed_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every landed row, typed, clean and quarantined alike."""
    return spark.read.parquet(out_dir)


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean observations written by ``ingest``."""
    df = readable_table(spark, f"{out_dir}/kind=clean")
    if df is None:
        df = CL.classified_rows(spark.createDataFrame([], CL_EMPTY_RAW))
    return df.select(*CL.CLEAN_COLUMNS, "obs_key")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected rows written by ``ingest``, in raw text with reasons."""
    df = readable_table(spark, f"{out_dir}/kind=quarantine")
    if df is None:
        return CL.rejected_observations(spark.createDataFrame([], CL_EMPTY_RAW))
    return df.select(
        "source_file", "site", "region",
        F.col("raw_obs_date").alias("obs_date"), F.col("raw_level").alias("level"),
        F.col("raw_coords").alias("coords"), "reasons", "obs_key",
    )


CL_EMPTY_RAW = "source_file string, site string, region string, obs_date string, level string, " \
    "level_text string, tracking string, upkeep string, notes string, coords string, obs_key bigint"


#: What each table is built from: landed tables and other tables of the workspace.
BUILT_FROM = {
    "observations": ["raw_observations"],
    "store": ["observations"],
    "year_tagged": ["observations"],
    "hotspots": ["year_tagged"],
    "nearest_hotspot": ["hotspots", "map_clicks"],
    "point_summaries": ["observations"],
    "local_points": ["point_summaries", "map_clicks"],
    "local_report": ["local_points"],
    "national_bulletin": ["observations"],
    "report_table": ["citizen_reports"],
    "weather_daily": ["weather_responses"],
    "key_measures": ["observations", "weather_daily"],
    "enriched": ["key_measures"],
    "key_days": ["observations", "weather_daily"],
    "weather_detail": ["key_days"],
    "training": ["enriched"],
    "sites": ["training"],
    "climatology": ["training"],
    "model": ["training"],
    "season_places": ["sites"],
    "season_weather": ["season_places", "climatology"],
    "requests": ["forecast_requests"],
    "knn": ["requests", "sites"],
    "typical_weather": ["knn", "climatology"],
    "point_forecast": ["typical_weather", "model"],
}


class Workspace:
    """Tables of one data folder, built on first use and then reused.

    A table's folder is named after the state of the landed tables that it is
    built from, directly or not.  When one of them changes, only the tables that
    read it are built anew.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str, landed: dict[str, str],
        model_rounds: int = MD.ROUNDS, stream_dir: str | None = None, model_parts: int = MD.FIT_PARTS,
    ):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.work_dir = work_dir.rstrip("/")
        self.landed = landed
        self.model_rounds, self.model_parts = model_rounds, model_parts
        self.stream_dir = (stream_dir or f"{self.work_dir}/streams").rstrip("/")
        self._cache: dict[str, object] = {}

    def version(self, name: str) -> str:
        """A short text that changes with the landed tables behind ``name``."""
        if name not in BUILT_FROM:
            return self.landed.get(name, "none")
        parts = [f"{source}={self.version(source)}" for source in BUILT_FROM[name]]
        return hashlib.sha1(";".join(parts).encode()).hexdigest()[:16]

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}-{self.version(name)}"

    def new_path(self, name: str) -> str:
        """A folder that no earlier run has written."""
        return f"{self.work_dir}/{name}-{uuid.uuid4().hex}"

    def model_path(self, name: str) -> str:
        """Models with different settings lie side by side."""
        return f"{self.path('model')}/{self.model_rounds}-rounds-{self.model_parts}-parts/{name}"

    def stream_path(self, name: str) -> str:
        """Stream results and progress outlive changes of the landed files."""
        return f"{self.stream_dir}/{name}"

    def materialize(self, spark: SparkSession, path: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """``build_once`` inside the workspace's own folder."""
        return build_once(spark, path, build, partition_by=partition_by)

    # Landed inputs -------------------------------------------------------
    def raw(self) -> DataFrame:
        """Landed observation rows with their stable row key."""
        return read_raw_observations(self.spark, self.data_dir)

    def table(self, name: str) -> DataFrame:
        """A landed table read with its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    # Materialized tables -------------------------------------------------
    def once(self, key, build):
        """Build ``key`` on first use in this workspace, then return the same value."""
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def ingested(self) -> tuple[str, dict[str, int]]:
        """The folder of the typed rows, and their counts, which are written last."""

        def build():
            done = finished_attempt(self.spark, f"{self.path('observations')}/done")
            if done is None:
                folder = self.new_path("observations")
                counts = ingest(self.raw(), folder)
                done = f"{self.path('observations')}/done/{uuid.uuid4().hex}"
                self.spark.createDataFrame([{"folder": folder, **counts}]).coalesce(1).write.json(done)
            row = self.spark.read.json(done).first().asDict()
            return row.pop("folder"), row

        return self.once("ingest", build)

    def ingest_counts(self) -> dict[str, int]:
        return self.ingested()[1]

    def clean(self) -> DataFrame:
        return clean_table(self.spark, self.ingested()[0])

    def typed(self) -> DataFrame:
        return typed_table(self.spark, self.ingested()[0])

    def quarantine(self) -> DataFrame:
        return quarantine_table(self.spark, self.ingested()[0])

    def weather_daily(self) -> DataFrame:
        return self.once(
            "weather_daily",
            lambda: self.materialize(
                self.spark, self.path("weather_daily"),
                lambda: WE.weather_daily(self.table("weather_responses")),
            ),
        )

    def enriched(self) -> DataFrame:
        """Clean rows with trailing weather.

        The measures per (cell, obs_date) are written first; they grow with cells x days, not with observations,
        and are broadcast when their counted size allows, so the observation
        rows are joined without a shuffle.  Folders by year would have all rows
        sorted again; files follow the clean table's years anyway.
        """

        def build():
            keys = WE.observation_keys(self.clean())
            measures = self.materialize(
                self.spark, self.path("key_measures"), lambda: WE.key_measures(keys, self.weather_daily())
            )
            return self.materialize(
                self.spark, self.path("enriched"),
                lambda: WE.attach_measures(self.clean(), broadcast_if_small(measures)),
            )

        return self.once("enriched", build)

    def weather_detail(self) -> DataFrame:
        """The days behind each observation's measures, up to seven rows for each."""

        def build():
            keys = WE.observation_keys(self.clean())
            days = self.materialize(
                self.spark, self.path("key_days"), lambda: WE.key_days(keys, self.weather_daily())
            )
            return self.materialize(
                self.spark, self.path("weather_detail"),
                lambda: WE.weather_detail(self.clean(), self.weather_daily(), per_key=broadcast_if_small(days)),
            )

        return self.once("weather_detail", build)

    def training(self) -> DataFrame:
        """Training rows with their split, materialized."""
        return self.once(
            "training",
            lambda: self.materialize(
                self.spark, self.path("training"),
                lambda: MD.stratified_split(FE.training_rows(self.enriched())),
            ),
        )

    def label_mapping(self) -> DataFrame:
        return self.once(
            "labels",
            lambda: self.materialize(
                self.spark, self.model_path("labels"), lambda: MD.encode_labels(self.training())
            ),
        )

    def mapping_rows(self) -> list[tuple[int, int]]:
        # At most one row per severity level.
        return [(r["level"], r["class_index"]) for r in self.label_mapping().collect()]

    def load_store(self, load_id: str | None = None) -> DataFrame:
        """Load the landed rows into the store, once per ``load_id``; returns the load's rows."""
        return append_to_store(CL.store_rows_from_typed(self.typed()), self.path("store"), load_id)

    def store(self) -> DataFrame:
        """The stored rows of the landed observations, loaded once."""
        return self.once("store", lambda: self.load_store("landed"))

    def citizen_latest(self) -> DataFrame:
        """Latest report states, upserted into the report table (newer fetch wins)."""

        def build():
            upsert_reports(FD.flatten_reports(self.table("citizen_reports")), self.path("report_table"))
            return report_table(self.spark, self.path("report_table"))

        return self.once("citizen", build)

    def year_tagged(self) -> DataFrame:
        return self.once(
            "tagged",
            lambda: self.materialize(
                self.spark, self.path("year_tagged"), lambda: HS.year_tagged_from_typed(self.typed())
            ),
        )

    def hotspots(self) -> DataFrame:
        return self.once(
            "hotspots",
            lambda: self.materialize(
                self.spark, self.path("hotspots"),
                lambda: HS.hotspots(HS.site_risk(HS.yearly_max(self.year_tagged()))),
            ),
        )

    def sites(self) -> DataFrame:
        return self.once(
            "sites",
            lambda: self.materialize(
                self.spark, self.path("sites"), lambda: FE.distinct_sites(self.training())
            ),
        )

    def climatology(self) -> DataFrame:
        return self.once(
            "climatology",
            lambda: self.materialize(
                self.spark, self.path("climatology"), lambda: FE.monthly_climatology(self.training())
            ),
        )

    def requests(self) -> DataFrame:
        return self.once(
            "requests",
            lambda: self.materialize(
                self.spark, self.path("requests"), lambda: FE.validate_requests(self.table("forecast_requests"))
            ),
        )

    def knn(self) -> DataFrame:
        return self.once(
            "knn",
            lambda: self.materialize(
                self.spark, self.path("knn"), lambda: FE.knn_sites(self.requests(), self.sites())
            ),
        )

    def model(self):
        """The fitted classifier, trained once and saved with its metadata."""
        from bloomscan.plans.training import load_or_train

        return self.once("model", lambda: load_or_train(self))


_WORKSPACES: dict[tuple[int, str, str, int, int], Workspace] = {}
_RUN = uuid.uuid4().hex[:12]


# Session settings: boosting rounds and parts of the training rows other than the
# classifier's own, and a shared folder whose tables, model and stream progress later
# runs continue with.
ROUNDS_SETTING = "spark.bloomscan.model.rounds"
PARTS_SETTING = "spark.bloomscan.model.parts"
WORK_SETTING = "spark.bloomscan.work.dir"


def landed_versions(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """For each landed table, a short text that changes when one of its files lands, changes or goes.

    Only the listing is read (path, time and size of each file), not contents.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
    table = F.regexp_extract("path", rf"/({'|'.join(SCHEMAS)})\.parquet(/|$)", 1)
    state = files.groupBy(table.alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(path, modificationTime, length))").alias("h")
    )
    return {r["name"]: f"{r['n']}-{r['h'] & (2**64 - 1):016x}" for r in state.collect()}


def workspace_for(spark: SparkSession, data_dir: str, model_rounds: int | None = None) -> Workspace:
    """The workspace of ``data_dir`` as its files are now.

    Landed files are listed on every call: tables that read new or changed ones are
    built anew, while streams resume where they stopped.  With the session setting
    ``spark.bloomscan.work.dir``, tables and stream progress stay in that folder
    and later processes continue with them; without it each process starts afresh
    below the checkpoint folder.  The model's round count is ``model_rounds``, else
    the setting ``spark.bloomscan.model.rounds``, else the classifier's own.
    """
    if model_rounds is None:
        model_rounds = int(spark.conf.get(ROUNDS_SETTING, str(MD.ROUNDS)))
    parts = int(spark.conf.get(PARTS_SETTING, str(MD.FIT_PARTS)))
    # Calendar days of timestamps are UTC days throughout.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    landed = landed_versions(spark, data_dir)
    key = (id(spark), data_dir.rstrip("/"), str(sorted(landed.items())), model_rounds, parts)
    if key not in _WORKSPACES:
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        work = spark.conf.get(WORK_SETTING, None) or f"{checkpoint_root(spark)}/bloomscan-work/{_RUN}"
        root = f"{work.rstrip('/')}/{digest}"
        _WORKSPACES[key] = Workspace(spark, data_dir, f"{root}/tables", landed, model_rounds, f"{root}/streams", parts)
    return _WORKSPACES[key]
