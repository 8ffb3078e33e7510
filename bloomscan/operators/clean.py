"""Validation and typing of landed observation rows.

One narrow (shuffle-free) pass parses date, level and coordinates of every
row.  Three profiles decide which rows are kept:

* analysis: date, level and both strict coordinates valid;
* storage: date and strict coordinates valid, an invalid level stored as 0;
* hotspot: lenient coordinates valid (see ``operators.hotspots``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomscan.functions import coords as C
from bloomscan.functions.parsing import day_first_date, iso_date, severity_level, strip_ws

# Landed yearly files: name ends in Havainto, two digits and .csv, any case.
LANDED_FILE = r"(?i)havainto\d{2}\.csv$"

CLEAN_COLUMNS = [
    "site", "region", "obs_date", "level", "level_text", "tracking", "upkeep",
    "notes", "lat", "lon", "year", "doy", "source_file",
]

# Rejection reasons, in the ascending order they are listed in.
REJECT_REASONS = ["bad_coords", "bad_date", "bad_level"]


def _reasons() -> Column:
    """Why a parsed row fails the analysis rules, in ascending order."""
    return F.filter(
        F.array(
            F.when(F.col("p_lat").isNull() | F.col("p_lon").isNull(), F.lit("bad_coords")),
            F.when(F.col("p_date").isNull(), F.lit("bad_date")),
            F.when(F.col("p_level").isNull(), F.lit("bad_level")),
        ),
        lambda r: r.isNotNull(),
    )


def landed_rows(raw: DataFrame) -> DataFrame:
    """Rows of the landed yearly observation files."""
    return raw.where(F.col("source_file").rlike(LANDED_FILE))


def _key(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in ("obs_key", "file_id") if c in df.columns]


def parse_rows(raw: DataFrame, lenient: bool = False) -> DataFrame:
    """Raw text plus parsed ``p_date``, ``p_level``, ``p_lat``, ``p_lon``
    (and ``p_lat_lenient``, ``p_lon_lenient`` when ``lenient``).

    Parsing is staged (trimmed text first, values next) so each regex and
    split runs once per row.
    """
    staged = raw.withColumns(
        {"_t_date": strip_ws(F.col("obs_date")), "_t_level": F.btrim(F.col("level"), F.lit(" \t"))}
    )
    staged = staged.withColumns(
        {
            "p_date": F.coalesce(iso_date(F.col("_t_date")), day_first_date(F.col("_t_date"))),
            "p_level": severity_level(F.col("_t_level")),
        }
    ).drop("_t_date", "_t_level")
    return C.with_coordinates(
        staged, "coords", ("p_lat", "p_lon"), ("p_lat_lenient", "p_lon_lenient") if lenient else None
    )


def _typed(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "site", "region",
        F.col("p_date").alias("obs_date"),
        F.col("p_level").alias("level"),
        "level_text", "tracking", "upkeep", "notes",
        F.col("p_lat").alias("lat"),
        F.col("p_lon").alias("lon"),
        F.year("p_date").alias("year"),
        F.dayofyear("p_date").alias("doy"),
        "source_file",
        *_key(parsed),
    )


def clean_observations(raw: DataFrame) -> DataFrame:
    """Analysis profile: typed rows with valid date, level and coordinates.

    Repeated rows stay repeated; text columns pass through unchanged.
    Carries ``obs_key`` when the input has it.  On large inputs prefer
    writing ``classified_rows`` and filtering the written table: a filter on
    parsed values is pushed below the parse, which then runs more than once.
    """
    parsed = parse_rows(landed_rows(raw))
    ok = (
        F.col("p_date").isNotNull()
        & F.col("p_level").isNotNull()
        & F.col("p_lat").isNotNull()
        & F.col("p_lon").isNotNull()
    )
    return _typed(parsed.where(ok))


def rejected_observations(raw: DataFrame) -> DataFrame:
    """Landed rows the analysis profile rejects, with every reason."""
    parsed = parse_rows(landed_rows(raw))
    reasons = _reasons()
    return (
        parsed.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select("source_file", "site", "region", "obs_date", "level", "coords", "reasons", *_key(parsed))
    )


def classified_rows(raw: DataFrame) -> DataFrame:
    """Every landed row once, typed, tagged ``kind`` = ``clean`` or ``quarantine``.

    Typed date, level and strict coordinates are kept wherever they are
    valid (also on quarantined rows), together with the lenient coordinate
    reading; quarantined rows also keep their raw date, level and
    coordinate text (``raw_*``) and their ``reasons``.  Writing this one frame
    partitioned by kind and year gives the clean table, the quarantine, and
    everything the store and the hotspot analysis need, from a single scan
    and parse of the landed text.
    """
    parsed = parse_rows(landed_rows(raw), lenient=True)
    ok = (
        F.col("p_date").isNotNull() & F.col("p_level").isNotNull()
        & F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull()
    )
    reasons = _reasons()
    return parsed.select(
        F.when(ok, F.lit("clean")).otherwise(F.lit("quarantine")).alias("kind"),
        "site", "region",
        F.col("p_date").alias("obs_date"),
        F.col("p_level").alias("level"),
        "level_text", "tracking", "upkeep", "notes",
        F.col("p_lat").alias("lat"),
        F.col("p_lon").alias("lon"),
        F.year("p_date").alias("year"),
        F.dayofyear("p_date").alias("doy"),
        "source_file", *_key(parsed),
        F.col("p_lat_lenient").alias("lat_lenient"),
        F.col("p_lon_lenient").alias("lon_lenient"),
        F.when(~ok, F.col("obs_date")).alias("raw_obs_date"),
        F.when(~ok, F.col("level")).alias("raw_level"),
        F.when(~ok, F.col("coords")).alias("raw_coords"),
        F.when(~ok, reasons).alias("reasons"),
    )


def store_rows_from_typed(typed: DataFrame, keep_all: bool = False) -> DataFrame:
    """Storage profile over already typed rows (output of ``classified_rows``).

    With ``keep_all`` the other rows stay too, told apart by ``kept``, and so does ``load_id``.
    """
    ok = F.col("obs_date").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    rows = typed if keep_all else typed.where(ok)
    return rows.select(
        *(["load_id", ok.alias("kept")] if keep_all else []),
        _text("site").alias("location"),
        _text("region").alias("operator"),
        F.col("obs_date").alias("date"),
        F.coalesce(F.col("level"), F.lit(0)).alias("level"),
        _text("level_text").alias("txt"),
        _text("tracking").alias("tracking"),
        _text("upkeep").alias("upkeep"),
        _text("notes").alias("description"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
    )


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def storage_rows(raw: DataFrame) -> DataFrame:
    """Storage profile: valid date and strict coordinates; level 0 when invalid.

    Columns follow the store table; null text becomes the empty string.
    """
    parsed = parse_rows(landed_rows(raw))
    ok = F.col("p_date").isNotNull() & F.col("p_lat").isNotNull() & F.col("p_lon").isNotNull()
    return parsed.where(ok).select(
        _text("site").alias("location"),
        _text("region").alias("operator"),
        F.col("p_date").alias("date"),
        F.coalesce(F.col("p_level"), F.lit(0)).alias("level"),
        _text("level_text").alias("txt"),
        _text("tracking").alias("tracking"),
        _text("upkeep").alias("upkeep"),
        _text("notes").alias("description"),
        F.col("p_lat").alias("latitude"),
        F.col("p_lon").alias("longitude"),
    )


def coordinate_forms(raw: DataFrame) -> DataFrame:
    """Every distinct coordinate text under the strict and the lenient rule."""
    texts = raw.where(F.col("coords").isNotNull()).select("coords").distinct()
    return texts.select(
        "coords",
        C.strict_lat(F.col("coords")).alias("lat_strict"),
        C.strict_lon(F.col("coords")).alias("lon_strict"),
        C.lenient_lat(F.col("coords")).alias("lat_lenient"),
        C.lenient_lon(F.col("coords")).alias("lon_lenient"),
    )
