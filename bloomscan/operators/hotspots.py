"""Recurring-bloom hotspots: yearly maxima, multi-year risk and colour bands.

Plan shape: one narrow parse of the landed rows, a partial+final aggregate to
(site, lat, lon, year) maxima, then a second, much smaller aggregate to
(site, lat, lon).  Partial aggregation collapses a hot site before the
shuffle, so a site holding a large share of the rows costs no more than any
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomscan.functions import coords as C
from bloomscan.functions.parsing import observation_date, severity_level

# File names the hotspot analysis reads: havainto or Havainto, yy 21-25, .csv.
TAGGED_FILE = r"(?:^|/)(havainto|Havainto)(2[1-5])\.csv$"

DEFAULT_YEARS = (2021, 2022, 2023, 2024, 2025)
DEFAULT_FOCUS_YEAR = 2025

# Risk colour bands: (minimum risk score, colour), checked top-down.
RISK_BANDS = [(12, "#8B0000"), (8, "red"), (4, "orange")]
LOW_BAND = "#FCFC07"

HOTSPOT_MIN_SCORE = 4
HOTSPOT_MIN_PEAK = 3


def tagged_files(raw: DataFrame) -> DataFrame:
    """Landed files to read: a lower-case name wins over the capitalised one."""
    files = (
        raw.select("source_file")
        .where(F.col("source_file").rlike(TAGGED_FILE))
        .distinct()
        .select(
            "source_file",
            F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1).alias("folder"),
            F.regexp_extract("source_file", TAGGED_FILE, 2).alias("yy"),
            (F.regexp_extract("source_file", TAGGED_FILE, 1) == "havainto").alias("is_lower"),
        )
    )
    lower = files.groupBy("folder", "yy").agg(F.max("is_lower").alias("has_lower"))
    return (
        files.join(lower, ["folder", "yy"])
        .where(F.col("is_lower") | ~F.col("has_lower"))
        .select("source_file")
    )


def year_tagged_observations(raw: DataFrame) -> DataFrame:
    """Rows of the yearly files with a year tag and lenient coordinates.

    year is the observation date's year when the date parses, else 2000 plus
    the file's two digits; rows without lenient coordinates are dropped.
    """
    kept = raw.join(tagged_files(raw), "source_file", "left_semi")
    parsed = kept.select(
        "source_file", "site", "region",
        observation_date(F.col("obs_date")).alias("obs_date"),
        severity_level(F.col("level")).alias("level"),
        C.lenient_lat(F.col("coords")).alias("lat"),
        C.lenient_lon(F.col("coords")).alias("lon"),
        F.regexp_extract("source_file", TAGGED_FILE, 2).cast("int").alias("yy"),
    )
    return parsed.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "source_file", "site", "region", "obs_date", "level", "lat", "lon",
        F.coalesce(F.year("obs_date"), F.col("yy") + 2000).alias("year"),
    )


def year_tagged_from_typed(typed: DataFrame) -> DataFrame:
    """``year_tagged_observations`` over already typed rows (``classified_rows``).

    The typed rows carry the lenient coordinate reading, so the landed text
    is not parsed a second time.
    """
    kept = typed.join(tagged_files(typed), "source_file", "left_semi")
    return kept.where(F.col("lat_lenient").isNotNull() & F.col("lon_lenient").isNotNull()).select(
        "source_file", "site", "region", "obs_date", "level",
        F.col("lat_lenient").alias("lat"), F.col("lon_lenient").alias("lon"),
        F.coalesce(
            F.year("obs_date"), F.regexp_extract("source_file", TAGGED_FILE, 2).cast("int") + 2000
        ).alias("year"),
    )


def yearly_max(tagged: DataFrame) -> DataFrame:
    """Highest severity per (site, lat, lon, year); all-null groups give no row."""
    return (
        tagged.where(F.col("site").isNotNull())
        .groupBy("site", "lat", "lon", "year")
        .agg(F.max("level").alias("max_level"))
        .where(F.col("max_level").isNotNull())
    )


def site_year_pivot(maxima: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Yearly maxima side by side, one column per year, 0 where absent."""
    cols = [
        F.coalesce(F.max(F.when(F.col("year") == y, F.col("max_level"))), F.lit(0)).alias(f"y{y}")
        for y in years
    ]
    return maxima.groupBy("site", "lat", "lon").agg(*cols)


def site_risk(maxima: DataFrame, focus_year: int = DEFAULT_FOCUS_YEAR, years=DEFAULT_YEARS) -> DataFrame:
    """Risk score (sum of yearly maxima), bloom years, focus-year and recent peak."""
    lo, hi = min(years), max(years)
    return maxima.groupBy("site", "lat", "lon").agg(
        F.sum("max_level").cast("int").alias("risk_score"),
        F.count_if(F.col("max_level") > 0).cast("int").alias("bloom_years"),
        F.coalesce(F.max(F.when(F.col("year") == focus_year, F.col("max_level"))), F.lit(0)).alias("focus_max"),
        F.coalesce(
            F.max(F.when(F.col("year").between(lo, hi), F.col("max_level"))), F.lit(0)
        ).alias("peak_recent"),
    )


def risk_band(score):
    """Colour band of a risk score."""
    expr = F.lit(LOW_BAND)
    for threshold, colour in reversed(RISK_BANDS):
        expr = F.when(score >= threshold, F.lit(colour)).otherwise(expr)
    return expr


def hotspots(risk: DataFrame) -> DataFrame:
    """Sites with a recurring problem, each with its colour band."""
    return risk.where(
        (F.col("risk_score") >= HOTSPOT_MIN_SCORE) | (F.col("peak_recent") >= HOTSPOT_MIN_PEAK)
    ).select(
        "site", "lat", "lon", "risk_score", "bloom_years", "focus_max",
        risk_band(F.col("risk_score")).alias("band"),
    )


def hotspot_map(raw: DataFrame, focus_year: int = DEFAULT_FOCUS_YEAR, years=DEFAULT_YEARS) -> DataFrame:
    """Raw yearly files to the banded hotspot table."""
    return hotspots(site_risk(yearly_max(year_tagged_observations(raw)), focus_year, years))
