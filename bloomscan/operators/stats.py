"""Sketch-based summaries: distinct sites and temperature quartiles.

Both use mergeable sketches (HyperLogLog++ and quantile summaries), so every
task builds a partial sketch and only the sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.02
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_sites(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and an estimate of distinct site texts per (region, year)."""
    return (
        clean.where(F.col("site").isNotNull())
        .groupBy("region", "year")
        .agg(
            F.count("*").alias("rows"),
            F.approx_count_distinct("site", rsd).cast("double").alias("approx_sites"),
        )
    )


def bloom_temperature_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles of temp_7d per severity level; each is a value of the group."""
    q = F.percentile_approx("temp_7d", [0.25, 0.5, 0.75], accuracy)
    return (
        enriched.where(F.col("temp_7d").isNotNull())
        .groupBy("level")
        .agg(F.count("*").alias("rows"), q.alias("q"))
        .select("level", "rows", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )
