"""Situation reports: recent window, bulletin rows and statistics, local
report blocks, forecast display cards and seasonal summaries.

Report data blocks are built as tables; the text itself is written by a
separate service from these blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomscan.functions.labels import NO_NOTES, model_label, report_label
from bloomscan.operators.spatial import NO_NEARBY

RECENT_DAYS = 21
TOP_REGIONS = 3
HIST_BINS = 180
UNKNOWN_TEXT = "unknown"


def recent_window(clean: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Rows dated within the latest ``days`` calendar days of the data.

    The latest date is a scalar subquery (a one-row aggregate), not a join.
    """
    latest = clean.select(F.max("obs_date")).scalar()
    return clean.where(F.col("obs_date").between(F.date_sub(latest, days - 1), latest)).select(
        "site", "region", "obs_date", "level", "notes", "lat", "lon"
    )


def rank_by_date_desc(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Add ``rank`` 1..n by ``date_col`` descending; order within a date is open.

    Positions are numbered inside (date, input partition) groups and offset
    by the sizes of the earlier groups, so no task holds a whole date.  The
    tagged input is checkpointed so both passes see the same partitions.
    """
    tagged = df.withColumn("_p", F.spark_partition_id()).checkpoint(eager=True)
    sizes = tagged.groupBy(date_col, "_p").agg(F.count("*").alias("_c"))
    # Rows of later dates (one row per date), then of the date's earlier partitions.
    later = Window.orderBy(F.col(date_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(date_col).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    dates = sizes.groupBy(date_col).agg(F.sum("_c").alias("_d")).select(
        date_col, F.coalesce(F.sum("_d").over(later), F.lit(0)).alias("_later")
    )
    offsets = sizes.withColumn("_earlier", F.coalesce(F.sum("_c").over(earlier), F.lit(0))).join(dates, date_col).select(
        date_col, "_p", (F.col("_later") + F.col("_earlier")).alias("_off")
    )
    numbered = tagged.withColumn(
        "_r", F.row_number().over(Window.partitionBy(date_col, "_p").orderBy(F.col(date_col)))
    )
    return (
        numbered.join(offsets, [date_col, "_p"])
        .withColumn("rank", (F.col("_off") + F.col("_r")).cast("int"))
        .drop("_p", "_r", "_off")
    )


def bulletin_rows(recent: DataFrame) -> DataFrame:
    """Recent rows with report labels and default notes, ranked newest first."""
    rows = recent.select(
        "obs_date", "site", "region",
        report_label(F.col("level")).alias("label"),
        F.coalesce(F.col("notes"), F.lit(NO_NOTES)).alias("notes"),
    )
    return rank_by_date_desc(rows).select("rank", "obs_date", "site", "region", "label", "notes")


def bulletin_stats(clean: DataFrame, days: int = RECENT_DAYS, top: int = TOP_REGIONS) -> DataFrame:
    """Window totals plus the top regions by abundant-bloom rows, with sites."""
    latest = clean.select(F.max("obs_date")).scalar()
    recent = recent_window(clean, days)
    high = recent.where((F.col("level") >= 2) & F.col("region").isNotNull())
    per_region = high.groupBy("region").agg(
        F.count("*").alias("region_high_rows"),
        F.array_sort(F.collect_set("site")).alias("sites"),
    )
    order = [F.col("region_high_rows").desc(), F.col("region")]
    ranked = per_region.orderBy(*order).limit(top)
    ranked = ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("region_rank"),
        "region", "region_high_rows", "sites",
    )
    # With no qualifying region the result is one row with empty region fields.
    none = ranked.sparkSession.range(1).where(~ranked.exists()).select(
        F.lit(None).cast("int").alias("region_rank"),
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("long").alias("region_high_rows"),
        F.lit(None).cast("array<string>").alias("sites"),
    )
    # Window totals are scalar subqueries over the recent rows.
    return ranked.unionByName(none).select(
        F.date_sub(latest, days - 1).alias("period_start"),
        latest.alias("period_end"),
        recent.select(F.count("*")).scalar().alias("rows"),
        recent.select(F.count_if(F.col("level") >= 1)).scalar().alias("algae_rows"),
        recent.select(F.count_if(F.col("level") >= 2)).scalar().alias("high_rows"),
        "region_rank", "region", "region_high_rows", "sites",
    )


def _fi_date(c):
    return F.date_format(c, "dd.MM.yyyy")


def national_bulletin(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """One data block: period, totals, top regions and every bulletin line.

    Lines are first joined per day (in parallel), then the day blocks are
    joined in date order; an empty window gives no row.
    """
    line = F.concat_ws(
        " | ",
        F.date_format("obs_date", "yyyy-MM-dd"),
        F.coalesce("site", F.lit("")),
        F.coalesce("region", F.lit("")),
        "label",
        "notes",
    )
    per_day = rows.groupBy("obs_date").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", line.alias("t")))), lambda x: x["t"]),
            "\n",
        ).alias("block")
    )
    text = per_day.agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("obs_date"), F.col("block"))), lambda a, b: F.when(
                    a["obs_date"] > b["obs_date"], -1).when(a["obs_date"] < b["obs_date"], 1).otherwise(0)),
                lambda x: x["block"],
            ),
            "\n",
        ).alias("lines"),
        F.count("*").alias("days"),
    )
    head = stats.groupBy("period_start", "period_end", "rows", "algae_rows", "high_rows").agg(
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("region").isNotNull(), F.struct("region_rank", "region")))),
            lambda x: x["region"],
        ).alias("top_regions")
    )
    return head.where(F.col("rows") > 0).select(
        F.concat(_fi_date(F.col("period_start")), F.lit(" - "), _fi_date(F.col("period_end"))).alias("period"),
        "rows", "algae_rows", "high_rows", "top_regions", text.select("lines").scalar().alias("lines"),
    )


def local_report(clicks: DataFrame, summary: DataFrame, history: DataFrame) -> DataFrame:
    """One block per local click: summary, newest-first history, or an error."""
    lines = history.groupBy("click_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("rank", "obs_date", "level"))),
                lambda x: F.concat_ws(": ", F.date_format(x["obs_date"], "yyyy-MM-dd"), F.coalesce(x["level"].cast("string"), F.lit(UNKNOWN_TEXT))),
            ),
            "\n",
        ).alias("history")
    )
    local = clicks.where(F.col("kind") == "local").select("click_id")
    joined = local.join(summary, "click_id", "left").join(lines, "click_id", "left")
    return joined.select(
        "click_id", "name", "rows", "latest_site", "latest_date", "latest_level", "latest_label",
        "latest_notes", "history",
        F.when(F.col("rows").isNull(), F.lit(NO_NEARBY)).alias("error"),
    )


def _two_places(c):
    # Half-up rounding to two decimals, always two digits after the point.
    return F.when(c.isNull(), F.lit(UNKNOWN_TEXT)).otherwise(
        F.round(c.cast("decimal(30,12)"), 2).cast("decimal(30,2)").cast("string")
    )


def forecast_cards(forecasts: DataFrame) -> DataFrame:
    """Display texts: dd.MM.yyyy dates, two-decimal values, percentages."""
    return forecasts.select(
        "request_id",
        F.coalesce(F.date_format("target_date", "dd.MM.yyyy"), F.lit(UNKNOWN_TEXT)).alias("date_text"),
        _two_places(F.col("temp_7d")).alias("temp_text"),
        _two_places(F.col("precip_7d")).alias("precip_text"),
        _two_places(F.col("wind_7d")).alias("wind_text"),
        F.coalesce("label", F.lit(UNKNOWN_TEXT)).alias("label"),
        *[
            F.when(F.col(f"p{i}").isNull(), F.lit(UNKNOWN_TEXT))
            .otherwise(F.concat(_two_places(F.col(f"p{i}") * 100), F.lit("%")))
            .alias(f"p{i}_text")
            for i in range(4)
        ],
        "error",
    )


def high_severity(enriched: DataFrame) -> DataFrame:
    """Enriched rows with level 2 or more, with day of year and MM-dd."""
    return enriched.where(F.col("level") >= 2).select(
        "obs_date", "doy", "temp_7d", "level", F.date_format("obs_date", "MM-dd").alias("month_day")
    )


def seasonal_histogram(high: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Counts of day-of-year in ``bins`` equal bins from the lowest to the highest.

    The top value falls in the last bin; with a single value every row is in
    bin 1.  All bins are returned, empty ones with 0.
    """
    lo = high.select(F.min("doy")).scalar()
    hi = high.select(F.max("doy")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        # Multiplied first, so that a day on a bin's edge is not rounded below it.
        F.least(F.floor((F.col("doy") - lo) * bins / (hi - lo)).cast("int") + 1, F.lit(bins))
    )
    counts = high.groupBy(b.alias("bin")).agg(F.count("*").alias("n"))
    spark = high.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).where(lo.isNotNull())
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).cast("double").alias("bin_lo"),
        (lo + F.col("bin") * width).cast("double").alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def year_level_counts(enriched: DataFrame) -> DataFrame:
    """Rows per (year, level) with the model's label."""
    return enriched.groupBy("year", "level").agg(F.count("*").alias("n")).select(
        "year", "level", model_label(F.col("level")).alias("label"), "n"
    )


def bloom_onset(clean: DataFrame, min_level: int = 2) -> DataFrame:
    """First abundant-bloom date per site and year, with the season's extent.

    Over rows with level >= ``min_level`` and a site: first and last such
    date, the number of distinct days with such a finding and the highest
    level seen.  All parts are partial aggregates, so a busy site is combined
    map-side.
    """
    return (
        clean.where((F.col("level") >= min_level) & F.col("site").isNotNull())
        .groupBy("site", "year")
        .agg(
            F.min("obs_date").alias("first_bloom"),
            F.max("obs_date").alias("last_bloom"),
            F.countDistinct("obs_date").alias("bloom_days"),
            F.max("level").alias("peak_level"),
        )
        .select("site", "year", "first_bloom", "last_bloom", "bloom_days", "peak_level")
    )
