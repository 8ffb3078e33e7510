"""Map areas: GeoJSON features to rows, rule-based merging and GeoJSON export.

Coordinates arrive as GeoJSON text; they are parsed by geometry type into one
shape, ``array<polygon>`` where a polygon is ``array<ring>`` and a ring is
``array<[lon, lat]>``.  Merging concatenates polygons; shared borders are
kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLYGONS = "array<array<array<array<double>>>>"
POLYGON = "array<array<array<double>>>"
# Merge rules applied between two lineage-cutting checkpoints.
RULES_PER_CHECKPOINT = 4


def scan_boundaries(features: DataFrame) -> DataFrame:
    """One row per feature: name, geometry type and its polygons (NULL for other geometries)."""
    geom_type = F.col("geometry")["type"]
    text = F.col("geometry")["coordinates"]
    polygons = (
        F.when(geom_type == "Polygon", F.array(F.from_json(text, POLYGON)))
        .when(geom_type == "MultiPolygon", F.from_json(text, POLYGONS))
    )
    return features.select(
        "feature_no",
        F.col("properties")["name"].alias("name"),
        geom_type.alias("geom_type"),
        polygons.cast(POLYGONS).alias("polygons"),
    )


def apply_merge_rule(current: DataFrame, rule: DataFrame) -> DataFrame:
    """Apply one rule (a one-row frame: rule_no, new_name, areas).

    Takes every feature whose name is in the rule's areas and, if any was
    taken, adds one merged feature; the rest pass through.
    """
    # array_distinct keeps each name's first position in the rule's list.
    areas = rule.select(
        "rule_no", "new_name", "areas", F.posexplode(F.array_distinct("areas")).alias("pos", "area")
    )
    tagged = current.join(F.broadcast(areas), current["name"] == areas["area"], "left")
    taken = tagged.where(F.col("pos").isNotNull())
    kept = tagged.where(F.col("pos").isNull()).select(*current.columns)
    # One group per rule: the rule's columns travel with every taken feature.
    parts = taken.groupBy("rule_no", "new_name", "areas").agg(
        F.array_sort(F.collect_list(F.struct("pos", "seq", "polygons"))).alias("parts")
    )
    poly = F.flatten(F.transform(F.filter("parts", lambda p: p["polygons"].isNotNull()), lambda p: p["polygons"]))
    merged = parts.select(
        F.col("new_name").alias("name"),
        F.when(F.size(poly) == 1, F.lit("Polygon")).otherwise(F.lit("MultiPolygon")).alias("geom_type"),
        poly.alias("polygons"),
        F.lit(True).alias("merged"),
        F.col("areas").alias("original_areas"),
        (F.col("rule_no").cast("long") * 1_000_000).alias("seq"),
    )
    return kept.unionByName(merged.select(*current.columns))


def merge_boundaries(scanned: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply the merge ``rules`` (rule_no, new_name, areas) in rule_no order.

    Rules chain: a later rule can take an earlier rule's result, so they run
    one after another; only the handful of rule numbers is read on the driver.
    The features stay a DataFrame throughout.
    """
    current = scanned.select(
        "name", "geom_type", "polygons",
        F.lit(False).alias("merged"),
        F.lit(None).cast("array<string>").alias("original_areas"),
        F.col("feature_no").cast("long").alias("seq"),
    )
    numbers = sorted(r[0] for r in rules.select("rule_no").distinct().collect())
    held, cut = [], False
    for i, number in enumerate(numbers, start=1):
        rule = rules.where(F.col("rule_no") == number).select(
            "rule_no", "new_name", F.coalesce("areas", F.array().cast("array<string>")).alias("areas")
        )
        # Each rule reads the current features twice (taken and kept).  The
        # cached step stands in for that subtree in the next rule's plan, and
        # every few rules a checkpoint cuts the lineage.
        current = apply_merge_rule(current, rule).persist()
        held.append(current)
        cut = i % RULES_PER_CHECKPOINT == 0
        if cut:
            current = current.checkpoint(eager=True)
    if not cut:
        current = current.checkpoint(eager=True)
    result = current.select("name", "geom_type", "polygons", "merged", "original_areas")
    for df in held:
        df.unpersist()
    return result


def geojson_lines(features: DataFrame) -> DataFrame:
    """One GeoJSON Feature object per row, as text."""
    coordinates = F.when(F.col("geom_type") == "Polygon", F.to_json(F.col("polygons")[0])).otherwise(
        F.to_json(F.col("polygons"))
    )
    geometry = F.when(
        F.col("polygons").isNotNull(),
        F.concat(
            F.lit('{"type":"'), F.col("geom_type"), F.lit('","coordinates":'), coordinates, F.lit("}")
        ),
    ).otherwise(F.lit("null"))
    properties = F.to_json(F.struct("name", "merged", "original_areas"))
    text = F.concat(
        F.lit('{"type":"Feature","properties":'), properties, F.lit(',"geometry":'), geometry, F.lit("}")
    )
    return features.select(text.alias("value"))


def write_geojson(features: DataFrame, path: str, replace: bool = False) -> None:
    """One Feature per line; an existing folder is replaced only with ``replace=True``."""
    geojson_lines(features).write.mode("overwrite" if replace else "errorifexists").text(path)
