"""Which map areas hold a point, and what is reported in each area and day.

A grid is laid over the areas.  For every cell it is known whether the cell's middle
lies in a polygon, and which edges pass through the cell.  A point lies in the polygon if
the middle does, unless the way from the middle to the point crosses the polygon's
edges an odd number of times.  So points in cells without an edge need no test, and all
others meet the few edges of their cell instead of a whole outline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Side of a grid cell in degrees, and where its "middle" lies: off the round
#: fractions that coordinates tend to have.
CELL = 0.1
MIDDLE = 0.5137190412


def _cell(degrees: Column) -> Column:
    return F.floor(degrees / CELL).cast("int")


def _middle(cell: Column) -> Column:
    return (cell + MIDDLE) * CELL


def _edges(areas: DataFrame) -> DataFrame:
    """All ring edges with their polygon; open rings are closed."""
    rings = areas.select("feature_no", F.posexplode("polygons").alias("polygon", "rings")).select(
        "feature_no", "polygon", F.explode("rings").alias("ring")
    )
    after = F.concat(F.slice("ring", 2, F.greatest(F.size("ring") - 1, F.lit(0))), F.slice("ring", 1, 1))
    pairs = rings.where(F.size("ring") > 2).select(
        "feature_no", "polygon", F.explode(F.arrays_zip(F.col("ring").alias("a"), after.alias("b"))).alias("e")
    )
    return pairs.select(
        "feature_no", "polygon", F.col("e")["a"][0].alias("x1"), F.col("e")["a"][1].alias("y1"),
        F.col("e")["b"][0].alias("x2"), F.col("e")["b"][1].alias("y2"),
    ).where("x1 <> x2 OR y1 <> y2")


def _x_at(y: Column) -> Column:
    """Where an edge passes a height; null if it is level."""
    return F.col("x1") + F.try_divide((y - F.col("y1")) * (F.col("x2") - F.col("x1")), F.col("y2") - F.col("y1"))


def _middles_inside(edges: DataFrame) -> DataFrame:
    """Cells whose middle lies in a polygon: an odd number of edges lies to the east."""
    rows = edges.select("*", F.explode(F.sequence(_cell(F.least("y1", "y2")), _cell(F.greatest("y1", "y2")))).alias("row"))
    height = _middle(F.col("row"))
    crossing = rows.where((F.col("y1") > height) != (F.col("y2") > height)).select("feature_no", "polygon", "row", _x_at(height).alias("x"))
    lines = crossing.groupBy("feature_no", "polygon", "row").agg(F.collect_list("x").alias("xs"))
    cells = lines.select("*", F.explode(F.sequence(_cell(F.array_min("xs")), _cell(F.array_max("xs")))).alias("column"))
    east = F.size(F.filter("xs", lambda x: x > _middle(F.col("column"))))
    return cells.where(east % 2 == 1).select("feature_no", "polygon", "column", "row")


def _edges_by_cell(edges: DataFrame) -> DataFrame:
    """Every edge with each cell that it may touch."""
    rows = edges.select("*", F.explode(F.sequence(_cell(F.least("y1", "y2")), _cell(F.greatest("y1", "y2")))).alias("row"))
    low = F.greatest(F.least("y1", "y2"), F.col("row") * CELL)
    high = F.least(F.greatest("y1", "y2"), (F.col("row") + 1) * CELL)
    level = F.col("y1") == F.col("y2")
    at_low, at_high = F.when(level, F.col("x1")).otherwise(_x_at(low)), F.when(level, F.col("x2")).otherwise(_x_at(high))
    # A little wider, so that rounding loses no cell.
    first, last = _cell(F.least(at_low, at_high) - 1e-9), _cell(F.greatest(at_low, at_high) + 1e-9)
    return rows.select("*", F.explode(F.sequence(first, last)).alias("column"))


def _crossed() -> Column:
    """Whether the way from a cell's middle, first along the row and then straight to the point, crosses the edge."""
    x, y, x0, y0 = F.col("lon"), F.col("lat"), _middle(F.col("column")), _middle(F.col("row"))
    along = ((F.col("y1") > y0) != (F.col("y2") > y0)) & ((_x_at(y0) > x0) != (_x_at(y0) > x))
    height = F.col("y1") + F.try_divide((x - F.col("x1")) * (F.col("y2") - F.col("y1")), F.col("x2") - F.col("x1"))
    up = F.when((F.col("x1") > x) != (F.col("x2") > x), (height > y0) != (height > y)).otherwise(False)
    return F.when(F.col("y1") == F.col("y2"), False).otherwise(along).cast("int") + up.cast("int")


def areas_of_points(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Pairs of a distinct point (``lat``, ``lon``) and a ``feature_no`` that holds it.

    ``areas`` has ``feature_no`` and ``polygons``: each a list of rings of (longitude,
    latitude), taken as plane coordinates.  A point is in a polygon if a ray from it
    crosses the rings an odd number of times, and in an area if it is in one of its polygons.
    """
    edges = _edges(areas.where(F.col("polygons").isNotNull()))
    placed = points.select("lat", "lon").distinct().withColumns({"column": _cell(F.col("lon")), "row": _cell(F.col("lat"))})
    middles = placed.join(_middles_inside(edges), ["column", "row"]).select("lat", "lon", "feature_no", "polygon", F.lit(1).alias("n"))
    ways = placed.join(_edges_by_cell(edges), ["column", "row"]).select("lat", "lon", "feature_no", "polygon", _crossed().alias("n"))
    inside = middles.union(ways).groupBy("lat", "lon", "feature_no", "polygon").agg(F.sum("n").alias("n")).where("n % 2 = 1")
    return inside.select("lat", "lon", "feature_no").distinct()



def area_day_counts(reports: DataFrame, stored: DataFrame, areas: DataFrame) -> DataFrame:
    """Citizen reports and official observations per map area and day, by where they lie.

    An item in several areas counts in each; items in none count under a null area.
    Items are counted per point and day first, so a site with very many rows meets the
    areas once a day.
    """
    def items(rows: DataFrame, day: Column, citizen: bool) -> DataFrame:
        return rows.select(
            F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), day.alias("day"), "level", F.lit(citizen).alias("citizen")
        ).where("lat IS NOT NULL AND lon IS NOT NULL AND day IS NOT NULL")

    both = items(reports, F.to_date("reported_at"), True).union(items(stored, F.col("date"), False))
    daily = both.groupBy("lat", "lon", "day").agg(
        F.count_if("citizen").alias("citizen"), F.count_if(~F.col("citizen")).alias("official"), F.count_if(F.col("level") >= 2).alias("high")
    )
    names = areas.select("feature_no", "name")
    return (
        daily.join(areas_of_points(daily, areas), ["lat", "lon"], "left")
        .groupBy("feature_no", "day").agg(*(F.sum(c).alias(c) for c in ("citizen", "official", "high")))
        .join(names, "feature_no", "left").select("feature_no", "name", "day", "citizen", "official", "high")
    )
