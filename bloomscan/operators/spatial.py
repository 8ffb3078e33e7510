"""Radius and nearest-neighbour searches as grid-cell equi-joins.

A bare distance predicate between two tables plans as a nested-loop join.
Instead every point gets a grid cell; a probe is expanded to the cells that
can hold a match, the two sides are equi-joined on the cell and the exact
distance is applied afterwards.  Results equal a brute-force scan.

* radius: a probe covers the cells of its bounding box, whose half-height is
  r/R radians and half-width asin(sin(r/R)/cos(lat)); near a pole every
  longitude is searched.
* k nearest: a probe searches its own cell and the eight around it; cells double
  in size until the k-th distance is certainly inside or the nine cells cover
  every point; probes stop early once resolved, so most finish in the first round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomscan.functions.geo import EARTH_RADIUS_KM, degree_dist, degree_dist2, haversine_km
from bloomscan.functions.labels import NO_NOTES, report_label
from bloomscan.functions.parsing import strip_ws
from bloomscan.operators.joins import broadcast_if_small

RADIUS_KM = 10.0
# Grid cell for radius searches, degrees.  A 10 km box spans 2-3 cells in
# latitude and 4-5 in longitude at these latitudes.
RADIUS_CELL_DEG = 0.1
# Grid cell for nearest-point searches, degrees.
KNN_CELL_DEG = 0.25
# A site code in parentheses, e.g. " (35.112.1.004)".
SITE_CODE = r"\s*\([\d.]+\)"
NO_NEARBY = "no observations within 10 km"


def _cells(lo, hi, size):
    return F.sequence(F.floor(lo / size), F.floor(hi / size))


def radius_join(
    probes: DataFrame,
    points: DataFrame,
    radius_km: float = RADIUS_KM,
    probe_id: str = "click_id",
    cell_deg: float = RADIUS_CELL_DEG,
) -> DataFrame:
    """Pairs (probe, point) within ``radius_km`` great-circle distance.

    ``probes`` has ``probe_id``, ``lat``, ``lon``; ``points`` has ``lat``,
    ``lon`` plus any payload columns, which are returned with ``dist_km``.
    """
    ang = radius_km / EARTH_RADIUS_KM
    # The box is padded by a hair so float rounding at its edge never drops a
    # pair that the exact distance test keeps.
    pad = 1e-9
    dlat = math.degrees(ang) + pad
    plat, plon = F.col("p_lat"), F.col("p_lon")
    half_w = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(ang)) / F.cos(F.radians(plat))))) + pad
    near_pole = (F.abs(plat) + F.lit(dlat) >= 90.0) | (half_w >= 180.0)
    lon_lo = F.when(near_pole, F.lit(-180.0)).otherwise(plon - half_w)
    lon_hi = F.when(near_pole, F.lit(180.0)).otherwise(plon + half_w)
    p = probes.select(F.col(probe_id), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"))
    n_wrap = int(round(360.0 / cell_deg))
    expanded = p.select(
        probe_id, "p_lat", "p_lon",
        F.explode(_cells(plat - dlat, plat + dlat, cell_deg)).alias("gy"),
        lon_lo.alias("lon_lo"), lon_hi.alias("lon_hi"),
    ).select(
        probe_id, "p_lat", "p_lon", "gy",
        F.explode(_cells(F.col("lon_lo"), F.col("lon_hi"), cell_deg)).alias("gx_raw"),
    )
    # Longitudes wrap at +-180: fold cell numbers into one turn, once each.
    expanded = expanded.select(
        probe_id, "p_lat", "p_lon", "gy",
        F.pmod(F.col("gx_raw") + n_wrap // 2, F.lit(n_wrap)).alias("gx"),
    ).distinct()
    pts = points.withColumns(
        {
            "gy": F.floor(F.col("lat") / cell_deg),
            "gx": F.pmod(F.floor(F.col("lon") / cell_deg) + n_wrap // 2, F.lit(n_wrap)),
        }
    )
    payload = list(points.columns)
    # Probes x cells is small next to the points: broadcast it after a count so
    # the points are scanned once and never shuffled.
    joined = broadcast_if_small(expanded).join(pts, ["gy", "gx"])
    dist = haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("lat"), F.col("lon"))
    return (
        joined.select(probe_id, *payload, dist.alias("dist_km"))
        .where(F.col("dist_km") <= radius_km)
    )


def strip_site_code(site):
    """Site name without its code in parentheses, trimmed."""
    return strip_ws(F.regexp_replace(site, SITE_CODE, ""))


def nearest_site_name(pairs: DataFrame, probe_id: str = "click_id") -> DataFrame:
    """Name of the nearest point's site; ties go to the smallest site text, a missing one last."""
    best = pairs.groupBy(probe_id).agg(
        F.min_by(F.struct("site", "dist_km"), F.struct("dist_km", F.col("site").isNull(), "site")).alias("b")
    )
    return best.select(
        probe_id,
        strip_site_code(F.col("b")["site"]).alias("name"),
        F.col("b")["dist_km"].alias("dist_km"),
    )


def point_summaries(observations: DataFrame, by: tuple[str, ...] = ("lat", "lon"), n: int = 10) -> DataFrame:
    """One row per measurement point with all that local reports need of it.

    ``rows``; ``site``, the smallest site text, null only where all are;
    ``latest``, the newest observation; ``recent``, date and level of the ``n``
    newest.  Reports then join clicks with points instead of observations.  A
    point with a huge share of the rows is combined map-side.
    """
    totals = observations.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.min("site").alias("site"),
        F.max_by(F.struct("site", "obs_date", "level", "notes"), F.col("obs_date")).alias("latest"),
    )
    newest_first = Window.partitionBy(*by).orderBy(F.col("obs_date").desc(), F.col("level").desc())
    recent = (
        observations.select(*by, "obs_date", "level").withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_rank") <= n)
        .groupBy(*by).agg(F.collect_list(F.struct("obs_date", "level")).alias("recent"))
    )
    return totals.join(recent, [*by])


def local_summary(points: DataFrame, probe_id: str = "click_id") -> DataFrame:
    """Count, nearest name and the latest observation per probe.

    ``points`` holds the ``point_summaries`` near each probe, with ``dist_km``.
    """
    agg = points.groupBy(probe_id).agg(
        F.sum("rows").alias("rows"),
        F.min_by(F.col("site"), F.struct("dist_km", F.col("site").isNull(), "site")).alias("near_site"),
        F.max_by("latest", F.col("latest")["obs_date"]).alias("latest"),
    )
    return agg.select(
        probe_id, "rows",
        strip_site_code(F.col("near_site")).alias("name"),
        F.col("latest")["site"].alias("latest_site"),
        F.col("latest")["obs_date"].alias("latest_date"),
        F.col("latest")["level"].alias("latest_level"),
        report_label(F.col("latest")["level"]).alias("latest_label"),
        F.coalesce(F.col("latest")["notes"], F.lit(NO_NOTES)).alias("latest_notes"),
    )


def local_history(points: DataFrame, probe_id: str = "click_id", n: int = 10) -> DataFrame:
    """The ``n`` latest rows per probe, ranked by obs_date descending.

    ``points`` holds at least the ``n`` newest rows of each point as ``recent``.

    A row_number filter plans as a window group limit, which keeps only the
    top ``n`` per probe in every task before the shuffle.
    """
    w = Window.partitionBy(probe_id).orderBy(F.col("obs_date").desc(), F.col("level").desc())
    return (
        points.select(probe_id, F.inline("recent"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(probe_id, F.col("rank").cast("int").alias("rank"), "obs_date", "level")
    )


def nearest_points(
    probes: DataFrame,
    points: DataFrame,
    k: int,
    probe_id: str,
    order: list[str],
    dist_name: str = "dist",
    squared: bool = False,
    cell_deg: float | None = None,
) -> DataFrame:
    """Exact k nearest ``points`` per probe by distance in degrees.

    ``points`` has ``lat``, ``lon`` and payload columns; ``order`` breaks
    distance ties (e.g. ``["lat", "lon"]``).  Output: probe id, ``rank``
    1..k, the point's columns and the distance.  Each round looks at a
    probe's own cell and the eight around it; the answer is final when the k-th
    distance is below one cell (no point outside can be that close) or the nine
    cells hold every point.  Cells grow fourfold between rounds, so a round
    costs nine cells a probe however far away its neighbours are.

    The first size, unless ``cell_deg`` gives one, follows from the points: with
    them spread evenly over the cells that hold any, a cell would have about
    ``k`` points, so most probes are answered in the first round.
    """
    ext = points.agg(
        F.min("lat").alias("y0"), F.max("lat").alias("y1"), F.min("lon").alias("x0"), F.max("lon").alias("x1"),
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct(F.struct(*[F.floor(F.col(c) / KNN_CELL_DEG) for c in ("lat", "lon")])).alias("cells"),
    ).first()
    out_cols = [probe_id, "rank", *points.columns, dist_name]
    no_points = ext is None or ext["y0"] is None
    if no_points:
        # No points: one round finds nothing and is final.
        ext = {"y0": 0, "y1": 0, "x0": 0, "x1": 0, "n": 1, "cells": 1}
    dist_fn = degree_dist2 if squared else degree_dist
    pending = probes.select(probe_id, F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"))
    results, cached = [], []
    size = cell_deg or KNN_CELL_DEG * min(max(math.sqrt(k * ext["cells"] / ext["n"]), 0.01), 16.0)
    while True:
        y0, y1, x0, x1 = (math.floor(ext[side] / size) for side in ("y0", "y1", "x0", "x1"))
        qy, qx = F.floor(F.col("q_lat") / size), F.floor(F.col("q_lon") / size)
        pts = points.withColumns({"gy": F.floor(F.col("lat") / size), "gx": F.floor(F.col("lon") / size)})
        # Clamped to the extent: an empty range when the probe is still too
        # far from every point.
        expanded = (
            pending.select(
                probe_id, "q_lat", "q_lon",
                F.greatest(qy - 1, F.lit(y0)).alias("ya"), F.least(qy + 1, F.lit(y1)).alias("yb"),
                F.greatest(qx - 1, F.lit(x0)).alias("xa"), F.least(qx + 1, F.lit(x1)).alias("xb"),
            )
            .where((F.col("ya") <= F.col("yb")) & (F.col("xa") <= F.col("xb")))
            .select(probe_id, "q_lat", "q_lon", "xa", "xb", F.explode(F.sequence("ya", "yb")).alias("gy"))
            .select(probe_id, "q_lat", "q_lon", "gy", F.explode(F.sequence("xa", "xb")).alias("gx"))
        )
        cand = expanded.join(pts, ["gy", "gx"]).withColumn(
            dist_name, dist_fn(F.col("lat"), F.col("lon"), F.col("q_lat"), F.col("q_lon"))
        )
        w = Window.partitionBy(probe_id).orderBy(F.col(dist_name), *[F.col(c) for c in order])
        top = (
            cand.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*out_cols)
            .persist()
        )
        # Radius (in the same units as the distance) certainly searched, less a
        # hair for float rounding at cell edges.
        reach = (size - 1e-9) ** 2 if squared else size - 1e-9
        found = top.groupBy(probe_id).agg(F.count("*").alias("found"), F.max(dist_name).alias("kth"))
        covers_all = F.lit(True) if no_points else (
            (qy - 1 <= y0) & (qy + 1 >= y1) & (qx - 1 <= x0) & (qx + 1 >= x1)
        )
        status = (
            pending.join(found, probe_id, "left")
            .select(
                probe_id, "q_lat", "q_lon",
                (
                    covers_all
                    | F.coalesce((F.col("found") >= k) & (F.col("kth") < reach), F.lit(False))
                ).alias("done"),
            )
            .persist()
        )
        cached += [top, status]
        results.append(top.join(status.where("done").select(probe_id), probe_id, "left_semi"))
        # The probes still open feed both sides of the next round; a checkpoint
        # (read from the cached status) keeps the plan from doubling per round.
        pending = status.where(~F.col("done")).drop("done").checkpoint(eager=True)
        if pending.isEmpty():
            break
        size *= 4
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    # Rounds keep their small frames in memory; one reliable checkpoint of
    # the answer cuts the lineage before they are released.
    out = out.checkpoint(eager=True)
    for df in cached:
        df.unpersist()
    return out
