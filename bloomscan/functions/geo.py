"""Distances, weather grid cells and calendar features as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Side of the weather archive's grid cells, in degrees.
WEATHER_CELL_DEG = 0.5


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance; the haversine term is clamped to 1."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    s_lat, s_lon = F.sin(dlat / 2.0), F.sin(dlon / 2.0)
    a = s_lat * s_lat + F.cos(p1) * F.cos(p2) * (s_lon * s_lon)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def cell_floor(value: Column, size: float = WEATHER_CELL_DEG) -> Column:
    """South-west corner of the grid cell holding ``value``."""
    return F.floor(value / size) * size


def doy_sin(doy: Column) -> Column:
    """Seasonal sine; the divisor is 365 in leap years too."""
    return F.sin(F.lit(2.0 * math.pi) * doy / 365.0)


def doy_cos(doy: Column) -> Column:
    """Seasonal cosine; the divisor is 365 in leap years too."""
    return F.cos(F.lit(2.0 * math.pi) * doy / 365.0)


def degree_dist(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Euclidean distance in degrees (not km)."""
    return F.sqrt(degree_dist2(lat1, lon1, lat2, lon2))


def degree_dist2(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Squared Euclidean distance in degrees."""
    dlat, dlon = lat1 - lat2, lon1 - lon2
    return dlat * dlat + dlon * dlon
