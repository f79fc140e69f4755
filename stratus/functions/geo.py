"""Spherical distances and grid arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth's mean diameter in kilometres used for great-circle distances.
EARTH_DIAMETER_KM = 12742.0

# Fixed-point scale of grid coordinates: degrees times ten million.
FIXED_POINT_SCALE = 10_000_000

# Lookup grid: 360 columns of 1 degree longitude, 360 rows of 0.5 degree.
GRID_COLUMNS = 360
GRID_ROWS = 360
CELL_WIDTH_DEG = 1.0
CELL_HEIGHT_DEG = 0.5


def haversine_km(lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Great-circle distance in km between two (lng, lat) points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(EARTH_DIAMETER_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def unit_vector(lng: Column, lat: Column):
    la, lo = F.radians(lat), F.radians(lng)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def edge_distance_km(lng: Column, lat: Column, lng1: Column, lat1: Column,
                     lng2: Column, lat2: Column) -> Column:
    """Distance in km from a point to the great-circle arc between two ends.

    When the foot of the perpendicular falls on the arc the cross-track
    distance is returned, otherwise the nearer end's great-circle distance.
    """
    px, py, pz = unit_vector(lng, lat)
    ax, ay, az = unit_vector(lng1, lat1)
    bx, by, bz = unit_vector(lng2, lat2)
    # normal of the arc's plane: a x b
    nx = ay * bz - az * by
    ny = az * bx - ax * bz
    nz = ax * by - ay * bx
    nlen = F.sqrt(nx * nx + ny * ny + nz * nz)
    sin_xt = (nx * px + ny * py + nz * pz) / nlen
    cross_track = F.lit(EARTH_DIAMETER_KM / 2) * F.asin(F.least(F.abs(sin_xt), F.lit(1.0)))
    # projection of p onto the plane lies between a and b when
    # (a x p) and (p x b) both point along n
    apx = ay * pz - az * py
    apy = az * px - ax * pz
    apz = ax * py - ay * px
    pbx = py * bz - pz * by
    pby = pz * bx - px * bz
    pbz = px * by - py * bx
    on_arc = ((apx * nx + apy * ny + apz * nz) >= 0) & ((pbx * nx + pby * ny + pbz * nz) >= 0)
    ends = F.least(haversine_km(lng, lat, lng1, lat1), haversine_km(lng, lat, lng2, lat2))
    return F.when((nlen > 0) & on_arc, F.least(cross_track, ends)).otherwise(ends)


def to_fixed_point(deg: Column) -> Column:
    """Degrees times 10^7 in double precision, truncated toward zero."""
    return (deg * F.lit(float(FIXED_POINT_SCALE))).cast("long")


def cell_x(lng: Column) -> Column:
    return F.floor(lng + F.lit(180.0)).cast("int")


def cell_y(lat: Column) -> Column:
    return F.floor((F.lit(90.0) - lat) * F.lit(2.0)).cast("int")
