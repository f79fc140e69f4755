"""Nearest parts of shapes on the globe, found without measuring everything.

Points on the unit sphere are compared by the straight line between them, which grows with the distance on the
ground and knows neither poles nor a date line.  Space is cut into cubes within cubes.  A search starts with the
largest cubes that hold parts of a shape; a cube is given up once it is farther away than another one is at most,
and only the cubes that are left are looked into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import geo

#: Cubes along each axis per level: from 3200 km down to 12 km wide.
CUBES = (4, 16, 64, 256, 1024)
#: Largest half length of an edge's part, in earth radii (10 km).
REACH = 10 * 2 / geo.EARTH_DIAMETER_KM
#: Parts farther than the nearest by up to this (6 m) are returned as well, for callers that round.
SLACK = 1e-6

AXES = ("x", "y", "z")


def on_sphere(lng: Column, lat: Column) -> list[Column]:
    """A point in degrees as ``x, y, z`` on the unit sphere."""
    return [column.alias(axis) for column, axis in zip(geo.unit_vector(lng, lat), AXES)]


def vertex_parts(outlines: DataFrame) -> DataFrame:
    """The ``vertices`` of outlines as parts: ``x, y, z``, the vertex as ``lng1, lat1``, and all other columns."""
    vertices = outlines.select("*", F.inline("vertices")).drop("vertices")
    return vertices.select("*", *on_sphere(F.col("lng"), F.col("lat"))).withColumnsRenamed({"lng": "lng1", "lat": "lat1"})


def edge_parts(edges: DataFrame) -> DataFrame:
    """Edges cut into parts of at most twice ``REACH``: ``x, y, z`` of a part's middle, and all columns of the edge.

    ``edges`` has ``x1, y1, x2, y2`` in degrees; an edge follows the great circle between its ends, which
    become ``lng1, lat1, lng2, lat2``.
    """
    begin, end = (geo.unit_vector(F.col(lng), F.col(lat)) for lng, lat in (("x1", "y1"), ("x2", "y2")))
    apart = F.sqrt(sum(((a - b) * (a - b) for a, b in zip(begin, end)), F.lit(0.0)))
    cut = (edges.withColumn("angle", 2 * F.asin(F.least(apart / 2, F.lit(1.0))))
           .withColumn("count", F.greatest(F.ceil(F.col("angle") / (2 * REACH)), F.lit(1)))
           .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1))))
    along = (F.col("part") + 0.5) / F.col("count")
    shares = [F.when(F.col("angle") > 0, F.sin(share * F.col("angle")) / F.sin("angle")).otherwise(share)
              for share in (1 - along, along)]
    middle = [(shares[0] * a + shares[1] * b).alias(axis) for a, b, axis in zip(begin, end, AXES)]
    return (cut.select("*", *middle).drop("angle", "count", "part")
            .withColumnsRenamed({"x1": "lng1", "y1": "lat1", "x2": "lng2", "y2": "lat2"}))


def _cube(across: int) -> Column:
    """The number of the cube that a part lies in, with ``across`` cubes along each axis."""
    number = F.lit(0).cast("long")
    for axis in AXES:
        number = number * across + F.floor((F.col(axis) + 1) / 2.0000001 * across)
    return number


def near_parts(points: DataFrame, parts: DataFrame, reach: float = 0.0) -> DataFrame:
    """For each point and shape, the parts among which the nearest is.

    ``points`` has ``shape``, ``lng`` and ``lat``, each combination once; ``parts`` has ``shape, x, y, z`` and what
    the caller measures with.  A part extends up to ``reach`` from its ``x, y, z``.

    The bounds of a cube are those of the box around its parts.  A point meets at most 64 cubes of a
    shape at the start, and then the inner cubes of those that may hold the nearest part.
    """
    levels = [_cube(across) for across in CUBES]
    parts = parts.withColumn("cube", levels[-1])
    found = points.select("shape", "lng", "lat", *(column.alias(f"at_{axis}") for column, axis in
                                                   zip(geo.unit_vector(F.col("lng"), F.col("lat")), AXES)),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(CUBES[0] ** 3 - 1).cast("long")))
                          .alias("outer"))
    sides = [(F.col(f"at_{axis}"), F.col(f"{axis}_min"), F.col(f"{axis}_max")) for axis in AXES]
    nearest = F.sqrt(sum((F.pow(F.greatest(low - at, at - high, F.lit(0.0)), 2) for at, low, high in sides), F.lit(0.0)))
    farthest = F.sqrt(sum((F.pow(F.greatest(at - low, high - at), 2) for at, low, high in sides), F.lit(0.0)))
    search = Window.partitionBy("shape", "lng", "lat")
    for level, cube in enumerate(levels):
        boxes = (parts.groupBy("shape", (levels[level - 1] if level else cube).alias("outer"), cube.alias("inner"))
                 .agg(*(bound(axis).alias(f"{axis}_{name}") for axis in AXES
                        for name, bound in (("min", F.min), ("max", F.max)))))
        found = (found.join(boxes, ["shape", "outer"])
                 .withColumns({"least": nearest - reach, "most": F.min(farthest).over(search)})
                 .where(F.col("least") <= F.col("most") + SLACK)
                 .select("shape", "lng", "lat", *(f"at_{axis}" for axis in AXES), F.col("inner").alias("outer")))
    return (found.select("shape", "lng", "lat", F.col("outer").alias("cube"))
            .join(parts.drop(*AXES), ["shape", "cube"]).drop("cube"))


def distances(points: DataFrame, parts: DataFrame) -> DataFrame:
    """``km`` from each point to the parts of its shape among which the nearest is.

    ``parts`` are those of ``vertex_parts`` or ``edge_parts``, and edges are measured whole.
    """
    at = F.col("lng"), F.col("lat")
    if "lng2" in parts.columns:
        ends = map(F.col, ("lng1", "lat1", "lng2", "lat2"))
        return near_parts(points, parts, REACH).withColumn("km", geo.edge_distance_km(*at, *ends))
    return near_parts(points, parts).withColumn("km", geo.haversine_km(*at, F.col("lng1"), F.col("lat1")))
