"""Zone and country boundaries: GeoJSON polygon coordinates as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A MultiPolygon's coordinates: polygons -> rings -> [lng, lat] vertices.
MULTIPOLYGON_SCHEMA = "array<array<array<array<double>>>>"


def read_zones(boundaries: DataFrame) -> DataFrame:
    """One row per polygon ring of every boundary feature.

    A ``Polygon`` is wrapped into a one-polygon ``MultiPolygon`` so a single
    ``from_json`` parses both types.  Ring 0 is a polygon's outline, the rest
    are its holes in listed order; the closing vertex, which repeats the
    first, is dropped.
    """
    text = F.when(F.col("geometry_type") == "Polygon",
                  F.concat(F.lit("["), F.col("coordinates"), F.lit("]"))
                  ).otherwise(F.col("coordinates"))
    polys = boundaries.select(
        "feature_id", "layer", "name",
        F.posexplode(F.from_json(text, MULTIPOLYGON_SCHEMA)).alias("polygon_id", "rings"))
    rings = polys.select(
        "feature_id", "layer", "name", "polygon_id",
        F.posexplode("rings").alias("ring_id", "coords"))
    n = F.size("coords")
    closed = (n > 1) & (F.col("coords")[0] == F.element_at("coords", -1))
    open_ring = F.when(closed, F.slice("coords", 1, n - 1)).otherwise(F.col("coords"))
    vertices = F.transform(open_ring, lambda p: F.struct(p[0].alias("lng"), p[1].alias("lat")))
    return rings.select(
        "feature_id", "layer", "name",
        F.col("polygon_id").cast("int").alias("polygon_id"),
        F.col("ring_id").cast("int").alias("ring_id"),
        vertices.alias("vertices"))
