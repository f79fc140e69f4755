"""The search for the nearest vertex or edge, against measuring everything."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from stratus.functions import geo
from stratus.operators import nearest, spatial
from stratus.operators.spatial import ring_edges

RINGS = ("feature_id long, layer string, name string, polygon_id int, ring_id int, "
         "vertices array<struct<lng:double,lat:double>>")


@pytest.fixture(scope="module")
def world(spark):
    """Random polygons of 3 to 400 vertices, some around a pole or longitude 180, and random sites."""
    rng = random.Random(5)
    shapes = []
    for k in range(40):
        lng, lat, size = rng.uniform(-180, 180), rng.uniform(-88, 88), rng.choice([0.01, 1, 15])
        count = rng.choice([3, 8, 400])
        ring = [((lng + size * math.cos(2 * math.pi * i / count) + 180) % 360 - 180,
                 max(-90.0, min(90.0, lat + size * rng.uniform(0.7, 1) * math.sin(2 * math.pi * i / count))))
                for i in range(count)]
        shapes.append((k, "timezone", f"Zone/{k % 30}", 0, 0, ring))
    sites = [(str(k), rng.uniform(-180, 180), rng.uniform(-90, 90)) for k in range(150)]
    sites += [("east", 180.0, 10.0), ("west", -180.0, 10.0), ("pole", 3.0, 90.0), ("none", None, 1.0)]
    return spark.createDataFrame(shapes, RINGS), spark.createDataFrame(sites, "city string, longitude double, latitude double")


@pytest.mark.parametrize("exact", [False, True])
def test_search_equals_measuring_everything(world, exact):
    rings, sites = world
    points = sites.dropna().select("city", F.col("longitude").alias("lng"), F.col("latitude").alias("lat"))
    shape = F.col("feature_id").alias("shape")
    at = F.col("lng"), F.col("lat")
    if exact:
        parts = ring_edges(rings).select(shape, "x1", "y1", "x2", "y2")
        km, cut = geo.edge_distance_km(*at, *map(F.col, ("x1", "y1", "x2", "y2"))), nearest.edge_parts(parts)
    else:
        parts = rings.select(shape, F.inline("vertices")).toDF("shape", "vx", "vy")
        km, cut = geo.haversine_km(*at, F.col("vx"), F.col("vy")), nearest.vertex_parts(rings.select(shape, "vertices"))
    slow = points.crossJoin(parts).groupBy("city", "shape").agg(F.min(km).alias("km")).collect()
    pairs = points.drop("city").crossJoin(rings.select(shape))
    measured = nearest.distances(pairs, cut)
    fast = (measured.groupBy("lng", "lat", "shape").agg(F.min("km").alias("km")).join(points, ["lng", "lat"])
            .select("city", "shape", "km").collect())
    expected = {row[:2]: row[2] for row in slow}
    assert {row[:2]: row[2] for row in fast} == pytest.approx(expected, abs=1e-6)
    assert len(fast) == len(expected)


def test_few_vertices_of_a_large_polygon_are_measured(spark):
    angle = F.radians(F.col("id") * 360.0 / 20_000)
    vertices = spark.range(20_000).select(F.lit(1).alias("shape"), *nearest.on_sphere(20 * F.cos(angle), 15 * F.sin(angle)))
    points = spark.range(100).select(F.lit(1).alias("shape"), (F.rand(1) * 360 - 180).alias("lng"),
                                     (F.rand(2) * 180 - 90).alias("lat"))
    assert points.count() <= nearest.near_parts(points, vertices).count() < 100 * 20_000 / 50


def test_nearest_zone_is_found_however_far(world):
    rings, sites = world
    edges = ring_edges(rings)
    slow = sites.dropna().crossJoin(edges).groupBy("city").agg(F.min(F.struct(
        F.round(1000 * geo.edge_distance_km(*map(F.col, ("longitude", "latitude", "x1", "y1", "x2", "y2")))), "name"))
        .alias("best")).collect()
    found = {row["city"]: row["timezone"] for row in spatial.nearest_zones(sites, rings).collect()}
    assert found == {row["city"]: row["best"]["name"] for row in slow} and "none" not in found
