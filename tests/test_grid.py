"""The lookup grid and the joins on it, against small hand-made polygons."""

from __future__ import annotations

import math

import pytest

from stratus.operators import spatial

RINGS = ("feature_id long, layer string, name string, polygon_id int, ring_id int, "
         "vertices array<struct<lng:double,lat:double>>")
SITES = "city string, longitude double, latitude double"


@pytest.fixture(scope="module")
def rings(spark):
    return spark.createDataFrame([
        (1, "timezone", "Zone/Triangle", 0, 0, [(10.1, 10.1), (13.8, 10.1), (10.1, 11.9)]),
        (2, "timezone", "Zone/Box", 0, 0, [(13.2, 10.6), (14.8, 10.6), (14.8, 11.8), (13.2, 11.8)]),
        (3, "timezone", "Zone/East", 0, 0, [(178.2, 0.1), (180.0, 0.1), (180.0, 0.9), (178.2, 0.9)]),
    ], RINGS)


def _cells(rows, name):
    return {(r["cell_x"] - 180, 90 - r["cell_y"] / 2) for r in rows if r["name"] == name}


def test_polygons_list_only_cells_that_they_enter(spark, rings):
    rows = spatial.polygon_cells(rings).collect()
    # columns by their west side, rows by their north side; the triangle's long side falls like a staircase
    assert _cells(rows, "Zone/Triangle") == {
        (10, 12.0),
        (10, 11.5), (11, 11.5),
        (10, 11.0), (11, 11.0), (12, 11.0),
        (10, 10.5), (11, 10.5), (12, 10.5), (13, 10.5)}
    assert _cells(rows, "Zone/Box") == {(x, y) for x in (13, 14) for y in (11.0, 11.5, 12.0)}
    assert _cells(rows, "Zone/East") == {(x, y) for x in (178, 179) for y in (0.5, 1.0)}


def test_candidates_and_occupancy_count_zones(spark, rings):
    cells = spatial.polygon_cells(rings)
    candidates = spatial.cell_candidates(cells).collect()
    assert all(r["sole_zone"] == r["zone"] == r["fallback_zone"] for r in candidates)
    occupancy = {(r["measure"], r["count"]): r["cells"] for r in spatial.grid_occupancy(cells).collect()}
    assert occupancy["zones", 1] == len(candidates)
    assert occupancy["zones", 0] == 360 * 360 - len(candidates)


def test_candidates_of_a_shared_cell_are_in_order(spark):
    # made-up cells: two zones share one, with two polygons of the zone whose name comes first
    rows = [(1, "timezone", "Zone/A", 0, 5, 7), (1, "timezone", "Zone/A", 1, 5, 7), (2, "timezone", "Zone/B", 0, 5, 7),
            (2, "timezone", "Zone/B", 0, 6, 7), (3, "country", "Aldmere", 0, 5, 7)]
    cells = spark.createDataFrame(rows, "feature_id long, layer string, name string, polygon_id int, cell_x int, cell_y int")
    got = spatial.cell_candidates(cells).orderBy("cell_x", "priority").collect()
    assert [(r["cell_x"], r["zone"], r["polygon_id"], r["zones"], r["sole_zone"], r["fallback_zone"]) for r in got] == [
        (5, "Zone/B", 0, 2, None, "Zone/A"), (5, "Zone/A", 0, 2, None, "Zone/A"), (5, "Zone/A", 1, 2, None, "Zone/A"),
        (6, "Zone/B", 0, 1, "Zone/B", "Zone/B")]


def test_likely_and_nearest_zone_reach_across_longitude_180(spark, rings):
    cells = spatial.polygon_cells(rings)
    sites = spark.createDataFrame([("On the line", 180.0, 0.5), ("Just west", -179.9, 0.5), ("Far", 60.0, 60.0),
                                   ("Nowhere", None, None)], SITES)
    likely = {r[0]: r[1] for r in spatial.join_likely_zone(sites, rings, spatial.cell_candidates(cells)).collect()}
    assert likely == {"On the line": "Zone/East", "Just west": None, "Far": None, "Nowhere": None}
    for exact, degrees in ((False, math.hypot(0.1, 0.4)), (True, 0.1)):
        nearest = {r["city"]: r for r in spatial.join_nearest_zone(sites, rings, cells, exact=exact).collect()}
        assert set(nearest) == {"Just west", "Far", "Nowhere"}
        assert nearest["Just west"]["timezone"] == "Zone/East"
        assert nearest["Just west"]["km"] == pytest.approx(degrees * 12742 * math.pi / 360, rel=1e-3)
        assert nearest["Far"]["timezone"] is None
