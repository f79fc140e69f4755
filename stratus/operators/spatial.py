"""Spatial joins of points (sites) against boundary polygons.

Spark has no spatial predicate, and a plain join of points to polygons would
be planned as a nested loop that copies every ring onto every point.  These
operators index instead:

* Ring edges are cut into latitude **strips**.  A horizontal ray from a point
  can only meet edges whose latitude span holds the point, so points join
  edges with an equi-join on the strip number; nothing is cross joined.
* The containment test is the crossing-parity rule: an edge counts when
  ``min(y1, y2) < y <= max(y1, y2)`` and it meets the line at height ``y`` at
  or right of ``x``.  The crossing side is decided by the sign of a cross
  product, never by dividing.  A rectangle therefore owns its top and right
  sides.
* A polygon holds a point when its outline does and none of its holes does.

The boundary tables are bounded by the map, not by the observations, so the
edge index stays the same size however much reading data flows through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import geo
from stratus.operators import nearest

# Height in degrees of the latitude strips edges are indexed by.
DEFAULT_STRIP_DEG = 0.1
TOTAL_CELLS = geo.GRID_COLUMNS * geo.GRID_ROWS


# --------------------------------------------------------------------------
# edges and the strip index
# --------------------------------------------------------------------------

def ring_edges(rings: DataFrame) -> DataFrame:
    """One row per ring edge (consecutive vertices, last back to first)."""
    n = F.size("vertices")
    edges = F.transform(
        "vertices",
        lambda v, i: F.struct(
            v["lng"].alias("x1"), v["lat"].alias("y1"),
            F.element_at("vertices", (i + 1) % n + 1)["lng"].alias("x2"),
            F.element_at("vertices", (i + 1) % n + 1)["lat"].alias("y2")))
    return rings.select("feature_id", "layer", "name", "polygon_id", "ring_id",
                        F.inline(edges))


def _strip(lat, strip_deg: float):
    return F.floor((F.lit(90.0) - lat) / F.lit(strip_deg)).cast("int")


def strip_index(rings: DataFrame, strip_deg: float = DEFAULT_STRIP_DEG) -> DataFrame:
    """Non-horizontal edges listed under every latitude strip they span."""
    e = ring_edges(rings).where(F.col("y1") != F.col("y2"))
    ymin = F.least("y1", "y2")
    ymax = F.greatest("y1", "y2")
    return e.select(
        "*",
        F.explode(F.sequence(_strip(ymax, strip_deg), _strip(ymin, strip_deg))).alias("strip"),
        ymin.alias("ymin"), ymax.alias("ymax"),
        F.greatest("x1", "x2").alias("xmax"))


def _crosses_at_or_right(x, y):
    """Edge meets the horizontal line through (x, y) at or right of x."""
    n = ((F.col("x1") - x) * (F.col("y2") - F.col("y1"))
         + (y - F.col("y1")) * (F.col("x2") - F.col("x1")))
    return F.when(F.col("y2") > F.col("y1"), n >= 0).otherwise(n <= 0)


def polygon_boxes(rings: DataFrame) -> DataFrame:
    """Every lookup-grid cell of every polygon's bounding box.

    A polygon can only contain points of its box, so this table names each
    point's candidate polygons with an equi-join on the cell.  Its size is
    set by the boundaries, not by the observations.
    """
    outlines = rings.where(F.col("ring_id") == 0).select(
        "feature_id", "polygon_id",
        F.array_min(F.transform("vertices", lambda v: v["lng"])).alias("x0"),
        F.array_max(F.transform("vertices", lambda v: v["lng"])).alias("x1"),
        F.array_min(F.transform("vertices", lambda v: v["lat"])).alias("y0"),
        F.array_max(F.transform("vertices", lambda v: v["lat"])).alias("y1"))
    xs, ys = _cell_range(F.col("x0"), F.col("x1"), F.col("y0"), F.col("y1"))
    return (outlines.select("feature_id", "polygon_id", F.explode(xs).alias("cell_x"), ys.alias("ys"))
            .select("feature_id", "polygon_id", "cell_x", F.explode("ys").alias("cell_y")))


def containing_polygons(points: DataFrame, rings: DataFrame,
                        strip_deg: float = DEFAULT_STRIP_DEG) -> DataFrame:
    """Every (point, polygon) pair where the polygon contains the point.

    ``points`` needs ``pid``, ``lng`` and ``lat``; null coordinates never
    match.  Output: ``pid, feature_id, layer, name, polygon_id``.

    Plan, all equi-joins: distinct coordinates find their candidate polygons
    through the grid cells of the polygons' boxes; each candidate then meets
    only its own edges in the point's latitude strip, where the crossings
    at or right of the point are kept; three small aggregates settle ring
    parity and holes.  Repeated coordinates are tested once.
    """
    pts = (points.where(F.col("lng").isNotNull() & F.col("lat").isNotNull())
           .select("lng", "lat").distinct()
           .withColumns({"strip": _strip(F.col("lat"), strip_deg),
                         "cell_x": _clamp(geo.cell_x(F.col("lng")), 0, 359),
                         "cell_y": _clamp(geo.cell_y(F.col("lat")), 0, 359)}))
    candidates = pts.join(polygon_boxes(rings), ["cell_x", "cell_y"]).drop("cell_x", "cell_y")
    idx = strip_index(rings, strip_deg)
    hits = (candidates.join(idx, ["feature_id", "polygon_id", "strip"])
            .where((F.col("ymin") < F.col("lat")) & (F.col("lat") <= F.col("ymax"))
                   & (F.col("xmax") >= F.col("lng"))
                   & _crosses_at_or_right(F.col("lng"), F.col("lat"))))
    ring_in = (hits.groupBy("lng", "lat", "feature_id", "layer", "name", "polygon_id", "ring_id")
               .agg((F.count(F.lit(1)) % 2 == 1).alias("odd")))
    poly_in = (ring_in.groupBy("lng", "lat", "feature_id", "layer", "name", "polygon_id")
               .agg(F.max(F.when(F.col("ring_id") == 0, F.col("odd"))).alias("outline"),
                    F.max(F.when(F.col("ring_id") > 0, F.col("odd"))).alias("hole"))
               .where(F.col("outline") & ~F.coalesce(F.col("hole"), F.lit(False))))
    return (points.select("pid", "lng", "lat")
            .join(poly_in, ["lng", "lat"])
            .select("pid", "feature_id", "layer", "name", "polygon_id"))


def first_containing(points: DataFrame, rings: DataFrame, layer: str,
                     strip_deg: float = DEFAULT_STRIP_DEG) -> DataFrame:
    """Per point, the name of the smallest-id ``layer`` feature containing it
    (null when none does).  Output: ``pid, name``."""
    found = (containing_polygons(points, rings.where(F.col("layer") == layer), strip_deg)
             .groupBy("pid").agg(F.min(F.struct("feature_id", "name")).alias("w")))
    return (points.select("pid").join(found, "pid", "left")
            .select("pid", F.col("w.name").alias("name")))


def _site_points(sites: DataFrame) -> DataFrame:
    return sites.select(F.col("city").alias("pid"),
                        F.col("longitude").alias("lng"), F.col("latitude").alias("lat"))


def join_containing_zone(sites: DataFrame, rings: DataFrame) -> DataFrame:
    """Each site's time zone by exact containment, or null."""
    return (first_containing(_site_points(sites), rings, "timezone")
            .select(F.col("pid").alias("city"), F.col("name").alias("timezone")))


def assign_country(sites: DataFrame, rings: DataFrame) -> DataFrame:
    """Each site's country from the country-layer polygons, or null."""
    return (first_containing(_site_points(sites), rings, "country")
            .select(F.col("pid").alias("city"), F.col("name").alias("country")))


def enrich_sites(sites: DataFrame, rings: DataFrame) -> DataFrame:
    """Sites with the time zone and country whose polygons contain them.

    Both layers go through one containment join; the smallest feature id of
    each layer wins.  Sites with unusable coordinates stay, unenriched.
    """
    found = (containing_polygons(_site_points(sites), rings)
             .groupBy("pid")
             .agg(F.min(F.when(F.col("layer") == "timezone", F.struct("feature_id", "name"))).alias("tz"),
                  F.min(F.when(F.col("layer") == "country", F.struct("feature_id", "name"))).alias("ct")))
    return (sites.join(found.withColumnRenamed("pid", "city"), "city", "left")
            .select("city", "latitude", "longitude",
                    F.col("tz.name").alias("timezone"), F.col("ct.name").alias("country")))


# --------------------------------------------------------------------------
# polygon descriptions
# --------------------------------------------------------------------------

def polygon_profile(rings: DataFrame) -> DataFrame:
    """Bounding box, vertex count and holes of every polygon."""
    lngs = F.transform("vertices", lambda v: v["lng"])
    lats = F.transform("vertices", lambda v: v["lat"])
    outline = F.col("ring_id") == 0
    return (rings.groupBy("feature_id", "polygon_id", "layer", "name")
            .agg(F.max(F.when(outline, F.array_min(lngs))).alias("min_lng"),
                 F.max(F.when(outline, F.array_max(lngs))).alias("max_lng"),
                 F.max(F.when(outline, F.array_min(lats))).alias("min_lat"),
                 F.max(F.when(outline, F.array_max(lats))).alias("max_lat"),
                 F.max(F.when(outline, F.size("vertices"))).cast("int").alias("vertices"),
                 F.sum(F.when(~outline, 1).otherwise(0)).cast("int").alias("holes"),
                 F.sum(F.when(~outline, F.size("vertices")).otherwise(0)).cast("int").alias("hole_vertices")))


def zone_geometry(rings: DataFrame, zones: list[str] | None = None) -> DataFrame:
    """The polygons of the requested time zones as coordinate lists."""
    tz = rings.where(F.col("layer") == "timezone")
    if zones:
        wanted = tz.sparkSession.createDataFrame([(z,) for z in zones], "name string")
        tz = tz.join(F.broadcast(wanted.distinct()), "name", "left_semi")
    coords = F.transform("vertices", lambda v: F.array(v["lng"], v["lat"]))
    per_ring = tz.select(F.col("name").alias("zone"), "polygon_id", "ring_id", coords.alias("c"))
    return (per_ring.groupBy("zone", "polygon_id")
            .agg(F.max(F.when(F.col("ring_id") == 0, F.col("c"))).alias("outline"),
                 F.sort_array(F.collect_list(F.when(F.col("ring_id") > 0,
                                                    F.struct("ring_id", "c")))).alias("h"))
            .select("zone", "polygon_id", "outline",
                    F.transform("h", lambda s: s["c"]).alias("holes")))


# --------------------------------------------------------------------------
# the lookup grid
# --------------------------------------------------------------------------

def grid_points(sites: DataFrame) -> DataFrame:
    """Fixed-point coordinates and lookup-grid cell of every site.

    Longitude 180 maps to -180 and latitude -90 is nudged up by 1e-7 so that
    every valid point falls in one of the 360 x 360 cells.
    """
    ok = F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    lng = F.when(F.col("longitude") == 180.0, F.lit(-180.0)).otherwise(F.col("longitude"))
    lat = F.when(F.col("latitude") == -90.0, F.lit(-90.0 + 1e-7)).otherwise(F.col("latitude"))
    return sites.select(
        "city",
        F.when(ok, geo.to_fixed_point(lng)).alias("x"),
        F.when(ok, geo.to_fixed_point(lat)).alias("y"),
        F.when(ok, geo.cell_x(lng)).alias("cell_x"),
        F.when(ok, geo.cell_y(lat)).alias("cell_y"))


def _located_sites(sites: DataFrame) -> DataFrame:
    """Sites with the grid cell that polygons at their coordinates are listed under.

    Unlike ``grid_points`` this keeps longitude 180 in the last column, where polygons reaching it are."""
    return sites.select("city", "longitude", "latitude",
                        _clamp(geo.cell_x(F.col("longitude")), 0, 359).alias("cell_x"),
                        _clamp(geo.cell_y(F.col("latitude")), 0, 359).alias("cell_y"))


def _clamp(c, lo, hi):
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _cell_range(lo_lng, hi_lng, lo_lat, hi_lat):
    """Explode the grid cells of a longitude/latitude box."""
    xs = F.sequence(_clamp(geo.cell_x(lo_lng), 0, 359), _clamp(geo.cell_x(hi_lng), 0, 359))
    ys = F.sequence(_clamp(geo.cell_y(hi_lat), 0, 359), _clamp(geo.cell_y(lo_lat), 0, 359))
    return xs, ys


def _edge_cells(edges: DataFrame, keys: list[str]) -> DataFrame:
    """The grid cells that edges pass through: each edge is cut at the borders of the grid's rows, and a
    piece lists the columns between its two ends."""
    top, bottom = F.greatest("y1", "y2"), F.least("y1", "y2")
    rows = F.sequence(_clamp(geo.cell_y(top), 0, 359), _clamp(geo.cell_y(bottom), 0, 359))
    pieces = edges.select(*keys, "x1", "y1", "x2", "y2", F.explode(rows).alias("cell_y"))

    def x_at(y, end: str):
        across = F.col("x1") + (y - F.col("y1")) * (F.col("x2") - F.col("x1")) / F.nullif("rise", F.lit(0.0))
        return F.coalesce(across, F.col(end))

    pieces = pieces.withColumn("rise", F.col("y2") - F.col("y1"))
    upper = x_at(F.least(top, F.lit(90.0) - F.col("cell_y") / 2.0), "x1")
    lower = x_at(F.greatest(bottom, F.lit(90.0) - (F.col("cell_y") + 1) / 2.0), "x2")
    columns = F.sequence(_clamp(geo.cell_x(F.least(upper, lower)), 0, 359),
                         _clamp(geo.cell_x(F.greatest(upper, lower)), 0, 359))
    return pieces.select(*keys, F.explode(columns).alias("cell_x"), "cell_y")


def polygon_cells(rings: DataFrame) -> DataFrame:
    """The lookup-grid cells each polygon's outline passes through or encloses.

    A cell without an edge lies wholly inside or outside, which its centre tells.
    Output: ``feature_id, layer, name, polygon_id, cell_x, cell_y``.
    """
    keys = ["feature_id", "layer", "name", "polygon_id"]
    outlines = rings.where(F.col("ring_id") == 0)
    centres = (polygon_boxes(outlines)
               .withColumn("lng", F.col("cell_x") - F.lit(180.0) + F.lit(0.5))
               .withColumn("lat", F.lit(90.0) - F.col("cell_y") / 2.0 - F.lit(0.25)))
    inside = containing_polygons(
        centres.select(F.struct("cell_x", "cell_y").alias("pid"), "lng", "lat").distinct(), outlines)
    return (_edge_cells(ring_edges(outlines), keys)
            .unionByName(inside.select(*keys, "pid.cell_x", "pid.cell_y")).distinct())


def cell_candidates(cells: DataFrame, layer: str = "timezone") -> DataFrame:
    """Order each cell's candidate polygons and summarise the cell.

    Candidates are ordered by how many polygons their zone has in the cell,
    ascending, then by zone name and polygon.  ``zones`` counts the distinct
    zones of the cell, ``sole_zone`` names it when there is only one, and
    ``fallback_zone`` is the zone of the last candidate, the one a fast
    lookup returns untested.  The windows are per cell, and a cell holds a
    bounded number of polygons, so no window partition grows with the data.
    """
    c = cells.where(F.col("layer") == layer).withColumnRenamed("name", "zone")
    cell = Window.partitionBy("cell_x", "cell_y")
    per_zone = Window.partitionBy("cell_x", "cell_y", "zone")
    ranked = (c.withColumn("zone_polygons", F.count(F.lit(1)).over(per_zone))
              .withColumn("priority", F.row_number().over(
                  cell.orderBy("zone_polygons", "zone", "feature_id", "polygon_id")))
              .withColumn("zones", F.size(F.collect_set("zone").over(cell)))
              .withColumn("fallback_zone", F.max_by("zone", "priority").over(cell)))
    return ranked.select(
        "cell_x", "cell_y", "feature_id", "polygon_id", "zone", "zone_polygons", "priority",
        "zones", F.when(F.col("zones") == 1, F.col("zone")).alias("sole_zone"), "fallback_zone")


def grid_occupancy(cells: DataFrame, layer: str = "timezone") -> DataFrame:
    """Histograms of polygons per cell and of distinct zones per cell.

    One row per (measure, count): ``measure`` is ``polygons`` or ``zones``,
    ``cells`` how many grid cells hold exactly ``count`` of them (count 0
    for the empty cells), with the share and cumulative share of all 129,600
    cells in percent.
    """
    c = cells.where(F.col("layer") == layer)
    per_cell = (c.groupBy("cell_x", "cell_y")
                .agg(F.count(F.lit(1)).alias("polygons"),
                     F.count_distinct("name").alias("zones")))
    parts = []
    for measure in ("polygons", "zones"):
        hist = per_cell.groupBy(F.col(measure).alias("count")).agg(F.count(F.lit(1)).alias("cells"))
        occupied = per_cell.agg(F.count(F.lit(1)).alias("n"))
        empty = occupied.select(F.lit(0).cast("long").alias("count"),
                                (F.lit(TOTAL_CELLS) - F.col("n")).alias("cells"))
        parts.append(hist.unionByName(empty).withColumn("measure", F.lit(measure)))
    out = parts[0].unionByName(parts[1])
    running = Window.partitionBy("measure").orderBy("count").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        "measure", F.col("count").cast("long").alias("count"), F.col("cells").cast("long").alias("cells"),
        F.round(F.col("cells") * 100.0 / TOTAL_CELLS, 2).alias("percent"),
        F.round(F.sum("cells").over(running) * 100.0 / TOTAL_CELLS, 2).alias("cumulative_percent"))


def join_likely_zone(sites: DataFrame, rings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fast zone lookup through the grid.

    A one-zone cell answers with no geometry test.  Otherwise candidates are
    tested in priority order, skipping the last zone's polygons, and the
    first that contains the site wins; when none does the last zone wins
    untested.  An empty cell, or unusable coordinates, give null.
    """
    pts = _located_sites(sites).where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    summary = candidates.select("cell_x", "cell_y", "zones", "sole_zone", "fallback_zone").distinct()
    located = pts.join(summary, ["cell_x", "cell_y"], "left")
    mixed = located.where(F.col("zones") > 1).select(
        F.col("city").alias("pid"), F.col("longitude").alias("lng"), F.col("latitude").alias("lat"),
        "cell_x", "cell_y", "fallback_zone")
    tested = (containing_polygons(mixed.select("pid", "lng", "lat"),
                                  rings.where(F.col("layer") == "timezone"))
              .join(mixed.select("pid", "cell_x", "cell_y", "fallback_zone"), "pid")
              .join(candidates.select("cell_x", "cell_y", "feature_id", "polygon_id", "priority", "zone"),
                    ["cell_x", "cell_y", "feature_id", "polygon_id"])
              .where(F.col("zone") != F.col("fallback_zone"))
              .groupBy("pid").agg(F.min_by("zone", "priority").alias("exact_zone")))
    return (sites.select("city").join(located, "city", "left")
            .join(tested.withColumnRenamed("pid", "city"), "city", "left")
            .select("city", F.when(F.col("zones") == 1, F.col("sole_zone"))
                    .otherwise(F.coalesce("exact_zone", "fallback_zone")).alias("timezone")))


def zone_distances(sites: DataFrame, rings: DataFrame, cells: DataFrame,
                   radius_cells: int = 1, exact: bool = False) -> DataFrame:
    """Distance in km from each site to every zone polygon near it.

    Nearby polygons are those listed in the site's grid cell or in the cells
    up to ``radius_cells`` degrees away in every direction (rows are half a
    degree, so twice as many rows as columns are searched), across longitude 180 too.  The distance is
    the smallest over the polygon's outline vertices, or over its edges when
    ``exact``; only those near the site are measured.  Output: ``city, feature_id, polygon_id, zone, km``.
    """
    pts = _located_sites(sites).where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    r = radius_cells
    near = (pts.select("city", "longitude", "latitude",
                       F.explode(F.transform(F.sequence(F.col("cell_x") - r, F.col("cell_x") + r),
                                             lambda x: F.pmod(x, F.lit(geo.GRID_COLUMNS)))).alias("nx"),
                       F.sequence(F.col("cell_y") - 2 * r, F.col("cell_y") + 2 * r).alias("nys"))
            .select("city", "longitude", "latitude", "nx", F.explode("nys").alias("ny")))
    tz_cells = cells.where(F.col("layer") == "timezone").select(
        F.col("cell_x").alias("nx"), F.col("cell_y").alias("ny"), "feature_id", "polygon_id",
        F.col("name").alias("zone"))
    pairs = near.join(tz_cells, ["nx", "ny"]).select(
        "city", "longitude", "latitude", "feature_id", "polygon_id", "zone").distinct()
    polygon = F.struct("feature_id", "polygon_id").alias("shape")
    points = pairs.select(polygon, F.col("longitude").alias("lng"), F.col("latitude").alias("lat")).distinct()
    measured = _measured(points, rings, polygon, exact).groupBy("shape", "lng", "lat").agg(F.min("km").alias("km"))
    return (pairs.select("city", "zone", polygon, F.col("longitude").alias("lng"), F.col("latitude").alias("lat"))
            .join(measured, ["shape", "lng", "lat"]).select("city", "shape.*", "zone", "km"))


def _measured(points: DataFrame, rings: DataFrame, shape: Column, exact: bool) -> DataFrame:
    """Kilometres from points to the vertices, or edges when ``exact``, that may be the nearest of a shape."""
    outlines = rings.where((F.col("layer") == "timezone") & (F.col("ring_id") == 0))
    if not exact:
        return nearest.distances(points, nearest.vertex_parts(outlines.select(shape, "name", "vertices")))
    edges = ring_edges(outlines).select(shape, "name", "x1", "y1", "x2", "y2")
    return nearest.distances(points, nearest.edge_parts(edges))


def nearest_zones(sites: DataFrame, rings: DataFrame) -> DataFrame:
    """The time zone with the nearest edge for every site that has coordinates, however far it is.

    Distances are compared in whole metres; equally near zones go by name.  Output: ``city, timezone, km``.
    """
    located = sites.select("city", F.col("longitude").alias("lng"), F.col("latitude").alias("lat")).dropna()
    everywhere = F.lit(0).alias("shape")
    found = (_measured(located.select(everywhere, "lng", "lat").distinct(), rings, everywhere, exact=True)
             .groupBy("lng", "lat").agg(F.min(F.struct(F.round(F.col("km") * 1000).alias("metres"), "name", "km")).alias("best")))
    return located.join(found, ["lng", "lat"]).select("city", F.col("best.name").alias("timezone"), "best.km")


def join_nearest_zone(sites: DataFrame, rings: DataFrame, cells: DataFrame,
                      radius_cells: int = 1, exact: bool = False) -> DataFrame:
    """For sites outside every zone polygon, the closest nearby zone or null.

    Sites inside a zone are not listed.  Ties in distance go to the smaller
    zone name.
    """
    contained = join_containing_zone(sites, rings)
    outside = sites.join(contained.where(F.col("timezone").isNotNull()), "city", "left_anti")
    dist = (zone_distances(outside, rings, cells, radius_cells, exact)
            .groupBy("city").agg(F.min(F.struct("km", "zone")).alias("best")))
    return (outside.select("city").join(dist, "city", "left")
            .select("city", F.col("best.zone").alias("timezone"), F.col("best.km").alias("km")))
