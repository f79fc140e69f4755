"""Hand-made cases: thresholds, clocks, geometry and the cleaning rules.

All inputs here are small made-up rows built for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stratus.functions import geo
from stratus.operators import analytics, cleaning, clustering, results, spatial
from stratus.operators.enrich import local_time_readings
from stratus.sources.sites import read_sites

RAW = "reading_id long, feed string, city string, datetime string, value string, received_at timestamp_ntz"
T0 = dt.datetime(2017, 3, 12, 6, 0)


def _readings(spark, rows):
    return spark.createDataFrame([(i, f, "Alder", d, v, T0) for i, (f, d, v) in enumerate(rows)], RAW)


def test_temperature_repairs_and_limits(spark):
    values = {"234.234": 234.234, "296523": 296.523, "400": 400.0, "1000": 100.0,
              "2965.5": 296.55, "-5": -5.0, " 281.5 ": 281.5, "1e2": 100.0}
    dropped = ["", "pippo", "450", "400.01", "4500", "28123456", "NaN", "n/a", "1.5d", "inf"]
    rows = [("temperature", "2017-03-12 06:00:00", v) for v in list(values) + dropped]
    out = cleaning.clean_readings(_readings(spark, rows)).collect()
    got = sorted(r["value"] for r in out)
    assert got == pytest.approx(sorted(values.values()))


def test_pressure_and_humidity_rules(spark):
    rows = [("pressure", "2017-03-12 06:00:00", v) for v in ["13.0", "1021.00", "1.013E3", "1013.0hPa", "n/a", "NaN"]]
    rows += [("humidity", "2017-03-12 06:00:00", v) for v in ["0", "100", "-1", "101", "55"]]
    out = cleaning.clean_readings(_readings(spark, rows))
    p = sorted(r["value"] for r in out.where(F.col("feed") == "pressure").collect())
    h = sorted(r["value"] for r in out.where(F.col("feed") == "humidity").collect())
    assert p == [13.0, 1013.0, 1021.0]
    assert h == [0.0, 55.0, 100.0]


def test_reject_reasons_take_the_first_failing_check(spark):
    rows = [("temperature", "2017-3-12 06:00:00", "NaN"),     # bad_datetime wins
            ("temperature", "2017-02-30 06:00:00", "280"),   # impossible day
            ("temperature", "2017-03-12 06:00:00", ""),      # empty
            ("temperature", "2017-03-12 06:00:00", "NaN"),   # not_finite
            ("pressure", "2017-03-12 06:00:00", "1e400"),    # beyond double range
            ("pressure", "2017-03-12 06:00:00", "1013.0hPa"),
            ("humidity", "2017-03-12 06:00:00", "101"),
            ("weather_description", "2017-03-12 06:00:00", ""),
            ("weather_description", "2017-03-12 06:00:00", "Sky is Clear")]
    rej = cleaning.reading_rejects(_readings(spark, rows)).orderBy("reading_id").collect()
    assert [r["reason"] for r in rej] == ["bad_datetime", "bad_datetime", "empty", "not_finite",
                                          "not_finite", "not_a_number", "out_of_range", "empty"]
    kept = cleaning.clean_readings(_readings(spark, rows)).collect()
    assert [r["description"] for r in kept] == ["Sky is Clear"]


def test_local_clock_follows_each_zone(spark):
    clean = spark.createDataFrame(
        [(1, "temperature", c, dt.datetime(2017, 3, 12, 7, 0), 280.0, None) for c in "ABCD"],
        "reading_id long, feed string, city string, ts timestamp_ntz, value double, description string")
    sites = spark.createDataFrame(
        [("A", "X", "America/New_York"), ("B", "X", "America/Phoenix"),
         ("C", "X", "Asia/Jerusalem"), ("D", "X", None)], "city string, country string, timezone string")
    got = {r["city"]: r["local_ts"].hour for r in local_time_readings(clean, sites).collect()}
    assert got == {"A": 3, "B": 0, "C": 9, "D": 7}


def test_measurements_of_unknown_cities_are_dropped_descriptions_kept(spark):
    clean = spark.createDataFrame(
        [(1, "temperature", "Nowhere", T0, 280.0, None), (2, "weather_description", "Nowhere", T0, None, "mist")],
        "reading_id long, feed string, city string, ts timestamp_ntz, value double, description string")
    sites = spark.createDataFrame([("Alder", "X", "UTC")], "city string, country string, timezone string")
    out = local_time_readings(clean, sites).collect()
    assert [(r["feed"], r["timezone"], r["local_ts"]) for r in out] == [("weather_description", None, T0)]


def _desc(spark, rows):
    return spark.createDataFrame(
        [("weather_description", c, ts, d) for c, ts, d in rows],
        "feed string, city string, local_ts timestamp_ntz, description string")


def test_daily_threshold_counts_readings_not_hours(spark):
    day = dt.datetime(2017, 3, 1, 9, 0)
    rows = [("A", day, "sky is clear")] * 8 + [("B", day, "sky is clear")] * 7
    rows += [("C", day.replace(hour=h), "sky is clear") for h in (7, 8, 18, 19)]
    rows += [("C", day.replace(hour=18, minute=59), "sky is clear")]
    got = {r["city"]: r["clear_readings"] for r in analytics.daily_clear_counts(_desc(spark, rows), min_readings=1).collect()}
    assert got["A"] == 8 and got["B"] == 7 and got["C"] == 3
    strict = {r["city"] for r in analytics.daily_clear_counts(_desc(spark, rows)).collect()}
    assert strict == {"A"}


def test_spring_needs_fifteen_days_in_each_month(spark):
    rows = []
    for month, days in ((3, 15), (4, 15), (5, 15)):
        for d in range(1, days + 1):
            rows += [("Good", dt.datetime(2016, month, d, 10), "sky is clear")] * 8
    for month, days in ((3, 15), (4, 14), (5, 15)):
        for d in range(1, days + 1):
            rows += [("Short", dt.datetime(2016, month, d, 10), "sky is clear")] * 8
    out = analytics.clear_sky_cities(_desc(spark, rows)).collect()
    assert [(r["year"], r["cities"]) for r in out] == [(2016, ["Good"])]


def test_monthly_stats_use_population_deviation(spark):
    local = spark.createDataFrame(
        [("temperature", "X", dt.datetime(2017, 2, 1, 2, 0), v) for v in (280.0, 290.0, 300.0)],
        "feed string, country string, ts timestamp_ntz, value double")
    r = analytics.monthly_stats(local).collect()[0]
    assert (r["month"], r["mean"], r["min"], r["max"]) == (2, 290.0, 280.0, 300.0)
    assert r["stddev"] == pytest.approx(8.164966, abs=1e-6)


def _gap_rows(spark, rows):
    return spark.createDataFrame(rows, "year int, country string, city string, gap double")


def test_ranking_breaks_ties_by_city(spark):
    df = _gap_rows(spark, [(2017, "X", "B", 9.0), (2017, "X", "A", 9.0), (2017, "X", "C", 5.0),
                           (2017, "Y", "Z", 1.0)])
    got = {r["city"]: r["position"] for r in analytics.rank_within(df, ["year", "country"]).collect()}
    assert got == {"A": 1, "B": 2, "C": 3, "Z": 1}


def test_leader_without_previous_year_is_dropped_nobody_moves_up(spark):
    df = _gap_rows(spark, [(2017, "X", "A", 9.0), (2017, "X", "B", 8.0), (2017, "X", "C", 7.0),
                           (2017, "X", "D", 6.0), (2016, "X", "A", 1.0), (2016, "X", "C", 2.0),
                           (2016, "X", "D", 3.0)])
    ranked = analytics.rank_within(df, ["year", "country"])
    got = {r["city"]: (r["position"], r["previous_position"])
           for r in analytics.seasonal_gap_leaders(ranked).collect()}
    assert got == {"A": (1, 3), "C": (3, 2)}


SQUARE = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
HOLE = [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 1.0)]


def _rings(spark, rings):
    rows = [(1, "timezone", "Zone/Square", 0, i, [(x, y) for x, y in r]) for i, r in enumerate(rings)]
    return spark.createDataFrame(
        rows, "feature_id long, layer string, name string, polygon_id int, ring_id int, "
              "vertices array<struct<lng:double,lat:double>>")


def _points(spark, pts):
    return spark.createDataFrame([(f"p{x},{y}", x, y) for x, y in pts], "pid string, lng double, lat double")


def test_square_owns_its_top_and_right_sides(spark):
    inside = [(3.0, 3.0), (4.0, 2.0), (2.0, 4.0), (4.0, 4.0)]
    outside = [(0.0, 2.0), (2.0, 0.0), (0.0, 0.0), (5.0, 5.0)]
    found = spatial.first_containing(_points(spark, inside + outside), _rings(spark, [SQUARE]), "timezone")
    got = {r["pid"]: r["name"] for r in found.collect()}
    assert all(got[f"p{x},{y}"] == "Zone/Square" for x, y in inside)
    assert all(got[f"p{x},{y}"] is None for x, y in outside)


def test_a_point_in_a_hole_is_outside(spark):
    found = spatial.first_containing(_points(spark, [(1.5, 1.5), (3.0, 3.0)]),
                                     _rings(spark, [SQUARE, HOLE]), "timezone")
    got = {r["pid"]: r["name"] for r in found.collect()}
    assert got == {"p1.5,1.5": None, "p3.0,3.0": "Zone/Square"}


def test_grid_cells_of_edge_points(spark):
    sites = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 180.0), ("c", -90.0, 0.0), ("d", None, 1.0)],
                                  "city string, latitude double, longitude double")
    got = {r["city"]: (r["cell_x"], r["cell_y"]) for r in spatial.grid_points(sites).collect()}
    assert got == {"a": (180, 180), "b": (0, 180), "c": (180, 359), "d": (None, None)}


def test_great_circle_and_edge_distance(spark):
    df = spark.range(1).select(
        geo.haversine_km(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)).alias("km"),
        geo.edge_distance_km(F.lit(0.5), F.lit(1.0), F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)).alias("edge"),
        geo.haversine_km(F.lit(0.5), F.lit(1.0), F.lit(0.0), F.lit(0.0)).alias("vertex"))
    r = df.collect()[0]
    assert r["km"] == pytest.approx(111.194927, abs=1e-6)
    assert r["edge"] == pytest.approx(111.194927, rel=1e-3)
    assert r["edge"] <= r["vertex"]


def test_sites_last_line_wins_and_bad_coordinates_are_null(spark):
    # made-up site lines with the kinds of dirt the site file carries
    rows = [(1, "Alder", "10.5", "20"), (2, "Alder", "11.5", "21"), (3, "Birch", "n/a", "5"),
            (4, "Cedar", "91", " 7.25"), (5, "Dale", "1,5", "NaN")]
    df = spark.createDataFrame(rows, "line_no long, city string, latitude string, longitude string")
    got = {r["city"]: (r["line_no"], r["latitude"], r["longitude"]) for r in read_sites(df).collect()}
    assert got == {"Alder": (2, 11.5, 21.0), "Birch": (3, None, 5.0), "Cedar": (4, None, 7.25),
                   "Dale": (5, None, None)}


def test_cluster_assignment_and_cost(spark):
    sites = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 2.0), ("c", 50.0, 50.0), ("d", 50.0, 52.0),
                                   ("e", None, 1.0)], "city string, latitude double, longitude double")
    centres = spark.createDataFrame([(0, 0.0, 1.0), (1, 50.0, 51.0)], "cluster int, latitude double, longitude double")
    assigned = clustering.assign_site_clusters(sites, centres)
    got = {r["city"]: (r["cluster"], r["distance"]) for r in assigned.collect()}
    assert got == {"a": (0, 1.0), "b": (0, 1.0), "c": (1, 1.0), "d": (1, 1.0)}
    cost = clustering.site_cluster_cost(assigned).collect()[0]
    assert (cost["sites"], cost["cost"]) == (4, 4.0)


def test_fitted_model_survives_save_and_reload(spark, tmp_path):
    sites = spark.createDataFrame([(f"s{i}", float(i % 7), float(i % 5 * 10)) for i in range(40)],
                                  "city string, latitude double, longitude double")
    model = clustering.fit_site_clusters(sites)
    again = clustering.save_and_reload(model, str(tmp_path / "model"))
    assert [list(c) for c in again.clusterCenters()] == [list(c) for c in model.clusterCenters()]
    a = clustering.assign_site_clusters(sites, clustering.model_centres(spark, model)).collect()
    b = clustering.assign_site_clusters(sites, clustering.model_centres(spark, again)).collect()
    assert sorted(a) == sorted(b)


def test_result_store_merge_is_idempotent_and_newest_wins(spark):
    cells = spark.createDataFrame([("query1", "2016", "cities", "list", "[A]")],
                                  "result string, row_key string, family string, qualifier string, value string")
    newer = spark.createDataFrame([("query1", "2016", "cities", "list", "[A, B]"),
                                   ("query1", "2017", "cities", "list", "[C]")], cells.schema)
    first = results.with_version(cells, 10, 1)
    second = results.with_version(newer, 20, 2)
    once = results.upsert_result_cells(first, second).collect()
    twice = results.upsert_result_cells(results.store_load(first, second), second).collect()
    assert sorted(once) == sorted(twice)
    assert {r["row_key"]: r["value"] for r in once} == {"2016": "[A, B]", "2017": "[C]"}
    replaced = results.upsert_result_cells(first, results.with_version(cells, 5, 2), replace=True).collect()
    assert [(r["value"], r["version"]) for r in replaced] == [("[A]", 5)]
    history = results.result_history(results.store_load(first, second)).collect()
    assert {r["row_key"]: r["versions"] for r in history} == {"2016": {10: "[A]", 20: "[A, B]"}, "2017": {20: "[C]"}}


def test_query1_lines_round_trip(spark, tmp_path):
    q1 = spark.createDataFrame([(2016, ["Alder", "Port Birch"]), (2017, [])], "year int, cities array<string>")
    path = str(tmp_path / "q1")
    results.query1_lines(q1).write.text(path)
    back = sorted((r["year"], r["cities"]) for r in results.read_query1_lines(spark, path).collect())
    assert back == [(2016, ["Alder", "Port Birch"]), (2017, [])]


def test_no_python_udf_in_the_cleaning_plan(spark):
    df = cleaning.clean_readings(_readings(spark, [("temperature", "2017-03-12 06:00:00", "280")]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert math.isfinite(df.collect()[0]["value"])


def test_a_rule_written_in_sql_equals_its_preset(spark):
    cells = ["280.5", "28150", "401", "400", "", "x", "inf", "-1", "0", "100", "100.5", "5e2"]
    rows = [(k, feed, "Alder", "2017-03-01 12:00:00", cell) for k, (feed, cell) in enumerate(
        (feed, cell) for feed in ("temperature", "humidity") for cell in cells)]
    readings = spark.createDataFrame(rows, "reading_id long, feed string, city string, datetime string, value string")
    limit = cleaning.sql_rule(spark, "kelvin", "value <= 400")
    for feed, rule, preset in (
            ("humidity", cleaning.sql_rule(spark, "share", "value BETWEEN 0 AND 100"), cleaning.humidity_rule()),
            ("temperature", limit, cleaning.Rule(lambda v: v, cleaning.temperature_rule().accept)),
            ("humidity", cleaning.sql_rule(spark, "halved", "value < 100", "CASE WHEN value > 0 THEN value / 2 ELSE value END"),
             cleaning.Rule(lambda v: F.when(v > 0, v / 2).otherwise(v), lambda v: v < 100))):
        got = cleaning.clean_with_rule(readings, feed, rule)
        assert "Python" not in got._jdf.queryExecution().executedPlan().toString()
        assert sorted(got.collect()) == sorted(cleaning.clean_with_rule(readings, feed, preset).collect()) != []


def test_lookups_take_the_newest_version_and_skip_missing_cells(spark):
    keys = "result string, row_key string, family string, qualifier string"
    versions = [("q", "a", "f", "x", "old", 1, 1), ("q", "a", "f", "x", "new", 9, 2), ("q", "a", "f", "x", "late", 5, 3),
                ("q", "a", "f", "y", "other", 9, 2), ("q", "b", "f", "x", "first", 4, 1), ("q", "b", "f", "x", "tie", 4, 2)]
    requests = [("q", "a", "f", "x"), ("q", "a", "f", "x"), ("q", "b", "f", "x"), ("q", "b", "f", "z"), ("r", "a", "f", "x")]
    got = results.lookup_result_cells(spark.createDataFrame(versions, f"{keys}, value string, version long, load long"),
                                      spark.createDataFrame(requests, keys))
    assert sorted((row["row_key"], row["value"], row["version"]) for row in got.collect()) == [("a", "new", 9), ("b", "tie", 4)]
