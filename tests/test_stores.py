"""Replays and redeliveries in the stored tables.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from stratus import stores
from stratus.operators import analytics, enrich, results
from stratus.operators.observation_table import ObservationTable
from stratus.plans import incremental, publishing
from stratus.plans import observations as obs
from stratus.session import scratch_path

OBS = ("feed string, city string, ts timestamp_ntz, reading_id long, received_at timestamp_ntz, "
       "value double, description string")
RAW = "reading_id long, feed string, city string, datetime string, value string, received_at timestamp_ntz"
T = dt.datetime(2017, 3, 1, 12, 0)


def test_replayed_batch_does_not_double_and_latest_arrival_wins(spark):
    table = ObservationTable(scratch_path(spark, "observations"))
    first = spark.createDataFrame([("temperature", "Alder", T, 1, T, 280.0, None),
                                   ("temperature", "Birch", T, 2, T, 281.0, None)], OBS)
    table.upsert(first, 0)
    table.upsert(first, 0)  # the same batch again, as after a restart
    correction = spark.createDataFrame(
        [("temperature", "Alder", T, 9, T + dt.timedelta(days=3), 285.0, None)], OBS)
    table.upsert(correction, 1)
    got = {r["city"]: (r["reading_id"], r["value"]) for r in table.current(spark).collect()}
    assert got == {"Alder": (9, 285.0), "Birch": (2, 281.0)}


def test_redelivery_across_runs_counts_once(spark):
    sites = spark.createDataFrame([("Alder", "Aldmere", "UTC")], "city string, country string, timezone string")
    late = T + dt.timedelta(days=40)
    # record 1 is delivered in the first run and again in the second
    first = spark.createDataFrame([(1, "temperature", "Alder", "2017-03-01 12:00:00", "280", T),
                                   (2, "temperature", "Alder", "2017-03-02 12:00:00", "290", T)], RAW)
    second = spark.createDataFrame([(1, "temperature", "Alder", "2017-03-01 12:00:00", "280", T),
                                    (3, "temperature", "Alder", "2017-03-03 12:00:00", "300", late)], RAW)
    store = f"stats-{uuid.uuid4().hex}"
    incremental.update(spark, first, store, sites)
    revised = incremental.update(spark.newSession(), second, store, sites).collect()
    assert [(row["published"], row["n"], row["previous_mean"]) for row in revised] == [(dt.date(2017, 5, 1), 3, 285.0)]
    row = incremental.current_stats(spark, store).collect()[0]
    assert (row["month"], row["mean"], row["min"], row["max"]) == (3, 290.0, 280.0, 300.0)
    assert row["stddev"] == pytest.approx(8.164966, abs=1e-6)
    assert incremental.update(spark, second, store, sites).isEmpty()


def test_a_run_stores_the_ids_of_its_own_new_readings(spark):
    sites = spark.createDataFrame([("Alder", "Aldmere", "UTC")], "city string, country string, timezone string")
    store = f"stats-{uuid.uuid4().hex}"
    for day in (1, 2, 2):
        rows = [(10 * day + k, "temperature", "Alder", f"2017-03-0{day} 0{k}:00:00", "280", T) for k in range(3)]
        incremental.update(spark, spark.createDataFrame(rows, RAW), store, sites)
    folders = [path for part, path in sorted(stores.current_folders(spark, store).items()) if part != "stats"]
    ids = [spark.read.schema("reading_id long, day string").parquet(path) for path in folders]
    assert [sorted(map(tuple, part.collect())) for part in ids] == [
        [(10 * day + k, f"2017-03-0{day}") for k in range(3)] for day in (1, 2)] + [[]]
    assert incremental.current_stats(spark, store).collect()[0]["stddev"] == 0


def _cells(spark, rows):
    return spark.createDataFrame(rows, "result string, row_key string, family string, qualifier string, value string")


def test_loads_at_the_same_time_keep_each_others_cells(spark):
    store = f"cells-{uuid.uuid4().hex}"
    publishing.load_cells(spark, _cells(spark, [("q", "old", "f", "x", "0")]), store)
    started = threading.Barrier(4)

    def run(number):
        load = _cells(spark, [("q", "shared", "f", "x", "7"), ("q", f"own {number}", "f", "x", str(number))])
        started.wait()
        publishing.load_cells(spark, load, store)

    with ThreadPoolExecutor(4) as writers:
        list(writers.map(run, range(4)))
    got = {row["row_key"]: row["value"] for row in results.current_cells(publishing.stored_cells(spark, store)).collect()}
    assert got == {"old": "0", "shared": "7"} | {f"own {number}": str(number) for number in range(4)}


def test_merged_loads_keep_all_versions_and_what_arrives_meanwhile(spark):
    store = f"cells-{uuid.uuid4().hex}"
    for value in "ab":
        publishing.load_cells(spark, _cells(spark, [("q", "k", "f", "x", value)]), store)
    parts = stores.current_parts(spark, store)
    publishing.load_cells(spark, _cells(spark, [("q", "k", "f", "x", "c")]), store)
    stores.change_parts(spark, store, "/never/read", [*parts, "/gone"], merges=True)
    publishing.merge_loads(spark, store)
    assert len(stores.current_parts(spark, store)) == 1
    assert sorted(row["value"] for row in publishing.stored_cells(spark, store).collect()) == ["a", "b", "c"]


def test_two_jobs_that_build_a_table_do_not_double_it(spark):
    rows, started = spark.range(5), threading.Barrier(2)

    def build():
        started.wait()  # both found no table
        return rows

    name = f"table-{uuid.uuid4().hex}"
    with ThreadPoolExecutor(2) as jobs:
        list(jobs.map(lambda _: obs.stored_by_content(spark, name, [rows], build), range(2)))
    assert obs.stored_by_content(spark, name, [rows], build).count() == 5


def test_a_later_session_merges_into_the_named_store(spark):
    cells = "result string, row_key string, family string, qualifier string, value string"
    store = f"cells-{uuid.uuid4().hex}"
    first = spark.newSession()
    publishing.load_cells(first, first.createDataFrame([("q", "a", "f", "x", "1"), ("q", "b", "f", "x", "2")], cells), store)
    load = spark.createDataFrame([("q", "b", "f", "x", "3")], cells)
    for number in (2, 3):  # loading again changes no value
        got = results.cells_with_last_load(publishing.load_cells(spark, load, store))
        assert {(r["row_key"], r["value"], r["load_no"]) for r in got.collect()} == {("a", "1", 1), ("b", "3", number)}
    emptied = publishing.load_cells(spark, load, store, replace=True)
    assert [r["row_key"] for r in emptied.collect()] == ["b"]


def test_zone_changes_count_readings_whose_clock_moves(spark):
    zones = "city string, timezone string"
    old = spark.createDataFrame([("Alder", "Europe/London"), ("Birch", None), ("Cedar", "UTC"), ("Dogwood", None)], zones)
    new = spark.createDataFrame([("Alder", "UTC"), ("Birch", "UTC"), ("Cedar", "UTC"), ("Dogwood", None)], zones)
    clean = spark.createDataFrame([("Alder", dt.datetime(2017, 1, 1)), ("Alder", dt.datetime(2017, 7, 1)),
                                   ("Cedar", T), ("alder", T)], "city string, ts timestamp_ntz")
    for a, b in ((old, new), (new, old)):
        got = {r["city"]: (r["readings"], r["shifted"]) for r in enrich.zone_release_changes(clean, a, b).collect()}
        assert got == {"Alder": (2, 1), "Birch": (0, 0)}


def test_hourly_weather_puts_feeds_side_by_side(spark):
    late = T + dt.timedelta(minutes=40)
    rows = [("temperature", "Alder", T, 1, T, 280.0, None), ("temperature", "Alder", late, 2, T, 282.0, None),
            ("weather_description", "Alder", late, 3, T, None, "fog"), ("weather_description", "Alder", T, 4, T, None, "mist"),
            ("humidity", "Birch", late, 5, T, 50.0, None)]
    got = {tuple(r) for r in analytics.hourly_weather(spark.createDataFrame(rows, OBS)).collect()}
    assert got == {("Alder", T, 281.0, None, None, "fog"), ("Birch", T, None, None, 50.0, None)}
