"""Result lines keep names with commas, and stored versions stay single."""

from __future__ import annotations

from stratus.functions.clock import parse_utc
from stratus.operators import results


def test_names_with_commas_survive_the_text(spark, tmp_path):
    names = ["Korea, Republic of", "Washington, D.C.", "a\\c, b\\", "plain"]  # made-up names among them
    q1 = spark.createDataFrame([(2016, names), (2017, [])], "year int, cities array<string>")
    q2 = spark.createDataFrame([("humidity", name, 2016, 1, 1.5, 0.0, 1.0, 2.0) for name in names],
                               "measure string, country string, year int, month int, mean double, stddev double, "
                               "min double, max double")
    q3 = spark.createDataFrame([(name, name, 2.5, 1, 1.5, 2) for name in names],
                               "country string, city string, gap double, position int, previous_gap double, "
                               "previous_position int")
    paths = results.write_result_lines(q1, q2, q3, str(tmp_path / "lines"))
    for query, read, path in ((q1, results.read_query1_lines, "query1"), (q2, results.read_query2_lines, "query2"),
                              (q3, results.read_query3_lines, "query3")):
        assert sorted(read(spark, paths[path]).select(*query.columns).collect()) == sorted(query.collect())


def test_a_version_written_twice_is_one_version(spark):
    rows = [("r", "k", "f", "q", 1, 1, "old"), ("r", "k", "f", "q", 1, 2, "new"), ("r", "k", "f", "q", 2, 3, "last")]
    versions = spark.createDataFrame(rows, "result string, row_key string, family string, qualifier string, "
                                           "version long, load long, value string")
    target = spark.createDataFrame([("r", "k", "f", "q")], "result string, row_key string, family string, qualifier string")
    left = results.retract_result_cells(versions, target).collect()
    assert [(row.version, row.value) for row in left] == [(1, "new")]


def test_a_line_break_after_the_time_is_no_time(spark):
    times = spark.createDataFrame([("2016-01-01 00:00:00",), ("2016-01-01 00:00:00\n",)], "t string")
    assert [row[0] is None for row in times.select(parse_utc(times.t)).collect()] == [False, True]
