"""Streams when files or records arrive out of order.

The records below are made up for the test: one topic whose partition-1
record arrives before the partition-0 record that carries the header.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from stratus.session import scratch_path
from stratus.sources.messages import first_positions, read_message_blocks
from stratus.sources.tables import load
from stratus.streaming import blocks

SCHEMA = "topic string, partition_no int, offset_no long, broker_ts timestamp_ntz, value binary"
T = dt.datetime(2017, 3, 1, 0, 0)


def _rows(*records):
    return [("temperature.n1", p, o, T + dt.timedelta(minutes=o + 10 * p), text.encode())
            for p, o, text in records]


def test_records_parked_until_their_header_arrives(spark):
    late_header = _rows((0, 0, "datetime,Alder,Port Birch\n2017-03-01 00:00:00,281.5,290\n"))
    early_data = _rows((1, 0, "2017-03-01 01:00:00,282.5,291\r\n2017-03-01 02:00:00,,292"),
                       (1, 1, "datetime,Alder,Port Birch\n2017-03-01 03:00:00,283.5"))
    source = scratch_path(spark, "blocks-source")
    table = scratch_path(spark, "blocks-cells")
    checkpoint = scratch_path(spark, "blocks-checkpoint")
    for rows in (early_data, late_header, early_data + late_header):  # all records come a second time
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(source)
        blocks.start_cells(blocks.messages_stream(spark, source), table, checkpoint).awaitTermination()
    everything = spark.createDataFrame(early_data + late_header, SCHEMA)
    expected = read_message_blocks(everything)
    got = blocks.read_cells(spark, table)
    assert got.count() == 6  # the short line of record (1, 1) is dropped
    assert_same(spark_rows(got), spark_rows(expected))


def test_topics_may_begin_beyond_offset_zero(spark):
    rows = _rows((1, 6, "2017-03-01 01:00:00,282.5,291"),
                 (1, 5, "datetime,Alder,Port Birch\n2017-03-01 00:00:00,281.5,290"))
    everything = spark.createDataFrame(rows, SCHEMA)
    source = scratch_path(spark, "blocks-source")
    table, starts = scratch_path(spark, "blocks-cells"), first_positions(everything)
    checkpoint = scratch_path(spark, "blocks-checkpoint")
    for row in rows:
        spark.createDataFrame([row], SCHEMA).write.mode("append").parquet(source)
        blocks.start_cells(blocks.messages_stream(spark, source), table, checkpoint, starts).awaitTermination()
    got = spark_rows(blocks.read_cells(spark, table))
    assert len(got) == 4
    assert_same(got, spark_rows(read_message_blocks(everything)))


def test_small_files_share_a_batch_and_cells_are_made_by_many_tasks(spark):
    rows = _rows((0, 0, "datetime,Alder,Port Birch"), *[(0, k, f"2017-03-01 {k:02}:00:00,281.5,290") for k in range(1, 20)])
    source, table, checkpoint = (scratch_path(spark, f"blocks-{name}") for name in ("source", "cells", "checkpoint"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(source)
    query = blocks.start_cells(blocks.messages_stream(spark, source), table, checkpoint)
    query.awaitTermination()
    assert sum(batch["numInputRows"] > 0 for batch in query.recentProgress) == 1
    cells = blocks.read_cells(spark, table)
    assert cells.count() == 38 and cells.select(F.input_file_name()).distinct().count() > 1


@given(st.lists(st.integers(0, 12)))
def test_consumed_offsets_are_known_in_any_order(offsets):
    bounds: list[int] = []
    seen: set[int] = set()
    for offset in offsets:
        assert blocks.consume(bounds, offset) == (offset not in seen)
        seen.add(offset)
        runs = list(zip(bounds[::2], bounds[1::2]))
        assert {k for begin, stop in runs for k in range(begin, stop)} == seen
        assert all(stop < begin for (_, stop), (begin, _) in zip(runs, runs[1:]))
