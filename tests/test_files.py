"""Wide files read by path, and sheets rebuilt from queue records.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stratus.plans import observations as obs
from stratus.plans import recovery
from stratus.session import scratch_path
from stratus.sources import messages

RECORDS = "topic string, partition_no int, offset_no long, broker_ts timestamp_ntz, value binary"
T = dt.datetime(2017, 3, 1)


def test_csv_and_parquet_files_give_the_same_observations(spark, tmp_path):
    sheets = {"temperature/a.csv": "datetime,St. Alder,Port Birch\r\n2017-03-01 00:00:00,281.5,\r\n"
                                   "datetime,St. Alder,Port Birch\r\n2017-03-01 01:00:00,1\r\n",
              "weather_description/b.csv": "datetime,Port Birch,Cedar's End\n2017-03-01 00:00:00,fog,mist\n"
                                           "2017-03-01 00:00:00,fog,mist\n"}
    for name, text in sheets.items():
        path = tmp_path / "csv" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(text.encode())
    wide = str(tmp_path / "wide")
    (spark.createDataFrame([("2017-03-01 00:00:00", "", "281.5")], "datetime string, Port_Birch string, `St._Alder` string")
     .write.parquet(f"{wide}/temperature/a.parquet"))
    (spark.createDataFrame([("2017-03-01 00:00:00", "fog", "mist")] * 2,
                           "datetime string, Port_Birch string, `Cedar's_End` string")
     .write.parquet(f"{wide}/weather_description/b.parquet"))
    rows = [tuple(r) for r in obs.file_observations(spark, str(tmp_path / "csv"), wide).collect()]
    expected = [("temperature", "a", "St. Alder", T, 281.5, None)] + 2 * [
        ("weather_description", "b", "Port Birch", T, None, "fog"),
        ("weather_description", "b", "Cedar's End", T, None, "mist")]
    for form in ("csv", "parquet"):
        assert sorted((r[1:] for r in rows if r[0] == form), key=str) == sorted(expected, key=str)


def test_sheets_are_rebuilt_without_producer_retries(spark, monkeypatch):
    monkeypatch.setattr(messages, "OFFSETS_PER_BLOCK", 2)  # so that a retry falls into the next block
    day = dt.timedelta(days=1)
    rows = [("temperature.n.1", 0, 1, T, b"datetime,Alder\r\n\r\na,1\n"), ("temperature.n.1", 0, 4, T, b"datetime,Alder\r\n\r\na,1\n"),
            ("temperature.n.1", 1, 0, T + day, b"b,2"), ("temperature.n.1", 0, 7, T + 2 * day, b"c,3\nc,3"),
            ("temperature.n.1", 1, 1, T + 2 * day, b"datetime,Alder\nb,2"), ("temperature.n.1", 1, 3, T + 3 * day, b"b,2")]
    records = messages.to_queue_records(spark.createDataFrame(rows, RECORDS))
    assert records.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]
    assert sorted(map(tuple, messages.from_queue_records(records).collect())) == sorted(
        (t, p, o, ts, bytearray(v)) for t, p, o, ts, v in rows)
    got = recovery.rebuild_sheets(records, scratch_path(spark, "rebuilt")).orderBy("line_no").collect()
    assert {r["sheet"] for r in got} == {"temperature/n.1.csv"}
    assert [r["line_no"] for r in got] == list(range(1, 9))
    assert [r["text"] for r in got] == ["datetime,Alder", "a,1", "b,2", "c,3", "c,3", "datetime,Alder", "b,2", "b,2"]
