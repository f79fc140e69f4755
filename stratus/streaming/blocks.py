"""Message blocks of wide CSV sheets consumed as a stream.

Records arrive per topic and partition.  A topic's header is the first line of its record at the smallest
(partition, offset) that the queue still holds; other records can arrive before it.  What a topic needs from one
batch to the next is kept as state: which offsets of each partition were consumed, the header, and the records
that wait for it.  Every offset therefore counts once, also when its record is delivered again in another
file or after a restart; a record that the broker stored twice has two offsets and counts twice.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from stratus.sources.messages import CELL_COLUMNS, LINE_BREAKS, cells_of_records
from stratus.sources.sheets import split_fields
from stratus.streaming.feeds import arriving_files, start_with_few_stores

MESSAGES_SCHEMA = ("topic string, partition_no int, offset_no long, broker_ts timestamp_ntz, "
                   "value binary")
CELLS_SCHEMA = ", ".join(f"{name} string" for name in CELL_COLUMNS)


def messages_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Message records as a stream of arriving Parquet files."""
    return arriving_files(spark, MESSAGES_SCHEMA, source, files_per_batch)


def consume(bounds: list[int], offset: int) -> bool:
    """Add ``offset`` to the consumed offsets; False when it is among them already.

    ``bounds`` are the begins and ends of all unbroken runs of offsets in ascending order, so a partition read from
    its first record on has two.
    """
    at = bisect_right(bounds, offset)
    if at % 2:
        return False
    touched = slice(at - (bounds[at - 1:at] == [offset]), at + (bounds[at:at + 1] == [offset + 1]))
    bounds[touched] = [bound for bound in (offset, offset + 1) if bound not in bounds[touched]]
    return True


class TopicReader(StatefulProcessor):
    """Passes each record of a topic on once, together with the topic's header."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.start = handle.getValueState("start", "partition_no int, offset_no long")
        self.header = handle.getValueState("header", "header string")
        self.consumed = handle.getMapState("consumed", "partition_no int", "bounds array<long>")
        self.parked = handle.getListState("parked", "value binary")

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues) -> None:
        first = initialState.iloc[0]
        self.start.update((int(first["partition_no"]), int(first["offset_no"])))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        start = self.start.get() if self.start.exists() else (0, 0)
        header = self.header.get()[0] if self.header.exists() else None
        for frame in rows:
            fresh = []
            for partition, records in frame.sort_values("offset_no").groupby("partition_no"):
                place = (int(partition),)
                bounds = list(self.consumed.getValue(place)[0]) if self.consumed.containsKey(place) else []
                for offset, value in zip(records["offset_no"].tolist(), records["value"]):
                    if consume(bounds, offset):
                        fresh.append(value)
                        if header is None and (place[0], offset) == tuple(start):
                            header = next(filter(None, re.split(LINE_BREAKS, value.decode("utf-8", "replace"))), "")
                            self.header.update((header,))
                            fresh += [parked for parked, in self.parked.get()] if self.parked.exists() else []
                            self.parked.clear()
                self.consumed.updateValue(place, (bounds,))
            if header is None:
                if fresh:
                    self.parked.appendList([(value,) for value in fresh])
            elif fresh:
                yield pd.DataFrame({"topic": key[0], "header": header, "value": fresh})

    def close(self) -> None:
        pass


def start_cells(stream: DataFrame, table: str, checkpoint: str, starts: DataFrame | None = None) -> StreamingQuery:
    """Write the raw cells of a stream of records to the Parquet table at the path ``table``.

    ``starts`` tells where topics begin (``topic, partition_no, offset_no``, the earliest record that the
    queue holds); topics that it does not name begin at partition 0, offset 0.  It is read when the stream starts
    for the first time.
    """
    records = stream.select("topic", "partition_no", "offset_no", F.coalesce("value", F.lit(b"")).alias("value"))
    complete = records.groupBy("topic").transformWithStateInPandas(
        TopicReader(), "topic string, header string, value binary", "Append", "None",
        None if starts is None else starts.select("topic", "partition_no", "offset_no").groupBy("topic"))
    # a topic's records leave one task; their cells, which are many more, are made by all
    complete = complete.repartition("topic", "value")
    cells = cells_of_records(complete.withColumn("header_fields", split_fields(F.col("header"))))
    return start_with_few_stores(cells.sparkSession, cells.writeStream.format("parquet").option("path", table)
                                 .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True))


def read_cells(spark: SparkSession, table: str) -> DataFrame:
    """The cells that ``start_cells`` has written so far."""
    return spark.read.schema(CELLS_SCHEMA).parquet(table)
