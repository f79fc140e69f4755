"""Number the rows of every group in order, without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from stratus.llm.words import map_arrow
from stratus.session import scratch_path, write_and_read

#: Characters of a text that decide which task sorts it; equal beginnings stay together.
PREFIX = 64


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill ``place`` with a row's index among the neighbours that share its ``group_hash``."""
    last, seen = None, 0
    for batch in batches:
        groups = batch.column("group_hash").to_numpy()
        index = np.arange(len(groups))
        begins = np.append(True, groups[1:] != groups[:-1])
        place = index - np.maximum.accumulate(np.where(begins, index, 0))
        if groups[0] == last:
            place[:np.argmin(groups == last) if (groups != last).any() else len(groups)] += seen
        last, seen = groups[-1], int(place[-1]) + 1
        yield batch.set_column(batch.schema.get_field_index("place"), "place", pa.array(place, pa.int64()))


def number_within(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, which counts from 0 within each value of ``group`` in ascending ``order``.

    An array may only be the last of ``order``.  Nulls come first and form a group of their own; rows that are
    equal in ``order`` are numbered in any order.  Tasks sort ranges of group and order, so a group that holds
    most rows is spread over many of them.
    The result is written to shared storage, which keeps the numbers when tasks are repeated.
    """
    spark = rows.sparkSession
    keys = [group, *order]
    kinds = [rows.schema[key].dataType for key in keys]
    ranges = [F.left(F.col(key), F.lit(PREFIX)) if isinstance(kind, StringType) else F.col(key)
              for key, kind in zip(keys, kinds) if not isinstance(kind, ArrayType)]
    arranged = (rows.repartitionByRange(*ranges).sortWithinPartitions(*keys)
                .withColumns({"row": F.monotonically_increasing_id(), "group_hash": F.xxhash64(group),
                              "place": F.lit(0).cast("long")}))
    arranged = write_and_read(map_arrow(arranged, _number_runs, arranged.schema),
                              scratch_path(spark, "numbered")).withColumn("part", F.shiftright("row", 33))
    ends = (arranged.groupBy("part")
            .agg(F.min_by("group_hash", "row").alias("first"), F.max_by("group_hash", "row").alias("last"),
                 F.max_by("place", "row").alias("place"), F.count("*").alias("rows")).orderBy("part").collect())
    # one row per task: where a task begins within a group, it continues the numbers of the task before
    carried, last, before = [], None, 0
    for end in ends:
        offset = before if end["first"] == last else 0
        carried.append((end["part"], end["first"], offset))
        last = end["last"]
        before = end["place"] + 1 + (offset if end["rows"] == end["place"] + 1 else 0)
    starts = spark.createDataFrame(carried, "part long, group_hash long, offset long").where("offset > 0")
    return (arranged.join(F.broadcast(starts), ["part", "group_hash"], "left")
            .withColumn("place", F.col("place") + F.coalesce("offset", F.lit(0)))
            .select(*rows.columns, "place"))
