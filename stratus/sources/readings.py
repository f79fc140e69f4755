"""The long reading feed: one raw cell per record, delivered at least once."""

from __future__ import annotations

from pyspark.sql import DataFrame

READING_COLUMNS = ["reading_id", "feed", "city", "datetime", "value", "received_at"]
# Readings that one task compares.
ROWS_PER_TASK = 200_000


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``: redelivered copies are identical records.

    Because copies are identical rows, whole-row ``distinct`` keeps exactly
    one row per id.  It plans as a hash aggregate (``dropDuplicates`` on the
    id alone would carry the other string columns in ``first()`` buffers and
    fall back to a sort aggregate).  Rows are dealt out first, to more tasks
    the more there are, so the memory of a task does not grow with the feed.
    The shuffle hashes the record id with the row, so even a station sending
    a third of the feed spreads evenly.  Rows sharing feed, city and instant
    but not the id are separate records and all stay.
    """
    rows = readings.select(*READING_COLUMNS)
    return rows.repartition(rows.count() // ROWS_PER_TASK + 1, *READING_COLUMNS).distinct()
