"""The long observation table: latest value per feed, city and instant.

The table is stored as arrival batches, one Parquet partition per batch id
and write attempt.  Upserting appends a new attempt; readers take the newest
attempt of every batch, so rerunning a batch after a stop replaces its rows
instead of doubling them, and no file is ever deleted.  Reading the
table merges the batches: per (feed, city, ts) the row with the largest
``received_at`` wins, ties to the larger ``reading_id``.  The rule is a
maximum, so any order or grouping of batches gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import append_attempt, latest_attempts

KEY = ["feed", "city", "ts"]
COLUMNS = ["feed", "city", "ts", "reading_id", "received_at", "value", "description"]
SCHEMA = ("feed string, city string, ts timestamp_ntz, reading_id long, received_at timestamp_ntz, value double, "
          "description string")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Keep, per (feed, city, ts), the latest arrival (ties: larger id)."""
    best = F.max_by(F.struct("reading_id", "received_at", "value", "description"),
                    F.struct("received_at", "reading_id"))
    return (rows.groupBy(*KEY).agg(best.alias("w"))
            .select(*KEY, "w.reading_id", "w.received_at", "w.value", "w.description"))


class ObservationTable:
    """A stored table of clean observations, upserted by arrival batch."""

    def __init__(self, path: str):
        self.path = path

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Store one batch, reduced to its latest row per key."""
        append_attempt(latest_per_key(batch.select(*COLUMNS)), self.path, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The merged table: one row per key, the latest arrival winning."""
        return latest_per_key(latest_attempts(spark, self.path, SCHEMA).drop("batch")).select(*COLUMNS)
