"""Loading the raw tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw input tables a data folder holds, one Parquet file or folder each.
RAW_TABLES = ("sites", "readings", "sheet_lines", "feed_messages", "boundaries", "zone_release")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))
