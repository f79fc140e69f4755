"""Shared fixtures: one local Spark session and DuckDB views of the tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from stratus.session import configure_session
from stratus.sources.tables import RAW_TABLES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def local_session() -> SparkSession:
    """The session of this process, started when there is none yet."""
    session = SparkSession.getActiveSession()
    if session is None:
        session = (SparkSession.builder.master("local[4]")
                   .config("spark.sql.shuffle.partitions", "8")
                   .config("spark.ui.enabled", "false")
                   .config("spark.ui.showConsoleProgress", "false")
                   .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="stratus-tests-"))
                   .config("spark.driver.memory", "6g").getOrCreate())
        session.sparkContext.setLogLevel("ERROR")
    return configure_session(session)


@pytest.fixture(scope="session")
def spark():
    return local_session()


def duck_for(base: str, tables=RAW_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base, name)}')")
    return con


@pytest.fixture(scope="session")
def duck_sf0_01():
    return duck_for(data_dir("sf0.01"))
