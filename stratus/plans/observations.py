"""Shared pipeline stages of the jobs: clean readings, enriched sites and
observations with local time, loaded from a data folder.

Filters that do not depend on cleaning (the feed, an exact description) are
applied to the raw scan, before the de-duplication aggregate, so Parquet
pushes them down and most row groups are skipped.  That is safe because
redelivered copies are identical rows.
"""

from __future__ import annotations

import hashlib
import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import stores
from stratus.operators.cleaning import FEEDS, clean_readings
from stratus.operators.enrich import local_time_readings
from stratus.operators.spatial import enrich_sites
from stratus.session import configure_session
from stratus.sources.sites import read_sites
from stratus.sources.tables import load
from stratus.sources.zones import read_zones


def raw_readings(spark: SparkSession, base: str, feeds: Sequence[str] = FEEDS,
                 raw_filter: Column | None = None,
                 readings: DataFrame | None = None) -> DataFrame:
    """The reading feed of ``base`` (or the given ``readings`` frame) with
    filters that are safe to apply before de-duplication."""
    r = load(spark, base, "readings") if readings is None else readings
    if set(feeds) != set(FEEDS):
        r = r.where(F.col("feed").isin(*feeds))
    if raw_filter is not None:
        r = r.where(raw_filter)
    return r


def clean(spark: SparkSession, base: str, feeds: Sequence[str] = FEEDS,
          raw_filter: Column | None = None, readings: DataFrame | None = None) -> DataFrame:
    return clean_readings(raw_readings(spark, base, feeds, raw_filter, readings))


def zone_rings(spark: SparkSession, base: str) -> DataFrame:
    return read_zones(load(spark, base, "boundaries"))


def released_zone_rings(spark: SparkSession, base: str) -> DataFrame:
    """The rings of the later release of the time-zone polygons."""
    return read_zones(load(spark, base, "zone_release").withColumn("layer", F.lit("timezone")))


def sites(spark: SparkSession, base: str) -> DataFrame:
    return read_sites(load(spark, base, "sites"))


# Modules whose code decides the stored derived tables; their source is part
# of the storage key, so a table built by other code is never reused.
_DERIVING_MODULES = ("stratus.operators.spatial", "stratus.sources.sites", "stratus.sources.zones",
                     "stratus.functions.numbers", "stratus.functions.geo")


def _code_hash() -> str:
    digest = hashlib.sha256()
    for name in _DERIVING_MODULES:
        digest.update(inspect.getsource(importlib.import_module(name)).encode())
    return digest.hexdigest()[:16]


def _content_hash(df: DataFrame) -> str:
    """An order-independent fingerprint of a table's rows: the row count and
    the exclusive-or of the row hashes, one small aggregate."""
    r = df.agg(F.count(F.lit(1)).alias("n"),
               F.coalesce(F.bit_xor(F.xxhash64(*df.columns)), F.lit(0)).alias("h")).collect()[0]
    return f"{r['n']:x}{r['h'] & 0xFFFFFFFFFFFFFFFF:016x}"


def stored_by_content(spark: SparkSession, name: str, inputs: Sequence[DataFrame],
                      build: Callable[[], DataFrame]) -> DataFrame:
    """A derived table stored in shared storage under a fingerprint of the
    contents of ``inputs``, built by ``build`` only when there is none yet.

    Jobs over the same inputs then share one stored table instead of
    recomputing it, and changed inputs get a table of their own.  Jobs that
    build the same table at the same time each write a folder, one of which
    becomes the stored table.  The key also covers the code that derives the tables.
    """
    store = "-".join([name, _code_hash()] + [_content_hash(df) for df in inputs])
    folders = stores.current_folders(spark, store)
    if not folders:
        folders = {"table": stores.new_folder(spark, store, "table")}
        build().write.parquet(folders["table"])
        stores.commit(spark, store, folders)
    return spark.read.parquet(folders["table"])


def enriched_sites(spark: SparkSession, base: str) -> DataFrame:
    """The enriched site table, stored in shared storage and read back.

    It depends only on the site file and the boundaries, so it is stored by
    their content and reused by every job over the same inputs.  Jobs then
    broadcast a small stored table whose size is known, not a plan.
    """
    configure_session(spark)
    raw_sites = load(spark, base, "sites")
    raw_bounds = load(spark, base, "boundaries")
    return stored_by_content(
        spark, "enriched_sites", [raw_sites, raw_bounds],
        lambda: enrich_sites(read_sites(raw_sites), read_zones(raw_bounds)))


def polygon_cell_cover(spark: SparkSession, base: str) -> DataFrame:
    """The lookup-grid cover of the boundary polygons, stored by content."""
    from stratus.operators.spatial import polygon_cells
    raw_bounds = load(spark, base, "boundaries")
    return stored_by_content(spark, "polygon_cells", [raw_bounds],
                             lambda: polygon_cells(read_zones(raw_bounds)))


def observations(spark: SparkSession, base: str, feeds: Sequence[str] = FEEDS,
                 raw_filter: Column | None = None, readings: DataFrame | None = None,
                 site_table: DataFrame | None = None) -> DataFrame:
    """Clean readings of ``feeds`` with site, zone and local time."""
    configure_session(spark)
    site_table = enriched_sites(spark, base) if site_table is None else site_table
    return local_time_readings(clean(spark, base, feeds, raw_filter, readings), site_table)


# --------------------------------------------------------------------------
# observations from the other source formats
# --------------------------------------------------------------------------

SOURCES = ("readings", "sheets", "messages")
OBSERVATION_COLUMNS = ["source", "feed", "city", "country", "timezone", "ts", "local_ts",
                       "value", "description"]


def cells(spark: SparkSession, base: str, source: str,
          feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Raw cells ``feed, city, datetime, value`` of one source format.

    Readings are de-duplicated by record id when cleaned; sheet and message
    cells keep their repeats, as every stored copy is a delivered cell.
    """
    from stratus.sources.messages import read_message_blocks
    from stratus.sources.sheets import sheet_cells
    if source == "readings":
        c = raw_readings(spark, base, feeds).select("reading_id", "feed", "city", "datetime", "value")
    elif source == "sheets":
        c = sheet_cells(load(spark, base, "sheet_lines")).select(
            F.lit(None).cast("long").alias("reading_id"), "feed", "city", "datetime",
            F.col("raw").alias("value"))
    elif source == "messages":
        c = read_message_blocks(load(spark, base, "feed_messages")).select(
            F.lit(None).cast("long").alias("reading_id"), "feed", "city", "datetime",
            F.col("raw").alias("value"))
    else:
        raise ValueError(f"unknown source {source!r}; expected one of {SOURCES}")
    if source != "readings" and set(feeds) != set(FEEDS):
        c = c.where(F.col("feed").isin(*feeds))
    return c


def source_observations(spark: SparkSession, base: str, source: str,
                        feeds: Sequence[str] = FEEDS,
                        site_table: DataFrame | None = None) -> DataFrame:
    """Clean, site-matched observations with local time from one source.

    Cells of every format go through the same validators and the same site
    matching, so the formats give the same rows for the same cells.
    """
    configure_session(spark)
    site_table = enriched_sites(spark, base) if site_table is None else site_table
    clean_cells = clean_readings(cells(spark, base, source, feeds), deduped=source != "readings")
    return (local_time_readings(clean_cells, site_table)
            .withColumn("source", F.lit(source)).select(*OBSERVATION_COLUMNS))


FILE_COLUMNS = ["format", "feed", "network", "city", "ts", "value", "description"]


def file_observations(spark: SparkSession, csv_folder: str, parquet_folder: str) -> DataFrame:
    """Clean observations of every wide CSV file and wide Parquet table under two landing folders.

    Nothing is merged: repeated cells stay, as do those of a city that reports through several networks.
    """
    from stratus.sources.files import csv_file_cells, parquet_file_cells
    landed = csv_file_cells(spark, csv_folder).withColumn("format", F.lit("csv")).unionByName(
        parquet_file_cells(spark, parquet_folder).withColumn("format", F.lit("parquet")))
    raw = landed.withColumn("reading_id", F.lit(None).cast("long")).withColumnRenamed("raw", "value")
    return clean_readings(raw, deduped=True, keep=["format", "network"]).select(*FILE_COLUMNS)
