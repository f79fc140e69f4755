"""Attaching site attributes and local clocks to clean readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.clock import local_time
from stratus.operators.cleaning import DESCRIPTION_FEED
from stratus.session import bounded_broadcast

# Largest site table that is shipped to every task instead of shuffled.
MAX_BROADCAST_SITES = 2_000_000

LOCAL_COLUMNS = ["reading_id", "feed", "city", "country", "timezone", "ts", "local_ts",
                 "value", "description"]


def attach_sites(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Join clean readings to the enriched site table on the exact city text.

    The site table has one row per city, a size proven by
    ``bounded_broadcast`` before it is broadcast, so the reading side is
    never shuffled for this join.  Measurements of a city without a site row
    are dropped; descriptions stay with null country and zone.
    """
    dim = bounded_broadcast(
        sites.select("city", "country", "timezone", F.lit(True).alias("_known")),
        MAX_BROADCAST_SITES)
    joined = clean.join(dim, "city", "left")
    keep = (F.col("feed") == DESCRIPTION_FEED) | F.col("_known").isNotNull()
    return joined.where(keep).drop("_known")


def local_time_readings(clean: DataFrame, sites: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean readings with site country and zone and their local clock time.

    ``local_ts`` is the UTC instant shown in the site's zone, daylight saving
    included; a null zone leaves it equal to ``ts``.  ``keep`` names further columns to carry along.
    """
    j = attach_sites(clean, sites)
    return j.withColumn("local_ts", local_time(F.col("ts"), F.col("timezone"))).select(*LOCAL_COLUMNS, *keep)


def unknown_city_readings(clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Cities of clean readings with no site line, with counts and span.

    The anti join runs against the small distinct city list of the sites,
    then one aggregate per (feed, city) reduces the rows map-side.
    """
    known = bounded_broadcast(sites.select("city").distinct(), MAX_BROADCAST_SITES)
    return (clean.join(known, "city", "left_anti")
            .groupBy("feed", "city")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def zone_release_changes(clean: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Cities whose time zone differs between two releases, and what it does to their readings.

    ``old`` and ``new`` give ``city, timezone``; a null zone means UTC on the clock but counts as a
    different name.  ``readings`` counts the city's clean readings, ``shifted`` those whose local time changes.
    Only the changed cities are sent to the readings, which are counted before any shuffle.
    """
    changed = (old.select("city", F.col("timezone").alias("old_timezone"))
               .join(new.select("city", F.col("timezone").alias("new_timezone")), "city")
               .where(~F.col("old_timezone").eqNullSafe(F.col("new_timezone"))))
    moved = local_time(F.col("ts"), F.col("old_timezone")) != local_time(F.col("ts"), F.col("new_timezone"))
    counts = (clean.select("city", "ts").join(bounded_broadcast(changed, MAX_BROADCAST_SITES), "city")
              .groupBy("city").agg(F.count(F.lit(1)).alias("readings"), F.count_if(moved).alias("shifted")))
    return (changed.join(counts, "city", "left").fillna(0, ["readings", "shifted"])
            .select("city", "old_timezone", "new_timezone", "readings", "shifted"))
