"""Publishing the three query results: text lines, cells, messages.

``query_results`` computes the clear-sky lists, the monthly statistics and
the seasonal gap leaders from one data folder (or from a given slice of the
reading feed, e.g. what had arrived by a load's time).  The other jobs lay
those results out for the result store and read them back.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import stores
from stratus.operators import analytics, results, spatial, stats_store
from stratus.operators.cleaning import DESCRIPTION_FEED, MEASURES
from stratus.plans import observations as obs
from stratus.session import configure_session, scratch_path, write_and_read

#: Loads that a cell store keeps apart before they are written into one table.
MOST_LOADS = 16


def query_results(spark: SparkSession, base: str, readings: DataFrame | None = None,
                  site_table: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clear-sky cities, monthly statistics, seasonal gap leaders).

    The measures are read once: statistics per city and month, which are stored, answer both questions
    about them.  The three small results are stored too, so laying them out in several ways computes nothing again.
    """
    configure_session(spark)
    site_table = obs.enriched_sites(spark, base) if site_table is None else site_table
    desc = obs.observations(spark, base, [DESCRIPTION_FEED], F.col("value") == analytics.CLEAR_SKY,
                            readings, site_table)
    cities = write_and_read(
        stats_store.city_partial_stats(obs.observations(spark, base, MEASURES, None, readings, site_table)),
        scratch_path(spark, "city-stats"))
    return tuple(write_and_read(result, scratch_path(spark, name)) for name, result in (
        ("clear-sky-cities", analytics.clear_sky_cities(desc)),
        ("monthly-stats", stats_store.finish(stats_store.merge(cities))),
        ("seasonal-gap-leaders", analytics.seasonal_gap_leaders(stats_store.seasonal_gap_ranking(cities)))))


def results_text_roundtrip(spark: SparkSession, base: str, store: str = "result-lines") -> DataFrame:
    """Write the results as flat text, one output per result and measure, and return the statistics read back.

    The text becomes the current version of ``store``, in place of what an earlier run wrote.
    """
    folder = stores.new_folder(spark, store, "lines")
    results.write_result_lines(*query_results(spark, base), folder)
    stores.commit(spark, store, {"lines": folder})
    written = stores.current_folders(spark, store)["lines"]
    return results.read_query2_lines(spark, f"{written}/query2").select(*analytics.STATS_COLUMNS)


def result_cells(spark: SparkSession, base: str) -> DataFrame:
    """The three query results laid out as row-keyed cells of families and qualifiers."""
    return results.result_cells(*query_results(spark, base))


def cells_from_text(spark: SparkSession, q1: DataFrame, q2: DataFrame, q3: DataFrame) -> DataFrame:
    """Write the results as text lines, read them back, lay them out as cells."""
    paths = results.write_result_lines(q1, q2, q3, scratch_path(spark, "result_lines"))
    return results.result_cells(results.read_query1_lines(spark, paths["query1"]),
                                results.read_query2_lines(spark, paths["query2"]),
                                results.read_query3_lines(spark, paths["query3"]))


def stored_cells(spark: SparkSession, store: str) -> DataFrame:
    """All cell versions that the named store holds; none when nothing was loaded yet."""
    parts = stores.current_parts(spark, store)
    if not parts:
        return spark.createDataFrame([], results.STORED_CELLS)
    return spark.read.schema(results.STORED_CELLS).parquet(*parts)


def load_cells(spark: SparkSession, cells: DataFrame, store: str, replace: bool = False,
               load: int | None = None) -> DataFrame:
    """Merge a load of cells into the named cell store; return all cell versions it then holds.

    A load writes its own cells only.  Loads may run at the same time: each keeps the cells of the others, also
    of those that began later and ended first.  ``load`` is the number of the load, by default the next one.
    ``replace`` takes out what the store held when the load began.  A load that fails leaves the store as it was.
    """
    before = stores.current_parts(spark, store)
    held = stored_cells(spark, store).where(F.lit(not replace))
    last = held.agg(F.coalesce(F.max("load"), F.lit(0)), F.coalesce(F.max("version"), F.lit(0))).first()
    version = max(time.time_ns() // 1_000_000, last[1] + 1)
    path = stores.new_folder(spark, store, "cells")
    results.with_version(cells, version, last[0] + 1 if load is None else load).write.parquet(path)
    stores.change_parts(spark, store, path, before if replace else ())
    if len(before) >= MOST_LOADS and not replace:
        merge_loads(spark, store)
    return stored_cells(spark, store)


def merge_loads(spark: SparkSession, store: str) -> None:
    """Write the loads of a cell store into one table, sorted so that lookups of cells skip most of its files.

    Loads that are added meanwhile stay apart.
    """
    parts, path = stores.current_parts(spark, store), stores.new_folder(spark, store, "cells")
    (spark.read.schema(results.STORED_CELLS).parquet(*parts).repartitionByRange(*results.CELL_KEYS)
     .sortWithinPartitions(*results.CELL_KEYS).write.parquet(path))
    stores.change_parts(spark, store, path, parts, merges=True)


def backfill_results(spark: SparkSession, base: str, store: str = "backfilled-results",
                     years: Sequence[int] = (2016, 2017)) -> DataFrame:
    """Empty the named store, then load the clear-sky lists and monthly statistics of each year side by side.

    Returns a row per cell: numbers as ``number``, other values as ``text``, and ``load_year``, the year
    whose load wrote it.
    """
    lists, stats, _ = query_results(spark, base)
    stores.change_parts(spark, store, None, stores.current_parts(spark, store))

    def load_year(year: int) -> None:
        own = F.col("year") == year
        load_cells(spark, results.query1_cells(lists.where(own)).unionByName(results.query2_cells(stats.where(own))),
                   store, load=year)

    with ThreadPoolExecutor(len(years)) as side_by_side:
        list(side_by_side.map(load_year, years))
    numeric = F.col("qualifier").isin("mean", "devstd", "min", "max")
    return results.cells_with_last_load(stored_cells(spark, store)).select(
        *results.CELL_KEYS, F.when(~numeric, F.col("value")).alias("text"),
        F.when(numeric, F.col("value").try_cast("double")).alias("number"), F.col("load_no").alias("load_year"))


def publish_results(spark: SparkSession, base: str, replace: bool = False, store: str | None = None) -> DataFrame:
    """Load the three results into a cell store via their text lines; return the latest value of every cell.

    ``store`` names a store that lasts: earlier loads' cells survive unless ``replace``.  Without a name the
    results go to an empty store of their own.
    """
    cells = cells_from_text(spark, *query_results(spark, base))
    stored = load_cells(spark, cells, store or f"result-cells-{uuid.uuid4().hex}", replace)
    return results.current_cells(stored).select(*results.CELL_KEYS, "value")


def refresh_results(spark: SparkSession, base: str, store: str, readings: DataFrame | None = None,
                    replace: bool = False) -> DataFrame:
    """Compute the three results anew and merge them into the named store that earlier sessions left.

    Returns the latest value of every cell and ``load_no``, the last load that held it; cells that the
    results no longer have keep their older number.
    """
    cells = results.result_cells(*query_results(spark, base, readings))
    return results.cells_with_last_load(load_cells(spark, cells, store, replace))


def adopt_zones(spark: SparkSession, base: str, rings: DataFrame, store: str = "zoned-results",
                site_store: str = "enriched-sites") -> DataFrame:
    """Give the sites the time zones of ``rings`` and bring the stored results up to date; return what changes.

    A row per result cell whose text differs: ``old_value`` under the zones so far and ``new_value``, null
    where there is no such cell.  Gaps are compared as text with six decimals.  The site table becomes the current
    version of ``site_store``; ``store`` then holds the cells of the new zones only.  Countries stay, and a site
    outside all zones uses UTC.  Monthly statistics are those of UTC months, which no zone changes.
    """
    sites = obs.enriched_sites(spark, base)
    folder = stores.new_folder(spark, site_store, "sites")
    adopted = write_and_read(sites.drop("timezone").join(spatial.join_containing_zone(sites, rings), "city", "left")
                             .select(*sites.columns), folder)
    before = query_results(spark, base, site_table=sites)
    lists, _, gaps = query_results(spark, base, site_table=adopted)
    load_cells(spark, results.result_cells(*before), store, replace=True)
    load_cells(spark, results.result_cells(lists, before[1], gaps), store, replace=True)
    stores.commit(spark, site_store, {"sites": folder})

    def text(cells: DataFrame, name: str) -> DataFrame:
        gap = F.format_string("%.6f", F.col("value").try_cast("double"))
        return cells.select(*results.CELL_KEYS, F.when(F.col("qualifier") == "abs_mean_diff", gap)
                            .otherwise(F.col("value")).alias(name))

    return (text(results.result_cells(*before), "old_value")
            .join(text(results.current_cells(stored_cells(spark, store)), "new_value"), results.CELL_KEYS, "full")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def adopt_zone_release(spark: SparkSession, base: str) -> DataFrame:
    """Adopt the later release of the time-zone polygons and list every result cell that it changes."""
    configure_session(spark)
    return adopt_zones(spark, base, obs.released_zone_rings(spark, base))


def results_report(spark: SparkSession, base: str, result: str = "query2",
                   family: str | None = "temperature") -> DataFrame:
    """Publish the results, then read ``result`` back for display."""
    return results.results_report(publish_results(spark, base), result, family)


def result_messages(spark: SparkSession, base: str) -> DataFrame:
    """One JSON message per result row, written per result topic."""
    msgs = results.result_messages(*query_results(spark, base))
    return write_and_read(msgs, scratch_path(spark, "result_messages"),
                          partition_by=["topic"]).select("topic", "key", "value")
