"""Monthly statistics kept current across runs, and how each publication revises them.

A run gets the readings that arrived since the previous one.  Records that an earlier run counted are skipped, and
the stored statistics of the groups that the new readings touch are merged with those of the new readings.

The running statistics are a named store, so any later session can continue them.  A version consists of one
row per group and the ids counted so far, by day of observation: a run writes the ids of its own readings and reads
those of the same days only.  Both become current together, so a run that stops half-way counts nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import stores
from stratus.operators import stats_store
from stratus.operators.cleaning import MEASURES, clean_readings
from stratus.operators.enrich import local_time_readings
from stratus.plans import observations as obs
from stratus.session import configure_session, scratch_path, write_and_read
from stratus.sources.readings import dedupe_readings
from stratus.sources.tables import load

# Default split between the first and the second run, by arrival time.
DEFAULT_CUTOFF = "2017-01-01 00:00:00"

RUNNING = ("measure string, country string, year int, month int, published date, n long, mean double, m2 double, "
           "min double, max double")


def _not_counted(spark: SparkSession, readings: DataFrame, counted: list[str]) -> DataFrame:
    """The readings whose ids are in none of the ``counted`` folders."""
    if not counted:
        return readings
    days = [row["day"] for row in readings.select("day").distinct().collect()]
    ids = (spark.read.schema("reading_id long, day string").option("basePath", posixpath.dirname(counted[0]))
           .parquet(*counted).where(F.col("day").isin(days)))
    return readings.join(ids, ["day", "reading_id"], "left_anti")


def update(spark: SparkSession, arrived: DataFrame, store: str, site_table: DataFrame,
           restart: bool = False) -> DataFrame:
    """Fold newly arrived readings into the running statistics of ``store``.

    Returns a row per group and publication that the readings add to, as ``stats_store.running_stats`` does.
    ``restart`` begins anew instead of continuing what the store holds.
    """
    before = {} if restart else stores.current_folders(spark, store)
    day = F.to_date(F.expr("try_cast(left(datetime, 10) AS date)")).cast("string")
    new = dedupe_readings(arrived.where(F.col("feed").isin(*MEASURES))).withColumn("day", F.coalesce(day, F.lit("none")))
    new = write_and_read(_not_counted(spark, new, [path for part, path in before.items() if part != "stats"]),
                         scratch_path(spark, "arrived"))
    local = local_time_readings(clean_readings(new, deduped=True, keep=["received_at"]), site_table, ["received_at"])
    stored = (spark.read.schema(RUNNING).parquet(before["stats"]) if before else spark.createDataFrame([], RUNNING))
    revised = write_and_read(stats_store.running_stats(stored, stats_store.published_stats(local)),
                             scratch_path(spark, "revisions"))

    columns = [name for name in revised.columns if name not in (*stats_store.GROUP, "previous_mean")]
    folders = {"stats": stores.new_folder(spark, store, "stats"),
               f"ids {len(before)}": stores.new_folder(spark, store, "ids/run=")}
    (stored.unionByName(revised.drop("previous_mean")).groupBy(*stats_store.GROUP)
     .agg(F.max_by(F.struct(*columns), "n").alias("last")).select(*stats_store.GROUP, "last.*")
     .write.parquet(folders["stats"]))
    new.select("reading_id", "day").repartition("day").write.partitionBy("day").parquet(folders[f"ids {len(before)}"])
    stores.commit(spark, store, before | folders)
    return revised


def current_stats(spark: SparkSession, store: str) -> DataFrame:
    """The monthly statistics over all readings that ``store`` has counted."""
    return stats_store.finish(spark.read.schema(RUNNING).parquet(stores.current_folders(spark, store)["stats"]))


def _in_two_runs(spark: SparkSession, base: str, early: Column, store: str) -> list[DataFrame]:
    """Count the ``early`` readings in a first run and the others in a second one."""
    configure_session(spark)
    readings, sites = load(spark, base, "readings"), obs.enriched_sites(spark, base)
    return [update(spark, readings.where(early), store, sites, restart=True),
            update(spark, readings.where(~early), store, sites)]


def incremental_monthly_stats(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                              store: str = "monthly-stats") -> DataFrame:
    """Statistics after a first run over readings arrived by ``cutoff`` and a
    second run over the rest; equal to computing them over all readings."""
    _in_two_runs(spark, base, F.col("received_at") <= F.lit(cutoff).cast("timestamp_ntz"), store)
    return current_stats(spark, store)


def monthly_stats_revisions(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                            store: str = "monthly-stats-publications") -> DataFrame:
    """What each month's publication of the statistics added or revised, as readings arrived late or were corrected.

    Readings count from the first publication after they were received.  A second run continues from
    ``store`` with the readings received since ``cutoff``, the time of a publication.
    """
    first, second = _in_two_runs(spark, base, F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"), store)
    return first.unionByName(second).select(
        *stats_store.GROUP, "published", F.col("n").alias("readings"), "mean",
        F.sqrt(F.greatest(F.col("m2") / F.col("n"), F.lit(0.0))).alias("stddev"), "min", "max", "previous_mean")
