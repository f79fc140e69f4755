"""End-to-end jobs over the raw tables of one data folder.

Each job takes a Spark session and the folder holding ``sites``,
``readings``, ``sheet_lines``, ``feed_messages`` and ``boundaries`` and
returns its result as a DataFrame.  Jobs that publish or quarantine data
write it to the shared folder named by ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import stores
from stratus.operators import analytics, cleaning, clustering, enrich, results, spatial
from stratus.operators.cleaning import DESCRIPTION_FEED, MEASURES
from stratus.operators.observation_table import ObservationTable, latest_per_key
from stratus.plans import observations as obs
from stratus.session import configure_session, scratch_path, stable_path, write_and_read
from stratus.sources import files, messages, sheets
from stratus.sources import sites as site_source
from stratus.sources.readings import dedupe_readings as dedupe
from stratus.sources.tables import load


# --------------------------------------------------------------------------
# sites and readings
# --------------------------------------------------------------------------

def read_sites(spark: SparkSession, base: str) -> DataFrame:
    """One row per city from the site file; the last line of a city wins and unusable coordinates
    become null."""
    return obs.sites(spark, base)


def site_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Cities written on several lines of the site file, whether their coordinates disagree, and
    the line kept."""
    return site_source.site_conflicts(load(spark, base, "sites"))


def dedupe_readings(spark: SparkSession, base: str) -> DataFrame:
    """Write the feed without redelivered copies and return it read back."""
    configure_session(spark)
    table = dedupe(load(spark, base, "readings"))
    return write_and_read(table, scratch_path(spark, "readings_deduped"))


def clean_readings(spark: SparkSession, base: str) -> DataFrame:
    """Typed, validated observations of every feed, one per record id."""
    configure_session(spark)
    return obs.clean(spark, base)


def clean_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Temperatures with a lost decimal point restored and values above 400 K dropped."""
    configure_session(spark)
    return cleaning.clean_temperature(obs.raw_readings(spark, base, ["temperature"]))


def clean_pressure(spark: SparkSession, base: str) -> DataFrame:
    """Pressure readings that are finite numbers."""
    configure_session(spark)
    return cleaning.clean_pressure(obs.raw_readings(spark, base, ["pressure"]))


def clean_humidity(spark: SparkSession, base: str) -> DataFrame:
    """Humidity readings that are finite numbers from 0 to 100 percent."""
    configure_session(spark)
    return cleaning.clean_humidity(obs.raw_readings(spark, base, ["humidity"]))


def clean_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """Weather descriptions with a valid instant and non-empty text, kept exactly as written."""
    configure_session(spark)
    return cleaning.clean_descriptions(obs.raw_readings(spark, base, [DESCRIPTION_FEED]))


def clean_with_rule(spark: SparkSession, base: str) -> DataFrame:
    """Every numeric feed cleaned through the generic rule path with its
    preset rule; the rows equal the dedicated cleaners' output."""
    configure_session(spark)
    deduped = dedupe(load(spark, base, "readings"))
    parts = [cleaning.clean_with_rule(deduped, feed, rule).withColumn("feed", F.lit(feed))
             for feed, rule in cleaning.default_rules().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "reading_id", "city", "ts", "value")


def reading_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Write every rejected reading to a quarantine table, return it."""
    configure_session(spark)
    rejects = cleaning.reading_rejects(load(spark, base, "readings"))
    return write_and_read(rejects, scratch_path(spark, "reading_rejects"))


def rejects_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Rejected readings per feed and reason, with the share of all the feed's readings."""
    configure_session(spark)
    readings = load(spark, base, "readings")
    return cleaning.rejects_by_reason(cleaning.reading_rejects(readings), readings)


def unknown_city_readings(spark: SparkSession, base: str) -> DataFrame:
    """Cities of clean readings that match no site, with their reading counts and time span."""
    configure_session(spark)
    return enrich.unknown_city_readings(obs.clean(spark, base), obs.sites(spark, base))


def latest_readings(spark: SparkSession, base: str, table: str | None = None, batch_id: int = 0) -> DataFrame:
    """The long observation table holding the latest value per feed, city
    and instant, kept as arrival batches merged on read.

    ``table`` names a table that lasts: later runs merge their readings into it under a ``batch_id`` of
    their own, and a batch sent again replaces itself.  Without a name the table starts empty.
    """
    configure_session(spark)
    batch = cleaning.clean_readings(load(spark, base, "readings"), keep=["received_at"])
    stored = ObservationTable(stable_path(spark, table) if table else scratch_path(spark, "observations"))
    stored.upsert(batch, batch_id)
    return stored.current(spark)


def hourly_weather(spark: SparkSession, base: str) -> DataFrame:
    """Temperature, pressure, humidity and description side by side per city and hour, corrections applied."""
    configure_session(spark)
    return analytics.hourly_weather(latest_per_key(
        cleaning.clean_readings(load(spark, base, "readings"), keep=["received_at"])))


# --------------------------------------------------------------------------
# enrichment
# --------------------------------------------------------------------------

def enrich_sites(spark: SparkSession, base: str, store: str = "enriched-sites") -> DataFrame:
    """Every site with the time zone and country whose polygons contain it, written as the current version of
    ``store``."""
    configure_session(spark)
    folder = stores.new_folder(spark, store, "sites")
    sites = write_and_read(spatial.enrich_sites(site_source.read_sites(load(spark, base, "sites")),
                                                obs.zone_rings(spark, base)), folder)
    stores.commit(spark, store, {"sites": folder})
    return sites


def local_time_readings(spark: SparkSession, base: str) -> DataFrame:
    """Clean readings with site country, time zone and local clock time."""
    return obs.observations(spark, base)


# --------------------------------------------------------------------------
# the weather questions
# --------------------------------------------------------------------------

def _descriptions(spark: SparkSession, base: str, condition: str) -> DataFrame:
    """Description observations of one exact condition; the condition is
    tested on the raw scan so Parquet skips everything else."""
    return obs.observations(spark, base, [DESCRIPTION_FEED], F.col("value") == condition)


def daily_clear_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per city and local day, the clear-sky readings in daytime hours, for days with at least
    eight."""
    return analytics.daily_clear_counts(_descriptions(spark, base, analytics.CLEAR_SKY))


def clear_sky_cities(spark: SparkSession, base: str) -> DataFrame:
    """Clear-sky cities per year, written as text lines and returned."""
    q1 = analytics.clear_sky_cities(_descriptions(spark, base, analytics.CLEAR_SKY))
    q1 = write_and_read(q1, scratch_path(spark, "clear-sky-cities"))
    results.query1_lines(q1).write.text(scratch_path(spark, "query1"))
    return q1


def city_mean_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Per country, city and UTC year, the number and mean of clean temperature readings."""
    return analytics.city_mean_temperature(obs.observations(spark, base, ["temperature"]))


def _monthly_stats(spark: SparkSession, base: str) -> DataFrame:
    return analytics.monthly_stats(obs.observations(spark, base, MEASURES))


def country_monthly_stats(spark: SparkSession, base: str) -> DataFrame:
    """Monthly statistics, also written as one text output per measure."""
    q2 = write_and_read(_monthly_stats(spark, base), scratch_path(spark, "monthly-stats"))
    results.query2_lines(q2).write.partitionBy("measure").text(scratch_path(spark, "query2"))
    return q2


def monthly_stats_wide(spark: SparkSession, base: str) -> DataFrame:
    """Monthly statistics of the three measures side by side, one row per country and month."""
    return analytics.monthly_stats_wide(_monthly_stats(spark, base))


def _midday_temperatures(spark: SparkSession, base: str) -> DataFrame:
    return obs.observations(spark, base, ["temperature"])


def seasonal_gap_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Every city ranked within its country and year by hot-minus-cold midday temperature gap."""
    return analytics.seasonal_gap_ranking(_midday_temperatures(spark, base))


def _leaders(spark: SparkSession, base: str, year: int = 2017, previous: int = 2016) -> DataFrame:
    # only the two compared years are ranked; times begin with the year, so
    # the scan can skip most of the others
    written = F.col("datetime")
    local = obs.observations(spark, base, ["temperature"], (written >= str(min(year, previous)))
                             & (written < str(max(year, previous) + 1)))
    local = local.where(F.year("ts").isin(year, previous))
    return analytics.seasonal_gap_leaders(analytics.seasonal_gap_ranking(local), year, previous)


def seasonal_gap_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Seasonal gap leaders, also written as text lines."""
    q3 = write_and_read(_leaders(spark, base), scratch_path(spark, "seasonal-gap-leaders"))
    results.query3_lines(q3).write.text(scratch_path(spark, "query3"))
    return q3


# --------------------------------------------------------------------------
# boundaries and spatial joins
# --------------------------------------------------------------------------

def read_zones(spark: SparkSession, base: str) -> DataFrame:
    """The boundary features as one row per polygon ring, closing vertex dropped."""
    return obs.zone_rings(spark, base)


def zone_geometry(spark: SparkSession, base: str) -> DataFrame:
    """The outline and holes of every time-zone polygon as coordinate lists."""
    return spatial.zone_geometry(obs.zone_rings(spark, base))


def polygon_profile(spark: SparkSession, base: str) -> DataFrame:
    """Bounding box, vertex count and holes of every boundary polygon."""
    return spatial.polygon_profile(obs.zone_rings(spark, base))


def grid_points(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-point coordinates and lookup-grid cell of every site."""
    return spatial.grid_points(obs.sites(spark, base))


def join_containing_zone(spark: SparkSession, base: str) -> DataFrame:
    """Each site's time zone by exact containment in the zone polygons, or null."""
    return spatial.join_containing_zone(obs.sites(spark, base), obs.zone_rings(spark, base))


def zone_release_changes(spark: SparkSession, base: str) -> DataFrame:
    """Sites whose time zone changes with the later release of the zone polygons, with how many of their
    readings exist and how many get another local time."""
    configure_session(spark)
    site_rows = obs.sites(spark, base)
    site_rows = site_rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    old, new = (write_and_read(spatial.join_containing_zone(site_rows, rings), scratch_path(spark, "site-zones"))
                for rings in (obs.zone_rings(spark, base), obs.released_zone_rings(spark, base)))
    return enrich.zone_release_changes(obs.clean(spark, base), old, new)


def assign_country(spark: SparkSession, base: str) -> DataFrame:
    """Each site's country by containment in the country polygons, or null."""
    return spatial.assign_country(obs.sites(spark, base), obs.zone_rings(spark, base))


def _cells(spark: SparkSession, base: str) -> DataFrame:
    """The polygon cell cover, stored by content: several joins read it."""
    return obs.polygon_cell_cover(spark, base)


def polygon_cells(spark: SparkSession, base: str) -> DataFrame:
    """The lookup-grid cells each boundary polygon may touch."""
    return spatial.polygon_cells(obs.zone_rings(spark, base))


def cell_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Each grid cell's candidate zone polygons in lookup order, with one-zone and fallback marks."""
    return spatial.cell_candidates(_cells(spark, base))


def grid_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Histograms of polygons and of distinct zones per grid cell, empty cells included."""
    return spatial.grid_occupancy(_cells(spark, base))


def join_likely_zone(spark: SparkSession, base: str) -> DataFrame:
    """Fast zone lookup for sites: one-zone cells answer without geometry, the last candidate zone
    wins untested."""
    rings = obs.zone_rings(spark, base)
    cand = spatial.cell_candidates(_cells(spark, base))
    return spatial.join_likely_zone(obs.sites(spark, base), rings, cand)


def zone_distances(spark: SparkSession, base: str) -> DataFrame:
    """Kilometres from each site to every zone polygon within one degree of grid cells."""
    return spatial.zone_distances(obs.sites(spark, base), obs.zone_rings(spark, base),
                                  _cells(spark, base))


def join_nearest_zone(spark: SparkSession, base: str) -> DataFrame:
    """For sites outside every zone polygon, the closest nearby zone, or null."""
    return spatial.join_nearest_zone(obs.sites(spark, base), obs.zone_rings(spark, base),
                                     _cells(spark, base))



# --------------------------------------------------------------------------
# sheets and message blocks
# --------------------------------------------------------------------------

def read_wide_csv(spark: SparkSession, base: str) -> DataFrame:
    """The well-formed data lines of every wide sheet, split into fields."""
    return sheets.read_wide_csv(load(spark, base, "sheet_lines"))


def malformed_sheet_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write the dropped sheet lines to a quarantine table, return it."""
    bad = sheets.malformed_sheet_lines(load(spark, base, "sheet_lines"))
    return write_and_read(bad, scratch_path(spark, "malformed_sheet_lines"))


def sheet_cells(spark: SparkSession, base: str) -> DataFrame:
    """The wide sheets reshaped into one raw cell per timestamp and city."""
    return sheets.sheet_cells(load(spark, base, "sheet_lines"))


def read_message_blocks(spark: SparkSession, base: str) -> DataFrame:
    """The message-queue records of the sheets as one raw cell per timestamp and city."""
    return messages.read_message_blocks(load(spark, base, "feed_messages"))


def read_wide_parquet(spark: SparkSession, base: str) -> DataFrame:
    """Each sheet written as a wide Parquet table with underscored city columns and read back as
    cells."""
    return sheets.read_wide_parquet(load(spark, base, "sheet_lines"),
                                    scratch_path(spark, "wide_parquet"))


def land_sheets_csv(spark: SparkSession, base: str, store: str = "landed-sheets") -> DataFrame:
    """Land every sheet as a CSV file, return the landed lines read back.

    The files become the current version of ``store``, in place of those that an earlier run landed.
    """
    folder = stores.new_folder(spark, store, "sheets")
    files.write_sheet_files(load(spark, base, "sheet_lines"), folder)
    stores.commit(spark, store, {"sheets": folder})
    return files.read_sheet_files(spark, folder)


def convert_sheets_to_parquet(spark: SparkSession, base: str, store: str = "sheet-observations") -> DataFrame:
    """The sheets' raw cells written as a Parquet table partitioned by feed, malformed lines
    quarantined.  Both become the current version of ``store``, in place of an earlier conversion."""
    folders = {part: stores.new_folder(spark, store, part) for part in ("cells", "malformed")}
    cells = sheets.convert_sheets_to_parquet(load(spark, base, "sheet_lines"), folders["cells"], folders["malformed"])
    stores.commit(spark, store, folders)
    return cells


def publish_message_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Publish every sheet as blocks of lines, one topic per sheet; the
    records are written in the message-queue layout and returned."""
    records = messages.publish_message_blocks(load(spark, base, "sheet_lines"))
    return write_and_read(records, scratch_path(spark, "published_blocks"),
                          partition_by=["topic"]).select("topic", "seq", "value")


def formats_agree(spark: SparkSession, base: str) -> DataFrame:
    """Cells whose counts differ between a sheet and its message topic."""
    s = sheets.sheet_cells(load(spark, base, "sheet_lines"))
    m = messages.read_message_blocks(load(spark, base, "feed_messages"))
    return messages.formats_agree(s, m)


def load_observations(spark: SparkSession, base: str) -> DataFrame:
    """Observations of every feed from each of the three source formats."""
    site_table = obs.enriched_sites(spark, base)
    parts = [obs.source_observations(spark, base, s, site_table=site_table) for s in obs.SOURCES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def clear_sky_cities_from_sheets(spark: SparkSession, base: str) -> DataFrame:
    """The clear-sky city lists computed from the wide sheets instead of the reading feed."""
    local = obs.source_observations(spark, base, "sheets", [DESCRIPTION_FEED])
    return analytics.clear_sky_cities(local)


def country_monthly_stats_from_messages(spark: SparkSession, base: str) -> DataFrame:
    """The monthly country statistics computed from the message-queue records."""
    return analytics.monthly_stats(obs.source_observations(spark, base, "messages", MEASURES))


def seasonal_gap_leaders_from_sheets(spark: SparkSession, base: str) -> DataFrame:
    """The seasonal-gap leaders computed from the wide temperature sheets."""
    local = obs.source_observations(spark, base, "sheets", ["temperature"])
    return analytics.seasonal_gap_leaders(analytics.seasonal_gap_ranking(local))


# --------------------------------------------------------------------------
# clustering
# --------------------------------------------------------------------------

def _fitted(spark: SparkSession, base: str):
    site_rows = obs.sites(spark, base)
    return site_rows, clustering.fit_site_clusters(site_rows)


def fit_site_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The fitted centres with their sizes and within-cluster cost."""
    site_rows, model = _fitted(spark, base)
    centres = clustering.model_centres(spark, model)
    assigned = clustering.assign_site_clusters(site_rows, centres)
    sizes = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("sites"), F.sum(F.col("distance") * F.col("distance")).alias("cost"))
    return centres.join(sizes, "cluster", "left").orderBy("cluster")


def assign_site_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Each site with usable coordinates assigned to its nearest fitted cluster centre."""
    site_rows, model = _fitted(spark, base)
    return clustering.assign_site_clusters(site_rows, clustering.model_centres(spark, model))


def site_cluster_cost(spark: SparkSession, base: str) -> DataFrame:
    """The number of clustered sites and their within-cluster sum of squared distances."""
    return clustering.site_cluster_cost(assign_site_clusters(spark, base))


def reload_cluster_model(spark: SparkSession, base: str, store: str = "site-clusters") -> DataFrame:
    """Save the fitted model as the current version of ``store``, load it back and assign the sites with it."""
    site_rows, model = _fitted(spark, base)
    folder = stores.new_folder(spark, store, "model")
    reloaded = model and clustering.save_and_reload(model, folder)
    stores.commit(spark, store, {"model": folder} if model else {})
    assigned = clustering.assign_site_clusters(site_rows, clustering.model_centres(spark, reloaded))
    return assigned.select("city", "cluster")


def reading_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per feed, city and UTC month: clean readings, distinct hours and days
    observed, and rejected records, to watch how well each station reports."""
    configure_session(spark)
    return cleaning.reading_coverage(load(spark, base, "readings"))
