"""Aggregates, rankings and the three weather questions.

Every aggregate here is a hash aggregate whose partial step runs map-side,
so a station that sends a large share of all readings is reduced inside its
input tasks before anything is shuffled.  Windows only ever run over
city-level results (one row per city and year), never over raw readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.cleaning import DESCRIPTION_FEED, MEASURES

CLEAR_SKY = "sky is clear"
SPRING = (3, 4, 5)
DAYTIME_HOURS = (8, 18)
MIDDAY_HOURS = (12, 15)
HOT_MONTHS = (6, 7, 8, 9)
COLD_MONTHS = (1, 2, 3, 4)
# Gaps are rounded to this many decimals before ranking, so that sums
# accumulated in a different order do not reorder equal gaps.
GAP_DECIMALS = 9

STATS_COLUMNS = ["measure", "country", "year", "month", "mean", "stddev", "min", "max"]


# --------------------------------------------------------------------------
# clear-sky cities
# --------------------------------------------------------------------------

def daily_clear_counts(local: DataFrame, condition: str = CLEAR_SKY,
                       hours: tuple[int, int] = DAYTIME_HOURS, min_readings: int = 8,
                       months: Sequence[int] | None = None) -> DataFrame:
    """Per city and local date, the readings of ``condition`` in local
    ``hours`` (both ends inclusive), keeping days with ``min_readings``.

    Readings are counted, not distinct hours.  ``months`` optionally keeps
    only local dates in those months, which lets a caller prune early.
    """
    d = local.where((F.col("feed") == DESCRIPTION_FEED)
                    & (F.col("description") == condition)
                    & F.hour("local_ts").between(hours[0], hours[1]))
    if months is not None:
        d = d.where(F.month("local_ts").isin(*months))
    return (d.groupBy("city", F.to_date("local_ts").alias("local_date"))
            .agg(F.count(F.lit(1)).alias("clear_readings"))
            .where(F.col("clear_readings") >= min_readings))


def qualifying_months(days: DataFrame, months: Sequence[int] = SPRING,
                      min_days: int = 15) -> DataFrame:
    """City, year and month with at least ``min_days`` qualifying days."""
    return (days.where(F.month("local_date").isin(*months))
            .groupBy("city", F.year("local_date").alias("year"),
                     F.month("local_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"))
            .where(F.col("days") >= min_days))


def qualifying_years(months_df: DataFrame, required: Sequence[int] = SPRING) -> DataFrame:
    """City-years in which every required month qualifies."""
    need = len(set(required))
    return (months_df.where(F.col("month").isin(*required))
            .groupBy("city", "year")
            .agg(F.count_distinct("month").alias("n"))
            .where(F.col("n") == need).select("city", "year"))


def cities_per_year(years: DataFrame) -> DataFrame:
    """One row per year: its cities, distinct and sorted by code point."""
    return (years.groupBy(F.col("year").cast("int").alias("year"))
            .agg(F.sort_array(F.collect_set("city")).alias("cities")))


def clear_sky_cities(local: DataFrame, condition: str = CLEAR_SKY,
                     months: Sequence[int] = SPRING,
                     hours: tuple[int, int] = DAYTIME_HOURS,
                     min_readings: int = 8, min_days: int = 15) -> DataFrame:
    """Per local year, the cities with ``min_days`` clear days in each month.

    Only the first aggregate sees reading-sized data; the later ones run on
    at most one row per city and day.
    """
    days = daily_clear_counts(local, condition, hours, min_readings, months)
    return cities_per_year(qualifying_years(qualifying_months(days, months, min_days), months))


# --------------------------------------------------------------------------
# monthly statistics
# --------------------------------------------------------------------------

def monthly_stats(local: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per measure, country and UTC month: mean, population deviation, min
    and max over every reading (a single reading has deviation 0)."""
    m = local.where(F.col("feed").isin(*measures) & F.col("country").isNotNull())
    return (m.groupBy(F.col("feed").alias("measure"), "country",
                      F.year("ts").alias("year"), F.month("ts").alias("month"))
            .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"),
                 F.min("value").alias("min"), F.max("value").alias("max"))
            .select(*STATS_COLUMNS))


def monthly_stats_wide(stats: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per country and month with every measure's statistics side by
    side; a measure without readings that month has nulls.

    A pivot with the measure list given up front, so Spark needs no extra
    pass to discover the values; keys come from every measure.
    """
    stat_columns = ("mean", "stddev", "min", "max")
    piv = (stats.groupBy("country", "year", "month").pivot("measure", list(measures))
           .agg(*[F.first(c).alias(c) for c in stat_columns]))
    return piv.select("country", "year", "month",
                      *[f"{m}_{c}" for m in measures for c in stat_columns])


def city_mean_temperature(local: DataFrame) -> DataFrame:
    """Per country, city and UTC year: reading count and mean temperature."""
    t = local.where((F.col("feed") == "temperature") & F.col("country").isNotNull())
    return (t.groupBy("country", "city", F.year("ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean_temperature")))


# --------------------------------------------------------------------------
# seasonal gaps
# --------------------------------------------------------------------------

def seasonal_gaps(local: DataFrame, hot: Sequence[int] = HOT_MONTHS,
                  cold: Sequence[int] = COLD_MONTHS,
                  hours: tuple[int, int] = MIDDAY_HOURS) -> DataFrame:
    """Per UTC year, country and city: hot and cold season mean of midday
    temperatures and their absolute gap.  Cities lacking a season that year
    have no row.

    Both season means come out of one conditional aggregate, so the
    readings are scanned and shuffled once, not once per season.
    """
    t = local.where((F.col("feed") == "temperature") & F.col("country").isNotNull()
                    & F.hour("local_ts").between(hours[0], hours[1]))
    month = F.month("ts")
    g = (t.where(month.isin(*hot, *cold))
         .groupBy(F.year("ts").alias("year"), "country", "city")
         .agg(F.avg(F.when(month.isin(*hot), F.col("value"))).alias("hot_mean"),
              F.avg(F.when(month.isin(*cold), F.col("value"))).alias("cold_mean")))
    return with_gap(g)


def with_gap(means: DataFrame) -> DataFrame:
    """``means`` with the absolute ``gap`` of ``hot_mean`` and ``cold_mean``, where both are known."""
    return (means.withColumn("gap", F.abs(F.col("hot_mean") - F.col("cold_mean")))
            .where(F.col("gap").isNotNull()))


def rank_within(df: DataFrame, group: Sequence[str], score: str = "gap",
                tie: str = "city", decimals: int = GAP_DECIMALS) -> DataFrame:
    """Number the rows of each group from 1 by rounded score, descending,
    ties by ``tie`` ascending; no two rows share a position."""
    w = Window.partitionBy(*group).orderBy(F.round(score, decimals).desc(), F.col(tie).asc())
    return df.withColumn("position", F.row_number().over(w))


def seasonal_gap_ranking(local: DataFrame, **kwargs) -> DataFrame:
    """Every city ranked within its country and year by seasonal gap."""
    return rank_gaps(seasonal_gaps(local, **kwargs))


def rank_gaps(gaps: DataFrame) -> DataFrame:
    """Rank the cities of ``seasonal_gaps`` within their country and year."""
    return (rank_within(gaps, ["year", "country"])
            .select(F.col("year").cast("int").alias("year"), "country", "city",
                    "hot_mean", "cold_mean", "gap", F.col("position").cast("int").alias("position")))


def seasonal_gap_leaders(ranking: DataFrame, year: int = 2017, previous: int = 2016,
                         k: int = 3) -> DataFrame:
    """The top ``k`` cities of ``year`` per country that also have a gap in
    ``previous``, with their position in the full ``previous`` ranking.

    A top city without a previous gap is dropped and nobody moves up.  Both
    years come out of one aggregate over the ranking, so that the readings
    are read once.
    """
    def of(when: int) -> Column:
        return F.max(F.when(F.col("year") == when, F.struct("gap", "position")))

    both = (ranking.where(F.col("year").isin(year, previous)).groupBy("country", "city")
            .agg(of(year).alias("now"), of(previous).alias("before")))
    return (both.where((F.col("now.position") <= k) & F.col("before").isNotNull())
            .select("country", "city", "now.gap", "now.position", F.col("before.gap").alias("previous_gap"),
                    F.col("before.position").alias("previous_position")))


# --------------------------------------------------------------------------
# hourly weather
# --------------------------------------------------------------------------

def hourly_weather(latest: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """The measures and the description side by side, per city and UTC hour with any reading.

    ``latest`` has one row per feed, city and instant.  A measure is its mean within the hour, the
    description the last one of the hour.
    """
    said = F.col("description").isNotNull()
    return (latest.groupBy("city", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"))
            .agg(*[F.avg(F.when(F.col("feed") == m, F.col("value"))).alias(m) for m in measures],
                 F.max(F.when(said, F.struct("ts", "description"))).alias("said"))
            .select("city", "hour", *measures, F.col("said.description").alias("description")))
