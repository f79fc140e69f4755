"""Mergeable monthly statistics.

Monthly statistics are kept as sufficient statistics per group: count,
mean, sum of squared deviations (``m2``), min and max.  Two partial results
for the same group combine exactly (Chan's parallel update), so statistics
can be maintained batch by batch and only the groups a batch touches are
recomputed.

The same statistics kept per city and apart for midday answer both the monthly
question and the seasonal one, so that the readings are read once for both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators import analytics
from stratus.operators.analytics import COLD_MONTHS, HOT_MONTHS, MIDDAY_HOURS, STATS_COLUMNS
from stratus.operators.cleaning import MEASURES

GROUP = ["measure", "country", "year", "month"]
PARTIAL = GROUP + ["n", "mean", "m2", "min", "max"]


def partial_stats(local: DataFrame) -> DataFrame:
    """Sufficient statistics per measure, country and UTC month."""
    return _partial(local)


def city_partial_stats(local: DataFrame, hours: tuple[int, int] = MIDDAY_HOURS) -> DataFrame:
    """Sufficient statistics per measure, country, city and UTC month, apart for ``midday`` and other local hours."""
    return _partial(local, "city", F.hour("local_ts").between(*hours).alias("midday"))


def _partial(local: DataFrame, *finer: Column | str) -> DataFrame:
    m = local.where(F.col("feed").isin(*MEASURES) & F.col("country").isNotNull())
    return (m.groupBy(F.col("feed").alias("measure"), "country",
                      F.year("ts").alias("year"), F.month("ts").alias("month"), *finer)
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                 (F.var_pop("value") * F.count(F.lit(1))).alias("m2"),
                 F.min("value").alias("min"), F.max("value").alias("max")))


def merge(partials: DataFrame) -> DataFrame:
    """One row per ``GROUP`` from all finer partial statistics of it.

    Deviations are taken from the mean of the whole group, and means from the least of them, so equal readings
    have a deviation of exactly 0.
    """
    group = Window.partitionBy(*GROUP)
    off = F.sum(F.col("n") * (F.col("mean") - F.col("least"))).over(group) / F.sum("n").over(group)
    return (partials.withColumn("least", F.min("mean").over(group)).withColumn("whole", F.col("least") + off)
            .groupBy(*GROUP)
            .agg(F.sum("n").alias("n"), F.first("whole").alias("mean"),
                 F.sum(F.col("m2") + F.col("n") * F.pow(F.col("mean") - F.col("whole"), 2)).alias("m2"),
                 F.min("min").alias("min"), F.max("max").alias("max")))


def published_stats(local: DataFrame) -> DataFrame:
    """Sufficient statistics of the readings that became public together: ``GROUP`` and ``published``, the first day
    of the month after ``received_at``."""
    month_end = F.add_months(F.trunc("received_at", "month"), 1).alias("published")
    return _partial(local, month_end).select(*GROUP, "published", *PARTIAL[4:])


def running_stats(stored: DataFrame, published: DataFrame) -> DataFrame:
    """Statistics of each group over everything published so far, for every publication that adds to it.

    ``stored`` holds the statistics up to the publications before, one row per group, also with ``published``.
    Only groups that ``published`` adds to are returned.  ``previous_mean`` is the mean before the
    publication.  Deviations are summed from a group's first mean, so large values lose no digits.
    """
    added = published.select(*GROUP).distinct()
    steps = (stored.join(added, GROUP, "left_semi").withColumn("new", F.lit(False))
             .unionByName(published.withColumn("new", F.lit(True))))
    group = Window.partitionBy(*GROUP).orderBy("new", "published")
    n, off = F.sum("n").over(group), F.sum(F.col("n") * F.col("off")).over(group)
    summed = steps.withColumn("first", F.first("mean").over(group)).withColumn("off", F.col("mean") - F.col("first"))
    running = summed.select(
        *GROUP, "published", "new", n.alias("n"), (F.col("first") + off / n).alias("mean"),
        (F.sum(F.col("m2") + F.col("n") * F.col("off") * F.col("off")).over(group) - off * off / n).alias("m2"),
        F.min("min").over(group).alias("min"), F.max("max").over(group).alias("max"))
    return running.withColumn("previous_mean", F.lag("mean").over(group)).where("new").drop("new")


def seasonal_gap_ranking(partials: DataFrame, hot: Sequence[int] = HOT_MONTHS,
                         cold: Sequence[int] = COLD_MONTHS) -> DataFrame:
    """The ranking of ``analytics.seasonal_gap_ranking`` from the statistics of ``city_partial_stats``."""
    def mean(months: Sequence[int]) -> Column:
        n = F.when(F.col("month").isin(*months), F.col("n"))
        return F.sum(n * F.col("mean")) / F.sum(n)

    midday = partials.where(F.col("midday") & (F.col("measure") == "temperature"))
    return analytics.rank_gaps(analytics.with_gap(midday.groupBy("year", "country", "city").agg(
        mean(hot).alias("hot_mean"), mean(cold).alias("cold_mean"))))


def finish(partial: DataFrame) -> DataFrame:
    """Mean, population deviation, min and max from sufficient statistics."""
    return partial.select(*GROUP, "mean", F.sqrt(F.greatest(F.col("m2") / F.col("n"), F.lit(0.0))).alias("stddev"),
                          "min", "max").select(*STATS_COLUMNS)
