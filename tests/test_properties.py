"""Properties tying operators together on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from conftest import data_dir
from stratus.operators import spatial
from stratus.plans import jobs
from stratus.plans import observations as obs

BASE = data_dir("sf0.01")


def test_fast_zone_lookup_agrees_with_exact_containment(spark):
    exact = jobs.join_containing_zone(spark, BASE).withColumnRenamed("timezone", "exact")
    fast = jobs.join_likely_zone(spark, BASE).withColumnRenamed("timezone", "fast")
    both = exact.join(fast, "city").where(F.col("exact").isNotNull()).collect()
    assert both and all(r["exact"] == r["fast"] for r in both)


def test_edge_distance_never_exceeds_vertex_distance(spark):
    sites = obs.sites(spark, BASE)
    rings = obs.zone_rings(spark, BASE)
    cells = obs.polygon_cell_cover(spark, BASE)
    keys = ["city", "feature_id", "polygon_id"]
    v = spatial.zone_distances(sites, rings, cells, exact=False).withColumnRenamed("km", "vertex_km")
    e = spatial.zone_distances(sites, rings, cells, exact=True).withColumnRenamed("km", "edge_km")
    rows = v.join(e, keys).collect()
    assert rows and all(r["edge_km"] <= r["vertex_km"] + 1e-9 for r in rows)


def test_leaders_are_the_top_of_the_full_ranking(spark):
    ranking = jobs.seasonal_gap_ranking(spark, BASE)
    leaders = jobs.seasonal_gap_leaders(spark, BASE)
    top = ranking.where((F.col("year") == 2017) & (F.col("position") <= 3)).select("country", "city", "position")
    assert leaders.select("country", "city", "position").exceptAll(top).count() == 0
    prev = ranking.where(F.col("year") == 2016).select(
        "country", "city", F.col("position").alias("previous_position"))
    assert leaders.select("country", "city", "previous_position").exceptAll(prev).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(jobs.country_monthly_stats(spark, BASE))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(jobs.country_monthly_stats(spark, BASE))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same(one, many)
