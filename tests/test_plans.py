"""Plan shapes: pushed-down scans, broadcast site joins, no cartesian products."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from stratus.plans import observations as obs
from stratus.operators import analytics, spatial
from stratus.sources import readings
from stratus.sources.tables import load

BASE = data_dir("sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clear_sky_filters_reach_the_parquet_scan(spark):
    local = obs.observations(spark, BASE, ["weather_description"], F.col("value") == "sky is clear")
    plan = _plan(analytics.clear_sky_cities(local))
    assert "EqualTo(value,sky is clear)" in plan
    assert "EqualTo(feed,weather_description)" in plan


def test_sites_are_broadcast_to_the_readings(spark):
    plan = _plan(analytics.monthly_stats(obs.observations(spark, BASE)))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_spatial_join_has_no_cartesian_product(spark):
    plan = _plan(spatial.enrich_sites(obs.sites(spark, BASE), obs.zone_rings(spark, BASE)))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_monthly_stats_aggregate_partially_before_the_shuffle(spark):
    plan = _plan(analytics.monthly_stats(obs.observations(spark, BASE)))
    assert plan.count("HashAggregate") >= 2


def test_more_readings_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(readings, "ROWS_PER_TASK", 1000)
    feed = load(spark, BASE, "readings")
    assert f"{feed.count() // 1000 + 1}), REPARTITION_BY_NUM" in _plan(readings.dedupe_readings(feed))


def test_state_stores_share_a_bounded_memory(spark):
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage") == "true"
