"""Laws tying the source formats and the stored tables together."""

from __future__ import annotations

from compare import assert_same, spark_rows
from conftest import data_dir
from stratus.plans import incremental, jobs
from stratus.plans import observations as obs
from stratus.sources.tables import load

BASE = data_dir("sf0.01")


def test_landed_files_hold_the_lines_unchanged(spark):
    assert_same(spark_rows(jobs.land_sheets_csv(spark, BASE)),
                spark_rows(load(spark, BASE, "sheet_lines").select("sheet", "line_no", "text")))


def test_readings_source_equals_local_time_readings(spark):
    ours = obs.source_observations(spark, BASE, "readings").drop("source")
    ref = jobs.local_time_readings(spark, BASE).drop("reading_id")
    assert_same(spark_rows(ours), spark_rows(ref.select(*ours.columns)))


def test_deduped_table_is_idempotent(spark):
    once = jobs.dedupe_readings(spark, BASE)
    from stratus.sources.readings import dedupe_readings
    assert once.count() == once.select("reading_id").distinct().count()
    assert_same(spark_rows(dedupe_readings(once)), spark_rows(once))


def test_incremental_statistics_equal_a_full_recompute(spark):
    assert_same(spark_rows(incremental.incremental_monthly_stats(spark, BASE)),
                spark_rows(jobs.country_monthly_stats(spark, BASE)))


def test_rejects_and_clean_readings_split_the_ids(spark):
    clean = jobs.clean_readings(spark, BASE).select("reading_id")
    rej = jobs.reading_rejects(spark, BASE).select("reading_id")
    ids = load(spark, BASE, "readings").select("reading_id").distinct()
    assert clean.join(rej, "reading_id").count() == 0
    assert_same(spark_rows(clean.unionByName(rej)), spark_rows(ids))
