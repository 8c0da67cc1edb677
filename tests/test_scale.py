"""Tests for the properties that let jobs scale to large and skewed tables."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from rimecast.jobs import JOBS
from rimecast.ml.examples import sum_over_batches
from rimecast.operators import lookup
from rimecast.operators.features import compute_daily_statistics
from rimecast.operators.lookup import fits_broadcast, with_site_timezone
from rimecast.operators.readings import usable_readings
from rimecast.sources.tables import SCHEMAS, read_table, create_small_dataframe
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    make_site,
    run_reference_sql,
    utc,
)


def test_feature_table_plan_has_two_shuffles_and_no_python_udfs(spark, awkward_dir):
    plan = get_physical_plan(JOBS["feature_table_build"](spark, awkward_dir))
    assert len(re.findall(r"\bExchange ", plan)) == 2
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "n_sources"),
    [
        ("sensor_state_scan", 1),
        ("run_feature_rows", 2),
        ("select_best_model", 1),
        ("rank_importances", 1),
    ],
)
def test_json_is_parsed_once(spark, awkward_dir, name, n_sources):
    optimized_plan = (
        JOBS[name](spark, awkward_dir)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert optimized_plan.count("from_json(") == n_sources


def get_pre_shuffle_plans(df, scanned_column: str) -> list[str]:
    """Return the plan fragment between each scan of the column and the next exchange."""
    fragments = re.split(r"\bExchange ", get_physical_plan(df))
    return [
        fragment
        for fragment in fragments
        if re.search(rf"FileScan.*\b{scanned_column}#", fragment)
    ]


def test_raw_readings_and_payloads_are_not_shuffled_with_broadcast_disabled(
    spark, awkward_dir, set_option
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    (readings_plan,) = get_pre_shuffle_plans(
        JOBS["feature_table_build"](spark, awkward_dir), "reading"
    )
    assert "partial_sum(reading_sum" in readings_plan
    hub_plan, weather_plan = get_pre_shuffle_plans(
        JOBS["run_feature_rows"](spark, awkward_dir), "payload"
    )
    assert all(
        "partial_first(body" in plan and "first(payload" not in plan
        for plan in (hub_plan, weather_plan)
    )


def test_hourly_rows_are_aggregated_after_final_shuffle_sized_by_input_bytes(
    spark, awkward_dir, set_option, monkeypatch
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    n_tasks = spark.sparkContext.defaultParallelism + 9
    n_bytes = sum(
        Path(awkward_dir, f"{name}.parquet").stat().st_size
        for name in ("readings", "weather_hours")
    )
    monkeypatch.setattr(lookup, "_FILE_BYTES_PER_TASK", n_bytes / (n_tasks - 0.5))
    result_df = JOBS["feature_table_build"](spark, awkward_dir)
    _, shuffle_plan = re.split(r"\bExchange ", get_physical_plan(result_df), maxsplit=1)
    assert re.match(rf"hashpartitioning\(site_id#\d+L, {n_tasks}\)", shuffle_plan)
    assert not re.search("partial_min|salt", shuffle_plan)
    assert_same_rows(result_df, run_reference_sql("feature_table_build", awkward_dir))


def test_refresh_does_not_shuffle_stored_rows_for_site_lookup(
    spark, awkward_dir, set_option
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = JOBS["feature_table_refresh"](spark, awkward_dir)
    scans = get_pre_shuffle_plans(result_df, "reading") + get_pre_shuffle_plans(
        result_df, "temp_ext"
    )
    assert ["salt" in scan.splitlines()[0] for scan in scans] == [False] * 2
    assert_same_rows(result_df, run_reference_sql("feature_table_refresh", awkward_dir))


def test_read_table_does_not_modify_session_config(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_table(session, awkward_dir, "sites")
    assert session.conf.getAll == original_conf


def test_lookup_table_is_broadcast_only_if_size_is_known_and_within_threshold(
    spark, awkward_dir, set_option
):
    sites_df = read_table(spark, awkward_dir, "sites")
    assert fits_broadcast(sites_df)
    assert not fits_broadcast(spark.range(1))
    set_option("spark.sql.autoBroadcastJoinThreshold", "100")
    assert not fits_broadcast(sites_df)


@pytest.mark.parametrize(
    "name",
    [
        "sensor_pull_audit",
        "weather_pull_audit",
        "hourly_outer_align",
        "saved_model_scores",
        "interval_resample",
    ],
)
def test_results_match_reference_with_broadcast_disabled(
    spark, awkward_dir, set_option, name
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = JOBS[name](spark, awkward_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_same_rows(result_df, run_reference_sql(name, awkward_dir))


def test_skewed_join_key_is_spread_across_partitions(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    readings_df = spark.range(16_000).select(
        F.lit(1).alias("site_id"), F.timestamp_seconds("id").alias("ts")
    )
    joined_df = with_site_timezone(
        readings_df, create_small_dataframe(spark, [make_site(1)], SCHEMAS["sites"])
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 16_000
    assert max(partition_sizes) < 16_000 / 3


def test_duplicate_hours_are_weighted_without_join_explosion(spark):
    n_copies, start = 200_000, utc("2025-01-10T10:00")
    sites_df = create_small_dataframe(spark, [make_site(1)], SCHEMAS["sites"])
    readings_df = usable_readings(
        create_small_dataframe(
            spark, [(1, "temperature", start, 20.0)], SCHEMAS["readings"]
        ),
        sites_df,
    )
    weather_df = spark.range(2 * n_copies).selectExpr(
        "1L AS site_id",
        "'historical' AS kind",
        f"timestamp_seconds({start.timestamp():.0f} + id % 2 * 86400) AS ts",
        *(
            f"double(id % 4) AS {measure}"
            for measure in ("temp_ext", "humid_ext", "sunshine_duration")
        ),
    )
    daily_df = compute_daily_statistics(readings_df, weather_df, sites_df).select(
        "n_hours", "external_temp_mean", "forecast_temp_mean"
    )
    assert to_sorted_rows(daily_df) == [(n_copies**2, 1.0, 2.0)]


def test_multistage_sum_across_many_partitions(spark):
    df = spark.range(1000, numPartitions=40)
    total = sum_over_batches(
        df, lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()]), 2
    )
    assert total.tolist() == [1000, 499_500]
