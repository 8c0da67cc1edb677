"""Tests for shuffle counts and partition sizing on large tables when lookup tables are not broadcast."""

import json
import re

import pytest

from rimecast.jobs import JOBS
from rimecast.operators import lookup
from rimecast.plans.ingest import landed_sensor_pulls
from rimecast.sources.outputs import open_history
from rimecast.sources.partitioned import PartitionedTable
from tests.support import (
    assert_same_rows,
    day,
    get_physical_plan,
    to_sorted_rows,
    make_sensor_catalog,
    make_site,
    run_reference_sql,
    utc,
    write_tables,
)


@pytest.fixture(autouse=True)
def as_if_large(set_option, monkeypatch):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        lookup.SharedPath,
        "size",
        lambda path: 1 + path._spark.sparkContext.defaultParallelism,
    )
    monkeypatch.setattr(lookup, "_FILE_BYTES_PER_TASK", 1)


def get_shuffle_keys(df, origin: str = "") -> list[str]:
    """Return the hash partitioning keys of each shuffle in the plan, optionally filtered by shuffle origin."""
    matches = re.findall(
        rf"Exchange hashpartitioning\((.*), \d+\), {origin}", get_physical_plan(df)
    )
    return sorted(re.sub(r"#\d+L?", "", keys) for keys in matches)


def test_skew_report_avoids_extra_shuffles_for_merges_and_joins(spark, awkward_dir):
    result_df = JOBS["serving_feature_skew"](spark, awkward_dir)
    keys = get_shuffle_keys(result_df)
    assert not {
        "site_id, ts",
        "ts, site_id, sensor",
        "site_id, sensor, quarter",
        "site_id, local_day",
    } & set(keys)
    assert keys.count("site_id, quarter") == 2
    assert_same_rows(result_df, run_reference_sql("serving_feature_skew", awkward_dir))


def test_new_history_lists_series_without_shuffling_readings(
    spark, awkward_dir, tmp_path, monkeypatch
):
    series_writes, history_writes = [], []
    monkeypatch.setattr(
        PartitionedTable, "overwrite", lambda _, df: series_writes.append(df)
    )
    monkeypatch.setattr(
        PartitionedTable, "create_if_missing", lambda _, df: history_writes.append(df)
    )
    open_history(spark, awkward_dir, str(tmp_path))
    assert "salt" not in get_physical_plan(series_writes[0])
    assert_same_rows(
        series_writes[0], history_writes[0].select("site_id", "sensor").distinct()
    )


def test_run_input_selection_and_aggregation_share_partitioning(spark, awkward_dir):
    result_df = JOBS["run_feature_rows"](spark, awkward_dir)
    assert [keys for keys in get_shuffle_keys(result_df) if "run_date" in keys] == [
        "site_id, run_date, sensor"
    ]
    assert get_shuffle_keys(result_df, "REPARTITION").count("site_id") == 2
    assert_same_rows(result_df, run_reference_sql("run_feature_rows", awkward_dir))


def test_hourly_fill_and_join_shuffles_are_sized_by_input_bytes(spark, awkward_dir):
    result_df = JOBS["hourly_outer_align"](spark, awkward_dir)
    assert get_shuffle_keys(result_df, "REPARTITION_BY_NUM") == [
        "site_id",
        *["site_id, hour_ts"] * 4,
    ]
    implicit_shuffle_keys = get_shuffle_keys(result_df, "ENSURE_REQUIREMENTS")
    assert not [
        keys
        for keys in implicit_shuffle_keys
        if "hour_ts" in keys or keys == "site_id, sensor"
    ]
    assert_same_rows(result_df, run_reference_sql("hourly_outer_align", awkward_dir))


def test_switch_labels_do_not_shuffle_raw_readings_from_other_sensors(
    spark, awkward_dir
):
    result_df = JOBS["switch_labels"](spark, awkward_dir)
    scans = [
        fragment
        for fragment in get_physical_plan(result_df).split("Exchange ")
        if re.search(r"FileScan.*\breading#", fragment)
    ]
    assert ["= freezing" in scan or "partial_max(ts" in scan for scan in scans] == [
        True,
        True,
    ]
    assert_same_rows(result_df, run_reference_sql("switch_labels", awkward_dir))


def test_hub_records_are_decoded_without_shuffling_last_updated(spark, tmp_path):
    # Synthetic hub response for this test.
    last_changed = "2025-01-01T10:00:00+00:00"
    last_updated = "2025-01-01T10:05:00+00:00"
    record = {
        "entity_id": "sensor.t",
        "state": "19.5",
        "last_changed": last_changed,
        "last_updated": last_updated,
    }
    payload_row = (
        1,
        1,
        "sensor.t",
        day("2025-01-02"),
        utc("2025-01-02T01:00"),
        200,
        json.dumps([[record]]),
    )
    data_dir = write_tables(
        tmp_path,
        sites=[make_site(1)],
        sensors=make_sensor_catalog(1),
        sensor_payloads=[payload_row, payload_row],
    )
    decoded_df = landed_sensor_pulls(spark, data_dir).selectExpr(
        "sensor", "unix_seconds(ts)", "reading", "n_landed"
    )
    assert "last_updated" not in get_physical_plan(decoded_df)
    assert to_sorted_rows(decoded_df) == [
        ("temperature", utc("2025-01-01T10:00").timestamp(), 19.5, 2)
    ]
    assert to_sorted_rows(
        JOBS["sensor_state_scan"](spark, data_dir), "last_updated"
    ) == [(last_updated,)]
