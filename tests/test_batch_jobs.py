"""Test the outputs written by the batch jobs, including after reruns."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rimecast.plans import ingest, prediction
from rimecast.sources.history_folders import list_history_files, read_data_lines
from rimecast.sources.outputs import (
    get_history_table,
    get_outbox_table,
    get_prediction_table,
)
from tests.fleet import CATALOGS, make_sensor_pull, make_weather_pull
from tests.support import DAY, assert_same_rows, day, to_sorted_rows, utc, write_tables

MONDAY = day("2025-01-13")
TUESDAY = MONDAY + DAY
EARLIER = utc("2025-01-02T12:00")


@pytest.fixture
def data(spark, tmp_path):
    """Write input tables where site 1 has history for all sensors, and site 2 has no history and one hub error response."""
    return write_tables(
        tmp_path / "in",
        **CATALOGS,
        readings=[
            (1, sensor, EARLIER, 1.0)
            for sensor in ("temperature", "humidity", "boiler")
        ],
        sensor_payloads=[
            *[make_sensor_pull(1, 1, MONDAY)] * 2,
            make_sensor_pull(2, 2, MONDAY),
            make_sensor_pull(3, 1, TUESDAY, "21"),
            (4, 2, "sensor.h", MONDAY, EARLIER, 502, "<html>"),
            make_sensor_pull(5, 2, MONDAY, "unavailable"),
        ],
        weather_payloads=[
            make_weather_pull(1, 1, MONDAY, 4.0),
            make_weather_pull(2, 2, MONDAY, 7.0),
            make_weather_pull(3, 1, TUESDAY, 6.0),
            (4, 1, "forecast", MONDAY, EARLIER, 200, '{"hourly":'),
        ],
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def count_quarantine_reasons(spark, output_dir, table_name):
    return dict(
        to_sorted_rows(
            spark.read.parquet(f"{output_dir}/quarantine/{table_name}")
            .groupBy("reason")
            .count()
        )
    )


def test_daily_runs_are_incremental_and_recover_from_failure(
    spark, data, out, monkeypatch
):
    def simulate_crash(*_):
        raise ConnectionError

    monday_result = prediction.daily_prediction_run(spark, data, out, MONDAY)
    assert to_sorted_rows(monday_result, "site_id", "verdict") == [
        (1, "Date: 2025-01-13 - FREEZING EXPECTED (Probability: 0.73)"),
        (2, "Date: 2025-01-13 - No freezing expected (Probability: 0.88)"),
    ]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(prediction, "store_messages", simulate_crash)
        prediction.daily_prediction_run(spark, data, out, TUESDAY)
    prediction.daily_prediction_run(spark, data, out, TUESDAY)

    predictions = get_prediction_table(spark, out).read()
    assert to_sorted_rows(predictions, "site_id", "target_date", "prediction") == [
        (1, MONDAY, 1),
        (1, TUESDAY, 0),
        (2, MONDAY, 0),
    ]
    pulled_readings = get_history_table(spark, out).read().where("origin = 'pulled'")
    assert to_sorted_rows(pulled_readings, "site_id", "local_day", "reading") == [
        (1, MONDAY - DAY, 20.0),
        (1, MONDAY, 21.0),
        (2, MONDAY - 2 * DAY, 20.0),
        (2, MONDAY - DAY, 20.0),
    ]
    messages = [
        json.loads(row[-1])
        for row in to_sorted_rows(get_outbox_table(spark, out).read())
    ]
    assert len(messages) == 6
    base_message = {"type": "call_service"}
    assert messages[-2:] == [
        base_message
        | {
            "id": 1,
            "domain": "input_boolean",
            "service": "turn_off",
            "target": {"entity_id": "input_boolean.p"},
        },
        base_message
        | {
            "id": 2,
            "domain": "input_number",
            "service": "set_value",
            "target": {"entity_id": "input_number.c"},
        }
        | {"service_data": {"value": 88.08}},
    ]
    assert count_quarantine_reasons(spark, out, "sensor_pulls") == {
        "failed": 1,
        "bad_state": 2,
    }
    assert count_quarantine_reasons(spark, out, "weather_pulls") == {"malformed": 1}


def test_predictions_messages_and_quarantine_are_retained_after_inputs_are_purged(
    spark, data, out, tmp_path
):
    prediction.daily_prediction_run(spark, data, out, MONDAY)
    # Later runs must not list or read old date partitions, so a corrupt file there should have no effect.
    corrupt_partition = Path(out, "history", f"local_day={EARLIER.date()}", "made=up")
    corrupt_partition.mkdir()
    (corrupt_partition / "garbage.parquet").write_text("garbage")
    next_data_dir = write_tables(
        tmp_path / "later",
        **CATALOGS,
        sensor_payloads=[
            make_sensor_pull(2, 2, MONDAY),
            make_sensor_pull(3, 1, TUESDAY, "21"),
        ],
        weather_payloads=[
            make_weather_pull(2, 2, MONDAY, 7.0),
            make_weather_pull(3, 1, TUESDAY, 6.0),
        ],
    )
    prediction.daily_prediction_run(spark, next_data_dir, out)
    expected_runs = [(1, MONDAY), (1, TUESDAY), (2, MONDAY)]
    assert (
        to_sorted_rows(
            get_prediction_table(spark, out).read(), "site_id", "target_date"
        )
        == expected_runs
    )
    assert to_sorted_rows(
        get_outbox_table(spark, out).read(), "site_id", "target_date"
    ) == sorted(expected_runs * 2)
    assert count_quarantine_reasons(spark, out, "sensor_pulls") == {
        "failed": 1,
        "bad_state": 2,
    }
    assert count_quarantine_reasons(spark, out, "weather_pulls") == {"malformed": 1}


def test_outbox_messages_are_deleted_when_prediction_is_retracted(
    spark, data, out, tmp_path
):
    assert len(to_sorted_rows(prediction.prediction_publish(spark, data, out))) == 6
    weather = [
        make_weather_pull(3, 1, TUESDAY, 6.0),
        make_weather_pull(9, 1, TUESDAY, None),
    ]
    pulls = {
        "sensor_payloads": [make_sensor_pull(3, 1, TUESDAY)],
        "weather_payloads": weather,
    }
    next_data_dir = write_tables(tmp_path / "later", **CATALOGS, **pulls)
    assert (
        to_sorted_rows(prediction.prediction_publish(spark, next_data_dir, out)) == []
    )
    assert (
        to_sorted_rows(get_outbox_table(spark, out).read(), "target_date")
        == [(MONDAY,)] * 4
    )


def test_all_requests_are_due_for_date_without_payloads(spark, data, out):
    actual = ingest.due_requests(spark, data, out, day("2026-03-01"))
    subjects = ["sensor.h", "sensor.t", "switch.b", "weather", "weather"]
    expected = [
        (site_id, subject, "missing") for site_id in (1, 2) for subject in subjects
    ]
    assert to_sorted_rows(actual, "site_id", "subject", "status") == expected
    for plan, n_requests in (
        (ingest.sensor_request_plan, 3),
        (ingest.weather_request_plan, 2),
    ):
        open_requests = (
            plan(spark, data, day("2026-03-01"))
            .where("must_retry")
            .groupBy("site_id")
            .count()
        )
        assert to_sorted_rows(open_requests) == [(1, n_requests), (2, n_requests)]
    monday_requests = ingest.due_requests(spark, data, out, MONDAY)
    assert dict(to_sorted_rows(monday_requests.groupBy("status").count())) == {
        "done": 4,
        "retry": 2,
        "missing": 4,
    }
    assert_same_rows(
        spark.read.parquet(f"{out}/open_requests"),
        monday_requests.where("status != 'done'"),
    )


def test_regular_history_files_use_spark_reader_and_hidden_files_yield_same_lines(
    spark, tmp_path
):
    # The sensor names and corrupt file contents are synthetic.
    regular, hidden = ["t", "a b+%41é", "[a]{b,c}*?#", "x=1/t"], [
        "_t",
        ".t",
        "a:b",
        "old/_t",
    ]
    root = tmp_path / "their [folders] 100%+"
    for sensor in regular + hidden:
        path = root / "1" / f"{sensor}_history.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"datetime,t\na\rb\n\r\n\ndatetime,t\r\n\xff\nlast")
    history_files = (
        list_history_files(spark, str(root))
        .where("sensor IS NOT NULL")
        .localCheckpoint()
    )
    actual = read_data_lines(history_files, str(root))
    expected_lines = ["a\rb", "datetime,t\r", "�", "last"]
    assert sorted(to_sorted_rows(actual)) == sorted(
        (1, sensor, line) for sensor in regular + hidden for line in expected_lines
    )
    assert len(actual.inputFiles()) == len(regular)
    assert read_data_lines(
        history_files.where("sensor = '_t'"), str(root)
    ).count() == len(expected_lines)
    assert to_sorted_rows(read_data_lines(history_files.limit(0), str(root))) == []


@pytest.mark.parametrize(
    "job", [ingest.sensor_ingest, ingest.weather_ingest, ingest.weather_upsert]
)
def test_job_is_idempotent(spark, data, out, job):
    first_result = to_sorted_rows(job(spark, data, out))
    assert first_result
    assert to_sorted_rows(job(spark, data, out)) == first_result


@pytest.mark.parametrize("job", [ingest.sensor_ingest, ingest.due_requests])
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert to_sorted_rows(job(spark, write_tables(tmp_path))) == []
