"""Tests for streaming jobs that are stopped and restarted while data arrives late and out of order."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rimecast import Settings
from rimecast.operators.messages import MESSAGE_SCHEMA
from rimecast.sources.outputs import get_prediction_table
from rimecast.sources.tables import create_small_dataframe
from rimecast.streaming import prediction, pulls, readings
from tests.fleet import CATALOGS, make_sensor_pull, make_weather_pull
from tests.support import (
    DAY,
    HOUR,
    make_arrow_table,
    assert_same_rows,
    day,
    to_sorted_rows,
    run_reference_sql,
    utc,
    write_tables,
)

MONDAY = day("2025-01-13")
TUESDAY = MONDAY + DAY
# Two hours before a week boundary, which is also a partition boundary.
START = utc("2025-01-12T22:00")


class LandingZone:
    """Input tables stored as directories, to which Parquet files are appended one at a time."""

    def __init__(self, root: Path):
        self.data = str(root / "in")
        self.out = str(root / "out")
        self._numbers = count()
        self.land(
            **CATALOGS,
            readings=[],
            weather_hours=[],
            sensor_payloads=[],
            weather_payloads=[],
        )
        self.land(history_files=[], training_records=[])

    def land(self, **tables) -> None:
        for name, rows in tables.items():
            table_dir = Path(self.data, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                table_dir / f"{next(self._numbers)}.parquet",
            )


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(tmp_path)


@pytest.fixture
def catch_up(spark, landing):
    return lambda job, **settings: job(
        spark, landing.data, landing.out, Settings(**settings)
    )


@pytest.fixture
def fail_after(monkeypatch, catch_up):
    """Run a job with a failure injected after its batch handler completes, so the batch is replayed on restart."""

    def run(job, module, handler_name):
        handler = getattr(module, handler_name)

        def handle_and_fail(*args):
            handler(*args)
            raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ConnectionError"
        ):
            patch.setattr(module, handler_name, handle_and_fail)
            catch_up(job)

    return run


def make_temperature_reading(hour: float, value: float) -> tuple:
    return (1, "temperature", START + hour * HOUR, value)


def test_late_readings_update_hourly_means_and_forward_fills(
    landing, catch_up, fail_after
):
    def get_hourly_series():
        rows = to_sorted_rows(
            catch_up(readings.stream_hourly_resample),
            "hour_ts",
            "n_readings",
            "hourly_value",
        )
        return [((hour_ts - START) / HOUR, *rest) for hour_ts, *rest in rows]

    landing.land(readings=[make_temperature_reading(0, 10.0)])
    assert get_hourly_series() == [(0, 1, 10.0)]
    landing.land(
        readings=[
            make_temperature_reading(900, 30.0),
            make_temperature_reading(0.5, 20.0),
            make_temperature_reading(2, 5.0),
        ]
    )
    fail_after(readings.stream_hourly_resample, readings, "merge_hourly_batch")
    assert get_hourly_series() == [
        (0, 2, 15.0),
        (1, 0, 15.0),
        (2, 1, 5.0),
        (3, 0, 5.0),
        (4, 0, 5.0),
        (900, 1, 30.0),
    ]


def test_out_of_order_batches_produce_complete_hourly_table(spark, landing, catch_up):
    for hours in ([0, 4, 9], [2.5, 12, 30], [1, 4.5, 28, 31]):
        landing.land(
            readings=[make_temperature_reading(hour, hour + 10.0) for hour in hours]
        )
    catch_up(readings.stream_hourly_resample, batch_bytes=1)
    n_batches = len(
        list(Path(landing.out, "progress", "hourly", "commits").glob("[0-9]"))
    )
    assert n_batches == len(list(Path(landing.data, "readings.parquet").iterdir()))
    stored_df = spark.read.parquet(f"{landing.out}/hourly").drop("week")
    assert_same_rows(
        stored_df, run_reference_sql("stream_hourly_resample", landing.data)
    )


def test_ingests_new_rows_from_modified_single_file_source(spark, tmp_path):
    for rows in (
        [make_temperature_reading(0, 20.0)],
        [
            make_temperature_reading(0, 20.0),
            make_temperature_reading(0, 20.0),
            make_temperature_reading(1, 21.0),
        ],
    ):
        status_df = readings.stream_sensor_status(
            spark, write_tables(tmp_path / "in", readings=rows), f"{tmp_path}/out"
        )
        assert to_sorted_rows(status_df, "n_readings", "last_reading") == [
            (len(rows), rows[-1][-1])
        ]


def test_single_site_batch_rewrites_only_affected_partition(landing, catch_up):
    def list_data_files():
        return set(Path(landing.out, "history").glob("local_day=*/bucket=*/*.parquet"))

    landing.land(
        sensor_payloads=[make_sensor_pull(1, 1, MONDAY), make_sensor_pull(2, 2, MONDAY)]
    )
    catch_up(pulls.stream_history_merge, buckets_per_period=64)
    before = list_data_files()
    landing.land(
        sensor_payloads=[
            make_sensor_pull(3, 1, TUESDAY, "21"),
            make_sensor_pull(1, 1, MONDAY),
        ]
    )
    assert [
        row[-1] for row in to_sorted_rows(catch_up(pulls.stream_history_merge))
    ] == [20.0, 21.0, 21.0, 20.0, 20.0]
    assert (
        len(before),
        len(before - list_data_files()),
        len(list_data_files() - before),
    ) == (4, 1, 2)


def test_joins_indoor_and_outdoor_temperatures_across_restarts(
    landing, catch_up, fail_after
):
    landing.land(
        readings=[
            make_temperature_reading(0.2, 20.0),
            make_temperature_reading(1, 18.0),
        ]
    )
    assert to_sorted_rows(catch_up(readings.stream_indoor_outdoor)) == []
    landing.land(
        readings=[make_temperature_reading(0.7, 22.0)],
        weather_hours=[(1, "historical", START, 1.0, None, None)],
    )
    fail_after(readings.stream_indoor_outdoor, readings, "merge_temperature_batch")
    assert to_sorted_rows(catch_up(readings.stream_indoor_outdoor)) == [
        (1, START.date(), 1, 20.0, 20.0, 20.0)
    ]


def test_sensor_is_marked_silent_when_it_lags_other_sensors_at_its_site(
    landing, catch_up
):
    def get_status():
        return to_sorted_rows(
            catch_up(readings.stream_sensor_status),
            "sensor",
            "n_readings",
            "last_reading",
            "silent",
        )

    landing.land(
        readings=[
            make_temperature_reading(0, 20.0),
            (1, "boiler", START + 2 * HOUR, 1.0),
        ]
    )
    assert get_status() == [("boiler", 1, 1.0, False), ("temperature", 1, 20.0, False)]
    landing.land(
        readings=[(1, "boiler", START + 3 * HOUR, 0.0), (1, "boiler", START - DAY, 1.0)]
    )
    assert get_status() == [("boiler", 3, 0.0, False), ("temperature", 1, 20.0, True)]


def test_history_merge_keeps_latest_pull_regardless_of_arrival_order(
    landing, catch_up, fail_after
):
    stored_readings = [(1, "temperature", utc("2025-01-11T12:00"), 5.0)] * 2
    landing.land(
        readings=stored_readings,
        sensor_payloads=[
            make_sensor_pull(3, 1, MONDAY, "23"),
            make_sensor_pull(4, 2, MONDAY, "24"),
        ],
    )
    catch_up(pulls.stream_history_merge)
    landing.land(
        sensor_payloads=[
            make_sensor_pull(1, 1, MONDAY, "21"),
            make_sensor_pull(5, 2, TUESDAY, "25"),
        ]
    )
    fail_after(pulls.stream_history_merge, pulls, "merge_sensor_batch")
    merged_df = catch_up(pulls.stream_history_merge)
    assert [row[-1] for row in to_sorted_rows(merged_df)] == [
        10.0,
        23.0,
        24.0,
        25.0,
        25.0,
    ]
    assert_same_rows(merged_df, run_reference_sql("stream_history_merge", landing.data))


def test_deduplicates_redelivered_weather_pulls(landing, catch_up, fail_after):
    landing.land(weather_payloads=[make_weather_pull(2, 1, MONDAY, None)])
    catch_up(pulls.stream_weather_latest)
    landing.land(
        weather_payloads=[
            make_weather_pull(2, 1, MONDAY, None),
            make_weather_pull(1, 1, MONDAY, 3.0),
        ]
    )
    fail_after(pulls.stream_weather_latest, pulls, "merge_weather_batch")
    assert (
        to_sorted_rows(
            catch_up(pulls.stream_weather_latest), "pull_id", "n_pulls", "temp_ext"
        )
        == [(2, 2, None)] * 48
    )


def test_current_prediction_comes_from_latest_run_with_a_prediction(
    spark, landing, catch_up, fail_after
):
    def get_current_predictions():
        return to_sorted_rows(
            catch_up(prediction.stream_prediction),
            "site_id",
            "target_date",
            "prediction",
        )

    runs = [(1, 1, MONDAY), (2, 1, TUESDAY), (3, 2, MONDAY), (4, 2, TUESDAY)]
    weather_pulls = [
        make_weather_pull(1, 1, MONDAY, 9.0),
        make_weather_pull(2, 1, TUESDAY, 0.0),
        make_weather_pull(4, 2, TUESDAY, 0.0),
    ]
    landing.land(
        sensor_payloads=[make_sensor_pull(*run) for run in runs],
        weather_payloads=weather_pulls,
    )
    assert get_current_predictions() == [(1, TUESDAY, 1), (2, TUESDAY, 1)]

    # An update without temperatures invalidates site 1's latest run. Late weather completes an older run for site 2.
    landing.land(
        weather_payloads=[
            make_weather_pull(5, 1, TUESDAY, None),
            make_weather_pull(6, 2, MONDAY, 9.0),
        ]
    )
    fail_after(prediction.stream_prediction, prediction, "predict_batch")
    assert get_current_predictions() == [(1, MONDAY, 0), (2, TUESDAY, 1)]

    messages_df = spark.read.schema(f"{MESSAGE_SCHEMA}, batch int").json(
        f"{landing.out}/live_outbox"
    )
    outbox_df = messages_df.where("message_id = 1")
    assert to_sorted_rows(outbox_df, "batch", "site_id", "service") == [
        (0, 1, "turn_on"),
        (0, 2, "turn_on"),
        (1, 1, "turn_off"),
    ]


def test_retraction_scans_old_partitions_only_without_a_recent_fallback(
    spark, tmp_path
):
    def make_predictions(*pairs):
        return create_small_dataframe(
            spark,
            [(1, date, None, predicted, None, None, None) for date, predicted in pairs],
            prediction_table.schema,
        )

    def get_fallback(*retracted_dates):
        retracted_df = make_predictions(*((date, None) for date in retracted_dates))
        changed_df = prediction._get_changed_predictions(
            retracted_df, make_predictions((TUESDAY, 1)), prediction_table
        )
        return to_sorted_rows(changed_df, "target_date"), any(
            str(old_date) in file for file in changed_df.inputFiles()
        )

    prediction_table = get_prediction_table(spark, str(tmp_path))
    old_date = MONDAY - 90 * DAY
    prediction_table.overwrite(
        make_predictions((old_date, 1), (MONDAY, 0), (TUESDAY, 1))
    )
    assert get_fallback(TUESDAY) == ([(MONDAY,)], False)
    assert get_fallback(TUESDAY, MONDAY) == ([(old_date,)], True)
