"""Tests for resampling, alignment and daily features, checked against hand-computed values."""

import pytest

from rimecast import Settings
from rimecast.operators.features import LABEL, feature_names
from rimecast.plans import features, quality
from tests.support import (
    HOUR,
    assert_same_rows,
    day,
    query,
    to_sorted_rows,
    make_site,
    run_reference_sql,
    utc,
    write_tables,
)


def test_forward_fills_hourly_mean_for_up_to_two_hours(spark, tmp_path):
    values = {"00:10": 20.0, "00:50": 22.0, "05:30": 18.0}
    readings = [
        (1, "temperature", utc(f"2025-01-10T{time}"), value)
        for time, value in values.items()
    ]
    data_dir = write_tables(tmp_path, sites=[make_site(1)], readings=readings)
    hourly_rows = [
        row[1:]
        for row in to_sorted_rows(
            features.hourly_resample(spark, data_dir),
            "hour_ts",
            "hourly_value",
            "filled",
        )
    ]
    assert hourly_rows == [
        (21, False),
        (21, True),
        (21, True),
        (None, False),
        (None, False),
        (18, False),
    ]


def test_next_day_forecast_uses_24_hour_offset_across_dst_transition(spark, tmp_path):
    weather = [
        (1, "historical", utc(ts), 5.0, None, None)
        for ts in ("2025-03-29T11:00", "2025-03-30T10:00")
    ]
    data_dir = write_tables(tmp_path, sites=[make_site(1)], weather_hours=weather)
    assert to_sorted_rows(features.next_day_forecast(spark, data_dir)) == [
        (1, utc("2025-03-29T10:00"), 5.0, None, None)
    ]


def test_aligned_hours_require_both_temperatures_but_not_humidity(spark, tmp_path):
    start = utc("2025-01-10T08:00")
    readings = [(1, "temperature", start + hour * HOUR, 20.0) for hour in (1, 2)]
    weather = [
        (1, "historical", start + hour * HOUR, temp, 80.0, 0.0)
        for hour, temp in enumerate((3.0, None, 5.0))
    ]
    data_dir = write_tables(
        tmp_path, sites=[make_site(1)], readings=readings, weather_hours=weather
    )
    aligned_df = features.aligned_hours(spark, data_dir)
    assert to_sorted_rows(
        aligned_df, "hour_ts", "temp_diff_int_ext", "humid_diff_int_ext"
    ) == [(start + 2 * HOUR, 15.0, None)]


def test_missing_day_counts_toward_moving_average_window_with_zero_sunshine(
    spark, tmp_path
):
    observations = {
        utc("2025-04-01T10:00"): (10.0, 6.0),
        utc("2025-04-02T10:00"): (20.0, 3.0),
        utc("2025-04-04T10:00"): (40.0, 9.0),
    }
    data_dir = write_tables(
        tmp_path,
        sites=[make_site(1)],
        readings=[
            (1, "temperature", ts, indoor_temp)
            for ts, (indoor_temp, _) in observations.items()
        ],
        weather_hours=[
            (1, "historical", ts, 0.0, None, sunshine)
            for ts, (_, sunshine) in observations.items()
        ],
    )
    columns = [
        "internal_temp_mean_MA3",
        "external_sunshine_sum_MA3",
        "forecast_sunshine_sum",
        "forecast_sunshine_max",
    ]
    assert to_sorted_rows(
        features.feature_table_build(spark, data_dir), "local_day", LABEL, *columns
    ) == [
        (day("2025-04-01"), 1, 10.0, 6.0, 3.0, 3.0),
        (day("2025-04-02"), 0, 15.0, 4.5, 0.0, None),
        (day("2025-04-04"), 0, 30.0, 4.0, 0.0, None),
    ]


def test_feature_names_match_saved_models(data_root):
    model_features = query(
        str(data_root / "sf0.001"), "SELECT DISTINCT feature FROM model_weights"
    )["feature"].to_pylist()
    assert len(feature_names()) == 109
    assert set(feature_names()) == set(model_features)


@pytest.mark.parametrize(("fill_limit", "mean"), [(0, 15.0), (3, 12.0)])
def test_fill_limit_and_windows_are_configurable(spark, tmp_path, fill_limit, mean):
    start = utc("2025-01-10T08:00")
    settings = Settings(fill_limit_hours=fill_limit, average_windows=(2,))
    readings = [
        (1, "temperature", start, 10.0),
        (1, "temperature", start + 6 * HOUR, 20.0),
    ]
    weather = [
        (1, "historical", start + hour * HOUR, 0.0, None, None) for hour in range(9)
    ]
    data_dir = write_tables(
        tmp_path, sites=[make_site(1)], readings=readings, weather_hours=weather
    )
    features_df = features.feature_table_build(spark, data_dir, settings)
    assert set(features_df.columns) == {
        "site_id",
        "local_day",
        LABEL,
        *feature_names(settings),
    }
    assert to_sorted_rows(features_df.select("internal_temp_mean_MA2")) == [(mean,)]


def test_persisted_feature_table_is_used_instead_of_raw_history(
    spark, awkward_dir, tmp_path
):
    features.feature_table_build(spark, awkward_dir).write.parquet(
        f"{tmp_path}/features"
    )
    settings = Settings(feature_table=f"{tmp_path}/features")
    profile_df = quality.feature_label_profile(
        spark, write_tables(tmp_path / "empty"), settings
    )
    assert_same_rows(
        profile_df, run_reference_sql("feature_label_profile", awkward_dir)
    )
