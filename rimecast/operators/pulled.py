"""Filtering and deduplication of decoded sensor and weather pulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rimecast.keys import PULL_ORDER, SITE_KEY
from rimecast.operators.ranking import keep_top_per_key


def get_latest_readings(
    decoded_sensor_pulls: DataFrame, group_keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Deduplicate valid readings by group, sensor and timestamp, keeping the last record of the latest pull."""
    readings = decoded_sensor_pulls.where("outcome = 'ok'").select(
        *group_keys,
        "sensor",
        "ts",
        "local_day",
        "hour_ts",
        "reading",
        *PULL_ORDER,
        "record_no",
    )
    return keep_top_per_key(
        readings, ["ts", *group_keys, "sensor"], [*PULL_ORDER, "record_no"]
    ).drop("record_no")


def filter_valid_weather_hours(decoded_weather_pulls: DataFrame) -> DataFrame:
    """Return the hourly weather rows that have a valid timestamp."""
    return decoded_weather_pulls.where("outcome = 'ok'").drop(
        "status", "outcome", "raw_time"
    )
