"""Inputs and features for daily runs. A run is keyed by site and target date, and uses only its own pulls."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimecast.functions.clock import utc_day, utc_day_bounds
from rimecast.keys import PULL_ORDER, RUN_KEY
from rimecast.operators.features import LABEL, build_daily_features
from rimecast.operators.lookup import (
    pre_partition_by_keys,
    get_input_sensors,
    estimate_num_partitions,
)
from rimecast.operators.pulled import filter_valid_weather_hours, get_latest_readings
from rimecast.operators.ranking import keep_top_per_key
from rimecast.operators.weather import clean_weather
from rimecast.settings import DEFAULTS, Settings


def lookback_days(settings: Settings = DEFAULTS) -> tuple[Column, Column]:
    """Return the first and last day of a run's lookback window."""
    return F.date_sub("run_date", settings.lookback_days), F.date_sub("run_date", 1)


def get_weather_date_range(settings: Settings = DEFAULTS) -> tuple[Column, Column]:
    """Return the first and last local day for which a run needs weather of the row's ``kind``."""
    target_date = F.when(F.col("kind") == "forecast", F.col("run_date"))
    first_day, last_day = lookback_days(settings)
    return target_date.otherwise(first_day), target_date.otherwise(last_day)


def build_run_requests(
    runs: DataFrame, sensors: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one request per input entity and one per weather kind for each site row with a ``run_date``."""
    entities = (
        get_input_sensors(sensors)
        .selectExpr("site_id", "'sensor' AS kind", "entity_id AS subject")
        .distinct()
    )
    start, end = utc_day_bounds(*lookback_days(settings))
    sensor_requests = runs.join(entities, "site_id").select(
        *RUN_KEY, "kind", "subject", start.alias("range_start"), end.alias("range_end")
    )
    start, end = (day.cast("string") for day in get_weather_date_range(settings))
    runs_with_kind = runs.selectExpr(
        "*", "explode(array('historical', 'forecast')) AS kind", "'weather' AS subject"
    )
    weather_requests = runs_with_kind.select(
        *RUN_KEY,
        "kind",
        "subject",
        start.alias("range_start"),
        end.alias("range_end"),
        "latitude",
        "longitude",
        "tz",
    )
    return sensor_requests.unionByName(weather_requests, allowMissingColumns=True)


def get_run_readings(
    decoded_sensor_pulls: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each run's readings within its lookback window (UTC days), deduplicated by sensor and timestamp."""
    records = decoded_sensor_pulls.where(
        utc_day("ts").between(*lookback_days(settings))
    )
    # Skew is bounded: each (run, sensor) key holds only the records of one response and its retries.
    return get_latest_readings(
        pre_partition_by_keys(
            records, [*RUN_KEY, "sensor"], estimate_num_partitions(records)
        ),
        RUN_KEY,
    )


def run_weather(
    decoded_weather_pulls: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each run's observations within its lookback window (local days) and its forecast for the target date.

    Each timestamp comes from the latest pull that has it. Both rows are kept if a pull lists the hour skipped by DST.
    """
    in_date_range = F.col("local_day").between(*get_weather_date_range(settings))
    hourly_weather = clean_weather(
        filter_valid_weather_hours(decoded_weather_pulls)
    ).where(in_date_range)
    return keep_top_per_key(
        hourly_weather, ["ts", *RUN_KEY, "kind"], PULL_ORDER, with_ties=True
    )


def build_run_features(
    decoded_sensor_pulls: DataFrame,
    decoded_weather_pulls: DataFrame,
    sites: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the feature row to score for each run, from its latest day with both temperatures (``feature_day``)."""
    readings = get_run_readings(decoded_sensor_pulls, settings)
    weather_selector = partial(run_weather, settings=settings)
    daily_features = build_daily_features(
        readings, decoded_weather_pulls, sites, settings, RUN_KEY, weather_selector
    ).drop(LABEL)
    return keep_top_per_key(daily_features, RUN_KEY, ["local_day"]).withColumnRenamed(
        "local_day", "feature_day"
    )
