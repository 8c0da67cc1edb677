"""Validation of stored readings and bucketing by each site's local time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimecast.functions.clock import (
    local_day,
    truncate_to_local_hour,
    truncate_to_quarter_hour,
)
from rimecast.functions.decode import finite_or_null, is_finite
from rimecast.keys import SITE_KEY
from rimecast.operators.lookup import (
    repartition_by_keys,
    fits_broadcast,
    get_site_timezones,
    estimate_num_partitions,
    with_site_timezone,
)

# Maps each sensor used in the features to the name of its hourly measure.
INDOOR_MEASURES = {"temperature": "temp_int", "humidity": "humid_int"}


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the rows that have a timestamp and a finite reading."""
    return readings.where(F.col("ts").isNotNull() & is_finite("reading"))


def usable_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return valid readings from known sites, with timezone columns, ``local_day`` and the hour start ``hour_ts``."""
    with_timezone = with_site_timezone(filter_valid_readings(readings), sites)
    return with_timezone.withColumns(
        {"local_day": local_day("ts"), "hour_ts": truncate_to_local_hour("ts")}
    )


def get_rejected_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the rows that ``usable_readings`` drops, each with its rejection ``reason``."""
    reason = (
        F.when(F.col("tz").isNull(), "unknown_site")
        .when(F.col("ts").isNull(), "no_time")
        .when(finite_or_null("reading").isNull(), "no_number")
    )
    with_reason = with_site_timezone(readings, sites, how="left").select(
        *readings.columns, reason.alias("reason")
    )
    return with_reason.where("reason IS NOT NULL")


def filter_indoor_readings(readings: DataFrame) -> DataFrame:
    """Return the rows from temperature and humidity sensors."""
    return readings.where(F.col("sensor").isin(*INDOOR_MEASURES))


def as_totals(readings: DataFrame) -> DataFrame:
    """Convert raw readings to the ``compute_indoor_totals`` format, each with a count of 1. Totals pass through."""
    if "n_readings" in readings.columns:
        return readings
    return readings.withColumns(
        {"n_readings": F.lit(1).cast("long"), "reading_sum": F.col("reading")}
    )


def with_quarter_hour(readings: DataFrame) -> DataFrame:
    """Add ``quarter``, the start of each row's quarter hour, unless the column already exists."""
    return (
        readings
        if "quarter" in readings.columns
        else readings.withColumn("quarter", truncate_to_quarter_hour("ts"))
    )


def aggregate_totals(
    totals: DataFrame, group_keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Sum totals per sensor and ``hour_ts``, or per quarter-hour ``ts`` if the timezone has not been applied yet."""
    time_bucket = (
        F.col("hour_ts")
        if "hour_ts" in totals.columns
        else F.col("quarter").alias("ts")
    )
    grouped = with_quarter_hour(totals).groupBy(*group_keys, "sensor", time_bucket)
    return grouped.agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("reading_sum").alias("reading_sum"),
    )


def compute_indoor_totals(
    readings: DataFrame, sites: DataFrame, defer_timezone_join: bool = False
) -> DataFrame:
    """Return usable indoor readings as ``n_readings`` and ``reading_sum``, possibly in several rows per ``hour_ts``.

    If ``sites`` is too large to broadcast, readings are pre-aggregated to quarter hours before the timezone join. Hours
    start on a quarter-hour boundary in every timezone, so no raw readings are shuffled. With ``defer_timezone_join``
    they instead stay unaggregated, without ``hour_ts`` and including unknown sites, for ``summarise_aligned_hours`` to
    handle in its own shuffles. Otherwise the totals are repartitioned by site, with a partition count based on the
    size of the readings.
    """
    totals = as_totals(filter_indoor_readings(filter_valid_readings(readings)))
    if fits_broadcast(sites):
        totals = with_site_timezone(totals, sites).withColumn(
            "hour_ts", truncate_to_local_hour("ts")
        )
    if defer_timezone_join:
        return totals
    partitioned = repartition_by_keys(
        aggregate_totals(totals), SITE_KEY, estimate_num_partitions(readings)
    )
    if "hour_ts" in partitioned.columns:
        return partitioned
    return partitioned.join(get_site_timezones(sites), "site_id").withColumn(
        "hour_ts", truncate_to_local_hour("ts")
    )
