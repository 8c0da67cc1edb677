"""Streaming jobs that maintain hourly, daily and per-sensor tables from readings and hourly weather data.

Arbitrarily late rows must be counted, so a watermark could never evict an hour from Spark's state. Hourly sums and
counts are stored in tables instead. Each batch appends new hours and rewrites a partition only to update an hour in it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimecast.files import checkpoint_to_shared_dir, output_folder
from rimecast.functions.clock import (
    TIMEZONE_COLUMNS,
    add_hours,
    hours_between,
    local_day,
    truncate_to_local_hour,
    utc_day,
)
from rimecast.keys import SERIES_KEY, SITE_DAY_KEY
from rimecast.operators.lookup import with_site_timezone
from rimecast.operators.ranking import keep_top_per_key
from rimecast.operators.readings import (
    INDOOR_MEASURES,
    compute_indoor_totals,
    filter_valid_readings,
)
from rimecast.operators.resample import fill_gaps
from rimecast.operators.weather import is_observation, clean_weather
from rimecast.settings import DEFAULTS, Settings
from rimecast.sources.partitioned import PartitionedTable, week_start
from rimecast.sources.tables import read_table
from rimecast.streaming.landing import process_available_batches, read_stream

_SERIES_HOUR_KEY = (*SERIES_KEY, "hour_ts")
_HOURLY_SCHEMA = (
    "site_id bigint, sensor string, hour_ts timestamp, n_readings bigint, hourly_value double, filled boolean, "
    "week date"
)
_LAST_HOUR_SCHEMA = "site_id bigint, sensor string, hour_ts timestamp"
_TEMPERATURE_HOUR_KEY = (*SITE_DAY_KEY, "hour_ts", "week")
_TEMPERATURE_HOURS_SCHEMA = (
    "site_id bigint, hour_ts timestamp, local_day date, n_indoor bigint, indoor_sum double, n_outdoor bigint, "
    "outdoor_sum double, week date"
)
_DIFFERENCE_SCHEMA = "site_id bigint, local_day date, n_hours bigint, diff_mean double, diff_min double, diff_max double, week date"
_STATUS_SCHEMA = "site_id bigint, sensor string, n_readings bigint, last_ts timestamp, last_reading double, silent boolean"


def _sum_by_keys(keys: Sequence[str], rows: DataFrame) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def _with_week(hours: DataFrame) -> DataFrame:
    return hours.withColumn("week", week_start(utc_day("hour_ts")))


def get_hourly_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> PartitionedTable:
    """Return the table of measured and gap-filled hourly indoor values, partitioned by week."""
    path = f"{folder}/hourly"
    return PartitionedTable(
        spark,
        path,
        _HOURLY_SCHEMA,
        "week",
        _SERIES_HOUR_KEY,
        settings.buckets_per_period,
    )


def merge_hourly_batch(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    settings: Settings,
    readings: DataFrame,
    batch_id: int,
) -> None:
    """Merge a batch of readings into the hourly means and recompute the gap-filled hours that follow them.

    A series is never filled past its last hour, so ``last_hours`` tracks where to resume filling when new data arrives.
    """
    hourly_table = get_hourly_table(spark, folder, settings)
    last_hours_table = PartitionedTable(
        spark,
        f"{folder}/last_hours",
        _LAST_HOUR_SCHEMA,
        None,
        SERIES_KEY,
        settings.site_buckets,
    )
    totals = compute_indoor_totals(readings, read_table(spark, data_dir, "sites"))
    batch_sums = checkpoint_to_shared_dir(
        _sum_by_keys(
            _SERIES_HOUR_KEY,
            totals.select(*_SERIES_HOUR_KEY, "n_readings", "reading_sum"),
        )
    )

    def compute_hourly_updates() -> DataFrame:
        start_hours = batch_sums.select(*_SERIES_HOUR_KEY).unionByName(
            last_hours_table.read_matching(batch_sums, SERIES_KEY)
        )
        offsets = start_hours.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(settings.fill_limit_hours)))
        )
        affected_hours = _with_week(
            offsets.withColumn("hour_ts", add_hours("hour_ts", F.col("age")))
        )
        existing = hourly_table.read_matching(affected_hours, _SERIES_HOUR_KEY).where(
            "NOT filled"
        )
        existing_sums = existing.selectExpr(
            *_SERIES_HOUR_KEY, "n_readings", "n_readings * hourly_value AS reading_sum"
        )
        means = _sum_by_keys(
            _SERIES_HOUR_KEY, batch_sums.union(existing_sums)
        ).selectExpr("*", "reading_sum / n_readings AS hourly_value")
        return _with_week(
            fill_gaps(means, settings.fill_limit_hours).join(
                affected_hours, list(_SERIES_HOUR_KEY), "left_semi"
            )
        )

    def get_last_hours(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*SERIES_KEY).agg(F.max("hour_ts").alias("hour_ts"))

    hourly_table.upsert(compute_hourly_updates, _SERIES_HOUR_KEY, f"batch-{batch_id}")
    last_hours_table.merge(get_last_hours(batch_sums), get_last_hours)


def stream_hourly_resample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream indoor readings into the gap-filled ``hourly`` table. Late readings update means and filled values."""
    folder = output_folder(spark, output_dir)
    readings = read_stream(spark, data_dir, "readings", folder, settings)
    process_available_batches(
        readings,
        partial(merge_hourly_batch, spark, data_dir, folder, settings),
        folder,
        "hourly",
    )
    return get_hourly_table(spark, folder).read().drop("week")


def get_difference_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> PartitionedTable:
    """Return the table of indoor minus outdoor temperature per site and local day, partitioned by week."""
    path = f"{folder}/daily_difference"
    return PartitionedTable(
        spark,
        path,
        _DIFFERENCE_SCHEMA,
        "week",
        SITE_DAY_KEY,
        settings.buckets_per_period,
    )


def merge_temperature_batch(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    settings: Settings,
    temperatures: DataFrame,
    batch_id: int,
) -> None:
    """Merge ``indoor`` and ``outdoor`` temperatures into the hourly totals and recompute the affected days."""
    hour = F.when(F.col("indoor").isNotNull(), truncate_to_local_hour("ts")).otherwise(
        F.col("ts")
    )
    batch_sums = checkpoint_to_shared_dir(
        with_site_timezone(temperatures, read_table(spark, data_dir, "sites"))
        .groupBy("site_id", *TIMEZONE_COLUMNS, hour.alias("hour_ts"))
        .agg(
            F.count("indoor").alias("n_indoor"),
            F.sum("indoor").alias("indoor_sum"),
            F.count("outdoor").alias("n_outdoor"),
            F.sum("outdoor").alias("outdoor_sum"),
        )
        .withColumn("local_day", local_day("hour_ts"))
        .withColumn("week", week_start("local_day"))
        .drop(*TIMEZONE_COLUMNS)
    )
    path = f"{folder}/temperature_hours"
    keys = _TEMPERATURE_HOUR_KEY
    change_id = f"batch-{batch_id}"
    hourly_table = PartitionedTable(
        spark,
        path,
        _TEMPERATURE_HOURS_SCHEMA,
        "week",
        SITE_DAY_KEY,
        settings.buckets_per_period,
    )
    hourly_table.upsert(
        lambda: _sum_by_keys(
            keys, hourly_table.read_matching(batch_sums, keys).unionByName(batch_sums)
        ),
        keys,
        change_id,
    )
    daily_table = get_difference_table(spark, folder, settings)
    daily_table.upsert(
        lambda: _compute_daily_differences(
            hourly_table.read_matching(batch_sums, SITE_DAY_KEY)
        ),
        SITE_DAY_KEY,
        change_id,
    )


def _compute_daily_differences(hours: DataFrame) -> DataFrame:
    return (
        hours.where("n_indoor > 0 AND n_outdoor > 0")
        .withColumn(
            "difference", F.expr("indoor_sum / n_indoor - outdoor_sum / n_outdoor")
        )
        .groupBy(*SITE_DAY_KEY, "week")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("difference").alias("diff_mean"),
            F.min("difference").alias("diff_min"),
            F.max("difference").alias("diff_max"),
        )
    )


def stream_indoor_outdoor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the daily indoor minus outdoor temperature, regardless of the delay between the two streams."""
    folder = output_folder(spark, output_dir)
    readings = filter_valid_readings(
        read_stream(spark, data_dir, "readings", folder, settings)
    )
    weather = clean_weather(
        read_stream(spark, data_dir, "weather_hours", folder, settings)
    )
    indoor = readings.where("sensor = 'temperature'").selectExpr(
        "site_id", "ts", "reading AS indoor"
    )
    outdoor = weather.where(is_observation()).selectExpr(
        "site_id", "ts", "temp_ext AS outdoor"
    )
    merge_batch = partial(merge_temperature_batch, spark, data_dir, folder, settings)
    process_available_batches(
        indoor.unionByName(outdoor, allowMissingColumns=True),
        merge_batch,
        folder,
        "daily_difference",
    )
    return get_difference_table(spark, folder).read().drop("week")


def _get_current_status(fill_limit: int, rows: DataFrame) -> DataFrame:
    """Return each sensor's latest row with its ``silent`` flag. Counts only increase, so the highest is the latest."""
    lag_hours = hours_between(
        "last_ts", F.max("last_ts").over(Window.partitionBy("site_id"))
    )
    is_silent = F.col("sensor").isin(*INDOOR_MEASURES) & (lag_hours > fill_limit)
    return keep_top_per_key(rows, SERIES_KEY, ["n_readings"]).withColumn(
        "silent", is_silent
    )


def stream_sensor_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each sensor's latest state and flag indoor sensors that lag their site by more than the fill limit.

    State is one row per sensor, so this is a plain streaming aggregation. Updates are upserted into the matching
    site buckets of ``sensor_status``.
    """
    folder = output_folder(spark, output_dir)
    updates = (
        filter_valid_readings(
            read_stream(spark, data_dir, "readings", folder, settings)
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_readings"),
            F.expr("max(struct(ts AS last_ts, reading AS last_reading)) AS latest"),
        )
        .select(*SERIES_KEY, "n_readings", "latest.*")
    )
    status_table = PartitionedTable(
        spark,
        f"{folder}/sensor_status",
        _STATUS_SCHEMA,
        None,
        SERIES_KEY,
        settings.site_buckets,
    )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        # Rows hold running totals rather than increments, so replaying a batch is idempotent.
        status_table.merge(
            batch, partial(_get_current_status, settings.fill_limit_hours)
        )

    process_available_batches(
        updates, upsert_batch, folder, "sensor_status", output_mode="update"
    )
    return status_table.read()
