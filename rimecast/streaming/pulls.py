"""Streaming jobs that merge incoming responses into the sensor history and hourly weather tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimecast.files import cached, output_folder
from rimecast.functions.clock import utc_day
from rimecast.keys import PULL_ORDER, RUN_KEY, SERIES_DAY_KEY, SERIES_TIMESTAMP_KEY
from rimecast.operators.history import filter_new_or_updated
from rimecast.operators.pulled import filter_valid_weather_hours, get_latest_readings
from rimecast.operators.ranking import keep_top_per_key
from rimecast.operators.weather import WEATHER_MEASURES
from rimecast.settings import DEFAULTS, Settings
from rimecast.sources.outputs import get_history_table, open_history, with_origin
from rimecast.sources.partitioned import PartitionedTable, week_start
from rimecast.sources.sensor_pulls import decode_sensor_pulls, quarantine_sensor_pulls
from rimecast.sources.tables import read_table, read_tables
from rimecast.sources.weather_pulls import (
    decode_weather_pulls,
    quarantine_weather_pulls,
)
from rimecast.streaming.landing import process_available_batches, read_stream

_WEATHER_HOUR_KEY = ("ts", "site_id", "kind", "week")
_LATEST_WEATHER_SCHEMA = (
    "site_id bigint, kind string, ts timestamp, pull_id bigint, n_pulls bigint, temp_ext double, humid_ext double, "
    "sunshine_duration double, fetched_at timestamp, hour_no int, week date"
)
_SEEN_PULLS_SCHEMA = (
    "pull_id bigint, site_id bigint, run_date date, batch_id bigint, run_week date"
)


def merge_sensor_batch(
    spark: SparkSession, data_dir: str, folder: str, payloads: DataFrame, batch_id: int
) -> None:
    """Quarantine the invalid rows in a micro-batch of hub responses and upsert the rest into ``history``.

    Readings with new timestamps are appended. A partition is rewritten only if a newer pull replaces one of its rows.
    """
    with cached(
        decode_sensor_pulls(payloads, *read_tables(spark, data_dir, "sites", "sensors"))
    ) as decoded:
        quarantine_sensor_pulls(decoded, folder)
        updates = with_origin(get_latest_readings(decoded), "pulled")
        history = get_history_table(spark, folder)
        history.upsert(
            lambda: filter_new_or_updated(updates, history.read_partitions_of(updates)),
            SERIES_TIMESTAMP_KEY,
            f"batch-{batch_id}",
        )


def stream_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge a stream of overlapping hub responses into ``history`` and return a summary per series and day.

    Rows with origin ``stored`` are never updated. Other readings are deduplicated by series and timestamp, keeping the
    latest pull's value regardless of the reading's age. The table is the only state, so no watermark is needed and
    late data is never dropped.
    """
    folder = output_folder(spark, output_dir)
    history = open_history(spark, data_dir, folder, settings)
    payloads = read_stream(spark, data_dir, "sensor_payloads", folder, settings)
    process_available_batches(
        payloads,
        partial(merge_sensor_batch, spark, data_dir, folder),
        folder,
        "history",
    )
    return (
        history.read()
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("pull_id").alias("n_added"),
            F.sum("reading").alias("reading_sum"),
        )
    )


def get_latest_weather_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> PartitionedTable:
    """Return the table holding the latest weather row per site, kind and timestamp, partitioned by week."""
    path = f"{folder}/latest_weather"
    sort_columns = ("site_id", "ts")
    return PartitionedTable(
        spark,
        path,
        _LATEST_WEATHER_SCHEMA,
        "week",
        sort_columns,
        settings.buckets_per_period,
    )


def _merge_latest_weather(existing: DataFrame, updates: DataFrame) -> DataFrame:
    latest_record = F.max(F.struct(*PULL_ORDER, "hour_no", *WEATHER_MEASURES)).alias(
        "newest"
    )
    combined = existing.unionByName(updates.select(existing.columns))
    latest_per_hour = combined.groupBy(*_WEATHER_HOUR_KEY).agg(
        latest_record, F.sum("n_pulls").alias("n_pulls")
    )
    return latest_per_hour.select(*_WEATHER_HOUR_KEY, "n_pulls", "newest.*")


def _deduplicate_across_batches(
    decoded: DataFrame, folder: str, settings: Settings, batch_id: int
) -> DataFrame:
    """Drop rows from pulls seen in an earlier batch, recording each pull's first batch in ``seen_weather_pulls``."""
    path = f"{folder}/seen_weather_pulls"
    buckets = settings.buckets_per_period
    seen_table = PartitionedTable(
        decoded.sparkSession, path, _SEEN_PULLS_SCHEMA, "run_week", ["pull_id"], buckets
    )
    tracking_columns = {"batch_id": F.lit(batch_id), "run_week": week_start("run_date")}
    pulls = decoded.select("pull_id", *RUN_KEY).distinct().withColumns(tracking_columns)
    seen_table.append(
        lambda: pulls.join(
            seen_table.read_partitions_of(pulls), "pull_id", "left_anti"
        ),
        f"batch-{batch_id}",
    )
    return decoded.join(
        seen_table.read_partitions_of(pulls).where(F.col("batch_id") == batch_id),
        "pull_id",
        "left_semi",
    )


def merge_weather_batch(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    settings: Settings,
    payloads: DataFrame,
    batch_id: int,
) -> None:
    """Upsert the hourly rows from a micro-batch's new weather responses into ``latest_weather``."""
    with cached(
        decode_weather_pulls(payloads, read_table(spark, data_dir, "sites"))
    ) as decoded:
        quarantine_weather_pulls(decoded, folder)
        new_hours = filter_valid_weather_hours(
            _deduplicate_across_batches(decoded, folder, settings, batch_id)
        )
        deduplicated = keep_top_per_key(new_hours, ["pull_id", "ts"], ["hour_no"])
        updates = deduplicated.withColumns(
            {"n_pulls": F.lit(1), "week": week_start(utc_day("ts"))}
        )
        table = get_latest_weather_table(spark, folder, settings)
        keys = _WEATHER_HOUR_KEY
        table.upsert(
            lambda: _merge_latest_weather(table.read_matching(updates, keys), updates),
            keys,
            f"batch-{batch_id}",
        )


def stream_weather_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain the latest observed and forecast values for each hour, with a count of contributing pulls.

    Pull IDs are persisted in a table, so a duplicate pull is counted once no matter how late it arrives.
    """
    folder = output_folder(spark, output_dir)
    payloads = read_stream(spark, data_dir, "weather_payloads", folder, settings)
    process_available_batches(
        payloads,
        partial(merge_weather_batch, spark, data_dir, folder, settings),
        folder,
        "latest_weather",
    )
    return (
        get_latest_weather_table(spark, folder)
        .read()
        .drop("fetched_at", "hour_no", "week")
    )
