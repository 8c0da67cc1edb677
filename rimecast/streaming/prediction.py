"""Streaming job that updates each site's current prediction as sensor and weather responses arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimecast.files import checkpoint_to_shared_dir, output_folder
from rimecast.keys import RUN_KEY, SITE_KEY, SITE_TARGET_KEY
from rimecast.operators.messages import build_service_messages
from rimecast.operators.ranking import keep_top_per_key
from rimecast.operators.readings import filter_indoor_readings
from rimecast.plans.prediction import predict_runs
from rimecast.session import run_concurrently
from rimecast.settings import DEFAULTS, Settings
from rimecast.sources.outputs import PREDICTION_SCHEMA, get_prediction_table
from rimecast.sources.partitioned import (
    PartitionedTable,
    is_write_complete,
    mark_write_complete,
)
from rimecast.sources.sensor_pulls import decode_sensor_pulls
from rimecast.sources.tables import read_table, read_tables
from rimecast.sources.weather_pulls import decode_weather_pulls
from rimecast.streaming.landing import process_available_batches, read_stream

_INPUT_SCHEMA = (
    "site_id bigint, kind string, pull_id bigint, fetched_at timestamp, outcome string, ts timestamp, local_day date, "
    "record_no int, sensor string, hour_ts timestamp, reading double, "
    "hour_no int, temp_ext double, humid_ext double, sunshine_duration double, run_date date"
)
_PULL_KEY = ["pull_id", "kind"]
_RECENT_DAYS = 7


def get_current_prediction_table(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> PartitionedTable:
    """Return the table holding each site's latest run with a prediction, or a null ``prediction`` if it has none."""
    path = f"{folder}/current_predictions"
    return PartitionedTable(
        spark, path, PREDICTION_SCHEMA, None, SITE_KEY, settings.site_buckets
    )


def predict_batch(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    settings: Settings,
    responses: DataFrame,
    batch_id: int,
) -> None:
    """Rescore the runs affected by a micro-batch of responses and publish the changed predictions.

    ``run_inputs`` stores the decoded rows needed to build features. ``run_predictions`` stores every run's result, with
    a null ``prediction`` if there is none. Both are partitioned by date, so a batch reads only the dates of its runs.
    """
    change_id = f"batch-{batch_id}"
    buckets = settings.buckets_per_period
    inputs_table = PartitionedTable(
        spark, f"{folder}/run_inputs", _INPUT_SCHEMA, "run_date", SITE_KEY, buckets
    )
    runs_table = get_prediction_table(spark, folder, settings, "run_predictions")
    current_table = get_current_prediction_table(spark, folder, settings)
    for table in (inputs_table, runs_table, current_table):
        table.recover()

    batch_inputs = checkpoint_to_shared_dir(_decode(spark, data_dir, responses))
    affected_runs = batch_inputs.select(*RUN_KEY).distinct()
    existing_inputs = inputs_table.read_matching(affected_runs, RUN_KEY)
    new_inputs = batch_inputs.join(
        existing_inputs.select(_PULL_KEY).distinct(), _PULL_KEY, "left_anti"
    ).select(inputs_table.columns)
    all_inputs = existing_inputs.unionByName(new_inputs)
    predictions = predict_runs(
        spark,
        data_dir,
        all_inputs.where("kind = 'sensor'"),
        all_inputs.where("kind != 'sensor'"),
        settings,
    )
    rescored_runs = checkpoint_to_shared_dir(
        affected_runs.toDF(*SITE_TARGET_KEY)
        .join(predictions, list(SITE_TARGET_KEY), "left")
        .select(runs_table.columns)
    )
    changed = checkpoint_to_shared_dir(
        _get_changed_predictions(
            rescored_runs,
            current_table.read_matching(affected_runs, SITE_KEY),
            runs_table,
        )
    )
    run_concurrently(
        spark,
        lambda: inputs_table.append(lambda: new_inputs, change_id),
        lambda: runs_table.upsert(lambda: rescored_runs, SITE_TARGET_KEY, change_id),
        lambda: _publish(
            spark,
            data_dir,
            f"{folder}/live_outbox/batch={batch_id}",
            changed,
            current_table,
        ),
    )


def _decode(spark: SparkSession, data_dir: str, responses: DataFrame) -> DataFrame:
    """Decode responses into valid indoor readings (with ``kind`` set to 'sensor') and valid hourly weather rows."""
    sites, sensors = read_tables(spark, data_dir, "sites", "sensors")
    readings = filter_indoor_readings(
        decode_sensor_pulls(responses.where("kind IS NULL"), sites, sensors)
    )
    weather_hours = decode_weather_pulls(responses.where("kind IS NOT NULL"), sites)
    combined = readings.withColumn("kind", F.lit("sensor")).unionByName(
        weather_hours, allowMissingColumns=True
    )
    return combined.where("outcome = 'ok'")


def _get_changed_predictions(
    rescored_runs: DataFrame,
    current_predictions: DataFrame,
    runs_table: PartitionedTable,
) -> DataFrame:
    """Return the new current prediction for each site whose row changed.

    Older runs are read only if a current prediction is retracted, i.e. rescored to null.
    """
    retracted = current_predictions.where("prediction IS NOT NULL").join(
        rescored_runs.where("prediction IS NULL"), list(SITE_TARGET_KEY), "left_semi"
    )
    stored_candidates = (
        current_predictions
        if retracted.isEmpty()
        else current_predictions.unionByName(
            _find_fallback_runs(retracted, rescored_runs, runs_table)
        )
    )
    candidates = rescored_runs.unionByName(
        stored_candidates.join(rescored_runs, list(SITE_TARGET_KEY), "left_anti")
    )
    return keep_top_per_key(
        candidates, SITE_KEY, [F.col("prediction").isNotNull(), "target_date"]
    ).subtract(current_predictions)


def _find_fallback_runs(
    retracted: DataFrame, rescored_runs: DataFrame, runs_table: PartitionedTable
) -> DataFrame:
    """Return stored runs that could replace a retracted prediction.

    The full table is scanned only if a site has no fallback in the preceding ``_RECENT_DAYS`` days.
    """
    lookback_dates = F.explode(
        F.sequence(
            F.date_sub("target_date", _RECENT_DAYS), F.date_sub("target_date", 1)
        )
    )
    recent_runs = runs_table.read_matching(
        retracted.select("site_id", lookback_dates.alias("target_date")),
        SITE_TARGET_KEY,
    )
    fallback_runs = recent_runs.where("prediction IS NOT NULL").join(
        rescored_runs, list(SITE_TARGET_KEY), "left_anti"
    )
    unmatched_sites = retracted.join(fallback_runs, "site_id", "left_anti")
    return (
        recent_runs
        if unmatched_sites.isEmpty()
        else recent_runs.unionByName(
            runs_table.read().join(unmatched_sites, "site_id", "left_semi")
        )
    )


def _publish(
    spark: SparkSession,
    data_dir: str,
    outbox: str,
    changed: DataFrame,
    current: PartitionedTable,
) -> None:
    """Write messages for the changed predictions, then upsert the predictions into ``current``.

    Messages must be written first because changes are detected by comparing against ``current``.
    """
    if not is_write_complete(spark, outbox):
        messages = build_service_messages(
            changed.where("prediction IS NOT NULL"),
            read_table(spark, data_dir, "sensors"),
        )
        messages.write.mode("overwrite").json(outbox)
        mark_write_complete(spark, outbox)
    current.upsert(lambda: changed, SITE_KEY)


def stream_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each site's prediction for its latest target date, rescoring only the runs that have new pulls.

    A late-arriving pull for an older run never supersedes a newer run. Each batch writes messages to ``live_outbox``.
    """
    folder = output_folder(spark, output_dir)
    sensor_stream = read_stream(spark, data_dir, "sensor_payloads", folder, settings)
    weather_stream = read_stream(spark, data_dir, "weather_payloads", folder, settings)
    responses = sensor_stream.unionByName(weather_stream, allowMissingColumns=True)
    process_available_batches(
        responses,
        partial(predict_batch, spark, data_dir, folder, settings),
        folder,
        "current_predictions",
    )
    return (
        get_current_prediction_table(spark, folder)
        .read()
        .where("prediction IS NOT NULL")
    )
