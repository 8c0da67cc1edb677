"""Parse weather service responses into hourly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimecast.functions.clock import HOUR_SECONDS, local_day, wall_time_to_instant
from rimecast.functions.decode import parse_wall_time, with_columns_no_pushdown
from rimecast.operators.lookup import with_site_timezone
from rimecast.sources.pulls import parse_unique_pulls, quarantine, is_successful_pull

# Element types of the parallel arrays in a response's "hourly" object.
_HOURLY_FIELD_TYPES = {
    "time": "string",
    "temperature_2m": "double",
    "relative_humidity_2m": "double",
    "sunshine_duration": "double",
}
_RESPONSE_SCHEMA = "struct<hourly struct<{}>>".format(
    ", ".join(f"{name} array<{dtype}>" for name, dtype in _HOURLY_FIELD_TYPES.items())
)


def parse_weather_pulls(payloads: DataFrame) -> DataFrame:
    """Return one row per pull with its ``status`` (failed, malformed, ragged, empty or ok) and, if ok, ``hours``."""
    hourly_arrays = [
        F.col(f"body.hourly.{name}").alias(name) for name in _HOURLY_FIELD_TYPES
    ]
    lengths = [F.array_size(values) for values in hourly_arrays]
    status = (
        F.when(~is_successful_pull(), "failed")
        .when(sum(lengths).isNull(), "malformed")
        .when(F.least(*lengths) != F.greatest(*lengths), "ragged")
        .when(lengths[0] == 0, "empty")
        .otherwise("ok")
    )
    pulls = parse_unique_pulls(payloads, _RESPONSE_SCHEMA).withColumn("status", status)
    return pulls.withColumn(
        "hours", F.when(F.col("status") == "ok", F.arrays_zip(*hourly_arrays))
    ).drop("body")


def decode_weather_pulls(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Explode pulls into hourly rows numbered by ``hour_no``, converting local times to UTC and sunshine to hours.

    No hours are dropped. A pull without hours produces a single row with its status as ``outcome``. Otherwise
    ``outcome`` is ``unknown_site``, ``bad_time``, ``ambiguous_time`` (DST overlap) or ``ok``.
    """
    pulls = with_site_timezone(
        parse_weather_pulls(payloads), sites, spread_by="pull_id", how="left"
    )
    hours = pulls.select("*", F.posexplode_outer("hours").alias("position", "hour"))
    timestamped = with_columns_no_pushdown(
        with_columns_no_pushdown(hours, wall=parse_wall_time(F.col("hour.time"))),
        ts=wall_time_to_instant("wall"),
    )
    outcome = (
        F.when(F.col("position").isNull(), F.col("status"))
        .when(F.col("tz").isNull(), "unknown_site")
        .when(F.col("wall").isNull(), "bad_time")
        .when(F.col("ts").isNull(), "ambiguous_time")
        .otherwise("ok")
    )
    return timestamped.select(
        *("pull_id", "site_id", "kind", "run_date", "fetched_at", "status", "ts"),
        (F.col("position") + 1).alias("hour_no"),
        local_day("ts").alias("local_day"),
        F.col("hour.temperature_2m").alias("temp_ext"),
        F.col("hour.relative_humidity_2m").alias("humid_ext"),
        (F.col("hour.sunshine_duration") / HOUR_SECONDS).alias("sunshine_duration"),
        outcome.alias("outcome"),
        F.when(F.col("ts").isNull(), F.col("hour.time")).alias("raw_time"),
    )


def quarantine_weather_pulls(decoded: DataFrame, output_dir: str) -> None:
    """Quarantine invalid responses and hourly rows from ``decode_weather_pulls`` with their reason."""
    quarantine(
        decoded,
        ["kind", "hour_no", "raw_time"],
        f"{output_dir}/quarantine/weather_pulls",
    )
