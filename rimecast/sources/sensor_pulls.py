"""Parse hub state history responses into typed sensor readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimecast.functions.clock import local_day, truncate_to_local_hour
from rimecast.functions.decode import (
    decimal_number,
    iso_instant,
    switch_state,
    with_columns_no_pushdown,
)
from rimecast.operators.lookup import (
    get_input_sensors,
    skew_aware_join,
    get_site_timezones,
)
from rimecast.sources.pulls import parse_unique_pulls, quarantine, is_successful_pull

_DECODED_FIELDS = ("entity_id", "state", "last_changed")
_RECORD_FIELDS = (*_DECODED_FIELDS, "last_updated")


def parse_sensor_pulls(
    payloads: DataFrame, fields: Sequence[str] = _RECORD_FIELDS
) -> DataFrame:
    """Return one row per pull with its ``status`` (failed, malformed, empty or ok) and ``records``.

    ``records`` is the response's first inner array. Only the given ``fields`` are parsed, because Spark does not prune
    unused fields before shuffling a parsed response.
    """
    record_schema = ", ".join(f"{name} string" for name in fields)
    is_well_formed = F.forall(
        "body",
        lambda records: records.isNotNull()
        & F.forall(records, lambda record: record.isNotNull()),
    )
    pulls = parse_unique_pulls(
        payloads, f"array<array<struct<{record_schema}>>>"
    ).withColumn(
        "records", F.when(is_well_formed, F.coalesce(F.get("body", 0), F.array()))
    )
    status = (
        F.when(~is_successful_pull(), "failed")
        .when(F.col("records").isNull(), "malformed")
        .when(F.size("records") == 0, "empty")
        .otherwise("ok")
    )
    return pulls.withColumn("status", status).drop("body")


def explode_state_records(
    payloads: DataFrame, fields: Sequence[str] = _RECORD_FIELDS
) -> DataFrame:
    """Explode pulls into one row per record, numbered by ``record_no``.

    A pull without records produces a single row with a null ``record_no``.
    """
    pulls = parse_sensor_pulls(payloads, fields)
    records = pulls.select(
        "*", F.posexplode_outer("records").alias("position", "record")
    )
    flattened = records.select(
        "*", (F.col("position") + 1).alias("record_no"), "record.*"
    )
    return flattened.drop("records", "position", "record")


def decode_sensor_pulls(
    payloads: DataFrame, sites: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Join records to input sensors on site and entity ID, and decode their ``ts`` and ``reading``.

    No records are dropped. ``outcome`` is the pull's status if it has no records, and otherwise ``unrouted``,
    ``bad_time``, ``bad_state`` or ``ok``.
    """
    sensor_lookup = get_input_sensors(sensors).join(
        get_site_timezones(sites), "site_id"
    )
    state = F.col("state")
    reading = F.when(F.col("value_type") == "numeric", decimal_number(state)).otherwise(
        switch_state(state)
    )
    outcome = (
        F.when(F.col("record_no").isNull(), F.col("status"))
        .when(F.col("sensor").isNull(), "unrouted")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("reading").isNull(), "bad_state")
        .otherwise("ok")
    )
    records = explode_state_records(payloads, _DECODED_FIELDS)
    joined = skew_aware_join(
        records,
        sensor_lookup,
        ["site_id", "entity_id"],
        spread_by="pull_id",
        how="left",
    )
    return with_columns_no_pushdown(
        joined, ts=iso_instant(F.col("last_changed")), reading=reading
    ).select(
        *(
            "pull_id",
            "site_id",
            "requested_entity",
            "run_date",
            "fetched_at",
            "status",
            "n_landed",
        ),
        *("record_no", "sensor", "ts", "reading"),
        local_day("ts").alias("local_day"),
        truncate_to_local_hour("ts").alias("hour_ts"),
        outcome.alias("outcome"),
        F.when(outcome != "ok", F.struct("entity_id", "state", "last_changed")).alias(
            "raw"
        ),
    )


def quarantine_sensor_pulls(decoded: DataFrame, output_dir: str) -> None:
    """Quarantine invalid responses and records from ``decode_sensor_pulls`` with their reason and raw fields."""
    quarantine(
        decoded,
        ["record_no", "sensor", "raw.*"],
        f"{output_dir}/quarantine/sensor_pulls",
    )
