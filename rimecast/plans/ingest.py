"""Jobs that ingest landed hub and weather responses into tables and audit rejected data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimecast.files import checkpoint_to_shared_dir, output_folder
from rimecast.functions.clock import utc_day, utc_day_bounds
from rimecast.keys import RUN_KEY, SERIES_TIMESTAMP_KEY
from rimecast.operators.history import filter_new_or_updated
from rimecast.operators.lookup import get_input_sensors
from rimecast.operators.pulled import filter_valid_weather_hours, get_latest_readings
from rimecast.operators.runs import (
    lookback_days,
    get_weather_date_range,
    build_run_requests,
)
from rimecast.operators.weather import (
    WEATHER_MEASURES,
    best_weather,
    filter_known_sites,
    get_weather_candidates,
)
from rimecast.session import run_concurrently
from rimecast.settings import DEFAULTS, Settings
from rimecast.sources.outputs import get_history_table, with_origin
from rimecast.sources.partitioned import PartitionedTable, week_start
from rimecast.sources.sensor_pulls import (
    decode_sensor_pulls,
    parse_sensor_pulls,
    quarantine_sensor_pulls,
    explode_state_records,
)
from rimecast.sources.tables import read_table, read_tables, write_table
from rimecast.sources.weather_pulls import (
    decode_weather_pulls,
    parse_weather_pulls,
    quarantine_weather_pulls,
)

_MEASURE_SCHEMA = "temp_ext double, humid_ext double, sunshine_duration double"
_PULLED_WEATHER_SCHEMA = (
    f"pull_id bigint, hour_no int, site_id bigint, kind string, run_date date, ts timestamp, {_MEASURE_SCHEMA}, "
    "run_week date"
)
_BEST_WEATHER_SCHEMA = (
    f"site_id bigint, ts timestamp, kind string, origin string, {_MEASURE_SCHEMA}, "
    "fetched_at timestamp, pull_id bigint, hour_no int, week date"
)


def landed_sensor_pulls(
    spark: SparkSession, data_dir: str, target_date: date | None = None
) -> DataFrame:
    """Load and decode the hub responses for all runs, or only those for ``target_date``."""
    payloads, sites, sensors = read_tables(
        spark, data_dir, "sensor_payloads", "sites", "sensors"
    )
    return decode_sensor_pulls(
        _filter_by_run_date(payloads, target_date), sites, sensors
    )


def landed_weather_pulls(
    spark: SparkSession, data_dir: str, target_date: date | None = None
) -> DataFrame:
    """Load and decode the weather responses for all runs, or only those for ``target_date``."""
    payloads, sites = read_tables(spark, data_dir, "weather_payloads", "sites")
    return decode_weather_pulls(_filter_by_run_date(payloads, target_date), sites)


def _filter_by_run_date(payloads: DataFrame, target_date: date | None) -> DataFrame:
    return (
        payloads
        if target_date is None
        else payloads.where(F.col("run_date") == F.lit(target_date))
    )


def get_landed_runs(
    spark: SparkSession, data_dir: str, target_date: date | None = None
) -> DataFrame:
    """Return runs that have a landed response, with sensor and weather pull counts, optionally filtered by date."""
    sensor_payloads, weather_payloads = read_tables(
        spark, data_dir, "sensor_payloads", "weather_payloads"
    )
    pulls = sensor_payloads.select(
        *RUN_KEY, "pull_id", F.lit(True).alias("of_sensor")
    ).union(weather_payloads.select(*RUN_KEY, "pull_id", F.lit(False)))
    return (
        _filter_by_run_date(pulls, target_date)
        .distinct()
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("count_if(of_sensor) AS n_sensor_pulls"),
            F.expr("count_if(NOT of_sensor) AS n_weather_pulls"),
        )
    )


def sensor_state_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw state records from all usable hub responses, deduplicating pulls that landed more than once."""
    records = explode_state_records(
        read_table(spark, data_dir, "sensor_payloads")
    ).where("record_no IS NOT NULL")
    return records.select(
        "pull_id",
        "record_no",
        *RUN_KEY,
        "entity_id",
        "state",
        "last_changed",
        "last_updated",
    )


def sensor_state_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state record with its matching input sensors and its timestamp and value, or the rejection reason."""
    routed = landed_sensor_pulls(spark, data_dir).where("sensor IS NOT NULL")
    return routed.select(
        "pull_id",
        "record_no",
        "sensor",
        *RUN_KEY,
        "ts",
        "local_day",
        "reading",
        "outcome",
    )


def sensor_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hub response's status and its counts of unrouted, decoded and rejected records."""
    pull_columns = [
        "pull_id",
        "site_id",
        "requested_entity",
        "run_date",
        "status",
        "n_landed",
    ]
    records = (
        landed_sensor_pulls(spark, data_dir)
        .groupBy(*pull_columns, "record_no")
        .agg(
            F.expr("bool_or(outcome = 'unrouted') AS unrouted"),
            F.expr("bool_or(outcome = 'ok') AS decoded"),
        )
    )
    counts = records.groupBy(pull_columns).agg(
        F.count("record_no").alias("n_records"),
        F.count_if("unrouted").alias("n_unrouted"),
        F.count_if("decoded").alias("n_decoded"),
    )
    return counts.withColumn("n_rejected", F.expr("n_records - n_unrouted - n_decoded"))


def _with_attempts(
    requests: DataFrame, parsed_pulls: DataFrame, subject_column: str
) -> DataFrame:
    """Add an attempt count and a retry flag to each request. Any well-formed response clears the flag."""
    attempts = parsed_pulls.groupBy(*RUN_KEY, subject_column).agg(
        F.count("*").alias("n_attempts"),
        F.expr("NOT bool_or(status IN ('ok', 'empty')) AS must_retry"),
    )
    return requests.join(attempts, [*RUN_KEY, subject_column], "left").fillna(
        {"n_attempts": 0, "must_retry": True}
    )


def _get_planned_runs(
    spark: SparkSession, data_dir: str, target_date: date | None
) -> DataFrame:
    if target_date is None:
        return get_landed_runs(spark, data_dir)
    return read_table(spark, data_dir, "sites").select(
        "site_id", F.lit(target_date).alias("run_date")
    )


def sensor_request_plan(
    spark: SparkSession,
    data_dir: str,
    target_date: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List hub requests and their retry status for each landed run, or for every site on ``target_date``."""
    payloads, sensors = read_tables(spark, data_dir, "sensor_payloads", "sensors")
    entities = (
        get_input_sensors(sensors)
        .selectExpr("site_id", "entity_id AS requested_entity")
        .distinct()
    )
    start_time, end_time = utc_day_bounds(*lookback_days(settings))
    requests = (
        _get_planned_runs(spark, data_dir, target_date)
        .join(entities, "site_id")
        .select(
            *RUN_KEY,
            "requested_entity",
            start_time.alias("start_time"),
            end_time.alias("end_time"),
        )
    )
    return _with_attempts(requests, parse_sensor_pulls(payloads), "requested_entity")


def weather_request_plan(
    spark: SparkSession,
    data_dir: str,
    target_date: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List weather requests and their retry status for each landed run, or for every site on ``target_date``."""
    payloads, sites = read_tables(spark, data_dir, "weather_payloads", "sites")
    start_date, end_date = get_weather_date_range(settings)
    requests = (
        _get_planned_runs(spark, data_dir, target_date)
        .join(sites, "site_id")
        .withColumn("kind", F.explode(F.lit(["historical", "forecast"])))
        .select(
            *RUN_KEY,
            "kind",
            "latitude",
            "longitude",
            "tz",
            start_date.alias("start_date"),
            end_date.alias("end_date"),
        )
    )
    return _with_attempts(requests, parse_weather_pulls(payloads), "kind")


def due_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_date: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the hub and weather requests due for each site on a target date, even if no response has landed.

    If ``target_date`` is omitted, uses the latest landed date and the following day. A request is 'missing' if it has
    no pulls, 'done' if any pull returned data, and 'retry' otherwise. Requests that are not done are written to
    ``open_requests``.
    """
    sites, sensors = read_tables(spark, data_dir, "sites", "sensors")
    sensor_payloads, weather_payloads = read_tables(
        spark, data_dir, "sensor_payloads", "weather_payloads"
    )
    dates = [target_date]
    if target_date is None:
        latest_date = (
            sensor_payloads.select("run_date")
            .union(weather_payloads.select("run_date"))
            .agg(F.max("run_date"))
            .first()[0]
        )
        dates = [latest_date, latest_date + timedelta(days=1)] if latest_date else []

    is_due = F.col("run_date").isin(dates)
    request_key = [*RUN_KEY, "kind", "subject"]
    sensor_pulls = parse_sensor_pulls(sensor_payloads.where(is_due)).select(
        *RUN_KEY, F.lit("sensor"), "requested_entity", "status"
    )
    weather_pulls = parse_weather_pulls(weather_payloads.where(is_due)).select(
        *RUN_KEY, "kind", F.lit("weather"), "status"
    )
    attempts = (
        sensor_pulls.union(weather_pulls)
        .toDF(*request_key, "status")
        .groupBy(request_key)
        .agg(
            F.count("*").alias("n_pulls"),
            F.expr("if(bool_or(status = 'ok'), 'done', 'retry') AS status"),
        )
    )
    runs = sites.withColumn("run_date", F.explode(F.lit(dates).cast("array<date>")))
    requests = build_run_requests(runs, sensors, settings).join(
        attempts, request_key, "left"
    )
    request_statuses = checkpoint_to_shared_dir(
        requests.fillna({"n_pulls": 0, "status": "missing"}).withColumnRenamed(
            "run_date", "target_date"
        )
    )
    write_table(
        request_statuses.where("status != 'done'"),
        f"{output_folder(spark, output_dir)}/open_requests",
    )
    return request_statuses


def sensor_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest deduplicated readings from all landed hub responses, keeping the value from the latest pull.

    Upserts into ``pulled_readings``, partitioned by local day, and writes ``quarantine/sensor_pulls``. Readings are
    retained after their source responses are purged, and reruns are idempotent.
    """
    folder = output_folder(spark, output_dir)
    decoded = checkpoint_to_shared_dir(landed_sensor_pulls(spark, data_dir))
    table = get_history_table(spark, folder, settings, "pulled_readings")
    readings = with_origin(get_latest_readings(decoded), "pulled")
    run_concurrently(
        spark,
        lambda: table.upsert(
            lambda: filter_new_or_updated(readings, table.read_partitions_of(readings)),
            SERIES_TIMESTAMP_KEY,
        ),
        lambda: quarantine_sensor_pulls(decoded, folder),
    )
    return table.read().select(
        "site_id", "sensor", "ts", "local_day", "reading", "pull_id"
    )


def weather_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest hourly rows from all landed weather responses, with absolute timestamps and sunshine duration in hours.

    Appends pulls that are not yet in ``pulled_weather`` and writes ``quarantine/weather_pulls``.
    """
    folder = output_folder(spark, output_dir)
    decoded = checkpoint_to_shared_dir(landed_weather_pulls(spark, data_dir))
    quarantine_weather_pulls(decoded, folder)
    hours = filter_valid_weather_hours(decoded).withColumn(
        "run_week", week_start("run_date")
    )
    table = PartitionedTable(
        spark,
        f"{folder}/pulled_weather",
        _PULLED_WEATHER_SCHEMA,
        "run_week",
        ("pull_id", "hour_no"),
    )
    table.append(
        lambda: hours.join(
            table.read_partitions_of(hours).select("pull_id").distinct(),
            "pull_id",
            "anti",
        )
    )
    return table.read().drop("run_week")


def weather_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each weather response's status and its counts of total hours, valid hours and valid hours with no temperature."""
    return (
        landed_weather_pulls(spark, data_dir)
        .groupBy("pull_id", "site_id", "kind", "run_date", "status")
        .agg(
            F.count("hour_no").alias("n_times"),
            F.expr("count_if(outcome = 'ok') AS n_kept"),
            F.expr("count_if(outcome = 'ok' AND temp_ext IS NULL) AS n_null_temp"),
        )
    )


def load_weather_candidates(
    spark: SparkSession,
    data_dir: str,
    decoded_pulls: DataFrame,
    defer_sites: bool = False,
) -> list[DataFrame]:
    """Load the stored and pulled candidate rows for ``best_weather``.

    If ``defer_sites`` is set, stored rows from unknown sites are kept, to be dropped by a later join with the catalog.
    """
    weather, sites = read_tables(spark, data_dir, "weather_hours", "sites")
    stored_weather = weather if defer_sites else filter_known_sites(weather, sites)
    return [
        get_weather_candidates(stored_weather, "stored"),
        get_weather_candidates(filter_valid_weather_hours(decoded_pulls), "pulled"),
    ]


def weather_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert weather by site and hour: observations replace forecasts, and revisions replace older values.

    The ``weather`` table is initialized from the stored hours. Only weekly partitions affected by the pulls are rewritten.
    """
    folder = output_folder(spark, output_dir)
    stored_weather, pulled_weather = (
        candidates.withColumn("week", week_start(utc_day("ts")))
        for candidates in load_weather_candidates(
            spark, data_dir, landed_weather_pulls(spark, data_dir)
        )
    )
    table = PartitionedTable(
        spark, f"{folder}/weather", _BEST_WEATHER_SCHEMA, "week", ("site_id", "ts")
    )
    if not table.exists():
        table.merge(stored_weather, best_weather)
    table.merge(pulled_weather, best_weather)
    return table.read().select("site_id", "ts", "kind", "origin", *WEATHER_MEASURES)
