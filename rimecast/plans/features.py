"""Pipeline steps that build daily features from readings and weather, for the stored history and for individual runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimecast.keys import RUN_KEY, SITE_KEY, SITE_DAY_KEY
from rimecast.operators.alignment import align_all_hours, align_hours
from rimecast.operators.daily import SUM_COLUMNS, fill_missing_days
from rimecast.operators.features import (
    LABEL,
    build_daily_features,
    compute_daily_statistics,
    feature_names,
)
from rimecast.operators.history import merge_pulled_totals
from rimecast.operators.lookup import pre_partition_by_keys, estimate_num_partitions
from rimecast.operators.pulled import get_latest_readings
from rimecast.operators.readings import (
    as_totals,
    filter_indoor_readings,
    compute_indoor_totals,
    filter_valid_readings,
    with_quarter_hour,
)
from rimecast.operators.resample import (
    fill_gaps,
    compute_hourly_means,
    pivot_indoor_series,
    resample,
)
from rimecast.operators.runs import build_run_features, get_run_readings
from rimecast.operators.weather import best_weather, clean_weather, get_next_day_weather
from rimecast.plans.ingest import (
    landed_sensor_pulls,
    landed_weather_pulls,
    load_weather_candidates,
)
from rimecast.settings import DEFAULTS, Settings
from rimecast.sources.tables import read_table, read_tables


def load_indoor_totals(
    spark: SparkSession, data_dir: str, defer_clock: bool = False
) -> DataFrame:
    """Load the stored indoor readings, aggregated to counts and sums within each local hour."""
    return compute_indoor_totals(
        *read_tables(spark, data_dir, "readings", "sites"), defer_clock
    )


def load_indoor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored indoor readings, aggregated to hourly means."""
    return compute_hourly_means(load_indoor_totals(spark, data_dir))


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored hourly weather, dropping null timestamps and replacing non-finite measures with null."""
    return clean_weather(read_table(spark, data_dir, "weather_hours"))


def hourly_resample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample temperature and humidity to dense hourly series in local time, filling the first hours of each gap."""
    return fill_gaps(
        load_indoor_means(spark, data_dir), settings.fill_limit_hours, dense=True
    )


def interval_resample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample temperature and humidity to dense series at each of ``step_minutes``, filling the first steps of each gap."""
    readings, sites = read_tables(spark, data_dir, "readings", "sites")
    indoor = filter_indoor_readings(filter_valid_readings(readings))
    return resample(indoor, sites, settings.step_minutes, settings.fill_limit_steps)


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's next-day input: the observed or forecast weather 24 elapsed hours after each hour."""
    return get_next_day_weather(
        load_weather(spark, data_dir), read_table(spark, data_dir, "sites")
    )


def hourly_outer_align(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Align weather, indoor values and next-day weather by hour, keeping every hour present in any of them."""
    indoor = pivot_indoor_series(hourly_resample(spark, data_dir, settings))
    return align_all_hours(
        indoor, load_weather(spark, data_dir), read_table(spark, data_dir, "sites")
    )


def aligned_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten hourly measures for hours that have both an indoor and an outdoor temperature."""
    indoor = pivot_indoor_series(
        fill_gaps(load_indoor_means(spark, data_dir), settings.fill_limit_hours)
    )
    return align_hours(
        indoor, load_weather(spark, data_dir), read_table(spark, data_dir, "sites")
    )


def daily_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the aligned hours into 34 statistics per site and local day, adding rows for missing days in between."""
    sites = read_table(spark, data_dir, "sites")
    totals = load_indoor_totals(spark, data_dir, defer_clock=True)
    daily_stats = compute_daily_statistics(
        totals, load_weather(spark, data_dir), sites, settings
    )
    return fill_missing_days(daily_stats, zeros=("n_hours", *SUM_COLUMNS))


def feature_table_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the 109 features and the ``freezing_on_tomorrow`` label for stored days with indoor and outdoor temperatures."""
    sites = read_table(spark, data_dir, "sites")
    totals = load_indoor_totals(spark, data_dir, defer_clock=True)
    return build_daily_features(totals, load_weather(spark, data_dir), sites, settings)


def load_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read ``settings.feature_table`` if set, otherwise build the feature table from the stored history."""
    if settings.feature_table is None:
        return feature_table_build(spark, data_dir, settings)
    return spark.read.parquet(settings.feature_table).select(
        *SITE_DAY_KEY, LABEL, *feature_names(settings)
    )


def build_features_with_pulls(
    spark: SparkSession,
    data_dir: str,
    sensor_pulls: DataFrame,
    weather_pulls: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the feature table from the stored history merged with the given decoded pulls.

    Readings are partitioned by site and quarter hour to reduce skew from high-volume sites. Deduplication, merging
    and aggregation then share a single shuffle.
    """
    stored_readings, sites = read_tables(spark, data_dir, "readings", "sites")
    partition_keys = (*SITE_KEY, "quarter")
    num_partitions = estimate_num_partitions(stored_readings, sensor_pulls)
    history, pulled_records = (
        pre_partition_by_keys(
            with_quarter_hour(filter_indoor_readings(df)),
            partition_keys,
            num_partitions,
        )
        for df in (filter_valid_readings(stored_readings), sensor_pulls)
    )
    readings = merge_pulled_totals(
        as_totals(history),
        as_totals(get_latest_readings(pulled_records, partition_keys)),
        partition_keys,
    )
    stored_weather, pulled_weather = load_weather_candidates(
        spark, data_dir, weather_pulls, defer_sites=True
    )
    weather = stored_weather.unionByName(pulled_weather, allowMissingColumns=True)
    return build_daily_features(readings, weather, sites, settings, choose=best_weather)


def feature_table_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the feature table that training will use once all landed pulls are ingested.

    Pulled readings fill timestamps missing from the history, and each hour uses its highest-precedence weather row.
    """
    pulls = landed_sensor_pulls(spark, data_dir), landed_weather_pulls(spark, data_dir)
    return build_features_with_pulls(spark, data_dir, *pulls, settings)


def run_lookback_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the input readings for each run's prediction: those from its own pulls within its UTC lookback days."""
    readings = get_run_readings(landed_sensor_pulls(spark, data_dir), settings)
    return readings.select(*RUN_KEY, "sensor", "ts", "reading", "pull_id")


def run_feature_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the row that each run scores: the 109 features for its latest day, using only the run's own pulls."""
    pulls = landed_sensor_pulls(spark, data_dir), landed_weather_pulls(spark, data_dir)
    return build_run_features(*pulls, read_table(spark, data_dir, "sites"), settings)
