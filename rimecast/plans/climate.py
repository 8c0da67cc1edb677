"""Reports on indoor climate and heating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimecast.functions.clock import local_day
from rimecast.functions.metrics import quantiles
from rimecast.keys import SERIES_KEY, SITE_DAY_KEY, SITE_HOUR_KEY
from rimecast.operators.daily import moving_average_name, add_moving_averages
from rimecast.operators.features import compute_daily_statistics
from rimecast.operators.lookup import sort_merge_join, get_site_timezones
from rimecast.operators.readings import filter_indoor_readings
from rimecast.operators.resample import fill_gaps
from rimecast.operators.switches import compute_daily_runtime
from rimecast.operators.weather import is_observation
from rimecast.plans.features import load_indoor_means, load_indoor_totals, load_weather
from rimecast.plans.history import stored_readings
from rimecast.settings import DEFAULTS, Settings
from rimecast.sources.tables import read_table

# A variable with a standard deviation below this threshold is treated as constant, so no regression can be fitted.
_MIN_DEVIATION = 1e-6


def indoor_outdoor_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute indoor minus outdoor temperature per site and local day, with a moving average over three calendar days."""
    indoor = fill_gaps(
        load_indoor_means(spark, data_dir).where("sensor = 'temperature'"),
        settings.fill_limit_hours,
    )
    outdoor = (
        load_weather(spark, data_dir)
        .where(is_observation())
        .groupBy("site_id", F.col("ts").alias("hour_ts"))
        .agg(F.count("*").alias("n_rows"), F.sum("temp_ext").alias("outdoor_sum"))
    )
    daily_stats = (
        sort_merge_join(outdoor, indoor, SITE_HOUR_KEY)
        .repartition("site_id")
        .join(get_site_timezones(read_table(spark, data_dir, "sites")), "site_id")
        .groupBy("site_id", local_day("hour_ts").alias("local_day"))
        .agg(
            F.sum("n_rows").alias("n_hours"),
            F.expr("sum(hourly_value * n_rows) / sum(n_rows) AS indoor_mean"),
            F.expr("sum(outdoor_sum) / sum(n_rows) AS outdoor_mean"),
        )
        .withColumn("diff_mean", F.col("indoor_mean") - F.col("outdoor_mean"))
    )
    return add_moving_averages(daily_stats, ["diff_mean"], [3]).withColumnRenamed(
        moving_average_name("diff_mean", 3), "diff_ma3"
    )


def boiler_runtime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating hours and boiler starts per site and local day."""
    return compute_daily_runtime(stored_readings(spark, data_dir), "boiler")


def boiler_weather_response(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a least-squares linear regression of daily boiler hours on outdoor temperature for each site."""
    daily_stats = boiler_runtime_daily(spark, data_dir).join(
        indoor_outdoor_trend(spark, data_dir, settings), list(SITE_DAY_KEY)
    )
    site_stats = daily_stats.groupBy("site_id").agg(
        F.count("*").alias("n_days"),
        F.avg("on_hours").alias("mean_on_hours"),
        F.avg("outdoor_mean").alias("mean_outdoor"),
        F.covar_pop("on_hours", "outdoor_mean").alias("covariance"),
        F.stddev_pop("on_hours").alias("hours_deviation"),
        F.stddev_pop("outdoor_mean").alias("outdoor_deviation"),
    )
    hours_stddev, outdoor_stddev = (
        F.when(F.col(name) >= _MIN_DEVIATION, F.col(name))
        for name in ("hours_deviation", "outdoor_deviation")
    )
    slope = F.col("covariance") / outdoor_stddev**2
    return site_stats.select(
        *("site_id", "n_days", "mean_on_hours", "mean_outdoor"),
        slope.alias("slope"),
        (F.col("mean_on_hours") - slope * F.col("mean_outdoor")).alias("intercept"),
        ((F.col("covariance") / (hours_stddev * outdoor_stddev)) ** 2).alias(
            "r_squared"
        ),
    )


def fleet_monthly_climate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate indoor and outdoor climate by time zone and month, weighting site-days equally. Totals are marked ``all``."""
    sites = read_table(spark, data_dir, "sites")
    totals = load_indoor_totals(spark, data_dir, defer_clock=True)
    daily_stats = compute_daily_statistics(
        totals, load_weather(spark, data_dir), sites, settings
    )
    return (
        daily_stats.join(sites, "site_id")
        .withColumn(
            "year_month", F.substring_index(F.col("local_day").cast("string"), "-", 2)
        )
        .cube("tz", "year_month")
        .agg(
            F.count_distinct("site_id").alias("n_sites"),
            F.count("*").alias("n_days"),
            F.expr("count_if(external_temp_min < 0) AS n_frost_days"),
            F.avg("internal_temp_mean").alias("mean_indoor"),
            F.avg("external_temp_mean").alias("mean_outdoor"),
            F.avg("internal_humid_mean").alias("mean_indoor_humid"),
            F.min("internal_temp_min").alias("coldest_indoor"),
        )
        .fillna("all", ["tz", "year_month"])
    )


def indoor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-robust percentiles (p05, p50, p95) of raw indoor temperature and humidity per site and local month."""
    return (
        filter_indoor_readings(stored_readings(spark, data_dir))
        .groupBy(*SERIES_KEY, F.trunc("local_day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_values"),
            quantiles("reading", (0.05, 0.5, 0.95)).alias("found"),
        )
        .selectExpr(
            *SERIES_KEY,
            "month_start",
            "n_values",
            "found[0] AS p05",
            "found[1] AS p50",
            "found[2] AS p95",
        )
    )
