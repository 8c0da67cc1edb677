"""Completeness and data quality reports for the prediction inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimecast.files import materialize_as_parquet
from rimecast.functions.clock import hours_in_local_day, local_day, utc_day
from rimecast.functions.metrics import quantiles
from rimecast.keys import RUN_KEY, SITE_KEY, SITE_DAY_KEY
from rimecast.ml.scaling import MIN_SPREAD
from rimecast.operators.features import (
    LABEL,
    feature_array,
    feature_name_at,
    feature_names,
)
from rimecast.operators.lookup import sort_merge_join, with_site_timezone
from rimecast.operators.readings import filter_valid_readings
from rimecast.operators.resample import fill_gaps, find_long_gaps
from rimecast.operators.runs import build_run_features
from rimecast.operators.weather import WEATHER_MEASURES, is_observation
from rimecast.plans.features import (
    build_features_with_pulls,
    load_indoor_means,
    run_feature_rows,
    load_features,
    load_weather,
)
from rimecast.plans.ingest import (
    get_landed_runs,
    landed_sensor_pulls,
    landed_weather_pulls,
)
from rimecast.settings import DEFAULTS, Settings
from rimecast.sources.tables import read_table, read_tables, create_small_dataframe

# HyperLogLog sketches with 2 ** 14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def sensor_gap_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report indoor sensor gaps that exceed the fill limit, with the values before and after each gap."""
    return find_long_gaps(load_indoor_means(spark, data_dir), settings.fill_limit_hours)


def hour_coverage_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the hours with an indoor temperature, an outdoor temperature and both, per site and local day."""
    temperatures = load_indoor_means(spark, data_dir).where("sensor = 'temperature'")
    indoor = fill_gaps(temperatures, settings.fill_limit_hours).select(
        "site_id", "hour_ts", "filled"
    )
    observations = load_weather(spark, data_dir).where(is_observation())
    outdoor = observations.selectExpr("site_id", "ts AS hour_ts", "true AS outdoor")
    hourly_coverage = (
        indoor.unionByName(outdoor, allowMissingColumns=True)
        .groupBy("site_id", "hour_ts")
        .agg(F.max("filled").alias("filled"), F.max("outdoor").alias("outdoor"))
    )
    daily_coverage = (
        with_site_timezone(
            hourly_coverage, read_table(spark, data_dir, "sites"), spread_by="hour_ts"
        )
        .groupBy("site_id", "tz", local_day("hour_ts").alias("local_day"))
        .agg(
            F.count("filled").alias("n_indoor"),
            F.count_if("filled").alias("n_filled"),
            F.count("outdoor").alias("n_outdoor"),
            F.expr("count_if(outdoor AND filled IS NOT NULL) AS n_both"),
        )
        .withColumn("day_hours", hours_in_local_day("local_day"))
    )
    return daily_coverage.selectExpr(
        *SITE_DAY_KEY,
        "day_hours",
        "n_indoor",
        "n_filled",
        "n_outdoor",
        "n_both",
        "n_both / day_hours AS coverage",
    )


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast bias, MAE and RMSE against later observations, per site and measure.

    This matters because models are trained on observed next-day weather but use forecasts at inference time.
    """
    error_exprs = [
        F.expr(
            f"avg(if(kind = 'forecast', {name}, NULL)) - avg(if(kind = 'historical', {name}, NULL)) AS {name}"
        )
        for name in WEATHER_MEASURES
    ]
    return (
        load_weather(spark, data_dir)
        .groupBy("site_id", "ts")
        .agg(*error_exprs)
        .unpivot("site_id", list(WEATHER_MEASURES), "measure", "error")
        .where("error IS NOT NULL")
        .groupBy("site_id", "measure")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg("error").alias("bias"),
            F.avg(F.abs("error")).alias("mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def reporting_sites_estimate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the distinct count of sites reporting each sensor, per UTC day and over the rolling lookback window."""
    daily_sketches = (
        filter_valid_readings(read_table(spark, data_dir, "readings"))
        .groupBy("sensor", utc_day("ts").alias("utc_day"), "site_id")
        .agg(F.count("*").alias("n_readings"))
        .groupBy("sensor", "utc_day")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_agg("site_id", _SKETCH_BITS).alias("sites"),
        )
    )
    lookback = (
        Window.partitionBy("sensor")
        .orderBy(F.unix_date("utc_day"))
        .rangeBetween(1 - settings.lookback_days, 0)
    )
    return daily_sketches.select(
        "sensor",
        "utc_day",
        "n_readings",
        F.hll_sketch_estimate("sites").alias("sites_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sites").over(lookback)).alias(
            f"sites_{settings.lookback_days}_days"
        ),
    )


def run_health_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each landed run's status: why it has no prediction, or how stale and incomplete its features were."""
    feature_stats = run_feature_rows(spark, data_dir, settings).select(
        *RUN_KEY,
        "feature_day",
        F.datediff("run_date", "feature_day").alias("age_days"),
        F.size(F.filter(feature_array(feature_names(settings)), F.isnull)).alias(
            "n_null_features"
        ),
    )
    sites, saved_models = read_tables(spark, data_dir, "sites", "saved_models")
    sites_with_model = sites.join(saved_models, "model_id", "left_semi").select(
        "site_id", "model_id"
    )
    status = (
        F.when(F.col("feature_day").isNull(), "no_features")
        .when(F.col("model_id").isNull(), "no_model")
        .when(F.col("age_days") > 1, "stale")
        .when(F.col("n_null_features") > 0, "incomplete")
        .otherwise("ok")
    )
    runs = (
        get_landed_runs(spark, data_dir)
        .join(feature_stats, list(RUN_KEY), "left")
        .join(sites_with_model, "site_id", "left")
    )
    return runs.withColumn("status", status).drop("model_id")


def _reindex_by_feature(
    summary: DataFrame, names: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Replace ``position`` with the feature name, and add rows with zero counts for missing features."""
    features = create_small_dataframe(
        summary.sparkSession, enumerate(names), "position int, feature string"
    )
    return (
        features.join(summary, "position", "left")
        .drop("position")
        .fillna(0, list(count_cols))
    )


def feature_label_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each feature: null count, summary statistics, per-class means and correlation with the label."""
    names = feature_names(settings)
    feature_values = load_features(spark, data_dir, settings).select(
        F.col(LABEL).alias("label"),
        F.posexplode(feature_array(names)).alias("position", "value"),
    )
    label_stddev = "stddev_pop(if(value IS NULL, NULL, label))"
    correlation = F.expr(
        f"try_divide(covar_pop(value, label), stddev_pop(value) * {label_stddev})"
    )
    profile = feature_values.groupBy("position").agg(
        F.count("value").alias("n_values"),
        F.expr("count_if(value IS NULL) AS n_null"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("std_value"),
        F.expr("avg(if(label = 1, value, NULL)) AS mean_freezing"),
        F.expr("avg(if(label = 0, value, NULL)) AS mean_mild"),
        F.when(F.stddev_pop("value") >= MIN_SPREAD, correlation).alias("label_corr"),
    )
    return _reindex_by_feature(profile, names, ["n_values", "n_null"])


def feature_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate quartiles per feature and label, to show which features separate freezing from mild days."""
    names = feature_names(settings)
    counts = feature_array([f"count({name})" for name in names])
    quartiles = F.array(*(quantiles(name, (0.25, 0.5, 0.75)) for name in names))
    return (
        load_features(spark, data_dir, settings)
        .groupBy(F.col(LABEL).alias("label"))
        .agg(counts.alias("counts"), quartiles.alias("quartiles"))
        .select("*", F.posexplode("counts").alias("position", "n_values"))
        .where("n_values > 0")
        .select(
            feature_name_at("position", names).alias("feature"),
            "label",
            "n_values",
            *(
                F.expr(f"quartiles[position][{index}] AS {name}")
                for index, name in enumerate(("p25", "p50", "p75"))
            ),
        )
    )


def serving_feature_skew(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure training-serving skew per feature by comparing served values with the same day's training values."""
    names = feature_names(settings)
    pulls = [
        materialize_as_parquet(loader(spark, data_dir))
        for loader in (landed_sensor_pulls, landed_weather_pulls)
    ]
    serving_df = build_run_features(
        *pulls, read_table(spark, data_dir, "sites"), settings
    ).select("site_id", "feature_day", feature_array(names).alias("served"))
    refreshed_features = build_features_with_pulls(spark, data_dir, *pulls, settings)
    training_df = refreshed_features.select(
        *SITE_DAY_KEY, feature_array(names).alias("learned")
    )
    # The wide feature rows (one per day) are already partitioned by site. Joining on the day too would reshuffle them.
    pairs = (
        sort_merge_join(training_df, serving_df, SITE_KEY)
        .where("datediff(feature_day, local_day) = 0")
        .select(
            F.posexplode(F.arrays_zip("served", "learned")).alias("position", "pair")
        )
        .selectExpr("position", "pair.*", "pair.served - pair.learned AS difference")
    )
    skew = pairs.groupBy("position").agg(
        F.count("difference").alias("n_both"),
        F.expr("count_if((served IS NULL) != (learned IS NULL)) AS n_one_null"),
        F.avg("difference").alias("mean_diff"),
        F.avg(F.abs("difference")).alias("mean_abs_diff"),
        F.max(F.abs("difference")).alias("max_abs_diff"),
    )
    return _reindex_by_feature(skew, names, ["n_both", "n_one_null"])
