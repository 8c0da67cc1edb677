"""Hourly alignment of indoor readings, observed weather and next-day weather.

Duplicate weather rows are retained: an hour with two observations and three next-day rows yields six aligned rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimecast.functions.clock import add_hours, local_day, truncate_to_local_hour
from rimecast.keys import SITE_KEY, SITE_HOUR_KEY
from rimecast.operators.lookup import (
    repartition_by_keys,
    pre_partition_by_keys,
    sort_merge_join,
    get_site_timezones,
    estimate_num_partitions,
    with_site_timezone,
)
from rimecast.operators.readings import (
    INDOOR_MEASURES,
    as_totals,
    filter_indoor_readings,
    aggregate_totals,
)
from rimecast.operators.resample import forward_fill_column, cumulative_hourly_window
from rimecast.operators.weather import (
    FORECAST_LEAD_HOURS,
    FORECAST_MEASURES,
    FORECAST_NAMES,
    WEATHER_MEASURES,
    is_observation,
    filter_known_sites,
    get_next_day_weather,
)

# Maps each hourly difference column to its (indoor, outdoor) measures.
DIFFERENCES = {
    "temp_diff_int_ext": ("temp_int", "temp_ext"),
    "humid_diff_int_ext": ("humid_int", "humid_ext"),
}

# Selects which weather rows to use when a site's hour has multiple versions.
WeatherSelector = Callable[[DataFrame], DataFrame]

_MEASURES = (*WEATHER_MEASURES, *INDOOR_MEASURES.values(), *FORECAST_MEASURES)
_PARTIAL_AGGREGATES = ("count", "sum", "min", "max")


def align_all_hours(
    indoor: DataFrame, weather: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the eight measures for every hour in any input. The joins' partition count scales with input size."""
    num_partitions = estimate_num_partitions(indoor, weather)

    def full_outer_join(*dfs: DataFrame) -> DataFrame:
        return sort_merge_join(
            *(pre_partition_by_keys(df, SITE_HOUR_KEY, num_partitions) for df in dfs),
            SITE_HOUR_KEY,
            "full",
        )

    historical = filter_known_sites(
        weather.where("kind = 'historical'"), sites
    ).withColumnRenamed("ts", "hour_ts")
    return full_outer_join(
        full_outer_join(historical, indoor), get_next_day_weather(weather, sites)
    ).select(*SITE_HOUR_KEY, *_MEASURES)


def align_hours(indoor: DataFrame, weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the eight measures and two differences for hours with both an indoor and an outdoor temperature."""
    observations = weather.where(is_observation()).withColumnRenamed("ts", "hour_ts")
    valid_indoor = with_site_timezone(
        indoor.where("temp_int IS NOT NULL"), sites, spread_by="hour_ts"
    )
    same_day = sort_merge_join(observations, valid_indoor, SITE_HOUR_KEY)
    return sort_merge_join(
        same_day, get_next_day_weather(weather, sites), SITE_HOUR_KEY, "left"
    ).select(
        *SITE_HOUR_KEY,
        local_day("hour_ts").alias("local_day"),
        *_MEASURES,
        *(
            (F.col(indoor_col) - F.col(outdoor_col)).alias(name)
            for name, (indoor_col, outdoor_col) in DIFFERENCES.items()
        ),
    )


def summarise_aligned_hours(
    readings: DataFrame,
    weather: DataFrame,
    sites: DataFrame,
    fill_limit: int,
    group_keys: Sequence[str] = SITE_KEY,
    weather_selector: WeatherSelector | None = None,
) -> DataFrame:
    """Compute the hourly aggregates of ``align_hours`` directly from readings (or their totals) and weather.

    Each hour has ``n_rows`` and, for each of the ten measures, ``<measure>_count``, ``_sum``, ``_min`` and ``_max``.
    Inputs are combined in one aggregation instead of joins, and each is then weighted by the others' row counts. The
    cost therefore scales with the number of duplicate rows rather than with their Cartesian product.
    """
    hourly_aggregates = _summarise_inputs(
        _partition_inputs_by_site(
            readings, weather, sites, group_keys, weather_selector
        ),
        group_keys,
    )
    first_forecast_hour = F.min(F.expr("if(n_tomorrow > 0, hour_ts, NULL)")).over(
        cumulative_hourly_window(group_keys)
    )
    filled = hourly_aggregates.withColumns(
        {
            "first_weather": add_hours(first_forecast_hour, FORECAST_LEAD_HOURS),
            **{
                measure: forward_fill_column(measure, fill_limit, group_keys)
                for measure in INDOOR_MEASURES.values()
            },
        }
    )
    # The first day of weather is never used as next-day weather. This affects its own first hour on a 25-hour day.
    forecast_day = local_day(add_hours("hour_ts", FORECAST_LEAD_HOURS))
    hours = (
        filled.where("temp_int IS NOT NULL AND temp_ext_count > 0")
        .join(get_site_timezones(sites), "site_id")
        .withColumn("local_day", local_day("hour_ts"))
        .withColumn(
            "looks_ahead",
            F.expr("hour_ts > first_weather") | (forecast_day > F.col("local_day")),
        )
        .withColumn("repeats", F.expr("if(looks_ahead, greatest(n_tomorrow, 1), 1)"))
        .withColumn("n_rows", F.expr("temp_ext_count * repeats"))
    )
    return hours.selectExpr(
        *group_keys, "hour_ts", "local_day", "n_rows", *_weighted_summaries()
    )


def _weighted_summaries() -> list[str]:
    """Build SQL expressions for each measure's count, sum, minimum and maximum over an hour's aligned rows.

    Each observation is counted ``repeats`` times, and each next-day row once per observation.
    """
    measure_exprs = {}
    for name in WEATHER_MEASURES:
        measure_exprs[name] = (
            f"{name}_count * repeats",
            f"{name}_sum * repeats",
            f"{name}_min",
            f"{name}_max",
        )
    for name in FORECAST_MEASURES:
        weighted = (
            f"{name}_count * temp_ext_count",
            f"{name}_sum * temp_ext_count",
            f"{name}_min",
            f"{name}_max",
        )
        measure_exprs[name] = tuple(
            f"if(looks_ahead, {expr}, NULL)" for expr in weighted
        )
    for name in INDOOR_MEASURES.values():
        measure_exprs[name] = (
            f"if({name} IS NULL, 0, n_rows)",
            f"{name} * n_rows",
            name,
            name,
        )
    for name, (indoor_col, outdoor_col) in DIFFERENCES.items():
        measure_exprs[name] = (
            f"if({indoor_col} IS NULL, 0, {outdoor_col}_count * repeats)",
            f"({indoor_col} * {outdoor_col}_count - {outdoor_col}_sum) * repeats",
            f"{indoor_col} - {outdoor_col}_max",
            f"{indoor_col} - {outdoor_col}_min",
        )
    return [
        f"{expr} AS {name}_{agg}"
        for name, exprs in measure_exprs.items()
        for agg, expr in zip(_PARTIAL_AGGREGATES, exprs)
    ]


def _partition_inputs_by_site(
    readings: DataFrame,
    weather: DataFrame,
    sites: DataFrame,
    group_keys: Sequence[str],
    weather_selector: WeatherSelector | None,
) -> DataFrame:
    """Union indoor totals and weather rows with their ``hour_ts``, partitioned by site to avoid later shuffles.

    Readings are pre-aggregated, so a site's row count is bounded by its time range. Weather is already hourly and is
    shuffled once, unaggregated, because its same-day and next-day aggregates are several times larger.
    ``weather_selector``, if given, is applied after the shuffle.
    """
    indoor = aggregate_totals(as_totals(filter_indoor_readings(readings)), group_keys)
    num_partitions = estimate_num_partitions(readings, weather)
    if weather_selector is not None:
        indoor = pre_partition_by_keys(indoor, SITE_KEY, num_partitions)
        weather = weather_selector(
            pre_partition_by_keys(weather, SITE_KEY, num_partitions)
        )
    observed = is_observation().alias("observed")
    outdoor = weather.select(
        *group_keys, F.col("ts").alias("hour_ts"), observed, *WEATHER_MEASURES
    )
    combined = indoor.withColumnRenamed("ts", "hour_ts").unionByName(
        outdoor, allowMissingColumns=True
    )
    inputs = repartition_by_keys(combined, SITE_KEY, num_partitions)
    if "hour_ts" in indoor.columns:
        return inputs
    hour = F.when(F.col("sensor").isNull(), F.col("hour_ts")).otherwise(
        truncate_to_local_hour("hour_ts")
    )
    return inputs.join(get_site_timezones(sites), "site_id").withColumn("hour_ts", hour)


def _summarise_inputs(inputs: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute each hour's indoor means, and aggregate its observations and the ``n_tomorrow`` rows 24 hours later."""
    sum_exprs = (
        f"if(sensor = '{sensor}', reading_sum, NULL) AS {name}"
        for sensor, name in INDOOR_MEASURES.items()
    )
    exploded = (
        inputs.withColumn(
            "lead", F.explode(F.array(F.lit(0), F.lit(FORECAST_LEAD_HOURS)))
        )
        .where("if(sensor IS NULL, lead > 0 OR observed, lead = 0)")
        .withColumn("hour_ts", add_hours("hour_ts", -F.col("lead")))
        .selectExpr(
            *group_keys,
            "hour_ts",
            "lead",
            "n_readings",
            *sum_exprs,
            *(
                f"if(lead = 0, {measure}, NULL) AS {measure}"
                for measure in WEATHER_MEASURES
            ),
            *(
                f"if(lead > 0, {measure}, NULL) AS {name}"
                for measure, name in FORECAST_NAMES.items()
            ),
        )
    )
    aggregates = [
        "count_if(lead > 0) AS n_tomorrow",
        *(
            f"sum({name}) / sum(if({name} IS NULL, NULL, n_readings)) AS {name}"
            for name in INDOOR_MEASURES.values()
        ),
        *(
            f"{agg}({name}) AS {name}_{agg}"
            for name in WEATHER_MEASURES + FORECAST_MEASURES
            for agg in _PARTIAL_AGGREGATES
        ),
    ]
    return exploded.groupBy(*group_keys, "hour_ts").agg(*map(F.expr, aggregates))
