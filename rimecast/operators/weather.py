"""Hourly weather operators: cleaning, next-day shifting and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimecast.functions.clock import add_hours, local_day, local_midnight
from rimecast.functions.decode import finite_or_null
from rimecast.keys import PULL_ORDER, SITE_KEY
from rimecast.operators.lookup import skew_aware_join, get_site_timezones
from rimecast.operators.ranking import keep_top_per_key

# Maps each weather measure to its next-day forecast column.
FORECAST_NAMES = {
    "temp_ext": "temp_forecast",
    "humid_ext": "humid_forecast",
    "sunshine_duration": "sunshine_duration_forecast",
}
WEATHER_MEASURES = tuple(FORECAST_NAMES)
FORECAST_MEASURES = tuple(FORECAST_NAMES.values())
FORECAST_LEAD_HOURS = 24


def clean_weather(weather: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp and replace non-finite measures with null."""
    return weather.where("ts IS NOT NULL").withColumns(
        {measure: finite_or_null(measure) for measure in WEATHER_MEASURES}
    )


def filter_known_sites(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Keep only rows whose site is in the catalog."""
    return skew_aware_join(
        weather, sites.select("site_id"), SITE_KEY, spread_by="ts", how="left_semi"
    )


def is_observation() -> Column:
    """Return a predicate matching ``clean_weather`` rows that have an observed outdoor temperature."""
    return F.expr("kind = 'historical' AND temp_ext IS NOT NULL")


def get_next_day_weather(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Shift cleaned observations and forecasts back 24 elapsed hours, dropping unknown sites and each site's first local day."""
    first_timestamps = (
        weather.groupBy("site_id")
        .agg(F.min("ts").alias("first_ts"))
        .join(get_site_timezones(sites), "site_id")
    )
    second_days = first_timestamps.select(
        "site_id",
        local_midnight(F.date_add(local_day("first_ts"), 1)).alias("second_day"),
    )
    after_first_day = skew_aware_join(
        weather, second_days, SITE_KEY, spread_by="ts", no_larger_than=sites
    ).where("ts >= second_day")
    return after_first_day.select(
        "site_id",
        add_hours("ts", -FORECAST_LEAD_HOURS).alias("hour_ts"),
        *(F.col(measure).alias(name) for measure, name in FORECAST_NAMES.items()),
    )


def get_weather_candidates(weather: DataFrame, origin: str) -> DataFrame:
    """Return the rows eligible for ``best_weather``, tagged with their origin (``stored`` or ``pulled``)."""
    return (
        clean_weather(weather)
        .where("temp_ext IS NOT NULL")
        .withColumn("origin", F.lit(origin))
    )


def best_weather(candidates: DataFrame) -> DataFrame:
    """Deduplicate by site and timestamp, preferring observed over forecast, pulled over stored, then newer over older.

    The top-ranked row is kept intact. Stored rows have no fetch time, so their measures break ties.
    """
    precedence = [
        F.col("kind") == "historical",
        F.col("origin") == "pulled",
        *PULL_ORDER,
        "hour_no",
        *WEATHER_MEASURES,
    ]
    return keep_top_per_key(candidates, ["site_id", "ts"], precedence)
