"""The daily feature table: 34 statistics, 75 moving averages and the label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimecast.functions.labels import cutoff_label
from rimecast.keys import SITE_KEY
from rimecast.operators.alignment import WeatherSelector, summarise_aligned_hours
from rimecast.operators.daily import (
    STATISTICS,
    moving_average_name,
    add_moving_averages,
    summarise_days,
)
from rimecast.settings import DEFAULTS, Settings

LABEL = "freezing_on_tomorrow"

_MOVING_AVERAGE_COLUMNS = tuple(
    name for name in STATISTICS if not name.startswith("forecast_")
)


def feature_names(settings: Settings = DEFAULTS) -> tuple[str, ...]:
    """Return the feature column names in table order."""
    return STATISTICS + tuple(
        moving_average_name(name, days)
        for name in _MOVING_AVERAGE_COLUMNS
        for days in settings.average_windows
    )


def training_features(settings: Settings = DEFAULTS) -> tuple[str, ...]:
    """Return the feature names used for training: all but the excluded ones, sorted by code point."""
    return tuple(sorted(set(feature_names(settings)) - set(settings.excluded_features)))


def feature_array(names: Sequence[str]) -> Column:
    """Pack the named columns into one array, which makes query planning far cheaper than a hundred columns do."""
    return F.expr(f"array({', '.join(names)})")


def feature_name_at(index_col: str, names: Sequence[str]) -> Column:
    """Return the feature name for a zero-based index into ``feature_array(names)``."""
    return F.get(F.split(F.lit(",".join(names)), ","), index_col)


def compute_daily_statistics(
    readings: DataFrame,
    weather: DataFrame,
    sites: DataFrame,
    settings: Settings = DEFAULTS,
    group_keys: Sequence[str] = SITE_KEY,
    choose: WeatherSelector | None = None,
) -> DataFrame:
    """Compute daily statistics from usable readings and timestamped weather, for days with both temperatures.

    ``group_keys`` identifies a series: a site, or a site and one of its runs. All weather rows are used, unless
    ``choose`` is given to filter each site's rows.
    """
    hourly_aggregates = summarise_aligned_hours(
        readings, weather, sites, settings.fill_limit_hours, group_keys, choose
    )
    return summarise_days(hourly_aggregates, group_keys)


def build_daily_features(
    readings: DataFrame,
    weather: DataFrame,
    sites: DataFrame,
    settings: Settings = DEFAULTS,
    group_keys: Sequence[str] = SITE_KEY,
    choose: WeatherSelector | None = None,
) -> DataFrame:
    """Return the output of ``compute_daily_statistics`` with the label and moving averages added."""
    days = compute_daily_statistics(
        readings, weather, sites, settings, group_keys, choose
    ).drop("n_hours")
    labelled = days.withColumn(LABEL, cutoff_label(F.col("local_day"), settings))
    return add_moving_averages(
        labelled, _MOVING_AVERAGE_COLUMNS, settings.average_windows, group_keys
    )
