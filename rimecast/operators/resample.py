"""Resampling of irregular readings to hourly and other fixed intervals.

Readings are first reduced to hours with map-side aggregation. After that a series has at most one row per calendar
hour, regardless of its reading count, so window functions over a series are safe even for the highest-volume site.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rimecast.functions.clock import (
    HOUR_MICROS,
    MINUTE_MICROS,
    add_hours,
    hours_between,
    local_day,
    local_midnight,
)
from rimecast.keys import SERIES_KEY, SITE_KEY
from rimecast.operators.lookup import skew_aware_join, get_site_timezones
from rimecast.operators.readings import INDOOR_MEASURES


def compute_hourly_means(totals: DataFrame) -> DataFrame:
    """Compute the count and unweighted mean of each sensor's readings for every ``hour_ts`` that has data."""
    return totals.groupBy(*SERIES_KEY, "hour_ts").agg(
        F.sum("n_readings").alias("n_readings"),
        (F.sum("reading_sum") / F.sum("n_readings")).alias("hourly_value"),
    )


def resample(
    readings: DataFrame, sites: DataFrame, step_minutes: Sequence[int], fill_limit: int
) -> DataFrame:
    """Resample valid readings to a dense series per step, anchored at local midnight on each series' first day.

    Intervals use elapsed time, so a DST transition does not realign them. A step of 60 gives the dense hourly series.
    """
    series_starts = (
        readings.groupBy(*SERIES_KEY)
        .agg(F.min("ts").alias("first_ts"))
        .join(get_site_timezones(sites), "site_id")
    )
    origins = series_starts.select(
        *SERIES_KEY,
        F.unix_micros(local_midnight(local_day("first_ts"))).alias("origin"),
    )
    ts_micros = F.unix_micros("ts")
    step_micros = F.col("step_minutes").cast("long") * MINUTE_MICROS
    interval_start = F.timestamp_micros(
        ts_micros - F.pmod(ts_micros - F.col("origin"), step_micros)
    )
    means = (
        skew_aware_join(
            readings, origins, SERIES_KEY, spread_by="ts", no_larger_than=sites
        )
        .withColumn(
            "step_minutes",
            F.explode(F.lit(sorted(set(step_minutes))).cast("array<int>")),
        )
        .groupBy(*SERIES_KEY, "step_minutes", interval_start.alias("interval_ts"))
        .agg(F.count("*").alias("n_readings"), F.avg("reading").alias("interval_value"))
    )
    return _forward_fill(
        means,
        (*SERIES_KEY, "step_minutes"),
        "interval_ts",
        "interval_value",
        step_micros,
        fill_limit,
        dense=True,
    )


def fill_gaps(means: DataFrame, fill_limit: int, dense: bool = False) -> DataFrame:
    """Forward-fill each hourly mean for up to ``fill_limit`` missing hours, but not past the end of its series.

    If ``dense`` is set, the remaining hours of longer gaps are included with a null value.
    """
    return _forward_fill(
        means,
        SERIES_KEY,
        "hour_ts",
        "hourly_value",
        F.lit(HOUR_MICROS),
        fill_limit,
        dense,
    )


def _forward_fill(
    means: DataFrame,
    series_keys: Sequence[str],
    time_col: str,
    value_col: str,
    step_micros: Column,
    fill_limit: int,
    dense: bool,
) -> DataFrame:
    next_ts = F.lead(time_col).over(Window.partitionBy(*series_keys).orderBy(time_col))
    age = F.col("age")
    gap_length = F.coalesce(
        ((F.unix_micros(next_ts) - F.unix_micros(time_col)) / step_micros).cast("long")
        - 1,
        F.lit(0),
    )
    with_gaps = means.withColumn(
        "listed", gap_length if dense else F.least(gap_length, F.lit(fill_limit))
    )
    return with_gaps.withColumn(
        "age", F.explode(F.sequence(F.lit(0), "listed"))
    ).select(
        *series_keys,
        F.timestamp_micros(F.unix_micros(time_col) + age * step_micros).alias(time_col),
        F.when(age == 0, F.col("n_readings")).otherwise(0).alias("n_readings"),
        F.when(age <= fill_limit, F.col(value_col)).alias(value_col),
        age.between(1, fill_limit).alias("filled"),
    )


def cumulative_hourly_window(group_keys: Sequence[str]) -> WindowSpec:
    """Return a window ordered by ``hour_ts`` that spans from the start of the group to the current row."""
    return (
        Window.partitionBy(*group_keys)
        .orderBy("hour_ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def forward_fill_column(
    measure: str, fill_limit: int, group_keys: Sequence[str] = SITE_KEY
) -> Column:
    """Forward-fill a column of hourly means like ``fill_gaps``. Rows for the hours to fill must already exist."""
    measured_at = F.when(F.col(measure).isNotNull(), F.col("hour_ts"))
    window = cumulative_hourly_window(group_keys)
    age = hours_between(F.max(measured_at).over(window), "hour_ts")
    series_end = F.max(measured_at).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_fillable = age.isin(*range(fill_limit + 1)) & (F.col("hour_ts") <= series_end)
    return F.when(is_fillable, F.last(measure, ignorenulls=True).over(window))


def find_long_gaps(means: DataFrame, fill_limit: int) -> DataFrame:
    """Return the gaps within each series that are longer than ``fill_limit`` hours."""
    gaps = means.select(
        *SERIES_KEY,
        add_hours("hour_ts", 1).alias("gap_start"),
        _lead("hour_ts").alias("gap_end"),
        _gap_hours_after().alias("n_hours"),
        (_gap_hours_after() - fill_limit).alias("n_unfilled"),
        F.col("hourly_value").alias("value_before"),
        _lead("hourly_value").alias("value_after"),
    )
    return gaps.where("n_unfilled > 0")


def pivot_indoor_series(series: DataFrame) -> DataFrame:
    """Pivot the hourly temperature and humidity series into ``temp_int`` and ``humid_int`` columns."""
    pivot_cols = [
        F.max(F.when(F.col("sensor") == sensor, F.col("hourly_value"))).alias(measure)
        for sensor, measure in INDOOR_MEASURES.items()
    ]
    return series.groupBy("site_id", "hour_ts").agg(*pivot_cols)


def _lead(column: str) -> Column:
    return F.lead(column).over(Window.partitionBy(*SERIES_KEY).orderBy("hour_ts"))


def _gap_hours_after() -> Column:
    return hours_between("hour_ts", _lead("hour_ts")).cast("long") - 1
