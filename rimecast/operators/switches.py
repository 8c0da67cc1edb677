"""Operators for on/off sensors. A reading of 0 is off and any other value is on. On takes precedence on timestamp ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimecast.functions.clock import (
    TIMEZONE_COLUMNS,
    HOUR_MICROS,
    local_day,
    local_midnight,
)
from rimecast.keys import SITE_DAY_KEY
from rimecast.operators.lookup import get_site_timezones
from rimecast.operators.readings import filter_valid_readings, usable_readings

_IS_ON = "reading != 0"


def compute_end_of_day_states(
    readings: DataFrame, sites: DataFrame, sensor: str
) -> DataFrame:
    """Compute the switch state at the end of each day (``switch_today``) and of the next day (``switch_tomorrow``).

    Days range from the switch's first reading to the day before the site's last usable reading from any sensor. For
    the other sensors, only that last timestamp needs to be converted to the site's local time.
    """
    # Pack timestamp and state into one integer so that max() returns the day's last state and resolves ties to on.
    last_state = F.expr(f"pmod(max(unix_micros(ts) * 2 + int({_IS_ON})), 2) AS state")
    daily_states = (
        usable_readings(readings.where(F.col("sensor") == sensor), sites)
        .groupBy(*SITE_DAY_KEY)
        .agg(last_state)
    )
    last_timestamps = (
        filter_valid_readings(readings).groupBy("site_id").agg(F.max("ts").alias("ts"))
    )
    last_days = last_timestamps.join(
        get_site_timezones(sites).distinct(), "site_id"
    ).select("site_id", local_day("ts").alias("last_day"))
    day_window = Window.partitionBy("site_id").orderBy("local_day")
    intervals = (
        daily_states.withColumns(
            {
                "next_day": F.lead("local_day").over(day_window),
                "next_state": F.lead("state").over(day_window),
            }
        )
        .join(last_days, "site_id")
        .where("local_day < last_day")
    )
    interval_end = F.date_sub(F.coalesce("next_day", "last_day"), 1)
    days = intervals.withColumn(
        "local_day", F.explode(F.sequence("local_day", interval_end))
    )
    return days.selectExpr(
        *SITE_DAY_KEY,
        "state AS switch_today",
        "if(date_add(local_day, 1) = next_day, next_state, state) AS switch_tomorrow",
    )


def compute_daily_runtime(readings: DataFrame, sensor: str) -> DataFrame:
    """Compute a switch's on-hours and start count per local day, forward-filling its state from first to last reading."""
    hours = _aggregate_switch_hours(readings.where(F.col("sensor") == sensor))
    hour_window = Window.partitionBy("site_id").orderBy("hour_ts")
    intervals = hours.withColumns(
        {
            "held_until": F.coalesce(F.lead("first_ts").over(hour_window), "last_ts"),
            "opens_with_start": F.col("opens_on")
            & ~F.lag("closes_on", default=True).over(hour_window),
            "own_day": local_day("hour_ts"),
        }
    )
    days = intervals.withColumn(
        "local_day", F.explode(F.sequence("own_day", local_day("held_until")))
    )
    gap_start = F.greatest("last_ts", local_midnight("local_day"))
    gap_end = F.least("held_until", local_midnight(F.date_add("local_day", 1)))
    gap_on_micros = F.when(
        F.col("closes_on"), F.unix_micros(gap_end) - F.unix_micros(gap_start)
    ).otherwise(0)
    return days.groupBy(*SITE_DAY_KEY).agg(
        (
            F.sum(gap_on_micros + F.expr("if(local_day = own_day, on_micros, 0)"))
            / HOUR_MICROS
        ).alias("on_hours"),
        F.expr(
            "sum(if(local_day = own_day, n_starts + int(opens_with_start), 0)) AS n_starts"
        ),
    )


def _aggregate_switch_hours(readings: DataFrame) -> DataFrame:
    """Pre-aggregate activity between each hour's first and last reading to avoid a window over a full raw series."""
    hour_key = ["site_id", *TIMEZONE_COLUMNS, "hour_ts"]
    reading_window = Window.partitionBy(hour_key).orderBy("ts")
    states = (
        readings.groupBy(*hour_key, "ts")
        .agg(F.expr(f"bool_or({_IS_ON}) AS is_on"))
        .withColumns(
            {
                "was_on": F.lag("is_on").over(reading_window),
                "since": F.lag("ts").over(reading_window),
            }
        )
    )
    return states.groupBy(hour_key).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("is_on", "ts").alias("opens_on"),
        F.max_by("is_on", "ts").alias("closes_on"),
        F.expr("sum(if(was_on, unix_micros(ts) - unix_micros(since), 0)) AS on_micros"),
        F.expr("count_if(is_on AND NOT was_on) AS n_starts"),
    )
