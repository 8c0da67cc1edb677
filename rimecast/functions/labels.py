"""Labels derived from the date alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rimecast.settings import DEFAULTS, Settings


def cutoff_label(day: Column, settings: Settings = DEFAULTS) -> Column:
    """Return 1 for dates on or before ``freezing_until`` or on or after ``freezing_since``, otherwise 0."""
    return (
        (day <= F.lit(settings.freezing_until))
        | (day >= F.lit(settings.freezing_since))
    ).cast("long")


def season_label(day: Column, settings: Settings = DEFAULTS) -> Column:
    """Return 1 if the next day is in the annual season (which may span year end) or is a special date, otherwise 0."""
    next_day = F.date_add(day, 1)
    month_day = F.month(next_day) * 100 + F.dayofmonth(next_day)
    start, end = (
        month * 100 + day_of_month
        for month, day_of_month in (settings.season_start, settings.season_end)
    )
    in_season = (
        month_day.between(start, end)
        if start <= end
        else (month_day >= start) | (month_day <= end)
    )
    return (in_season | next_day.isin(*settings.special_dates)).cast("long")
