"""Local date and time expressions, using the per-row time zone in the ``tz`` and ``usual_offset`` columns.

All expressions use epoch arithmetic, so results are independent of the session time zone. DST transitions are assumed
to shift by one hour and to occur on the hour. Time zone rule lookups cost microseconds per row, so ``usual_offset`` is
used wherever a transition cannot affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_SECONDS = 3600
HOUR_MICROS = HOUR_SECONDS * SECOND_MICROS
DAY_SECONDS = 24 * HOUR_SECONDS

TIMEZONE_COLUMNS = ("tz", "usual_offset")

_REFERENCE_TIMESTAMP = "timestamp_ltz '2025-01-01 00:00:00Z'"
# Maximum deviation from a zone's usual offset: DST plus a change to its standard time.
_MAX_DRIFT_SECONDS = 2 * HOUR_SECONDS


def _to_wall_time(ts: Column | str) -> Column:
    """Convert ``ts`` to local wall time, represented as a UTC timestamp."""
    return F.from_utc_timestamp(ts, F.col("tz"))


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_seconds_to_date(F.unix_seconds(ts))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def build_timezone_columns() -> list[Column]:
    """Return a site's time zone columns: ``tz`` and its ``usual_offset`` from UTC in seconds."""
    ref_ts = F.expr(_REFERENCE_TIMESTAMP)
    return [
        F.col("tz"),
        (F.unix_seconds(_to_wall_time(ref_ts)) - F.unix_seconds(ref_ts)).alias(
            "usual_offset"
        ),
    ]


def local_day(ts: Column | str) -> Column:
    """Return the local date of a timestamp."""
    approx_seconds = F.unix_seconds(ts) + F.col("usual_offset")
    near_midnight = (
        F.pmod(approx_seconds + _MAX_DRIFT_SECONDS, F.lit(DAY_SECONDS))
        < 2 * _MAX_DRIFT_SECONDS
    )
    return _epoch_seconds_to_date(
        F.when(near_midnight, F.unix_seconds(_to_wall_time(ts))).otherwise(
            approx_seconds
        )
    )


def local_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a local date."""
    return _earliest_instant(utc_midnight(day))


def truncate_to_local_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the local hour, which in some zones is not aligned with the UTC hour."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(
        seconds - F.pmod(seconds + F.col("usual_offset"), F.lit(HOUR_SECONDS))
    )


def truncate_to_quarter_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to a 15-minute boundary in UTC."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(HOUR_SECONDS // 4)))


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(hours) * HOUR_MICROS)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / HOUR_MICROS


def hours_in_local_day(day: Column | str) -> Column:
    """Return the number of hours in a local day: 23, 24 or 25."""
    return hours_between(local_midnight(day), local_midnight(F.date_add(day, 1))).cast(
        "int"
    )


def _earliest_instant(wall_ts: Column | str) -> Column:
    """Convert a wall time to its earliest UTC timestamp. Times in a DST gap shift forward by one hour."""
    return F.to_utc_timestamp(wall_ts, F.col("tz"))


def wall_time_to_instant(wall_ts: Column | str) -> Column:
    """Convert a local wall time, parsed as if it were UTC, to the actual UTC timestamp.

    Nonexistent times shift to the end of the DST gap, and ambiguous times become null. Both are detected from the
    elapsed time to the wall time one hour later: zero hours if nonexistent, two if ambiguous.
    """
    earliest = F.unix_micros(_earliest_instant(wall_ts))
    elapsed_hours = (
        (F.unix_micros(_earliest_instant(add_hours(wall_ts, 1))) - earliest)
        / HOUR_MICROS
    ).cast("int")
    gap_correction = F.get(
        F.array(F.pmod(F.unix_micros(wall_ts), F.lit(HOUR_MICROS)), F.lit(0)),
        elapsed_hours,
    )
    return F.timestamp_micros(earliest - gap_correction)


def format_local_time(ts: Column | str) -> Column:
    """Format as local time with offset, e.g. ``2025-01-10 09:15:00.250000+01:00``, omitting a zero fraction."""
    wall_ts = _to_wall_time(ts)
    second_of_day = F.pmod(F.unix_seconds(wall_ts), F.lit(DAY_SECONDS))
    micros = F.pmod(F.unix_micros(ts), F.lit(SECOND_MICROS))
    offset = F.unix_seconds(wall_ts) - F.unix_seconds(ts)
    return F.concat(
        utc_day(wall_ts).cast("string"),
        F.lit(" "),
        _format_hours_minutes(second_of_day),
        F.lit(":"),
        _zero_pad(second_of_day % 60, 2),
        F.when(micros > 0, F.concat(F.lit("."), _zero_pad(micros, 6))).otherwise(""),
        F.when(offset < 0, "-").otherwise("+"),
        _format_hours_minutes(F.abs(offset)),
    )


def utc_day_bounds(first_day: Column, last_day: Column) -> tuple[Column, Column]:
    """Return the first and last second of a UTC date range as ISO 8601 strings for hub requests."""
    return (
        F.concat(first_day.cast("string"), F.lit("T00:00:00Z")),
        F.concat(last_day.cast("string"), F.lit("T23:59:59Z")),
    )


def _format_hours_minutes(seconds: Column) -> Column:
    return F.concat(
        _zero_pad(F.floor(seconds / HOUR_SECONDS), 2),
        F.lit(":"),
        _zero_pad(F.floor(seconds / 60) % 60, 2),
    )


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
