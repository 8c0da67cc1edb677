"""Tests for local time arithmetic, checked against the standard library and hand-computed values."""

from datetime import UTC, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from rimecast.functions import clock
from rimecast.functions.decode import parse_offset_timestamp, parse_wall_time
from rimecast.sources.tables import create_small_dataframe
from tests.support import BRUSSELS, day, to_sorted_rows, utc

ZONES = [
    BRUSSELS,
    "Asia/Kathmandu",
    "America/St_Johns",
    "America/Santiago",
    "America/Havana",
    "Australia/Adelaide",
]


def make_timezone_df(spark, rows, column_ddl):
    df = create_small_dataframe(spark, rows, f"tz string, {column_ddl}")
    return df.select(df.columns[1], *clock.build_timezone_columns())


def test_local_day_hour_and_formatting_match_zoneinfo_all_year(spark):
    instants = [
        utc("2025-01-01") + step * timedelta(minutes=47, microseconds=250_000)
        for step in range(11_200)
    ]
    df = make_timezone_df(
        spark, [(zone, ts) for zone in ZONES for ts in instants], "ts timestamp"
    )
    formatted = clock.format_local_time("ts")
    result_df = df.withColumns(
        {
            "day": clock.local_day("ts"),
            "hour": clock.truncate_to_local_hour("ts"),
            "text": formatted,
            "parsed": parse_offset_timestamp(formatted),
        }
    )
    for zone, ts, *actual in to_sorted_rows(
        result_df, "tz", "ts", "day", "hour", "text", "parsed"
    ):
        local_time = ts.astimezone(ZoneInfo(zone))
        hour_start = local_time.replace(minute=0, second=0, microsecond=0).astimezone(
            UTC
        )
        assert actual == [
            local_time.date(),
            hour_start,
            local_time.isoformat(sep=" "),
            ts,
        ]


def test_pre_epoch_timestamps_round_down_to_day_and_hour(spark):
    df = make_timezone_df(
        spark, [("UTC", utc("1969-12-31T23:59:59.5"))], "ts timestamp"
    )
    result_df = df.select(
        clock.local_day("ts").alias("day"),
        clock.truncate_to_local_hour("ts").alias("hour"),
    )
    assert to_sorted_rows(result_df) == [(day("1969-12-31"), utc("1969-12-31T23:00"))]


def test_nonexistent_wall_times_shift_forward_and_ambiguous_times_are_null(spark):
    expected = {
        "2025-03-30T01:00": utc("2025-03-30T00:00"),
        "2025-03-30T01:59": utc("2025-03-30T00:59"),
        "2025-03-30T02:00": utc("2025-03-30T01:00"),
        "2025-03-30T02:30": utc("2025-03-30T01:00"),
        "2025-03-30T03:00": utc("2025-03-30T01:00"),
        "2025-10-26T01:00": utc("2025-10-25T23:00"),
        "2025-10-26T02:00": None,
        "2025-10-26T02:59": None,
        "2025-10-26T03:00": utc("2025-10-26T02:00"),
    }
    df = make_timezone_df(spark, [(BRUSSELS, text) for text in expected], "text string")
    result_df = df.select(
        "text", clock.wall_time_to_instant(parse_wall_time(F.col("text"))).alias("ts")
    )
    assert dict(to_sorted_rows(result_df)) == expected


@pytest.mark.parametrize(
    ("zone", "date", "hours"),
    [
        (BRUSSELS, "2025-03-30", 23),
        (BRUSSELS, "2025-06-01", 24),
        (BRUSSELS, "2025-10-26", 25),
        ("America/Santiago", "2025-09-07", 23),
        ("America/Havana", "2025-11-02", 25),
    ],
)
def test_day_length(spark, zone, date, hours):
    assert (
        make_timezone_df(spark, [(zone, day(date))], "day date")
        .select(clock.hours_in_local_day("day"))
        .first()[0]
        == hours
    )
