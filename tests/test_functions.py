"""Tests for column expressions, checked against hand-computed values."""

import pytest
from pyspark.sql import functions as F

from rimecast import Settings
from rimecast.functions import decode, labels, sampling, verdict
from rimecast.sources.tables import create_small_dataframe
from tests.support import day, to_sorted_rows, utc


def apply_column_function(spark, column_fn, inputs, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in inputs], f"input {data_type}"
    )
    return dict(to_sorted_rows(df.withColumn("output", column_fn(F.col("input")))))


def test_decimal_number_accepts_only_finite_decimals(spark):
    invalid_inputs = [
        "unavailable",
        "",
        "nan",
        "Infinity",
        "70F",
        "21d",
        "21,5",
        "1e999",
        "0x1p3",
        "1\n",
        "٢",
        "e5",
        ".",
        None,
    ]
    expected = {
        "21.5": 21.5,
        "1e2": 100.0,
        " -2.150E+01 ": -21.5,
        "+.5": 0.5,
        "7.": 7.0,
    } | dict.fromkeys(invalid_inputs)
    assert apply_column_function(spark, decode.decimal_number, expected) == expected


def test_switch_state_requires_exact_match(spark):
    expected = {"on": 1.0, "off": 0.0} | dict.fromkeys(
        ["ON", " on", "1", "unknown", None]
    )
    assert apply_column_function(spark, decode.switch_state, expected) == expected


def test_parses_iso_timestamp_variants(spark):
    valid_inputs = [
        "2025-01-10T10:00:00",
        "2025-01-10T10:00:00Z",
        "2025-01-10T10:00:00.0+00:00",
        "2025-01-10T06:30:00-03:30",
    ]
    invalid_inputs = [
        "2025-01-10",
        "2025-01-10 10:00:00",
        "2025-02-29T10:00:00",
        "2025-01-10T10:00:00 CET",
        "now",
        None,
    ]
    expected = dict.fromkeys(valid_inputs, utc("2025-01-10T10:00")) | dict.fromkeys(
        invalid_inputs
    )
    assert apply_column_function(spark, decode.iso_instant, expected) == expected


def test_json_must_be_well_formed_and_match_schema(spark):
    invalid_inputs = ["[1, 2", "[1] 2", "[1]]", '[1, "x"]', "{}", "", None]
    invalid_inputs += [
        '[1],"error":"timeout"',
        '[1],"body":[2]',
        '[1],"seal":0}',
        '[1]} {"body":[2]',
        "[1],[2]",
    ]
    expected = {"[1, null]": [1, None], " []\n": []} | dict.fromkeys(invalid_inputs)
    assert (
        apply_column_function(
            spark, lambda text: decode.parse_strict_json(text, "array<int>"), expected
        )
        == expected
    )


def test_calendar_labels(spark):
    days = [
        day(f"2025-{month_day}")
        for month_day in ("04-01", "04-02", "10-25", "10-26", "10-27", "10-31")
    ] + [day("2026-07-01")]
    assert list(
        apply_column_function(spark, labels.cutoff_label, days, "date").values()
    ) == [1, 0, 0, 1, 1, 1, 1]
    assert list(
        apply_column_function(spark, labels.season_label, days, "date").values()
    ) == [1, 0, 0, 1, 0, 1, 0]


def test_southern_hemisphere_season_does_not_cross_year_boundary(spark):
    southern_settings = Settings(
        season_start=(6, 1), season_end=(8, 31), special_dates=()
    )
    days = [
        day(f"2025-{month_day}")
        for month_day in ("01-15", "05-30", "05-31", "08-30", "08-31", "10-26")
    ]
    actual = apply_column_function(
        spark,
        lambda date_col: labels.season_label(date_col, southern_settings),
        days,
        "date",
    )
    assert list(actual.values()) == [0, 0, 1, 1, 0, 0]


def test_formatted_prediction_reports_predicted_class_confidence(spark):
    scored_df = create_small_dataframe(
        spark,
        [(0, 0.2), (0, 0.375), (1, None), (1, 0.87654), (1, 1.0)],
        "prediction int, p double",
    )
    confidence = verdict.class_confidence(F.col("prediction"), F.col("p"))
    message = verdict.format_prediction(
        F.lit(day("2025-01-31")), F.col("prediction"), confidence
    )
    assert [
        tuple(row)
        for row in scored_df.select(
            message, verdict.confidence_percent(confidence)
        ).collect()
    ] == [
        ("Date: 2025-01-31 - No freezing expected (Probability: 0.80)", 80.0),
        ("Date: 2025-01-31 - No freezing expected (Probability: 0.62)", 62.5),
        ("Date: 2025-01-31 - FREEZING EXPECTED", None),
        ("Date: 2025-01-31 - FREEZING EXPECTED (Probability: 0.88)", 87.65),
        ("Date: 2025-01-31 - FREEZING EXPECTED (Probability: 1.00)", 100.0),
    ]


def test_splits_and_folds_are_proportional_independent_and_seeded(spark):
    n = 100_000
    assignments = [
        *(sampling.random_split(["id"], 0.2, seed) for seed in (42, 43)),
        sampling.random_fold(["id"], 5, 42),
    ]
    group_counts = spark.range(n).groupBy(*assignments).count().collect()
    assert len(group_counts) == 20
    for first_split, second_split, _, count in group_counts:
        expected = (
            n
            / 5
            * (0.2 if first_split == "test" else 0.8)
            * (0.2 if second_split == "test" else 0.8)
        )
        assert abs(count - expected) < 4 * expected**0.5
