"""Tests that sketch-based reports match the exact results within their error bounds."""

import numpy as np

from rimecast.plans import climate, quality
from rimecast.statements import build_statement
from tests.support import DAY, query, to_sorted_rows, utc, write_tables


def assert_quantiles(estimates, groups, n_keys, probabilities):
    assert [row[:n_keys] for row in estimates] == [row[:n_keys] for row in groups]
    for estimate, group in zip(estimates, groups):
        values, (n, *quantiles) = np.array(group[-1]), estimate[n_keys:]
        assert n == len(values)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            assert np.isclose(values, quantile, rtol=0, atol=1e-9).any()
            assert (values < quantile - 1e-9).sum() <= (probability + 0.01) * n
            assert (values <= quantile + 1e-9).sum() >= (probability - 0.01) * n


def test_indoor_quantiles(spark, awkward_dir):
    reference_sql = f"""
        SELECT site_id, sensor, date_trunc('month', local_day)::DATE, list(reading)
        FROM ({build_statement("usable_readings")}) WHERE sensor IN ('temperature', 'humidity') GROUP BY ALL
    """
    estimates = to_sorted_rows(climate.indoor_quantiles(spark, awkward_dir))
    assert_quantiles(
        estimates,
        to_sorted_rows(query(awkward_dir, reference_sql)),
        3,
        (0.05, 0.5, 0.95),
    )


def test_feature_quantiles(spark, awkward_dir):
    reference_sql = f"SELECT feature, label, list(value) FROM ({build_statement('feature_values')}) WHERE value NOT NULL GROUP BY ALL"
    estimates = to_sorted_rows(quality.feature_quantiles(spark, awkward_dir))
    assert_quantiles(
        estimates,
        to_sorted_rows(query(awkward_dir, reference_sql)),
        2,
        (0.25, 0.5, 0.75),
    )


def test_reporting_sites_are_counted_over_calendar_days(spark, tmp_path):
    sites_by_day = {0: range(20_000), 7: range(10_000, 40_000), 8: range(3), 16: [5, 5]}
    start = utc("2025-01-01T23:59")
    readings = [
        (site_id, "boiler", start + offset * DAY, 1.0)
        for offset, site_ids in sites_by_day.items()
        for site_id in site_ids
    ]
    actual = to_sorted_rows(
        quality.reporting_sites_estimate(
            spark, write_tables(tmp_path, readings=readings)
        )
    )
    assert [row[2] for row in actual] == [20_000, 30_000, 3, 2]
    exact_counts = [(20_000, 20_000), (30_000, 40_000), (3, 30_003), (1, 1)]
    np.testing.assert_allclose([row[3:] for row in actual], exact_counts, rtol=0.05)
