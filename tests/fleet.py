"""A small synthetic fleet with hand-computable predictions: freezing is expected below 5 degrees outdoors."""

from __future__ import annotations

from datetime import date

from tests.support import (
    DAY,
    HOUR,
    make_hub_response,
    make_sensor_catalog,
    make_site,
    utc,
    wall_clock_hours,
    make_weather_response,
)

CATALOGS = {
    "sites": [make_site(1), make_site(2)],
    "sensors": make_sensor_catalog(1) + make_sensor_catalog(2),
    "saved_models": [(1, "cold_outside", True, 0.0)],
    "model_weights": [(1, "external_temp_mean", 5.0, 1.0, -1.0)],
}


def make_sensor_pull(
    pull_id: int, site_id: int, run_date: date, state: str = "20"
) -> tuple:
    """Build a sensor pull with a noon reading on each of the two days before the run. Higher pull IDs are newer."""
    states = [(utc(f"{run_date - days_ago * DAY}T12:00"), state) for days_ago in (2, 1)]
    return (
        pull_id,
        site_id,
        "sensor.t",
        run_date,
        utc(str(run_date)) + pull_id * HOUR,
        200,
        make_hub_response(states),
    )


def make_weather_pull(
    pull_id: int, site_id: int, run_date: date, outdoor_temp: float | None
) -> tuple:
    """Build a weather pull with a constant hourly temperature for the two days before the run."""
    payload = make_weather_response(
        wall_clock_hours(run_date - 2 * DAY, 2), [outdoor_temp] * 48
    )
    return (
        pull_id,
        site_id,
        "historical",
        run_date,
        utc(str(run_date)) + pull_id * HOUR,
        200,
        payload,
    )
