"""Helpers for building small input tables and for comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimecast.sources.tables import SCHEMAS
from rimecast.statements import build_statement

BRUSSELS = "Europe/Brussels"
NAN, INF = float("nan"), float("inf")
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_site(site_id: int, tz: str = BRUSSELS, model_id: int | None = 1) -> tuple:
    return (site_id, 0.0, 0.0, tz, model_id)


def make_sensor_catalog(site_id: int) -> list[tuple]:
    return [
        (site_id, "temperature", "sensor.t", "temp_int", "numeric", "input"),
        (site_id, "humidity", "sensor.h", "humid_int", "numeric", "input"),
        (site_id, "boiler", "switch.b", "boiler_state", "binary", "input"),
        (site_id, "prediction", "input_boolean.p", "pred", "binary", "output"),
        (
            site_id,
            "prediction_prob",
            "input_number.c",
            "pred_prob",
            "numeric",
            "output",
        ),
    ]


def make_hub_response(
    states: Iterable[tuple[object, object]], entity_id: str = "sensor.t"
) -> str:
    """Build a JSON state history from (time, state) pairs. Times may be datetimes or raw strings."""
    records = [
        {
            "entity_id": entity_id,
            "state": state,
            "last_changed": time.isoformat() if isinstance(time, datetime) else time,
        }
        for time, state in states
    ]
    return json.dumps([records])


def make_weather_response(
    times: Sequence[str | None], temperatures: Sequence[float | None]
) -> str:
    default_metrics = {
        "relative_humidity_2m": [80] * len(times),
        "sunshine_duration": [900] * len(times),
    }
    return json.dumps(
        {"hourly": {"time": times, "temperature_2m": temperatures, **default_metrics}}
    )


def wall_clock_hours(start_date: date, n_days: int) -> list[str]:
    """Return 24 hourly local timestamps per day, ignoring DST transitions."""
    return [
        f"{start_date + offset * DAY}T{hour:02}:00"
        for offset in range(n_days)
        for hour in range(24)
    ]


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Iterable[Sequence] | pa.Table) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, [])
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
            folder / f"{name}.parquet",
        )
    return str(folder)


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over a directory of input tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    return query(data_dir, build_statement(name))


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps normalized to UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    values = []
    for name in columns or arrow_table.column_names:
        column = arrow_table[name]
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us", "UTC"))
        values.append(column.to_pylist())
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        # The offset keeps short decimals away from rounding boundaries, where floating-point error could reorder rows.
        value = INF if math.isnan(value) else round(value + 1.234e-8, 6)
    return (value is not None, value)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, in any order, within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    columns = actual.column_names
    assert sorted(columns) == sorted(expected.column_names)
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected, *columns)
    ):
        mismatched_columns = [
            name
            for name, left, right in zip(columns, actual_row, expected_row)
            if not _is_close(left, right)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns[:5]} differ: {actual_row[:12]} is not {expected_row[:12]}"
    assert actual.num_rows == expected.num_rows


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
