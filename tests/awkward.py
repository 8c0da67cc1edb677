"""Edge-case rows to append to the sample input tables. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from datetime import timedelta
from itertools import count
from zoneinfo import ZoneInfo

from tests.support import (
    BRUSSELS,
    DAY,
    HOUR,
    INF,
    NAN,
    day,
    make_hub_response,
    make_sensor_catalog,
    make_site,
    utc,
    wall_clock_hours,
    make_weather_response,
)

UNKNOWN_SITE_ID = 999

# Site ID, time zone, saved model ID and first day. Covers DST transitions and fractional-hour UTC offsets.
_SITES = [
    (901, BRUSSELS, 1, "2025-10-26"),
    (902, BRUSSELS, 2, "2025-03-27"),
    (903, "America/Santiago", 4, "2025-09-04"),
    (904, "America/Havana", 91, "2025-10-29"),
    (905, "America/St_Johns", 92, "2025-03-06"),
    (906, "Asia/Kathmandu", 77, "2024-12-28"),
    (907, "America/Santiago", None, "2025-03-31"),
    (UNKNOWN_SITE_ID, BRUSSELS, 1, "2025-01-10"),
]
_DAYS = 9
_EDGE_CASE_SENSORS = ["", "Temperature", "a/b=c %41 ü", "__HIVE_DEFAULT_PARTITION__"]
_EDGE_CASE_STATES = [
    " 20.5 ",
    "+2.05e1",
    ".5",
    "5.",
    "1e999",
    "nan",
    "-inf",
    "70F",
    "21,5",
    "٢١",
    "20\n",
    "\t2",
    "",
    None,
]
_EDGE_CASE_TIMESTAMPS = [
    *(
        "2025-10-28T10:00:00",
        "2025-10-28T11:00:00+01:00",
        "2025-10-28T10:00:00.123456789Z",
        "2025-10-28 10:00:00Z",
    ),
    *(
        "2025-02-30T10:00:00Z",
        "2025-10-28T24:00:00Z",
        "2025-10-28T10:00Z",
        "2025-10-28T10:00:00Z\n",
        "now",
        "",
        None,
    ),
]
_RECORD = (
    '{"entity_id": "sensor.t", "state": "19", "last_changed": "2025-10-29T10:00:00Z"}'
)
_EDGE_CASE_HUB_RESPONSES = [
    *(None, "", " ", "null", "7", '"text"', "{}"),
    *("[]", "[[]]", "[null]", "[[null]]", "[[1]]", '[[""]]', '[""]', "[[{}]]"),
    *(
        f"[{_RECORD}]",
        f"[[{_RECORD}]",
        f"[[{_RECORD}]] x",
        f"[[{_RECORD}]][]",
        f"[[{_RECORD}]]}}",
        f"[[{_RECORD}, 1]]",
    ),
    *(
        f"[[{_RECORD}], 1]",
        f"[[{_RECORD}], [[]]]",
        f"[[], [{_RECORD}]]",
        f" [[{_RECORD}], []]\n",
        "[[{'state': '1'}]]",
    ),
    '[[{"entity_id": "sensor.\\u0074", "state": "a\\"b", "Last_Changed": "x", "attributes": {"state": [1, {}]}}]]',
]
_EDGE_CASE_WEATHER_RESPONSES = [
    *(
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"hourly": null}',
        '{"hourly": []}',
        '{"hourly": {"time": []}}',
    ),
    make_weather_response([], []),
    make_weather_response(["2025-10-28T10:00"], []),
    make_weather_response(["2025-10-28T10:00"], [1.0])[:-1],
    make_weather_response(["2025-10-28T10:00"], [1.0]) + "x",
    f"[{make_weather_response(['2025-10-28T10:00'], [1.0])}]",
    make_weather_response(
        [
            "2025-03-30T02:30",
            "2025-10-26T02:59",
            "2025-10-28T10:20",
            "2025-02-30T01:00",
            "2025-10-28T24:00",
            "",
            None,
        ],
        [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0],
    ),
]
_CSV_TIMESTAMP = "2025-10-20 09:15:00+02:00"
_EDGE_CASE_CSV_TEXTS = [
    *("", "\n", "datetime,x"),
    *(
        f"{_CSV_TIMESTAMP},1\n{_CSV_TIMESTAMP},2",
        f"\n{_CSV_TIMESTAMP},3\n",
        f" \r\n{_CSV_TIMESTAMP},4\r\n\r\n",
        f"#\n{_CSV_TIMESTAMP},5\n#x\n",
    ),
    f"datetime,x\r\n {_CSV_TIMESTAMP} , +1.5e1 \r\n{_CSV_TIMESTAMP},6,\r\n{_CSV_TIMESTAMP},\n,\n{_CSV_TIMESTAMP}\n{_CSV_TIMESTAMP},nan\n{_CSV_TIMESTAMP},1e999\ndatetime,x\n",
    f"d,x\n{_CSV_TIMESTAMP},7\n{_CSV_TIMESTAMP},7\n2025-10-20 09:15:00,8\n2025-02-30 09:15:00+01:00,9\n",
    f"d,x\n{_CSV_TIMESTAMP},1\r{_CSV_TIMESTAMP},2\n{_CSV_TIMESTAMP[:12]}",
    f"d,x\n\0\0\0\n{_CSV_TIMESTAMP},12\n\0{_CSV_TIMESTAMP},13\n{_CSV_TIMESTAMP},14\n{_CSV_TIMESTAMP},\0\n{_CSV_TIMESTAMP},15\n{_CSV_TIMESTAMP}\x1f16\n{_CSV_TIMESTAMP},17\x1f\n",
    f"d,x\n{',' * 30_000}\n{_CSV_TIMESTAMP},18\n",
    "d,x\n2025-10-25 23:30:00.25-03:30,10\n2025-10-25 12:00:00+00:00,\t11\n",
]
_EDGE_CASE_RECORDS = [
    *(
        None,
        "",
        "{}",
        "[]",
        "[{}]",
        "null",
        '{"model_name": "rf"',
        '{"model_name": "rf"} x',
    ),
    json.dumps(
        {
            "timestamp": "2030-01-01T00:00:00",
            "cv_results": None,
            "training_data": {"X_train_shape": []},
        }
    ),
    json.dumps(
        {
            "model_name": "b",
            "timestamp": "2030-01-01T00:00:00",
            "cv_results": {
                "b": {"scores": [0.1, 0.2, 0.3]},
                "B": {"scores": [0.3, 0.2, 0.1]},
                "failed": {"scores": [1, None]},
                "empty": {"scores": []},
                "absent": {},
                "null": None,
            },
            "feature_importance": {
                "native": {"num__b": 0.5, "num__a": None},
                "permutation": {
                    "num__b": 0.0,
                    "num__a": -0.0,
                    "num__B": 0,
                    "num__c": None,
                    "cat__d": 1,
                    "num__e": -1,
                },
            },
        }
    ),
]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, keyed by table name."""
    tables = defaultdict(list)
    rng = random.Random(7)
    pull_ids = count(9_000_000_000)
    for site_id, tz, model_id, first_day in _SITES:
        if site_id != UNKNOWN_SITE_ID:
            tables["sites"].append(make_site(site_id, tz, model_id))
        tables["sensors"] += make_sensor_catalog(site_id)
        start = utc(first_day).replace(tzinfo=ZoneInfo(tz)).astimezone(ZoneInfo("UTC"))
        tables["readings"] += _make_readings(rng, site_id, start)
        tables["weather_hours"] += _make_weather(rng, site_id, start)
        for run_date in (day(first_day) + offset * DAY for offset in (6, 6, 11)):
            _add_run(tables, rng, pull_ids, site_id, run_date)

    run_fields = (day("2025-11-01"), utc("2025-11-09"))
    tables["sites"].append(make_site(908))
    tables["sensors"] += [
        (901, name, "sensor.t", "x, y", "binary", "input")
        for name in _EDGE_CASE_SENSORS
    ]
    tables["readings"] += [
        (901, name, utc("2025-10-26T00:30:00"), 1e-7)
        for name in [*_EDGE_CASE_SENSORS, "uncatalogued"]
    ]
    responses = [
        *_EDGE_CASE_HUB_RESPONSES,
        make_hub_response(
            (utc("2025-10-27") + index * HOUR, state)
            for index, state in enumerate([*_EDGE_CASE_STATES, "on"])
        ),
        make_hub_response(
            (time, str(index)) for index, time in enumerate(_EDGE_CASE_TIMESTAMPS)
        ),
    ]
    tables["sensor_payloads"] += [
        (next(pull_ids), 901, "sensor.t", *run_fields, 200, payload)
        for payload in responses
    ]
    tables["sensor_payloads"] += [
        (next(pull_ids), 908, "sensor.t", *run_fields, status, f"[[{_RECORD}]]")
        for status in (None, 204)
    ]
    tables["weather_payloads"] += [
        (next(pull_ids), 901, "historical", *run_fields, 200, payload)
        for payload in _EDGE_CASE_WEATHER_RESPONSES
    ]
    tables["history_files"] += [
        (901, f"file{index}", text) for index, text in enumerate(_EDGE_CASE_CSV_TEXTS)
    ]
    tables["history_files"] += [
        (901, name, _EDGE_CASE_CSV_TEXTS[-1])
        for name in [*_EDGE_CASE_SENSORS, "temperature"]
    ]
    tables["history_files"].append(
        (UNKNOWN_SITE_ID, "temperature", _EDGE_CASE_CSV_TEXTS[-1])
    )
    tables["training_records"] += [
        (9000 + index, UNKNOWN_SITE_ID, text)
        for index, text in enumerate(_EDGE_CASE_RECORDS)
    ]
    tables["saved_models"] += [
        (91, "no_terms", True, 0.0),
        (92, "odd_terms", True, -0.5),
    ]
    tables["model_weights"] += [
        (92, "external_temp_mean", 5.0, 0.01, -3.0),
        (92, "internal_humid_max_MA7", 0.0, 1.0, 0.0),
        (92, "wind_speed", 0.0, 1.0, 9.0),
        (93, "external_temp_mean", 0.0, 1.0, 1.0),
    ]
    return tables


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return rng.choice([None, NAN, INF, -INF]) if rng.random() < 0.08 else value


def _random_timestamps(rng: random.Random, start, n_samples: int, n_days: int) -> list:
    """Sample timestamps on a 15-minute grid so that some repeat or fall on an hour boundary. Skip the sixth day."""
    offsets = (
        timedelta(minutes=15 * rng.randrange(n_days * 96)) for _ in range(n_samples)
    )
    return [start + offset for offset in offsets if not 4.8 * DAY < offset < 6.1 * DAY]


def _make_readings(rng: random.Random, site_id: int, start) -> list[tuple]:
    rows = [(site_id, "temperature", start, 20.0), (site_id, "temperature", None, 20.0)]
    for sensor, n_samples in (
        ("temperature", 150),
        ("humidity", 40),
        ("boiler", 400 if site_id % 2 else 12),
        ("freezing", 6),
    ):
        for ts in _random_timestamps(rng, start, n_samples, _DAYS):
            value = (
                rng.choice([0.0, 0.0, 1.0, -2.0])
                if sensor in ("boiler", "freezing")
                else rng.uniform(15, 60)
            )
            rows.append((site_id, sensor, ts, _maybe_corrupt(rng, value)))
    return (
        rows
        + rows[::9]
        + [(site_id, "freezing", start + 47 * HOUR, value) for value in (1.0, 0.0)]
    )


def _make_weather(rng: random.Random, site_id: int, start) -> list[tuple]:
    timestamps = [
        start + hour * HOUR
        for hour in range(_DAYS * 24)
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))
    ]
    rows = [
        (site_id, "historical", ts, 1.0, 70.0, 0.5)
        for ts in (None, start, start + 24 * HOUR, start + HOUR / 3)
    ]
    for ts in timestamps:
        measures = (
            _maybe_corrupt(rng, rng.uniform(low, high))
            for low, high in ((-5, 15), (40, 100), (0, 1))
        )
        rows.append(
            (site_id, "historical" if rng.random() < 0.8 else "forecast", ts, *measures)
        )
    return rows + rows[::11]


def _add_run(
    tables: dict, rng: random.Random, pull_ids, site_id: int, run_date
) -> None:
    def make_payload_rows(subject: str, payload: str) -> list[tuple]:
        fetched_at = utc(str(run_date)) + rng.randrange(2) * HOUR
        return [
            (next(pull_ids), site_id, subject, run_date, fetched_at, 200, payload)
        ] * rng.choice([1, 1, 2])

    start = utc(str(run_date)) - 9 * DAY
    for entity, n_samples in (("sensor.t", 200), ("sensor.h", 8), ("switch.b", 20)):
        state_values = (
            ["on", "off", "ON"]
            if entity == "switch.b"
            else ["18.5", "20", "22.25", "unavailable"]
        )
        states = [
            (ts, rng.choice(state_values))
            for ts in _random_timestamps(rng, start, n_samples, rng.choice([7, 10]))
        ]
        tables["sensor_payloads"] += make_payload_rows(
            entity, make_hub_response(states, entity)
        )
    times_by_kind = {
        "historical": wall_clock_hours(run_date - 9 * DAY, 10),
        "forecast": wall_clock_hours(run_date - DAY, 3),
    }
    for kind, times in times_by_kind.items():
        times = [time if rng.random() < 0.95 else "n/a" for time in times]
        temperatures = [
            rng.uniform(-5, 15) if rng.random() < 0.9 else None for _ in times
        ]
        tables["weather_payloads"] += make_payload_rows(
            kind, make_weather_response(times, temperatures)
        )
