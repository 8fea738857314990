"""Generate a small edge-case dataset covering all input tables.

All data is synthetic, and the malformed payloads are intentional.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from skytally import lookups, schemas
from skytally.schemas import FORECAST, LONG, READING, make_schema
from tests.support import builders as build
from tests.support.builders import NOW, ago

HOT_LOCATION = ("Quillaby Bay", "CA")
TOWNS = [
    ("Ashby", "CA"),
    ("Ashby ", "CA"),
    ("ashby", "CA"),
    ("Ashby", "ME"),
    ('Comma, "Quote"', "TX"),
    ("Line\r\nbreak\\", "OH"),
    (" Cañón", "FL"),
    ("𝔘pper" + "x" * 95, "DC"),
    ("Ｚed", "ms"),
    ("", ""),
    ("A, ", ""),
    ("A", ", "),
]

# All lookback window boundaries, the start and end of last week, and a time in the DST gap.
_BOUNDARY_TIMES = [
    *(ago(days=days) for days in (0, 1, 2, 7, 14, 30)),
    datetime(2023, 8, 15, 6),
    datetime(2024, 2, 5),
    datetime(2024, 2, 12),
    datetime(2024, 3, 10, 2, 30),
]
_TEMPERATURES = [
    -999.99,
    -0.01,
    0,
    0.01,
    49,
    50,
    50,
    50.01,
    50.5,
    51,
    100,
    100.01,
    999.99,
]
_LABELS = ["Clear", "Clear", "Overcast", "Light rain", "Unknown", ""]

# Raw JSON literals to substitute for a field's value.
_EDGE_CASE_JSON_VALUES = [
    *("null", "true", '"12"', '"NaN"', '""', "[]", "[1]", "{}", '{"a": 1}'),
    *("0", "-1", "100", "101", "50.0", "5e1", "1.005", "-1.005", "0.0005", "1005e-3"),
    *("999.994", "999.995", "-999.995", "99999.995", "1e30"),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        '"CA   "',
        '"CAL"',
        '"CA\\t"',
        f'"{"é" * 100}"',
        f'"{"é" * 101}"',
        f'"x{" " * 300}"',
    ),
    *('"2024-02-15T10:00:00-05:00"', '"2024-03-10T02:30:00.123456123+01:00"'),
    *('"2024-02-30T10:00:00Z"', '"2024-02-15T24:00:00Z"', '"2024-02-15 10:00:00Z"'),
    *('"2024-02-15T10:00:00"', '"2024-02-15T10:00Z"', '"2024-02-15T10:00:00Z\\n"'),
    *(
        '"2024-02-15T10:15"',
        '"2024-02-15T9:15"',
        '"2023-02-29T10:15"',
        '"2024-02-15T10:15 "',
    ),
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    '"text"',
    "7",
    "{",
    '{"city": "Ash',
    "{'city': 'Ashby'}",
    "<html>",
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all input tables to `output_dir` as Parquet files."""
    rng = Random(seed)
    readings = [_random_reading(rng) for _ in range(1500)] + _generate_stuck_readings()
    forecasts = _generate_forecasts(rng, readings)
    labels = lookups.CONDITION_LABELS
    codes = [{"weather_code": code, "summary": label} for code, label in labels.items()]
    regions = [
        {"state": state, "region": region}
        for region, states in lookups.REGION_STATES.items()
        for state in states.split()
    ]
    tables = {
        "current_weather": (readings, make_schema(READING.schema, id=LONG)),
        "forecast_comparison": (forecasts, make_schema(FORECAST.schema, id=LONG)),
        "topic_messages": (
            _generate_messages(rng, readings, forecasts),
            schemas.MESSAGES_SCHEMA,
        ),
        "weather_responses": (
            _generate_responses(rng),
            schemas.WEATHER_RESPONSES_SCHEMA,
        ),
        "geocode_responses": (
            _generate_geocodes(rng),
            schemas.GEOCODE_RESPONSES_SCHEMA,
        ),
        "producer_runs": (_generate_runs(rng), schemas.PRODUCER_RUNS_SCHEMA),
        "weather_codes": (codes, schemas.WEATHER_CODES_SCHEMA),
        "state_regions": (regions, schemas.STATE_REGIONS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            build.make_arrow_table(rows, schema), output_dir / f"{name}.parquet"
        )


def _random_location(rng: Random) -> dict:
    city, state = HOT_LOCATION if rng.random() < 1 / 3 else rng.choice(TOWNS)
    return {"city": city, "state": state}


def _random_time(rng: Random) -> datetime:
    base_time = rng.choice(
        [NOW, ago(hours=rng.randrange(60)), rng.choice(_BOUNDARY_TIMES)]
    )
    jitter = rng.choice([0, 0, 0, 0, 1, -1, rng.randrange(10**9)])
    quarter_hours = rng.choice([0, rng.randint(-8, 8)])
    return base_time + timedelta(minutes=15 * quarter_hours, microseconds=jitter)


def _random_weather(rng: Random) -> dict:
    return {
        "temperature_f": rng.choice(
            [rng.choice(_TEMPERATURES), rng.randint(-300, 300) / 100]
        ),
        "humidity": rng.choice([0, 100, rng.randint(0, 100)]),
        "pressure_hpa": rng.choice([0, 1000, 1000.01, 99999.99]),
        "wind_speed_mph": rng.choice([0, 4.99, 5, 15, 25, 40, 40.01]),
        "precipitation_inch": rng.choice([0, 0, 0, -0.001, 0.001, 1, 1.001]),
    }


def _random_reading(rng: Random) -> dict:
    return build.reading(
        _random_time(rng),
        event_id=f"{rng.choice(['evt-17', 'evt-', 'É', '𝔘', 'Ｚ'])}{rng.randrange(10**12)}",
        summary=rng.choice(_LABELS),
        created_at=rng.choice([None, NOW]),
        **_random_location(rng),
        **_random_weather(rng),
    )


def _generate_stuck_readings() -> list[dict]:
    """Generate constant temperatures for two cities: zero until a spike, and always below zero."""
    timestamps = [ago(hours=7 * step) for step in range(1, 40)]
    return [
        *(build.reading(ts, 0, city="Stuck") for ts in timestamps),
        *(build.reading(ts, -3.33, city="Frozen") for ts in timestamps),
        build.reading(NOW, 30, city="Stuck"),
        build.reading(ago(hours=-1), 60, city="Stuck"),
    ]


def _generate_forecasts(rng: Random, readings: list[dict]) -> list[dict]:
    rows_by_key = {}
    for reading in rng.sample(readings, 900):
        hour = reading["recorded_at"].replace(minute=0, second=0, microsecond=0)
        row = build.forecast(
            hour + timedelta(minutes=rng.choice([60, 60, 60, 0, 82.5, 600])),
            event_id=rng.choice([reading["event_id"], reading["event_id"], ""]),
            city=reading["city"],
            state=reading["state"],
            current_at=reading["recorded_at"],
            forecast_summary=rng.choice(_LABELS),
            recorded_at=rng.choice([reading["recorded_at"], _random_time(rng)]),
            **_random_weather(rng),
        )
        rows_by_key[tuple(row[name] for name in FORECAST.key)] = row
    return list(rows_by_key.values())


def _maybe_corrupt_json(rng: Random, payload: dict, probability: float) -> str | None:
    """Serialize `payload` to JSON, corrupting it with the given probability.

    Corruption returns a malformed payload, drops one value, or replaces one with an edge case.
    """
    if rng.random() >= probability:
        return json.dumps(payload)
    if rng.random() < 0.1:
        return rng.choice(_MALFORMED_PAYLOADS)
    corrupted = parent = json.loads(json.dumps(payload))
    while True:
        key = rng.choice(
            list(parent) if isinstance(parent, dict) else range(len(parent))
        )
        if (
            not (parent[key] and isinstance(parent[key], dict | list))
            or rng.random() < 0.2
        ):
            break
        parent = parent[key]
    if rng.random() < 0.15:
        del parent[key]
    else:
        parent[key] = "@odd@"
    return json.dumps(corrupted).replace('"@odd@"', rng.choice(_EDGE_CASE_JSON_VALUES))


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 40


def _generate_messages(
    rng: Random, readings: list[dict], forecasts: list[dict]
) -> list[dict]:
    ids = [
        "",
        *(row["event_id"] for row in readings[-150:]),
        *(f"new-{n}" for n in range(400)),
    ]
    rows = [build.message(0, "{}"), build.message(0, "{}", FORECAST.topic)]
    for offset in range(1, 2500):
        if rng.random() < 0.5:
            topic = READING.topic
            event = {**_random_reading(rng), "event_id": rng.choice(ids)}
            event["message"] = ["not a field of this topic"]
        else:
            topic = FORECAST.topic
            event = {**rng.choice(forecasts[:300]), **_random_weather(rng)}
            event.update(
                rng.choice([{}, _random_location(rng)]), event_id=rng.choice(ids)
            )
        topic = topic.title() if rng.random() < 0.02 else topic
        value = _maybe_corrupt_json(rng, build.to_payload(event), 0.5)
        rows.append(build.message(offset, value, topic, rng.randrange(3)))
    return _with_duplicates(rng, rows)


def _generate_responses(rng: Random) -> list[dict]:
    rows = []
    for response_id in range(1200):
        observed_at = ago(minutes=15 * rng.randrange(16))
        current = {"temperature_2m": rng.randint(0, 9000) / 1000}
        current["weather_code"] = rng.choice([0, 3, 56])
        hourly = {"temperature_2m": [1, rng.random()]}
        hourly["weather_code"] = [1, rng.choice([0, 3, 57]), 99]
        body = build.weather_body(observed_at, current, hourly)
        rows.append(
            build.response(
                response_id,
                _maybe_corrupt_json(rng, body, 0.5),
                observed_at + timedelta(microseconds=rng.randrange(3)),
                run_id=rng.randrange(40),
                poll_id=rng.randrange(30),
                status=rng.choice([200] * 12 + [None, 204, 500]),
                **rng.choice(
                    [_random_location(rng)] * 9 + [{"city": "Ashby", "state": "CA  "}]
                ),
            )
        )
    return _with_duplicates(rng, rows)


def _generate_runs(rng: Random) -> list[dict]:
    def make_config() -> dict:
        cities = [_random_location(rng) for _ in range(rng.choice([0, 1, 12, 12]))]
        return {"update_interval_minutes": rng.choice([15, 0, -5]), "cities": cities}

    return [
        build.run(run_id, _maybe_corrupt_json(rng, make_config(), 0.6))
        for run_id in range(150)
    ]


def _generate_geocodes(rng: Random) -> list[dict]:
    def make_response_body() -> dict:
        candidates = [
            {
                "latitude": rng.uniform(-3, 3),
                "longitude": rng.choice([-1, -0.5, 1, 179.5]),
                "name": "",
            }
            for _ in range(rng.choice([0, 1, 1, 3]))
        ]
        return {"results": candidates}

    rows = [
        build.geocode(
            geocode_id,
            _random_location(rng)["city"],
            _maybe_corrupt_json(rng, make_response_body(), 0.3),
            run_id=rng.randrange(100),
            status=rng.choice([200] * 8 + [None, 429]),
        )
        for geocode_id in range(1500)
    ]
    return _with_duplicates(rng, rows)
