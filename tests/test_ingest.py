"""Hand-computed test cases for configurations, API responses, messages and constraints.

All documents are synthetic, and the invalid ones are intentional.
"""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from skytally import lookups
from skytally.ingest import constraints, messages, responses
from skytally.plans import startup
from skytally.ingest.schedule import poll_schedule
from skytally.queries.ingestion import encode_events
from skytally.schemas import (
    FORECAST,
    GEOCODE_RESPONSES_SCHEMA,
    PRODUCER_RUNS_SCHEMA,
    READING,
)
from skytally.sources.landing import DataFolder
from tests.support import builders as build
from tests.support.builders import (
    NOW,
    message,
    make_messages_df,
    response,
    make_responses_df,
    weather_body,
)
from tests.support.compare import read_export, values


def decode_bodies(spark, *bodies):
    response_rows = [
        response(index, body, build.ago(seconds=1)) for index, body in enumerate(bodies)
    ]
    return responses.decode_responses(make_responses_df(spark, *response_rows)).orderBy(
        "response_id"
    )


def validate_payloads(spark, *payloads):
    message_rows = [message(offset, payload) for offset, payload in enumerate(payloads)]
    return constraints.validate_messages(make_messages_df(spark, *message_rows))


def test_built_in_lookups_match_sample_tables(spark, sample_dir, tmp_path):
    sample_folder = DataFolder(spark, sample_dir)
    empty_folder = DataFolder(spark, str(tmp_path))
    assert sorted(empty_folder.codes().collect()) == sorted(
        sample_folder.codes().collect()
    )
    assert sorted(empty_folder.regions().collect()) == sorted(
        sample_folder.regions().collect()
    )


def test_invalid_configurations_are_reported(spark, tmp_path):
    configs = [
        {"cities": [None, {"city": " A"}]},
        {"update_interval_minutes": "5"},
        None,
    ]
    runs_df = build.make_df(
        spark, list(map(build.run, range(3), configs)), PRODUCER_RUNS_SCHEMA
    )
    configs_df = startup.read_configurations(runs_df, str(tmp_path))
    assert sorted(map(tuple, configs_df.collect())) == [
        (0, 0, "", "", 30),
        (0, 1, " A", "", 30),
    ]
    report_df = read_export(spark, str(tmp_path / "invalid_configurations.parquet"))
    assert sorted(values(report_df, "run_id", "detail")) == [
        (1, "$.update_interval_minutes is not a 64-bit integer"),
        (2, "not a complete JSON object"),
    ]


def test_same_name_cities_share_coordinates_and_failures_are_reported(spark, tmp_path):
    cities = [
        {"city": "Ashby", "state": "OR"},
        {"city": "Ashby", "state": "ME"},
        {"city": "Lost"},
    ]
    runs = [
        build.run(1, {"cities": cities}),
        build.run(2, {"cities": cities[:1]}),
        build.run(3, {}),
    ]
    geocodes = [
        build.geocode(1, "Ashby", build.geocode_body(9, 9), status=500),
        build.geocode(2, "Ashby", build.geocode_body(1, 2)),
        build.geocode(3, "Ashby", build.geocode_body(3, 4)),
        build.geocode(4, "Lost", {}),
    ]
    locations_df = startup.resolve_locations(
        build.make_df(spark, runs, PRODUCER_RUNS_SCHEMA),
        build.make_df(spark, geocodes, GEOCODE_RESPONSES_SCHEMA),
        str(tmp_path),
    )
    assert sorted(values(locations_df, "state", "lat", "lon")) == [
        ("ME", 1, 2),
        ("OR", 1, 2),
    ]

    def read_failure_reasons(report_name):
        report_df = read_export(spark, f"{tmp_path}/{report_name}.parquet")
        return sorted(values(report_df, "run_id", "reason"))

    assert read_failure_reasons("unresolved_locations") == [
        (1, "no_results"),
        (2, "no_response"),
    ]
    assert read_failure_reasons("failed_runs") == [
        (2, "nothing_resolved"),
        (3, "no_locations"),
    ]


def test_invalid_responses_have_failure_reasons(spark):
    decoded_df = decode_bodies(
        spark,
        weather_body(current={"relative_humidity_2m": 50.0}),
        weather_body(hourly={"time": ["2024-02-15T06:00"]}),
        weather_body(hourly={"precipitation": None}),
        weather_body(hourly={"time": ["soon", "2024-02-15T07:00"]}),
    )
    assert values(decoded_df, "reason") == [
        "bad_json",
        "few_hours",
        "short_hourly",
        None,
    ]
    outcomes_df = responses.poll_outcomes(decoded_df)
    assert values(outcomes_df, "success", "failed", "without_forecast") == [(1, 3, 1)]


def test_missing_observation_defaults_to_zero_values_and_fetch_time(spark):
    decoded_df = decode_bodies(spark, {"hourly": weather_body()["hourly"]})
    events_df = responses.current_events(decoded_df, lookups.weather_codes(spark))
    assert values(events_df, "event_id", "temperature_f", "summary", "recorded_at") == [
        ("evt-1707976799000000000-Ashby-CA", 0, "Clear", build.ago(seconds=1))
    ]


def test_forecast_message_compares_weather_codes_not_labels(spark):
    unknown_codes_body = weather_body(
        NOW, {"weather_code": 56}, {"weather_code": [56, 57, 0]}
    )
    decoded_df = decode_bodies(spark, weather_body(), unknown_codes_body)
    events_df = responses.forecast_events(decoded_df, lookups.weather_codes(spark))
    assert sorted(values(events_df, "message")) == [
        "Expect conditions to continue",
        "Expect weather to change - Unknown to Unknown",
    ]


@pytest.mark.parametrize(
    ("kind", "derive"),
    [(READING, responses.current_events), (FORECAST, responses.forecast_events)],
)
def test_event_serialization_round_trip(spark, awkward_dir, kind, derive):
    source = DataFolder(spark, awkward_dir)
    events_df = derive(
        responses.decode_responses(source.responses()), source.codes(), "response_id"
    )
    encoded_df = messages.filter_by_topic(encode_events(spark, awkward_dir), kind)
    decoded_df = messages.decoded_events(encoded_df, "response_id").select(
        *events_df.columns
    )
    assert sorted(decoded_df.collect()) == sorted(events_df.collect())

    sample_event = build.reading() if kind is READING else build.forecast()
    for key, value in values(encoded_df, "msg_key", "msg_value"):
        payload = json.loads(value)
        assert payload.keys() == build.to_payload(sample_event).keys()
        assert key == f"{payload['city']},{payload['state']}"


def test_empty_json_object_defaults_to_zero_values(spark):
    validated_df = validate_payloads(spark, "{}")
    assert values(
        validated_df, "reason", "event_id", "humidity", "recorded_at", "forecast_hour"
    ) == [(None, "", 0, datetime.min, None)]


def test_utc_offset_is_dropped_without_conversion(spark):
    validated_df = validate_payloads(
        spark, {"recorded_at": "2024-01-01T10:00:00.123456789-05:00"}
    )
    assert values(validated_df, "recorded_at") == [
        datetime(2024, 1, 1, 10, 0, 0, 123456)
    ]


def test_measures_are_rounded_from_exact_json_literals(spark):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1005e-3": "1.01",
        "1.00499999999999999999": "1.00",
        "999.99499999999999999999": "999.99",
        "100.499999999999999999e-2": "1.00",
        "-0.1005000000000000000000000000000000000000000001E1": "-1.01",
        "1e-300": "0.00",
        "1e-400": "0.00",
    }
    validated_df = validate_payloads(
        spark, *(f'{{"temperature_f": {literal}}}' for literal in expected)
    )
    assert values(validated_df, "temperature_f") == [
        Decimal(value) for value in expected.values()
    ]


def test_dead_letters_include_rejection_reason_and_detail(spark):
    expected_errors = {
        '{"temperature_f": 999.995}': (
            "constraint",
            "temperature_f does not fit decimal(5,2)",
        ),
        '{"pressure_hpa": 1e300}': (
            "constraint",
            "pressure_hpa does not fit decimal(7,2)",
        ),
        '{"pressure_hpa": 1e400}': ("undecodable", "$.pressure_hpa overflows a double"),
        '{"weather_code": 2147483648}': ("constraint", "weather_code does not fit int"),
        '{"humidity": 101}': ("constraint", "humidity is outside 0 to 100"),
        '{"state": "CAL"}': ("constraint", "state is longer than 2 characters"),
        '{"humidity": 50.5}': ("undecodable", "$.humidity is not a 64-bit integer"),
        '{"city": 5, "humidity": 101}': ("undecodable", "$.city is not a string"),
        '{"recorded_at": ""}': ("undecodable", "$.recorded_at is not an RFC 3339 time"),
    }
    dead_letters_df = constraints.format_dead_letters(
        constraints.dead_letters(validate_payloads(spark, *expected_errors))
    )
    assert {
        row.raw_value: (row.reason, row.detail) for row in dead_letters_df.collect()
    } == expected_errors


def test_only_spaces_beyond_max_length_are_truncated(spark):
    validated_df = validate_payloads(spark, {"state": "C    ", "city": " Ashby "})
    assert values(validated_df, "reason", "state", "city") == [(None, "C ", " Ashby ")]


def test_invalid_utf8_payload_is_quarantined_unchanged(spark):
    invalid_message = {**message(1, None), "msg_value": b"\xff\x00{"}
    dead_letters_df = constraints.dead_letters(
        constraints.validate_messages(make_messages_df(spark, invalid_message))
    )
    assert values(dead_letters_df, "reason", "msg_value") == [
        ("undecodable", b"\xff\x00{")
    ]


def test_poll_schedule_reports_skipped_rounds_and_unexpected_calls(spark):
    def make_config(interval_minutes):
        duplicate_cities = [{"city": "Ashby", "state": "CA"}] * 2
        return {"update_interval_minutes": interval_minutes, "cities": duplicate_cities}

    runs = [build.run(1, make_config(15)), build.run(2, make_config(2**62))]
    geocodes = [
        build.geocode(n, "Ashby", build.geocode_body(1, 2), run_id=n) for n in (1, 2)
    ]
    response_rows = [
        build.response(0, None, build.ago(microseconds=1)),
        *[build.response(1, None, build.ago(minutes=-15))] * 2,
        build.response(2, None, build.ago(minutes=-45, seconds=-1.5), city="Unlisted"),
        build.response(3, None, build.ago(days=-1), run_id=2),
    ]
    schedule_df = poll_schedule(
        build.make_df(spark, runs, PRODUCER_RUNS_SCHEMA),
        build.make_df(spark, geocodes, GEOCODE_RESPONSES_SCHEMA),
        build.make_responses_df(spark, *response_rows),
    )
    assert sorted(
        map(tuple, schedule_df.drop("interval_minutes", "due_at").collect())
    ) == [
        (1, 1, 2, 1, 1, 0, 0),
        (1, 2, 2, 0, 2, 0, None),
        (1, 3, 2, 1, 2, 1, 1.5),
        (2, 0, 2, 1, 1, 0, 86_400),
    ]
