"""Test physical plan properties that cannot be verified from query results."""

import re

import pytest

from skytally.queries import accuracy, health, ingestion, weather
from skytally.queries.catalog import get_all_queries
from tests.support.spark import get_physical_plan

ANALYSES = [
    query
    for query in get_all_queries().values()
    if query.__module__ in (weather.__name__, accuracy.__name__, health.__name__)
]


def nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}", plan, re.MULTILINE))


@pytest.mark.parametrize("query", ANALYSES)
def test_plan_has_no_cross_join_or_row_wise_python_udf(spark, awkward_dir, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert (
        nodes(plan, "(CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython)") == 0
    )


@pytest.mark.parametrize(
    "query",
    [weather.weekly_comparison, health.system_health, health.active_locations_estimate],
)
def test_readings_are_scanned_once(spark, awkward_dir, query):
    assert nodes(get_physical_plan(query(spark, awkward_dir)), "Scan parquet") == 1


def test_scan_prunes_unused_columns(spark, awkward_dir):
    (schema,) = re.findall(
        "ReadSchema: .*", get_physical_plan(weather.hourly_trends(spark, awkward_dir))
    )
    assert re.findall(r"(\w+):\w", schema) == [
        "city",
        "state",
        "temperature_f",
        "recorded_at",
    ]


def test_threshold_predicates_are_pushed_down(spark, awkward_dir):
    assert "GreaterThan(wind_speed_mph,40.00)" in get_physical_plan(
        weather.extreme_events(spark, awkward_dir)
    )


def test_segmentation_needs_no_extra_scan_to_count_rows(spark, awkward_dir):
    assert (
        nodes(
            get_physical_plan(weather.condition_transitions(spark, awkward_dir)),
            "Scan parquet",
        )
        == 2
    )


@pytest.mark.parametrize("query", [ingestion.forecast_events, ingestion.encode_events])
def test_json_body_is_parsed_once(spark, awkward_dir, query):
    assert get_physical_plan(query(spark, awkward_dir)).count("from_json(") == 1


@pytest.mark.parametrize("columns", [[], ["humidity"], ["event_id", "recorded_at"]])
def test_decoded_messages_support_column_pruning(spark, awkward_dir, columns):
    assert ingestion.decode_messages(spark, awkward_dir).select(*columns).collect()
