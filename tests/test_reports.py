"""Test exports and the jobs that write them."""

import csv
import json
import logging
from dataclasses import replace
from datetime import datetime
from io import StringIO
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from skytally.plans.analysis_suite import run_analysis_suite
from skytally.plans.analytics_export import export_trends_csv, run_analytics_export
from skytally.plans.chart_report import run_chart_report
from skytally.plans.inputs import ReportInputs
from skytally.queries.definitions import load_sql_definition
from skytally.schemas import DOUBLE, LONG, TEXT, TIME, make_schema
from skytally.session import scratch_folder, create_local_df
from skytally.sources.exports import (
    get_current_revision,
    export,
    export_if_nonempty,
    list_superseded_revisions,
)
from skytally.sources.landing import DataFolder
from tests.support.awkward import HOT_LOCATION
from tests.support.builders import NOW, reading, make_readings_df
from tests.support.compare import run_sql, values

# Maps output names to SQL definition names where the two differ.
SQL_DEFINITION_NAMES = {
    "weather_patterns": "condition_distribution",
    "forecast_accuracy": "reported_accuracy",
    "temperature_change_rates": "temperature_change_rates_inclusive",
}


@pytest.fixture
def inputs(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    return ReportInputs(data.readings(), data.forecasts(), data.regions(), NOW)


@pytest.fixture
def size_of(awkward_dir):
    return lambda name: run_sql(awkward_dir, load_sql_definition(name)).num_rows


def list_current_part_files(spark, path):
    return sorted(Path(get_current_revision(spark, str(path))).glob("part-*"))


def read_all_files(folder):
    return {file: file.read_bytes() for file in folder.rglob("*") if file.is_file()}


@pytest.mark.parametrize("file_format", ["csv", "json"])
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(',"\\\r\n\t #é𝔘a\0') | st.none(), min_size=100, max_size=150))
def test_exports_round_trip_losslessly(spark, file_format, names):
    rows = [
        (name, index, index / 7 if name else None, NOW.replace(microsecond=index), name)
        for index, name in enumerate([*names, "", "name", "null"])
    ]
    rows.append(("early", -1, 1e-300, datetime.min, " "))
    df = create_local_df(
        spark, rows, make_schema(name=TEXT, n=LONG, x=DOUBLE, at=TIME, again=TEXT)
    )
    exported_df = export(df, scratch_folder(spark, "test"), "names", file_format)
    assert {tuple(row) for row in exported_df.collect()} == set(rows)


def test_json_has_plain_numbers_rfc3339_timestamps_and_explicit_nulls(spark, tmp_path):
    df = create_local_df(
        spark, [(1.5, NOW, None)], make_schema(x=DOUBLE, at=TIME, gap=LONG)
    )
    export(df, str(tmp_path), "one", "json")
    text = "".join(
        part.read_text()
        for part in list_current_part_files(spark, tmp_path / "one.json")
    )
    assert json.loads(text) == {
        "x": 1.5,
        "at": "2024-02-15T06:00:00.000000Z",
        "gap": None,
    }


def test_trends_export_writes_standard_csv_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    export_trends_csv(
        make_readings_df(spark, reading(city="Earlier")), NOW, str(tmp_path)
    )
    export_trends_csv(
        make_readings_df(spark, reading(NOW, -0.5, city='A, "B"')), NOW, str(tmp_path)
    )
    (part,) = list_current_part_files(spark, tmp_path / "hourly_trends.csv")
    assert list(csv.reader(part.read_text().splitlines())) == [
        "City,State,Timestamp,AvgTemp,MaxTemp,MinTemp,TempVariance,SampleCount".split(
            ","
        ),
        ['A, "B"', "CA", "2024-02-15 06:00:00", "-0.50", "-0.50", "-0.50", "0.00", "1"],
    ]
    assert (tmp_path / "notes.txt").exists()


def test_failed_rerun_keeps_previous_revision_current(spark, tmp_path):
    path = f"{tmp_path}/ids.parquet"
    previous_df = export(spark.range(3), str(tmp_path), "ids")
    with pytest.raises((PySparkException, Py4JJavaError)):
        export(
            spark.range(1).selectExpr("int(raise_error('lost')) AS id"),
            str(tmp_path),
            "ids",
        )
    assert spark.read.parquet(get_current_revision(spark, path)).count() == 3
    assert list_superseded_revisions(spark, path) == []

    export(previous_df.filter("id > 0"), str(tmp_path), "ids")
    assert spark.read.parquet(get_current_revision(spark, path)).count() == 2
    assert list_superseded_revisions(spark, path) == [
        f"{path}/000001",
        f"{path}/000002",
    ]


def test_reruns_do_not_modify_existing_files(spark, tmp_path):
    path = tmp_path / "ids.csv"
    export(spark.range(3), str(tmp_path), "ids", "csv")
    (path / "notes.txt").write_text("keep me")
    for row_count in (2, 0, 0, 1):
        files_before = read_all_files(tmp_path)
        assert (
            export_if_nonempty(
                spark.range(row_count), str(tmp_path), "ids", "csv"
            ).count()
            == row_count
        )
        assert read_all_files(tmp_path).items() >= files_before.items()
        assert (get_current_revision(spark, str(path)) is None) == (row_count == 0)
    assert get_current_revision(spark, str(path)) == f"{path}/000004"


def test_suite_runs_only_requested_analyses(inputs, tmp_path):
    run_analysis_suite(inputs, str(tmp_path), ["wind_analysis"])
    assert [path.name for path in tmp_path.iterdir()] == ["wind_analysis.parquet"]
    with pytest.raises(ValueError, match="wind_analyses"):
        run_analysis_suite(inputs, str(tmp_path), ["wind_analyses"])


def test_export_continues_after_execution_failure(inputs, tmp_path):
    failing_df = inputs.regions.selectExpr(
        "state", "string(raise_error('lost')) AS region"
    )
    manifest_df = run_analytics_export(
        replace(inputs, regions=failing_df), str(tmp_path)
    )
    failed_reports_df = manifest_df.filter("status != 'written'")
    assert values(failed_reports_df, "report", "status", "row_count") == [
        ("regional_stats", "failed", None)
    ]
    assert manifest_df.count() == 8


def test_export_continues_after_planning_failure(inputs, tmp_path):
    incomplete_df = inputs.forecasts.drop("forecast_summary")
    manifest_df = run_analytics_export(
        replace(inputs, forecasts=incomplete_df), str(tmp_path)
    )
    assert values(manifest_df.filter("status = 'failed'"), "report") == [
        "forecast_accuracy"
    ]
    assert manifest_df.filter("status = 'written'").count() == 7


def test_report_writes_all_outputs_and_rerun_supersedes_them(
    spark, inputs, size_of, tmp_path
):
    manifest = run_chart_report(inputs, str(tmp_path), *HOT_LOCATION).collect()
    assert [row.kind for row in manifest] == ["csv"] * 5 + ["chart"] * 6 + ["summary"]
    for name, _, status, row_count in manifest:
        assert (status, row_count) == (
            "written",
            size_of(SQL_DEFINITION_NAMES.get(name, name)),
        ), name

    parts = list_current_part_files(spark, tmp_path / "hourly_trends.csv")
    hours = [
        row["hour"]
        for part in parts
        for row in csv.DictReader(StringIO(part.read_text()))
    ]
    assert hours and hours == sorted(hours, reverse=True)

    (tmp_path / "notes.txt").write_text("keep me")
    run_chart_report(
        replace(inputs, as_of=datetime(2030, 1, 1)), str(tmp_path), *HOT_LOCATION
    )
    current_exports = {
        path.name
        for path in tmp_path.iterdir()
        if get_current_revision(spark, str(path))
    }
    assert current_exports == {"summary_report.json"}
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_report_skips_empty_results(inputs, tmp_path):
    manifest_df = run_chart_report(
        replace(inputs, as_of=datetime(2030, 1, 1)), str(tmp_path), *HOT_LOCATION
    )
    assert values(manifest_df, "status", "row_count") == [("skipped", 0)] * 11 + [
        ("written", 3)
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["summary_report.json"]
