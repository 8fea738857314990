"""End-to-end tests for the CLI commands, from landed API responses to reports."""

import json
import os
from datetime import datetime
from unittest.mock import patch

import pytest

from skytally import schemas
from skytally.cli import main
from skytally.queries.definitions import load_sql_definition
from skytally.sources.landing import DataFolder
from skytally.sources.store import WeatherStore
from skytally.sources.topics import FolderTopics
from skytally.streaming.hourly_trends import HourlyTrends
from skytally.streaming.job import StreamJob
from skytally.streaming.rain_spells import RainSpells
from tests.support import builders as build
from tests.support.compare import assert_same_rows, read_export, run_sql, values


@pytest.fixture
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def run(command: str) -> None:
    assert main(command.split()) == 0


def test_load_produce_consume_and_analyse(spark, data, tmp_path, capsys):
    store_arg = f"--store {tmp_path}/store"
    topics_arg = f"--topics {tmp_path}/topics"
    run(f"load --data {data} {store_arg}")
    run(f"produce --data {data} {topics_arg} --folder {tmp_path}/producer --once")
    run(f"consume {topics_arg} {store_arg} --once")
    run(f"watch hourly {topics_arg} --folder {tmp_path}/hourly --once")
    run(f"compact {store_arg}")
    run(
        f"suite {store_arg} --output {tmp_path}/out --as-of 2024-02-17 --only hourly_trends"
    )

    assert "000000001-snapshot" in capsys.readouterr().out
    stored_count = WeatherStore(spark, f"{tmp_path}/store").readings().count()
    added_count = sum(
        values(HourlyTrends(spark, f"{tmp_path}/hourly").result(), "sample_count")
    )
    assert (
        added_count > 0
        and stored_count == DataFolder(spark, data).readings().count() + added_count
    )
    assert not read_export(spark, f"{tmp_path}/out/hourly_trends.parquet").isEmpty()


def test_produce_from_json_lines_and_a_configuration_file(spark, tmp_path):
    input_documents = {
        "towns": {"cities": [{"city": "Ashby", "state": "CA"}]},
        "geocode_responses": build.geocode(1, "Ashby", build.geocode_body(1, 2)),
        "weather_responses": build.response(1, build.weather_body()),
    }
    for name, document in input_documents.items():
        indent = 2 if name == "towns" else None
        text = json.dumps(document, default=datetime.isoformat, indent=indent)
        (tmp_path / f"{name}.json").write_text(text)
    run(
        f"produce --data {tmp_path} --data-format json --config {tmp_path}/towns.json"
        f" --topics {tmp_path}/topics --folder {tmp_path}/producer --once --batch-bytes 1"
    )
    published_df = FolderTopics(spark, f"{tmp_path}/topics").read()
    assert (
        values(published_df, "msg_key", "msg_timestamp")
        == [(b"Ashby,CA", build.NOW)] * 2
    )


def test_track_and_query_return_same_rows(spark, data, tmp_path):
    run(f"track rain --data {data} --folder {tmp_path}/rain --once")
    run(f"query stream_rain_spells --data {data} --output {tmp_path}")
    track_rows = RainSpells(spark, f"{tmp_path}/rain").result().collect()
    query_rows = read_export(spark, f"{tmp_path}/stream_rain_spells.parquet").collect()
    assert track_rows and sorted(track_rows) == sorted(query_rows)


def test_merge_export_and_report(spark, awkward_dir, tmp_path):
    store_arg = f"--store {tmp_path}/store"
    as_of_arg = f"--as-of {build.NOW.isoformat()}"
    run(f"load --data {awkward_dir} {store_arg}")
    run(f"merge --data {awkward_dir} {store_arg}")
    run(f"analytics {store_arg} --output {tmp_path}/exports {as_of_arg}")
    run(
        f"report {store_arg} --output {tmp_path}/report {as_of_arg} --city Nowhere --state CA"
    )

    merged_df = (
        WeatherStore(spark, f"{tmp_path}/store").readings().drop("recorded_date")
    )
    assert_same_rows(
        merged_df.toArrow(),
        run_sql(awkward_dir, load_sql_definition("consumed_readings")),
    )
    assert len(list((tmp_path / "exports").iterdir())) == 8
    assert len(list((tmp_path / "report").iterdir())) == 11


def test_backfill(spark, awkward_dir, tmp_path):
    run(
        f"backfill --data {awkward_dir} --folder {tmp_path} --as-of {build.NOW.isoformat()}"
    )
    actual = read_export(spark, f"{tmp_path}/forecast_accuracy.parquet").toArrow()
    assert_same_rows(
        actual, run_sql(awkward_dir, load_sql_definition("response_accuracy"))
    )


@pytest.mark.parametrize(
    ("command", "seconds"),
    [
        ("produce --topics {at}/topics --folder {at}/job", 30 * 60),
        (
            "produce --topics {at}/topics --folder {at}/job --config {at}/towns.json",
            15 * 60,
        ),
        (
            "produce --topics {at}/topics --folder {at}/job --config {at}/towns.json --every 2",
            120,
        ),
        ("consume --store {at}/store", 5),
        ("watch alerts --folder {at}/job", 5),
        ("track rain --folder {at}/job", 5),
        ("live --store {at}/store --folder {at}/job", 5),
        ("history --folder {at}/job", 5),
    ],
)
def test_only_producer_uses_poll_interval_as_trigger(spark, tmp_path, command, seconds):
    config = {
        "update_interval_minutes": 15,
        "cities": [{"city": "Ashby", "state": "CA"}],
    }
    (tmp_path / "towns.json").write_text(json.dumps(config))
    geocode_response = build.geocode(1, "Ashby", build.geocode_body(1, 2))
    for table_name, rows, schema in [
        ("producer_runs", [build.run(1, config)], schemas.PRODUCER_RUNS_SCHEMA),
        ("geocode_responses", [geocode_response], schemas.GEOCODE_RESPONSES_SCHEMA),
        ("current_weather", [], schemas.READING.schema),
    ]:
        build.write_stream_file(
            tmp_path, table_name, build.make_arrow_table(rows, schema)
        )
    with patch.object(StreamJob, "_start") as mock_start:
        run(f"{command.format(at=tmp_path)} --data {tmp_path}")
    assert mock_start.call_args.kwargs == {
        "processingTime": f"{1000 * seconds} milliseconds"
    }


def test_source_options_are_mutually_exclusive():
    with pytest.raises(SystemExit):
        main("suite --data here --store there --output out".split())


def test_nonexistent_store_path_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no stored tables"):
        main(f"suite --store {tmp_path}/typo --output {tmp_path}/out".split())
