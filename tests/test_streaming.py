"""Test that streaming jobs match batch results despite out-of-order data, crashes and restarts."""

import json
import math
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skytally import lookups
from skytally.plans.end_to_end import run_end_to_end
from skytally.plans.startup import NoResolvedLocationsError, PolledLocations
from skytally.queries.definitions import load_sql_definition
from skytally.queries.streams import produce_weather_messages
from skytally.schemas import (
    GEOCODE_RESPONSES_SCHEMA,
    PRODUCER_RUNS_SCHEMA,
    READING,
    WEATHER_RESPONSES_SCHEMA,
)
from skytally.session import get_shared_dir
from skytally.sources.folders import children
from skytally.sources.keyed_table import KeyedTable
from skytally.sources.landing import DataFolder
from skytally.sources.store import WeatherStore
from skytally.sources.topics import FolderTopics
from skytally.streaming.forecast_scores import ForecastScores
from skytally.streaming.live_tracking import LiveTracking
from skytally.streaming.producer import Producer
from skytally.streaming.rain_spells import RainSpells
from skytally.streaming.rapid_changes import RapidChanges
from skytally.streaming.reading_history import ReadingHistory
from skytally.streaming.regional_windows import RegionalWindows
from tests.support import builders as build
from tests.support.builders import (
    NOW,
    ago,
    make_arrow_table,
    write_stream_file,
    reading,
)
from tests.support.compare import assert_same_rows, run_sql, values


@contextmanager
def crash_at(table_name: str, *, after_commit: bool):
    """Inject a crash just before or after a commit to `table_name` and expect the stream to fail."""
    original_commit = KeyedTable.commit

    def failing_commit(table, *args, **kwargs):
        is_target = Path(table.path).name == table_name
        if after_commit or not is_target:
            original_commit(table, *args, **kwargs)
        if is_target:
            raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            yield


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Return a helper that writes a table in three batches and calls `catch_up` after each.

    If `crash_table` is set, the second batch crashes just before that table's commit and the
    third just after it. Each crashed batch is then retried.
    """

    def deliver_in_batches(table_name, catch_up, crash_table=None):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        row_count = table.num_rows
        for batch_index, batch in enumerate(
            [table[: row_count // 2], table[row_count // 2 : -25], table[-25:]]
        ):
            write_stream_file(tmp_path, table_name, batch)
            stream = DataFolder(spark, str(tmp_path)).stream(table_name)
            if crash_table and batch_index:
                with crash_at(crash_table, after_commit=batch_index == 2):
                    catch_up(stream)
            result = catch_up(stream)
        return result

    return deliver_in_batches


@pytest.fixture
def check(awkward_dir):
    def assert_matches_sql(df, definition_name):
        assert_same_rows(
            df.toArrow(), run_sql(awkward_dir, load_sql_definition(definition_name))
        )

    return assert_matches_sql


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def regional_windows(spark, folder):
    return RegionalWindows(spark, folder, lookups.state_regions(spark))


def test_corrections_split_rain_spells_and_update_change_rates_across_weeks(
    spark, folder
):
    def make_rain_reading(hours_ago, temp):
        return reading(ago(hours=hours_ago), temp, precipitation_inch=0.25)

    first = make_rain_reading(2, 50)
    middle = make_rain_reading(1, 50)
    last = make_rain_reading(0, 50)
    job = LiveTracking(
        WeatherStore(spark, folder), folder, lookups.state_regions(spark)
    )

    def apply_and_summarize(offset, *rows):
        messages = [
            build.message(offset + n, build.to_payload(row))
            for n, row in enumerate(rows)
        ]
        job.apply(build.make_messages_df(spark, *messages), str(offset))
        outputs = job.outputs()
        spell_sizes = sorted(values(outputs["rain_spells"], "readings"))
        changes = values(outputs["rapid_changes"], "rises", "fastest_rate")
        return (
            spell_sizes,
            changes,
            outputs["regional_windows"].count(),
            outputs["alerts"].count(),
        )

    assert apply_and_summarize(0, first, middle, last) == ([3], [], 26, 0)
    corrected = {**middle, "recorded_at": ago(hours=402), "temperature_f": -950}
    assert apply_and_summarize(10, corrected) == ([1, 1, 1], [(1, 2.5)], 50, 1)
    assert apply_and_summarize(20, middle) == ([3], [], 26, 1)


def test_reading_history_matches_sql_after_crashes_and_replay(
    spark, deliver, check, folder, awkward_dir
):
    data = DataFolder(spark, awkward_dir)

    def run_history_job(stream):
        job = ReadingHistory(spark, folder)
        job.start_from(data.readings())
        return job.catch_up(stream)

    finished_job = deliver("topic_messages", run_history_job, "versions")
    finished_job.apply(data.messages(), "again")
    check(finished_job.result(), "reading_versions")


def test_late_messages_renumber_versions_of_hot_key(spark, folder):
    job = ReadingHistory(spark, folder)
    events = [
        build.to_payload(reading(temp=n // 2 % 2, event_id="")) for n in range(900)
    ]
    messages = [
        build.message(*offset_and_event) for offset_and_event in enumerate(events)
    ]
    job.apply(
        build.make_messages_df(spark, *messages[0::4], *messages[1::4]), "equal values"
    )
    assert values(job.result(), "version", "msg_offset", "is_current") == [(1, 0, True)]
    job.apply(build.make_messages_df(spark, *messages), "all")
    expected = [(n + 1, 2 * n, n == 449) for n in range(450)]
    assert (
        sorted(values(job.result(), "version", "msg_offset", "is_current")) == expected
    )


@pytest.mark.parametrize("job", [RainSpells, regional_windows])
def test_redelivered_readings_are_deduplicated(spark, tmp_path, folder, job):
    duplicates = make_arrow_table(
        [reading(precipitation_inch=0.25)] * 2, READING.schema
    )
    for _ in range(2):
        write_stream_file(tmp_path, READING.table, duplicates)
        stream = DataFolder(spark, str(tmp_path)).stream(READING.table)
        finished_job = job(spark, folder).catch_up(stream)
    assert set(values(finished_job.result(), "readings")) == {1}


def test_rapid_changes_state_survives_compaction(spark, folder):
    job = RapidChanges(spark, folder)
    job.apply(
        job.narrow(build.make_readings_df(spark, reading(ago(days=1), 0))), "first"
    )
    job.table.compact()
    job.apply(job.narrow(build.make_readings_df(spark, reading(NOW, 72))), "second")
    assert values(job.result(), "rises", "fastest_rate") == [(1, 3)]


def test_batch_cleans_up_scratch_files(spark, folder, awkward_dir):
    scratch_dir = f"{get_shared_dir(spark)}/skytally"
    entries_before = children(spark, scratch_dir)
    ForecastScores(spark, folder).apply(
        DataFolder(spark, awkward_dir).messages(), "one"
    )
    assert children(spark, scratch_dir) == entries_before


def test_producer_publishes_messages_and_records_failures(
    spark, deliver, folder, awkward_dir
):
    data = DataFolder(spark, awkward_dir)
    topics = FolderTopics(spark, f"{folder}/topics")
    locations = PolledLocations(data.runs, data.geocodes, folder)
    producer = Producer(spark, folder, topics, data.codes(), locations)
    deliver("weather_responses", producer.catch_up, "calls")

    published_df = topics.read().selectExpr("topic", "string(msg_key) AS msg_key")
    expected = run_sql(awkward_dir, load_sql_definition("published_messages"))
    assert_same_rows(published_df.toArrow(), expected.select(["topic", "msg_key"]))
    success_count = published_df.filter(f"topic = '{READING.topic}'").count()
    failure_count = data.responses().distinct().count() - success_count
    assert producer.failed_responses().count() == failure_count
    assert {"transport", "unresolved_location"} < set(
        values(producer.failed_responses(), "reason")
    )
    totals_df = producer.poll_outcomes().selectExpr(
        "sum(success)", "sum(failed)", "count(*)"
    )
    assert tuple(totals_df.first()) == (success_count, failure_count, 30)


def test_producer_startup_fails_without_resolved_locations(spark, folder, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    with pytest.raises(NoResolvedLocationsError):
        PolledLocations(
            data.runs, lambda: data.geocodes().filter("status != 200"), folder
        )


def test_producer_processes_runs_added_after_startup(spark, tmp_path, folder):
    def start_run(run_id):
        config = {"cities": [{"city": "Ashby", "state": "CA"}]}
        geocode = build.geocode(
            run_id, "Ashby", build.geocode_body(1, 2), run_id=run_id
        )
        response = build.response(run_id, build.weather_body(), run_id=run_id)
        write_stream_file(
            tmp_path,
            "producer_runs",
            make_arrow_table([build.run(run_id, config)], PRODUCER_RUNS_SCHEMA),
        )
        write_stream_file(
            tmp_path,
            "geocode_responses",
            make_arrow_table([geocode], GEOCODE_RESPONSES_SCHEMA),
        )
        write_stream_file(
            tmp_path,
            "weather_responses",
            make_arrow_table([response], WEATHER_RESPONSES_SCHEMA),
        )

    data = DataFolder(spark, str(tmp_path))
    topics = FolderTopics(spark, f"{folder}/topics")
    start_run(1)
    locations = PolledLocations(data.runs, data.geocodes, folder)
    producer = Producer(spark, folder, topics, data.codes(), locations)
    start_run(2)
    producer.catch_up(data.stream("weather_responses"))
    assert sorted(values(topics.read(), "msg_offset")) == [1, 1, 2, 2]


@pytest.mark.parametrize("restart", [False, True])
@pytest.mark.parametrize("order", [1, -1], ids=["geocode first", "response first"])
def test_late_geocode_does_not_drop_messages(spark, tmp_path, folder, restart, order):
    cities = ["Ashby", "Late"]
    config = {"cities": [{"city": city, "state": "CA"} for city in cities]}
    write_stream_file(
        tmp_path,
        "producer_runs",
        make_arrow_table([build.run(1, config)], PRODUCER_RUNS_SCHEMA),
    )

    def generate_input_tables(index):
        geocode = build.geocode(index, cities[index], build.geocode_body(1, 2))
        response = build.response(index, build.weather_body(), city=cities[index])
        yield "geocode_responses", make_arrow_table([geocode], GEOCODE_RESPONSES_SCHEMA)
        yield "weather_responses", make_arrow_table(
            [response], WEATHER_RESPONSES_SCHEMA
        )

    def create_producer():
        geocode_stream = data.stream("geocode_responses")
        locations = PolledLocations(data.runs, data.geocodes, folder, geocode_stream)
        return Producer(spark, folder, topics, data.codes(), locations)

    data = DataFolder(spark, str(tmp_path))
    topics = FolderTopics(spark, f"{folder}/topics")
    for table_name, table in generate_input_tables(0):
        write_stream_file(tmp_path, table_name, table)
    producer = create_producer()
    for table_name, table in list(generate_input_tables(1))[::order]:
        write_stream_file(tmp_path, table_name, table)
        producer = (create_producer() if restart else producer).catch_up(
            data.stream("weather_responses")
        )
    assert sorted(values(topics.read(), "msg_offset")) == [0, 0, 1, 1]
    assert producer.failed_responses().isEmpty()
    assert values(producer.poll_outcomes(), "success", "failed") == [(2, 0)]


def test_double_overflow_is_published_as_numeric_infinity(spark, tmp_path):
    config = {"cities": [{"city": "Ashby", "state": "CA"}]}
    geocode = build.geocode(1, "Ashby", build.geocode_body(1, 2))
    body = json.dumps(build.weather_body()).replace("50.5", "-1e400", 1)
    write_stream_file(
        tmp_path,
        "producer_runs",
        make_arrow_table([build.run(1, config)], PRODUCER_RUNS_SCHEMA),
    )
    write_stream_file(
        tmp_path,
        "geocode_responses",
        make_arrow_table([geocode], GEOCODE_RESPONSES_SCHEMA),
    )
    write_stream_file(
        tmp_path,
        "weather_responses",
        make_arrow_table([build.response(1, body)], WEATHER_RESPONSES_SCHEMA),
    )
    published = (
        produce_weather_messages(spark, str(tmp_path)).orderBy("topic").collect()
    )
    assert [row.temperature_f for row in published] == [-math.inf, 50.5]
    assert json.loads(published[0].msg_value)["temperature_f"] == -math.inf


def test_end_to_end_pipeline_matches_sql(spark, deliver, check, folder):
    def run_pipeline(stream):
        return run_end_to_end(stream, lookups.weather_codes(spark), folder, NOW)

    check(deliver("weather_responses", run_pipeline, "topics"), "response_accuracy")


def test_late_reading_merges_rain_spells_in_running_query(spark, tmp_path, folder):
    def write_rain_readings(*hours_ago):
        rows = [reading(ago(hours=age), precipitation_inch=0.25) for age in hours_ago]
        write_stream_file(
            tmp_path, READING.table, make_arrow_table(rows, READING.schema)
        )

    job = RainSpells(spark, folder)
    write_rain_readings(2, 0)
    stream = DataFolder(spark, str(tmp_path)).stream(READING.table)
    query = job.start(stream, every=timedelta(seconds=0.5))
    try:
        query.processAllAvailable()
        assert values(job.result(), "readings") == [1, 1]
        write_rain_readings(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "started_at", "ended_at", "total_precip") == [
        (ago(hours=2), NOW, 0.75)
    ]
