"""Tests for keyed tables and the load and merge operations that write to them."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from skytally.analyses.forecasts import forecast_accuracy, forecast_verification
from skytally.analyses.trends import hourly_trends
from skytally.functions.clock import hour_start
from skytally.operators.upsert import ArrivalOrder
from skytally.plans.merging import apply_messages, merge_backlog
from skytally.plans.summaries import get_readings_in_periods
from skytally.schemas import FORECAST, READING
from skytally.sources import keyed_table
from skytally.sources.keyed_table import KeyedTable
from skytally.sources.store import WeatherStore
from tests.support.builders import (
    NOW,
    ago,
    forecast,
    message,
    make_messages_df,
    to_payload,
    reading,
    make_readings_df,
)
from tests.support.compare import values
from tests.support.spark import (
    STATIC_SHUFFLE_CONF,
    max_partition_fraction,
    get_physical_plan,
    settings,
)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), READING.schema, READING.key, READING.key_date, 3
    )


@pytest.fixture
def store(spark, tmp_path):
    return WeatherStore(spark, str(tmp_path))


def upsert_temperatures(table, label, **temps):
    df = make_readings_df(
        table.spark, *(reading(temp=t, event_id=key) for key, t in temps.items())
    )
    table.replace(label, df, df)


def collect_temperatures(df):
    return sorted(values(df, "event_id", "temperature_f"))


def test_upsert_is_idempotent_per_label(table):
    assert collect_temperatures(table.rows()) == []
    upsert_temperatures(table, "one", a=1, b=2)
    upsert_temperatures(table, "two", a=3)
    upsert_temperatures(table, "one", a=9, c=9)
    assert collect_temperatures(table.rows()) == [("a", 3), ("b", 2)]
    changes = values(table.changes("two"), "retired", "temperature_f")
    assert sorted(changes) == [(False, 3), (True, 1)]


def test_failed_commit_is_not_visible_and_can_be_retried(table):
    upsert_temperatures(table, "one", a=1)
    failing_df = table.rows().selectExpr(
        "* EXCEPT (city)", "string(raise_error('lost')) AS city"
    )
    with pytest.raises(Exception, match="lost"):
        table.commit("two", failing_df, table.read())
    assert collect_temperatures(table.rows()) == [("a", 1)]
    upsert_temperatures(table, "two", a=2)
    assert collect_temperatures(table.rows()) == [("a", 2)]


def test_minor_and_major_compaction_preserve_rows_labels_and_earlier_reads(table):
    initial_rows = [reading(temp=0, event_id=key) for key in "abc"]
    table.write_snapshot(make_readings_df(table.spark, *initial_rows))
    snapshot_df = table.rows()
    upsert_temperatures(table, "0", b=7)
    for batch_id in range(1, 10):
        upsert_temperatures(table, str(batch_id), a=batch_id)
    upsert_temperatures(table, "1", a=99)
    assert collect_temperatures(table.rows()) == [("a", 9), ("b", 7), ("c", 0)]
    superseded = table.superseded_folders()
    active = sorted(
        path.name for path in Path(table.path).iterdir() if str(path) not in superseded
    )
    assert active == [
        "000000001-snapshot",
        "000000014-fold-2-000000002",
        "000000015-changes-9",
    ]
    assert not [
        file
        for file in table.rows().inputFiles()
        for path in superseded
        if path in file
    ]

    table.compact()
    upsert_temperatures(table, "2", a=99)
    assert len(table.superseded_folders()) == 15
    assert collect_temperatures(table.rows()) == [("a", 9), ("b", 7), ("c", 0)]
    assert collect_temperatures(snapshot_df) == [("a", 0), ("b", 0), ("c", 0)]


def test_key_lookup_prunes_partitions(spark, table):
    def make_polled_reading(days_ago, **overrides):
        seconds = (ago(days=days_ago) - datetime(1970, 1, 1)).total_seconds()
        return {
            **reading(ago(days=days_ago), event_id=f"evt-{seconds:.0f}000000000"),
            **overrides,
        }

    lookup_rows = [
        make_polled_reading(0),
        make_polled_reading(0.3, recorded_at=NOW),
        make_polled_reading(0.1, recorded_at=ago(days=20)),
    ]
    lookup_rows += [
        make_polled_reading(300, recorded_at=ago(days=21)),
        reading(ago(days=22), event_id="odd"),
    ]
    table.write_snapshot(
        make_readings_df(spark, *lookup_rows, *map(make_polled_reading, range(1, 40)))
    )
    # Corrupt the older partitions so the lookup fails if it scans any of them.
    for age_days in range(3, 40):
        (file,) = Path(table.path).glob(
            f"*/*/filed_date={ago(days=age_days):%F}/*.parquet"
        )
        file.write_text("ruined")
    matched_df = table.matching(make_readings_df(spark, *lookup_rows))
    assert "PartitionFilters: [filed_date" in get_physical_plan(matched_df)
    assert sorted(values(matched_df, "event_id")) == sorted(
        row["event_id"] for row in lookup_rows
    )


def test_committed_directories_are_not_listed_again(spark, tmp_path, monkeypatch):
    table = KeyedTable(
        spark, str(tmp_path), READING.schema, READING.key, READING.key_date
    )
    for batch_id in range(5):
        table.commit(str(batch_id), make_readings_df(spark, reading()))
    listing_spy = Mock(wraps=keyed_table.children)
    monkeypatch.setattr(keyed_table, "children", listing_spy)
    assert table.read().count() == 5
    assert listing_spy.call_count == 1


def test_get_readings_in_periods_avoids_partition_skew(spark, table):
    rows = [reading(city="Busy" if n % 2 else f"Town {n % 400}") for n in range(4000)]
    table.commit("all", make_readings_df(spark, *rows))
    periods_df = (
        table.rows().selectExpr("city", "state", "recorded_at AS hour").distinct()
    )
    with settings(spark, STATIC_SHUFFLE_CONF):
        readings_df = get_readings_in_periods(
            table, periods_df, table.changes("all"), hour_start
        )
        assert readings_df.count() == 4000 and max_partition_fraction(readings_df) < 0.2


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3]], [[3], [2, 1], [0], [1]]])
def test_merge_orders_by_partition_and_offset_regardless_of_delivery_order(
    spark, store, batches
):
    messages = [
        message(
            7, to_payload(reading(NOW, 1, event_id="a", city="First")), partition=0
        ),
        message(
            9, to_payload(reading(NOW, 2, event_id="a", city="Second")), partition=0
        ),
        message(
            1,
            to_payload(reading(ago(days=90), 3, event_id="a", city="Third")),
            partition=1,
        ),
        message(
            2, to_payload(reading(NOW, 4, event_id="a", humidity=101)), partition=1
        ),
    ]
    for batch_id, batch in enumerate(batches):
        apply_messages(
            store,
            make_messages_df(spark, *(messages[n] for n in batch)),
            str(batch_id),
            [READING],
        )
    assert values(
        store.readings(), "city", "created_at", "temperature_f", "recorded_at"
    ) == [("First", ago(seconds=-7), 3, ago(days=90))]


def test_broker_correction_overrides_backfill(spark, store):
    def make_batch_df(temp):
        return make_messages_df(
            spark, message(1, to_payload(reading(temp=temp, event_id="a")))
        )

    backfill_df = make_batch_df(1).selectExpr("*", "1707976800000000000 AS fetched_ns")
    apply_messages(store, backfill_df, "backfill", [READING], ArrivalOrder.FETCH)
    apply_messages(store, make_batch_df(2), "live", [READING], ArrivalOrder.BROKER)
    assert collect_temperatures(store.readings()) == [("a", 2)]


def test_rejected_message_is_quarantined_once(spark, store):
    # The JSON payload is intentionally truncated.
    malformed_df = make_messages_df(spark, message(1, "{"), message(1, "{"))
    for label in ("first", "second"):
        apply_messages(store, malformed_df, label, kinds=[])
    assert values(store.quarantine.rows(), "msg_offset", "reason") == [
        (1, "undecodable")
    ]


def test_forecast_merge_preserves_first_event_id(spark, store):
    first = to_payload(forecast(event_id="first"))
    second = {**first, "event_id": "second", "temperature_f": 7}
    backlog = [
        message(n, event, FORECAST.topic) for n, event in enumerate([first, second])
    ]
    merged_df = merge_backlog(
        store, FORECAST, make_messages_df(spark, *backlog, *backlog)
    )
    assert values(merged_df, "action", "messages") == [("inserted", 2)]
    assert collect_temperatures(store.forecasts()) == [("first", 7)]


def test_backlog_merge_moves_row_to_new_date_partition_and_is_idempotent(spark, store):
    original = reading(datetime(2024, 1, 1), event_id="moved")
    correction = to_payload({**original, "recorded_at": NOW, "city": "Other"})
    backlog_df = make_messages_df(spark, message(1, correction))
    merge_backlog(
        store,
        READING,
        backlog_df,
        make_readings_df(spark, original, reading(event_id="still")),
    )
    expected = [("moved", "Ashby", NOW, None), ("still", "Ashby", NOW, None)]
    columns = ("event_id", "city", "recorded_at", "created_at")
    assert sorted(values(store.readings(), *columns)) == expected
    assert not list(Path(store.path).rglob("recorded_date=2024-01-01"))
    merge_backlog(store, READING, backlog_df)
    assert sorted(values(store.readings(), *columns)) == expected
    assert len(list(Path(store.path).rglob("*-snapshot"))) == 1
