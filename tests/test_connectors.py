"""Tests for the JDBC connector (using embedded Derby) and Kafka connector (without a broker)."""

import json
from collections import defaultdict
from datetime import datetime

import pytest

from skytally import lookups
from skytally.ingest.constraints import validate_messages
from skytally.ingest.responses import decode_responses, responses_to_messages
from skytally.schemas import FORECAST, MESSAGES_SCHEMA, READING
from skytally.sources.database import embedded_database
from skytally.sources.topics import (
    LINEAGE_COLUMNS,
    KafkaTopics,
    from_kafka_records,
    to_kafka_records,
)
from tests.support import builders as build
from tests.support.builders import (
    NOW,
    ago,
    message,
    to_payload,
    reading,
    make_readings_df,
)
from tests.support.compare import values
from tests.support.spark import settings


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_merge_deduplicates_rows_staged_twice_by_task_retry(
    spark, database, monkeypatch
):
    readings_df = make_readings_df(spark, reading())
    writer_cls = type(readings_df.write)
    original_jdbc = writer_cls.jdbc
    write_counts = iter([2, 1])

    def write_with_simulated_retry(*args):
        for _ in range(next(write_counts)):
            original_jdbc(*args)

    monkeypatch.setattr(writer_cls, "jdbc", write_with_simulated_retry)
    database.create_table(READING)
    database.merge(READING, readings_df)
    assert database.readings().count() == 1


def test_kafka_defaults_can_be_overridden(spark):
    topics = KafkaTopics(spark, "broker.invalid:9092")
    server_options = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    assert topics.sink_options() == {
        **server_options,
        "kafka.acks": "all",
        "kafka.retries": "5",
    }
    assert topics.source_options() == {
        **server_options,
        "subscribe": "weather.current,weather.forecast_comparison",
        "startingOffsets": "latest",
    }
    replay_topics = KafkaTopics(
        spark, "broker.invalid:9092", {"startingOffsets": "earliest"}
    )
    assert replay_topics.source_options()["startingOffsets"] == "earliest"


def test_messages_convert_to_and_from_kafka_records(spark):
    outgoing_df = spark.sql(
        """SELECT 't' AS topic, binary('k') AS msg_key, binary(string(id)) AS msg_value,
                  -id AS fetched_ns, id AS response_id FROM range(2)"""
    )
    records_df = to_kafka_records(outgoing_df)
    assert values(records_df, *records_df.columns) == [
        ("t", b"k", b"1"),
        ("t", b"k", b"0"),
    ]
    incoming_df = from_kafka_records(
        records_df.selectExpr(
            "*",
            "3 AS partition",
            "9L AS offset",
            "TIMESTAMP '2024-03-10 02:30:00.5Z' AS timestamp",
        )
    )
    assert incoming_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in MESSAGES_SCHEMA
    ]
    assert incoming_df.first()[1:4] == (3, 9, datetime(2024, 3, 10, 2, 30, 0, 500_000))


def test_messages_with_same_upsert_key_are_ordered_within_one_partition(spark):
    # Poll one city 50 times for each of 40 observation timestamps.
    response_rows = [
        build.response(n, build.weather_body(ago(minutes=n % 40)), ago(seconds=n))
        for n in range(2000)
    ]
    decoded_df = decode_responses(build.make_responses_df(spark, *response_rows))
    outgoing_df = responses_to_messages(
        decoded_df, lookups.weather_codes(spark), *LINEAGE_COLUMNS
    )
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    sent_by_key = defaultdict(list)
    with settings(spark, small_partition_conf):
        records_df = to_kafka_records(outgoing_df).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        for topic, value, partition_id in values(records_df, "topic", "value", "task"):
            if topic == FORECAST.topic:
                event = json.loads(value)
                sent_by_key[event["current_time"]].append(
                    (partition_id, event["recorded_at"])
                )
    assert (
        len(sent_by_key) == 40
        and len({group[0][0] for group in sent_by_key.values()}) > 4
    )
    assert all(
        group == sorted(group) and group[0][0] == group[-1][0]
        for group in sent_by_key.values()
    )
