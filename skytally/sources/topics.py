"""Kafka and file-backed implementations of the reading and forecast topics."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.upsert import ArrivalOrder
from skytally.schemas import (
    EVENT_KINDS,
    LONG,
    MESSAGE_ID_COLUMNS,
    MESSAGES_SCHEMA,
    TEXT,
    EventKind,
    outside_name,
    make_schema,
)
from skytally.sources.keyed_table import KeyedTable

# Source response columns included in each outgoing message, alongside its topic, key and value.
LINEAGE_COLUMNS = ("response_id", "fetched_at", "fetched_ns")


class Topics(Protocol):
    """The message transport between the producer and the consumer."""

    arrival_order: ArrivalOrder
    """How to determine the arrival order of messages returned by `subscribe`."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish one batch of messages. Retries of a batch use the same label."""

    def subscribe(self) -> DataFrame:
        """Return both topics as one stream with the `skytally.schemas.MESSAGES_SCHEMA` columns."""


class FolderTopics:
    """Parquet-backed topics for backfills and for running without a broker.

    Each batch is published exactly once. A message's offset is its response ID, and fetch order
    is used as the arrival order.
    """

    arrival_order = ArrivalOrder.FETCH

    def __init__(self, spark: SparkSession, path: str):
        schema = make_schema(MESSAGES_SCHEMA, fetched_ns=LONG)
        self._log = KeyedTable(
            spark,
            path,
            schema,
            MESSAGE_ID_COLUMNS,
            "date(msg_timestamp)",
            fold_after=None,
        )

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append one batch of messages, unless its label is already committed."""
        records = messages.selectExpr(
            "*",
            "0 AS msg_partition",
            "response_id AS msg_offset",
            "fetched_at AS msg_timestamp",
        )
        self._log.commit(label, records)

    def subscribe(self) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        return self._log.stream_additions()

    def read(self) -> DataFrame:
        """Return all messages published so far."""
        return self._log.rows()


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires the `spark-sql-kafka-0-10` package.

    Delivery is at least once, which is sufficient because event merges are idempotent.

    Attributes:
        spark: The Spark session.
        servers: Bootstrap servers, such as `host1:9092,host2:9092`.
        options: Additional options for Spark's Kafka source and sink. These override the defaults.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    arrival_order = ArrivalOrder.BROKER

    def sink_options(self) -> dict[str, str]:
        """Return sink options, defaulting to acks from all in-sync replicas and five retries."""
        defaults = {"kafka.acks": "all", "kafka.retries": "5"}
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def source_options(self) -> dict[str, str]:
        """Return source options, defaulting to the latest offsets when there is no checkpoint."""
        defaults = {
            "subscribe": ",".join(kind.topic for kind in EVENT_KINDS),
            "startingOffsets": "latest",
        }
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish one batch of messages."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def subscribe(self) -> DataFrame:
        """Return both topics as one stream."""
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.source_options())
            .load()
        )
        return from_kafka_records(records)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, sorted by fetch order within each partition.

    Ordering only matters among messages for the same target row, so they are repartitioned by row
    key. A high-volume city has many row keys, so its messages are still spread across all tasks.
    """

    def build_key_hash_clause(kind: EventKind) -> str:
        key_schema = make_schema(
            **{outside_name(name): TEXT for name in kind.key}
        ).simpleString()
        return f"WHEN '{kind.topic}' THEN xxhash64(from_json(string(msg_value), '{key_schema}'))"

    return (
        messages.repartition(
            F.expr(
                f"CASE topic {' '.join(map(build_key_hash_clause, EVENT_KINDS))} END"
            )
        )
        .sortWithinPartitions("fetched_ns", "response_id")
        .selectExpr("topic", "msg_key AS key", "msg_value AS value")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages with UTC timestamps."""
    since_epoch = "unix_micros(timestamp) * INTERVAL '0.000001' SECOND"
    return records.selectExpr(
        "topic",
        "partition AS msg_partition",
        "offset AS msg_offset",
        f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch} AS msg_timestamp",
        "key AS msg_key",
        "value AS msg_value",
    )
