"""Pre-merge reconciliation and data quality checks for a message backlog."""

from functools import reduce

from pyspark.sql import DataFrame

from skytally.analyses.monitoring import data_quality
from skytally.functions import named
from skytally.ingest.constraints import validate_messages
from skytally.ingest.messages import (
    decoded_events,
    deduplicate_messages,
    filter_by_topic,
)
from skytally.schemas import FORECAST, READING, EventKind
from skytally.session import materialize

_PARTITION_KEY = ["topic", "msg_partition"]


def ingest_reconciliation(
    messages: DataFrame, readings: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Count the rejects, inserts and updates a merge would produce, per topic and partition.

    For a key that is not stored yet, the first accepted message counts as an insert, attributed to
    the lowest partition with an accepted message for that key. Other accepted messages are updates.
    """
    validation_results = materialize(
        validate_messages(deduplicate_messages(messages)).selectExpr(
            *_PARTITION_KEY, *READING.key, *FORECAST.key, "detail IS NULL AS accepted"
        )
    )

    def find_inserts(kind: EventKind, target_df: DataFrame) -> DataFrame:
        return (
            validation_results.filter(f"accepted AND topic = '{kind.topic}'")
            .groupBy("topic", *kind.key)
            .agg(*named(msg_partition="min(msg_partition)"))
            .join(target_df, list(kind.key), "left_anti")
            .selectExpr(*_PARTITION_KEY, "true AS is_insert")
        )

    audit_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [
            messages.select(*_PARTITION_KEY, "msg_offset"),
            validation_results.select(*_PARTITION_KEY, "accepted"),
            find_inserts(READING, readings),
            find_inserts(FORECAST, forecasts),
        ],
    )
    return audit_df.groupBy(*_PARTITION_KEY).agg(
        *named(
            deliveries="count(msg_offset)",
            messages="count(accepted)",
            rejected="count_if(NOT accepted)",
            inserted="count(is_insert)",
            updated="count_if(accepted) - count(is_insert)",
            first_offset="min(msg_offset)",
            last_offset="max(msg_offset)",
        )
    )


def data_quality_by_source(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """Run data quality checks on stored readings and on incoming readings before validation."""
    incoming_readings = decoded_events(
        deduplicate_messages(filter_by_topic(messages, READING)), fill_missing=False
    )
    stored_metrics = data_quality(readings).selectExpr("'stored' AS source", "*")
    incoming_metrics = data_quality(incoming_readings).selectExpr(
        "'incoming' AS source", "*"
    )
    return stored_metrics.unionByName(incoming_metrics)
