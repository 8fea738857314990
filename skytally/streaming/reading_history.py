"""Version history of each reading, for auditing values overwritten by corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from skytally.functions import named
from skytally.ingest.constraints import accepted_events, validate_messages
from skytally.ingest.messages import deduplicate_messages, filter_by_topic
from skytally.operators.joins import SaltingPlan
from skytally.operators.segments import (
    segment_window_sql,
    with_segments,
    with_running_totals,
)
from skytally.schemas import INT, LOCATION_KEY, LONG, READING, TEXT, make_schema
from skytally.session import staged
from skytally.sources.keyed_table import KeyedTable
from skytally.streaming.job import TableJob

# Sort key for an event ID's arrivals. A snapshot row has a null position and sorts before all messages.
_POSITION_SCHEMA = make_schema(msg_partition=INT, msg_offset=LONG)
_READING_ARRIVALS_SCHEMA = make_schema(READING.fields, _POSITION_SCHEMA)
_VERSIONS_SCHEMA = make_schema(
    make_schema(event_id=TEXT, version=LONG),
    _READING_ARRIVALS_SCHEMA[1:],
    is_current=BooleanType(),
)


class ReadingHistory(TableJob):
    """Assigns a version number to each arrival that differs from the previous one for its event ID.

    The first arrival determines the location of all versions. A late message can fall between two
    identical arrivals and make the second a new version, so all arrivals are retained and versions
    are recomputed for every ID that receives a new one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(f"{folder}/progress")
        self._arrivals, self.table = (
            KeyedTable(spark, f"{folder}/{name}", schema, READING.key, READING.key_date)
            for name, schema in (
                ("arrivals", _READING_ARRIVALS_SCHEMA),
                ("versions", _VERSIONS_SCHEMA),
            )
        )

    def start_from(self, readings: DataFrame) -> None:
        """Bootstrap the history with stored readings as version 1, unless the table already exists."""
        if not self.table.is_created():
            initial_version_columns = named(
                version="1L",
                **dict.fromkeys(_POSITION_SCHEMA.names, "NULL"),
                is_current="true",
            )
            self.table.write_snapshot(
                readings.select(*READING.fields.names, *initial_version_columns)
            )

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Filter the stream to messages on the readings topic."""
        return filter_by_topic(stream, READING)

    def apply(self, batch: DataFrame, label: str) -> None:
        """Process one micro-batch of messages. Previously seen messages have no effect."""
        events = accepted_events(
            validate_messages(deduplicate_messages(filter_by_topic(batch, READING)))
        )
        with staged(events.select(*_READING_ARRIVALS_SCHEMA.names)) as accepted:
            existing_arrivals = self._arrivals.matching(accepted)
            dedup_key = ["event_id", *_POSITION_SCHEMA.names]
            self._arrivals.commit(
                label, accepted.join(existing_arrivals, dedup_key, "left_anti")
            )
        new_arrivals = self._arrivals.changes(label)
        salting_plan = SaltingPlan.of(new_arrivals, "event_id")

        def read_affected_rows(table: KeyedTable) -> DataFrame:
            candidates = table.on_dates("key_date", new_arrivals, READING.key_date)
            affected_ids = new_arrivals.select("event_id").distinct()
            return salting_plan.join(
                candidates, affected_ids, "msg_offset", "left_semi"
            )

        existing_versions = read_affected_rows(self.table)
        snapshot_rows = existing_versions.filter("msg_offset IS NULL").select(
            *_READING_ARRIVALS_SCHEMA.names
        )
        message_rows = read_affected_rows(self._arrivals).select(
            *_READING_ARRIVALS_SCHEMA.names
        )
        with staged(snapshot_rows.union(message_rows)) as arrivals, staged(
            _drop_consecutive_duplicates(arrivals)
        ) as value_changes:
            self.table.commit(
                label, _assign_versions(value_changes, salting_plan), existing_versions
            )

    def result(self) -> DataFrame:
        """Return one row per event ID and `version`, with the partition and offset that introduced it."""
        return self.table.rows()


def _drop_consecutive_duplicates(arrivals: DataFrame) -> DataFrame:
    """Return the arrivals whose values differ from the previous arrival's, with their segment."""
    values = f"struct({', '.join(READING.replaced)})"
    previous_values = f"lag({values}) {segment_window_sql(_POSITION_SCHEMA.names, series=READING.key)}"
    return (
        with_segments(
            arrivals, _POSITION_SCHEMA.names, series=READING.key, overlap=True
        )
        .select("*", *named(opens=f"{values} IS DISTINCT FROM {previous_values}"))
        .filter("opens AND NOT lead_in")
        .drop("opens", "lead_in")
    )


def _assign_versions(value_changes: DataFrame, salting_plan: SaltingPlan) -> DataFrame:
    first_arrival_sql = (
        f"min(struct({', '.join([*_POSITION_SCHEMA.names, *LOCATION_KEY])}))"
    )
    event_summaries = value_changes.groupBy("event_id").agg(
        *named(first=first_arrival_sql, versions="count(*)")
    )
    versions = with_running_totals(
        value_changes, _POSITION_SCHEMA.names, series=READING.key, version="1L"
    )
    return salting_plan.join(
        versions.drop(*LOCATION_KEY), event_summaries, "version", "inner"
    ).selectExpr("*", "first.city", "first.state", "version = versions AS is_current")
