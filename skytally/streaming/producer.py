"""Streaming producer that publishes incoming weather responses as messages to the two topics."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from skytally.functions import named
from skytally.ingest.responses import (
    WEATHER_RESPONSE_SCHEMA,
    decode_responses,
    poll_outcomes,
    responses_to_messages,
)
from skytally.operators.joins import SaltingPlan
from skytally.plans.startup import POLLED_LOCATION_KEY, PolledLocations
from skytally.schemas import (
    DEFAULT_POLL_MINUTES,
    LONG,
    TEXT,
    TIME,
    WEATHER_RESPONSES_SCHEMA,
    make_schema,
)
from skytally.session import run_concurrently, staged
from skytally.sources.keyed_table import KeyedTable
from skytally.sources.topics import LINEAGE_COLUMNS, Topics
from skytally.streaming.job import TableJob

# One row per response, with its decoded body and a `waiting` flag for unresolved locations.
_CALLS_SCHEMA = make_schema(
    WEATHER_RESPONSES_SCHEMA[:-1],
    make_schema(
        decoded=WEATHER_RESPONSE_SCHEMA,
        reason=TEXT,
        has_forecast=BooleanType(),
        waiting=BooleanType(),
    ),
)

_POLLS_SCHEMA = make_schema(
    poll_id=LONG,
    success=LONG,
    failed=LONG,
    without_forecast=LONG,
    first_fetched_at=TIME,
    last_fetched_at=TIME,
)


class Producer(TableJob):
    """Publishes each response's events once and records the outcome of every API call.

    Args:
        spark: The Spark session.
        folder: Directory for the job's progress and tables.
        topics: The topics to publish to.
        weather_codes: Lookup table of weather code labels.
        locations: If given, only responses for these runs and locations are published. The others
            remain pending and are published if their location resolves later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: Topics,
        weather_codes: DataFrame,
        locations: PolledLocations | None = None,
    ):
        super().__init__(f"{folder}/progress")
        self._topics = topics
        self._codes = weather_codes
        self._locations = locations
        self._calls = KeyedTable(
            spark, f"{folder}/calls", _CALLS_SCHEMA, ["response_id"], "date(fetched_at)"
        )
        self._polls = KeyedTable(
            spark,
            f"{folder}/polls",
            _POLLS_SCHEMA,
            ["poll_id"],
            "date(first_fetched_at)",
        )

    def start(
        self,
        stream: DataFrame,
        every: timedelta = timedelta(minutes=DEFAULT_POLL_MINUTES),
    ) -> StreamingQuery:
        """Start the streaming query. The trigger interval defaults to the polling interval."""
        return super().start(stream, every)

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Return the responses, plus a marker row with only `run_id` for each incoming geocode."""
        if self._locations is None or self._locations.arriving_geocodes is None:
            return stream
        geocode_markers = self._locations.arriving_geocodes.select("run_id")
        return stream.unionByName(geocode_markers, allowMissingColumns=True)

    def apply(self, batch: DataFrame, label: str) -> None:
        """Publish new responses and pending responses whose location has since resolved."""
        with staged(decode_responses(batch)) as decoded:
            new_calls = self._calls.unseen(decoded.filter("response_id IS NOT NULL"))
            # Commit first, so a replay publishes the same messages even if more geocodes have arrived.
            self._calls.commit(
                label, *self._admit(new_calls, decoded.select("run_id").distinct())
            )
        calls = _with_failure_reasons(self._calls.changes(label))
        current_calls = calls.filter("NOT retired")
        superseded_calls = calls.filter("retired")
        retractions = poll_outcomes(superseded_calls).selectExpr(
            "* EXCEPT (failed)", "-failed AS failed"
        )
        messages = responses_to_messages(current_calls, self._codes, *LINEAGE_COLUMNS)
        publish = partial(self._topics.publish, messages, label)
        commit_outcomes = partial(
            self._polls.commit,
            label,
            poll_outcomes(current_calls).unionByName(retractions),
        )
        run_concurrently(batch.sparkSession, [publish, commit_outcomes])

    def failed_responses(self) -> DataFrame:
        """Return the calls that have produced no messages, with their failure `reason`."""
        failed = _with_failure_reasons(self._calls.rows()).filter("reason IS NOT NULL")
        return failed.drop("fetched_ns", "decoded", "has_forecast")

    def poll_outcomes(self) -> DataFrame:
        """Return success and failure counts per poll, aggregated across micro-batches."""
        return (
            self._polls.rows()
            .groupBy("poll_id")
            .agg(
                *named(
                    success="sum(success)",
                    failed="sum(failed)",
                    without_forecast="sum(without_forecast)",
                    first_fetched_at="min(first_fetched_at)",
                    last_fetched_at="max(last_fetched_at)",
                )
            )
        )

    def _admit(
        self, new_calls: DataFrame, active_runs: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the calls to upsert and the pending call records they replace."""
        if self._locations is None:
            return new_calls.selectExpr("*", "false AS waiting"), None
        pending_calls = (
            self._calls.read()
            .filter("waiting")
            .join(active_runs, "run_id", "left_semi")
        )
        lookup_keys = new_calls.select(*POLLED_LOCATION_KEY).union(
            pending_calls.select(*POLLED_LOCATION_KEY)
        )
        polled_locations = self._locations.covering(lookup_keys).selectExpr(
            "*", "true AS polled"
        )
        salting_plan = SaltingPlan.of(lookup_keys, *POLLED_LOCATION_KEY)
        resolved_calls = salting_plan.join(
            pending_calls, polled_locations, "response_id", "left_semi"
        )
        flagged_calls = salting_plan.join(
            new_calls, polled_locations, "response_id", "left"
        )
        inserts = flagged_calls.selectExpr("*", "polled IS NULL AS waiting").to(
            _CALLS_SCHEMA
        )
        updates = resolved_calls.selectExpr(
            "* EXCEPT (waiting)", "false AS waiting"
        ).to(_CALLS_SCHEMA)
        return inserts.union(updates), resolved_calls


def _with_failure_reasons(calls: DataFrame) -> DataFrame:
    """Convert call records to decoded responses, marking pending calls as failed."""
    return calls.selectExpr(
        "* EXCEPT (reason, waiting)",
        "IF(waiting, 'unresolved_location', reason) AS reason",
    )
