"""Hourly temperature statistics updated from the message stream, including corrections."""

from pyspark.sql import DataFrame, SparkSession

from skytally.analyses.trends import hourly_statistics
from skytally.functions.clock import hour_start
from skytally.ingest.messages import filter_by_topic
from skytally.operators.pairing import LOCATION_HOUR
from skytally.operators.upsert import ArrivalOrder
from skytally.plans.merging import apply_messages
from skytally.plans.summaries import refresh_summary
from skytally.schemas import DOUBLE, LONG, READING, TEXT, TIME, make_schema
from skytally.sources.keyed_table import KeyedTable
from skytally.sources.store import WeatherStore
from skytally.streaming.job import TableJob

_HOURLY_TRENDS_SCHEMA = make_schema(
    make_schema(city=TEXT, state=TEXT, hour=TIME),
    make_schema(
        avg_temp=DOUBLE, max_temp=DOUBLE, min_temp=DOUBLE, temp_variance=DOUBLE
    ),
    sample_count=LONG,
)


class HourlyTrends(TableJob):
    """Merges readings, then recomputes statistics for the hours that gained or lost rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order: ArrivalOrder = ArrivalOrder.BROKER,
    ):
        super().__init__(f"{folder}/progress")
        self._order = order
        self._store = WeatherStore(spark, folder)
        self._hours = KeyedTable(
            spark, f"{folder}/hours", _HOURLY_TRENDS_SCHEMA, LOCATION_HOUR, "date(hour)"
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Filter the stream to the readings topic."""
        return filter_by_topic(stream, READING)

    def apply(self, batch: DataFrame, label: str) -> None:
        """Merge one batch of messages and refresh the affected hourly statistics."""
        apply_messages(self._store, batch, label, [READING], self._order)
        readings = self._store.table(READING)
        refresh_summary(self._hours, readings, label, hour_start, hourly_statistics)

    def result(self) -> DataFrame:
        """Return the statistics for each location and hour that has readings."""
        return self._hours.rows()
