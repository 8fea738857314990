"""Extreme weather alerts generated directly from the message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skytally.functions.weather import extreme_type
from skytally.ingest.constraints import accepted_events, validate_messages
from skytally.ingest.messages import filter_by_topic
from skytally.schemas import LOCATION_KEY, READING, TEXT, TIME, make_schema
from skytally.streaming.job import StreamJob

ALERTS_SCHEMA = make_schema(city=TEXT, state=TEXT, recorded_at=TIME, event_type=TEXT)


def extract_alerts(validated: DataFrame) -> DataFrame:
    """Return deduplicated extreme weather observations from validated messages."""
    return (
        accepted_events(filter_by_topic(validated, READING))
        .selectExpr(*LOCATION_KEY, "recorded_at", f"{extreme_type()} AS event_type")
        .filter("event_type IS NOT NULL")
        .dropDuplicates()
    )


class ExtremeAlerts(StreamJob):
    """Appends one alert per location, timestamp and event type to a Parquet folder.

    Alerts are never retracted. The state store holds only alerts, not their source messages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(f"{folder}/progress")
        self._spark = spark
        self._path = f"{folder}/alerts"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a Parquet writer for the alerts extracted from a message stream."""
        alerts = extract_alerts(validate_messages(stream))
        return alerts.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        """Return all alerts written so far."""
        return self._spark.read.schema(ALERTS_SCHEMA).parquet(self._path)
