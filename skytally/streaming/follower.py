"""Base class for results that are incrementally maintained from a readings table."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.functions import named
from skytally.schemas import READING
from skytally.session import staged
from skytally.sources.keyed_table import KeyedTable
from skytally.streaming.job import TableJob


class IncrementalReadingsJob(TableJob):
    """Recomputes the parts of its result affected by inserted, corrected or moved readings.

    `follow` accepts any readings table, such as the consumer's. When run on a stream of readings,
    the job maintains its own table to deduplicate readings across batches.

    Args:
        spark: The Spark session.
        folder: The folder for the job's checkpoint and tables.
        columns: The reading columns the result requires, besides `event_id` and `recorded_at`.
    """

    table: KeyedTable
    """The table that stores the result."""

    def __init__(self, spark: SparkSession, folder: str, *columns: str):
        super().__init__(f"{folder}/progress")
        fields = [
            READING.schema[name] for name in ("event_id", "recorded_at", *columns)
        ]
        self._landed = KeyedTable(
            spark,
            f"{folder}/readings",
            StructType(fields),
            READING.key,
            READING.key_date,
        )

    @abstractmethod
    def follow(self, readings: KeyedTable, changes: DataFrame, label: str) -> None:
        """Update the result, once per label, from the old and new reading rows in `changes`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result."""

    def start_from(self, readings: KeyedTable, label: str) -> None:
        """Backfill the initial result from all stored readings."""
        self.follow(readings, readings.read(), label)

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the columns that the result requires."""
        return stream.select(*self._landed.schema.names)

    def apply(self, batch: DataFrame, label: str) -> None:
        """Deduplicate a batch by event ID, insert the new readings and update the result."""
        deduplicated = batch.groupBy("event_id").agg(*named(reading="max(struct(*))"))
        with staged(deduplicated.select("reading.*")) as incoming_readings:
            self._landed.commit(label, self._landed.unseen(incoming_readings))
        self.follow(self._landed, self._landed.changes(label), label)
