"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# How often a job polls for new input by default.
DEFAULT_TRIGGER_INTERVAL = timedelta(seconds=5)


class StreamJob(ABC):
    """A streaming job that checkpoints to a folder and resumes from it after a restart."""

    def __init__(self, checkpoint_path: str):
        self.progress = checkpoint_path

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""

    def start(
        self, stream: DataFrame, every: timedelta = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        interval = f"{every // timedelta(milliseconds=1)} milliseconds"
        return self._start(stream, processingTime=interval)

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all available input, then stop."""
        self._start(stream, availableNow=True).awaitTermination()
        return self

    def _start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        writer = self.writer(stream).option("checkpointLocation", self.progress)
        return writer.trigger(**trigger_options).start()


class TableJob(StreamJob):
    """A job that applies each micro-batch to keyed tables exactly once."""

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the required rows and columns. Only pruning done here is pushed to the scan."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Apply one batch. A replay reuses the label, so tables that committed it are skipped."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a `foreachBatch` writer that applies each micro-batch."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets batch IDs but also gets a new query ID, so labels stay unique.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise RuntimeError(
                    "The stream's id is unknown; is PYSPARK_PIN_THREAD turned off?"
                )
            self.apply(batch, f"{query_id}-{batch_id}")

        return self.narrow(stream).writeStream.foreachBatch(process_batch)
