"""Consumers that merge reading and forecast messages into their target tables."""

from pyspark.sql import DataFrame

from skytally.ingest.constraints import validate_messages
from skytally.ingest.messages import deduplicate_messages
from skytally.operators.upsert import ArrivalOrder
from skytally.plans.database_sync import sync_database
from skytally.plans.merging import apply_messages, quarantine
from skytally.schemas import EVENT_KINDS
from skytally.session import staged
from skytally.sources.database import Database
from skytally.sources.store import WeatherStore
from skytally.streaming.job import TableJob


class Consumer(TableJob):
    """Upserts events into a store, quarantining invalid messages without failing the job.

    Args:
        store: The target store.
        checkpoint_path: The checkpoint location. Defaults to a folder inside the store.
        order: How to determine the arrival order of messages.
    """

    def __init__(
        self,
        store: WeatherStore,
        checkpoint_path: str | None = None,
        order: ArrivalOrder = ArrivalOrder.BROKER,
    ):
        super().__init__(checkpoint_path or f"{store.path}/progress")
        self.store = store
        self._order = order

    def apply(self, batch: DataFrame, label: str) -> None:
        """Route, validate and merge one batch of messages."""
        apply_messages(self.store, batch, label, order=self._order)


class DatabaseConsumer(TableJob):
    """Upserts readings and forecasts into a relational database, creating the tables if needed.

    Args:
        database: The target database.
        folder: The folder for the job's checkpoint and dead-letter table.
        order: How to determine the arrival order of messages.
    """

    def __init__(
        self, database: Database, folder: str, order: ArrivalOrder = ArrivalOrder.BROKER
    ):
        super().__init__(f"{folder}/progress")
        self._database = database
        self._store = WeatherStore(database.spark, folder)
        self._order = order

    def apply(self, batch: DataFrame, label: str) -> None:
        """Route, validate and merge one batch of messages."""
        for kind in EVENT_KINDS:
            self._database.create_table(kind)
        with staged(validate_messages(deduplicate_messages(batch))) as validated:
            sync_database(self._database, validated, self._order)
            quarantine(self._store, validated, label)
