"""Storage for readings and forecasts, plus a dead-letter table for rejected messages."""

from pyspark.sql import DataFrame, SparkSession

from skytally.ingest.constraints import DEAD_LETTERS
from skytally.operators.upsert import ARRIVALS_SCHEMA
from skytally.schemas import (
    EVENT_KINDS,
    FORECAST,
    MESSAGE_ID_COLUMNS,
    READING,
    EventKind,
    make_schema,
)
from skytally.sources.keyed_table import KeyedTable


class WeatherStore:
    """Keyed tables for readings, forecasts and dead letters under one root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.quarantine = KeyedTable(
            spark,
            f"{path}/dead_letters",
            DEAD_LETTERS,
            MESSAGE_ID_COLUMNS,
            "date(msg_timestamp)",
        )
        self._tables = {
            kind.table: KeyedTable(
                spark,
                f"{path}/{kind.table}",
                make_schema(kind.schema, ARRIVALS_SCHEMA),
                kind.key,
                kind.key_date,
            )
            for kind in EVENT_KINDS
        }

    def table(self, kind: EventKind) -> KeyedTable:
        """Return the merge target table for an event kind."""
        return self._tables[kind.table]

    def read(self, kind: EventKind) -> DataFrame:
        """Return an event kind's current rows, with `recorded_date` to prune lookback queries."""
        return self.table(kind).read().selectExpr(*kind.schema.names, "recorded_date")

    def readings(self) -> DataFrame:
        """Return the stored readings."""
        return self.read(READING)

    def forecasts(self) -> DataFrame:
        """Return the stored next-hour forecasts."""
        return self.read(FORECAST)
