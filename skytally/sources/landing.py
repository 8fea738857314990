"""A landing zone of input tables, each stored as a file or folder named `<name>.<format>`."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally import lookups, schemas
from skytally.functions import named
from skytally.functions.clock import time_literal
from skytally.sources.folders import exists, get_size_in_bytes

_MAX_BROADCAST_LOOKUP_BYTES = 2**20

_SCHEMAS = {
    schemas.READING.table: schemas.make_schema(schemas.READING.schema, id=schemas.LONG),
    schemas.FORECAST.table: schemas.make_schema(
        schemas.FORECAST.schema, id=schemas.LONG
    ),
    "topic_messages": schemas.MESSAGES_SCHEMA,
    "weather_responses": schemas.WEATHER_RESPONSES_SCHEMA,
    "geocode_responses": schemas.GEOCODE_RESPONSES_SCHEMA,
    "producer_runs": schemas.PRODUCER_RUNS_SCHEMA,
    "weather_codes": schemas.WEATHER_CODES_SCHEMA,
    "state_regions": schemas.STATE_REGIONS_SCHEMA,
}


@dataclass(frozen=True)
class DataFolder:
    """Reads input tables with their declared schemas, without schema inference.

    Attributes:
        spark: The Spark session.
        path: The folder that contains the input tables.
        file_format: `parquet`, or `json` for JSON Lines.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def read(self, table_name: str) -> DataFrame:
        """Read a full table as a batch DataFrame."""
        return self.spark.read.load(
            self._path_of(table_name), self.file_format, _SCHEMAS[table_name]
        )

    def stream(
        self, table_name: str, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Stream a table's files as they arrive."""
        reader = self.spark.readStream.format(self.file_format).schema(
            _SCHEMAS[table_name]
        )
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        # The file stream source only accepts a single file if its path is a glob pattern.
        return reader.load(self._path_of(f"{{{table_name}}}"))

    def readings(self) -> DataFrame:
        """Return the stored readings."""
        return self.read(schemas.READING.table)

    def forecasts(self) -> DataFrame:
        """Return the stored next-hour forecasts."""
        return self.read(schemas.FORECAST.table)

    def messages(self) -> DataFrame:
        """Return the broker messages, one row per delivery."""
        return self.read("topic_messages")

    def responses(self) -> DataFrame:
        """Return the raw weather API responses."""
        return self.read("weather_responses")

    def geocodes(self) -> DataFrame:
        """Return the raw geocoding responses for city name searches."""
        return self.read("geocode_responses")

    def runs(self) -> DataFrame:
        """Return the producer runs and their configuration."""
        return self.read("producer_runs")

    def codes(self) -> DataFrame:
        """Return the folder's weather code lookup table, falling back to the built-in one."""
        return self._lookup("weather_codes", lookups.weather_codes)

    def regions(self) -> DataFrame:
        """Return the folder's state-to-region lookup table, falling back to the built-in one."""
        return self._lookup("state_regions", lookups.state_regions)

    def _lookup(
        self, table_name: str, fallback: Callable[[SparkSession], DataFrame]
    ) -> DataFrame:
        if not exists(self.spark, self._path_of(table_name)):
            return fallback(self.spark)
        can_broadcast = (
            get_size_in_bytes(self.spark, self._path_of(table_name))
            <= _MAX_BROADCAST_LOOKUP_BYTES
        )
        return (
            F.broadcast(self.read(table_name))
            if can_broadcast
            else self.read(table_name)
        )

    def _path_of(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.{self.file_format}"


def run_from_config(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    """Build a producer run record that starts now, configured by the JSON file at `path`."""
    run_cols = named(
        run_id=f"{run_id:d}L",
        started_at=time_literal(datetime.now(UTC)),
        config="value",
    )
    return spark.read.text(path, wholetext=True).select(*run_cols)
