"""Schemas for all inputs and the two stored tables.

All timestamps are timezone-naive. They come from different clocks (the location's, the
producer's, the broker's) and are compared as is, without timezone conversion.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BYTES = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def make_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# City alone is not unique: the same name occurs in several states.
LOCATION_KEY = ("city", "state")

DEFAULT_POLL_MINUTES = 30

MEASURES_SCHEMA = make_schema(
    temperature_f=DecimalType(5, 2),
    humidity=INT,
    pressure_hpa=DecimalType(7, 2),
    wind_speed_mph=DecimalType(6, 2),
    precipitation_inch=DecimalType(6, 3),
)

# Maximum length, in characters, of each stored string column.
TEXT_LIMITS = {
    "event_id": 255,
    "city": 100,
    "state": 2,
    "summary": 100,
    "current_summary": 100,
    "forecast_summary": 100,
    "message": 255,
}


def outside_name(column: str) -> str:
    """Return the external column name used in messages and databases.

    `current_time` is named `current_at` internally because Spark would resolve it as a function.
    """
    return "current_time" if column == "current_at" else column


@dataclass(frozen=True)
class EventKind:
    """An event type, with its source topic and the target table it is merged into.

    Attributes:
        table: Name of the target table.
        topic: Name of the source topic.
        fields: Schema of the message payload, using the stored column types.
        key: Merge key columns that uniquely identify a stored row.
        fixed: Columns that retain their values from the earliest arrival for each key.
        key_date: SQL expression for a date derived from the key alone. Merges use it to prune
            files that cannot contain their keys; it does not affect the result.
    """

    table: str
    topic: str
    fields: StructType
    key: tuple[str, ...]
    fixed: tuple[str, ...]
    key_date: str

    @property
    def schema(self) -> StructType:
        """Schema of the target table."""
        return make_schema(self.fields, created_at=TIME)

    @property
    def replaced(self) -> tuple[str, ...]:
        """Columns that are overwritten by the latest arrival for each key."""
        return tuple(
            name for name in self.schema.names if name not in self.key + self.fixed
        )


READING = EventKind(
    table="current_weather",
    topic="weather.current",
    fields=make_schema(
        make_schema(event_id=TEXT, city=TEXT, state=TEXT),
        MEASURES_SCHEMA,
        weather_code=INT,
        summary=TEXT,
        recorded_at=TIME,
    ),
    key=("event_id",),
    fixed=("city", "state", "created_at"),
    # Event IDs start with their poll timestamp; IDs in other formats fall back to the epoch date.
    key_date=(
        "date_from_unix_date(int(nvl(try_cast(substr(event_id, 5, 10) AS BIGINT), 0) DIV 86400))"
    ),
)

FORECAST = EventKind(
    table="forecast_comparison",
    topic="weather.forecast_comparison",
    fields=make_schema(
        make_schema(event_id=TEXT, city=TEXT, state=TEXT),
        make_schema(current_at=TIME, current_weather_code=INT, current_summary=TEXT),
        make_schema(
            forecast_hour=TIME, forecast_weather_code=INT, forecast_summary=TEXT
        ),
        MEASURES_SCHEMA,
        message=TEXT,
        recorded_at=TIME,
    ),
    key=("city", "state", "current_at", "forecast_hour"),
    fixed=("event_id", "created_at"),
    key_date="date(forecast_hour)",
)

EVENT_KINDS = (READING, FORECAST)

# These columns uniquely identify a message; rows with the same values are duplicate deliveries.
MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")

MESSAGES_SCHEMA = make_schema(
    topic=TEXT,
    msg_partition=INT,
    msg_offset=LONG,
    msg_timestamp=TIME,
    msg_key=BYTES,
    msg_value=BYTES,
)

WEATHER_RESPONSES_SCHEMA = make_schema(
    response_id=LONG,
    run_id=LONG,
    poll_id=LONG,
    city=TEXT,
    state=TEXT,
    fetched_at=TIME,
    fetched_ns=LONG,
    status=INT,
    body=TEXT,
)

GEOCODE_RESPONSES_SCHEMA = make_schema(
    geocode_id=LONG, run_id=LONG, city=TEXT, fetched_at=TIME, status=INT, body=TEXT
)

PRODUCER_RUNS_SCHEMA = make_schema(run_id=LONG, started_at=TIME, config=TEXT)

WEATHER_CODES_SCHEMA = make_schema(weather_code=INT, summary=TEXT)

STATE_REGIONS_SCHEMA = make_schema(state=TEXT, region=TEXT)
