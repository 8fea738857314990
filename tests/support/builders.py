"""Builders for input table rows with sensible defaults. All locations and weather are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from skytally.schemas import (
    FORECAST,
    MESSAGES_SCHEMA,
    READING,
    WEATHER_RESPONSES_SCHEMA,
)

NOW = datetime(2024, 2, 15, 6)

_DEFAULT_MEASURES = {
    "temperature_f": 50,
    "humidity": 60,
    "pressure_hpa": 1000,
    "wind_speed_mph": 3,
    "precipitation_inch": 0,
}
_DEFAULT_LOCATION = {"city": "Ashby", "state": "CA"}
_id_counter = count(1)


def ago(**duration: float) -> datetime:
    """Return `NOW` minus the given duration."""
    return NOW - timedelta(**duration)


def reading(at: datetime = NOW, temp: float = 50, **changes) -> dict:
    """Build a stored reading row. Event ids increase in creation order."""
    row_id = next(_id_counter)
    defaults = {
        "id": row_id,
        "event_id": f"evt-{row_id:09d}",
        **_DEFAULT_LOCATION,
        **_DEFAULT_MEASURES,
    }
    defaults |= {"weather_code": 0, "summary": "Clear"}
    return {**defaults, "recorded_at": at, "temperature_f": temp, **changes}


def forecast(hour: datetime = NOW, temp: float = 50, **changes) -> dict:
    """Build a stored forecast row for `hour`, issued just under an hour earlier."""
    row_id = next(_id_counter)
    issued_at = hour - timedelta(hours=1, microseconds=-row_id)
    return {
        **{
            "id": row_id,
            "event_id": f"evt-{row_id:09d}",
            **_DEFAULT_LOCATION,
            **_DEFAULT_MEASURES,
        },
        **{
            "current_at": issued_at,
            "current_weather_code": 0,
            "current_summary": "Clear",
        },
        **{
            "forecast_hour": hour,
            "forecast_weather_code": 0,
            "forecast_summary": "Clear",
        },
        **{
            "temperature_f": temp,
            "message": "No change",
            "recorded_at": issued_at,
            **changes,
        },
    }


def message(
    offset: int, value: dict | str | None, topic: str = READING.topic, partition=0
) -> dict:
    """Build a topic message row, timestamped `offset` seconds after `NOW`."""
    text = json.dumps(value) if isinstance(value, dict) else value
    return {
        "topic": topic,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": NOW + timedelta(seconds=offset),
        "msg_key": b"Ashby,CA",
        "msg_value": None if text is None else text.encode(),
    }


def to_payload(row: dict, **changes) -> dict:
    """Convert a stored reading or forecast row to its JSON message payload."""
    fields = {
        "current_time" if name == "current_at" else name: (
            f"{value.isoformat()}Z" if isinstance(value, datetime) else value
        )
        for name, value in row.items()
        if name not in ("id", "created_at")
    }
    return {**fields, **changes}


def weather_body(
    at: datetime = NOW, current: dict | None = None, hourly: dict | None = None
) -> dict:
    """Build a weather API response body with the given field overrides."""
    defaults = {
        "temperature_2m": 50.5,
        "relative_humidity_2m": 60,
        "surface_pressure": 1000.5,
        "wind_speed_10m": 3.5,
        "precipitation": 0.0,
        "weather_code": 0,
    }
    hours = [f"{at + timedelta(hours=offset):%Y-%m-%dT%H}:00" for offset in (0, 1)]
    hourly_defaults = {name: [value, value] for name, value in defaults.items()}
    return {
        "current": {"time": f"{at:%Y-%m-%dT%H:%M}", **defaults, **(current or {})},
        "hourly": {"time": hours, **hourly_defaults, **(hourly or {})},
    }


def response(
    response_id: int, body: dict | str | None, at: datetime = NOW, **changes
) -> dict:
    """Build a raw weather API response row."""
    return {
        **{
            "response_id": response_id,
            "run_id": 1,
            "poll_id": 1,
            "status": 200,
            **_DEFAULT_LOCATION,
        },
        "fetched_at": at,
        "fetched_ns": (at - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **changes,
    }


def run(run_id: int, config: dict | str | None) -> dict:
    """Build a producer run row."""
    text = json.dumps(config, indent=2) if isinstance(config, dict) else config
    return {"run_id": run_id, "started_at": NOW, "config": text}


def geocode(geocode_id: int, city: str, body: dict | str | None, **changes) -> dict:
    """Build a raw geocoding API response row for a city name."""
    text = json.dumps(body) if isinstance(body, dict) else body
    defaults = {"geocode_id": geocode_id, "run_id": 1, "fetched_at": NOW, "status": 200}
    return {**defaults, "city": city, "body": text, **changes}


def geocode_body(lat: float, lon: float, state: str = "CA") -> dict:
    """Build a geocoding API response body with one candidate."""
    return {"results": [{"latitude": lat, "longitude": lon, "admin1": state}]}


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table. Missing columns are null; decimals convert via `str` to stay exact."""
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    converted_rows = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame from rows with the given schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_readings_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of readings."""
    return make_df(spark, list(rows), READING.schema)


def make_forecasts_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of forecasts."""
    return make_df(spark, list(rows), FORECAST.schema)


def make_messages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of topic messages."""
    return make_df(spark, list(rows), MESSAGES_SCHEMA)


def make_responses_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of weather API responses."""
    return make_df(spark, list(rows), WEATHER_RESPONSES_SCHEMA)


def write_stream_file(data_dir: Path, table_name: str, table: pa.Table) -> None:
    """Append one Parquet file to a streaming source table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a staging path, then rename, so a running stream never sees a partial file.
    pq.write_table(table, data_dir / "incoming")
    (data_dir / "incoming").rename(table_dir / f"part-{next(_id_counter):09d}.parquet")
