"""Streaming queries, each run from a fresh checkpoint until all available input is processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.ingest.messages import decode_messages
from skytally.plans.end_to_end import run_end_to_end
from skytally.plans.loading import load_tables
from skytally.plans.startup import PolledLocations
from skytally.queries import AS_OF
from skytally.schemas import MEASURES_SCHEMA
from skytally.session import scratch_folder
from skytally.sources.landing import DataFolder
from skytally.sources.store import WeatherStore
from skytally.sources.topics import FolderTopics
from skytally.streaming.alerts import ExtremeAlerts
from skytally.streaming.consumer import Consumer
from skytally.streaming.forecast_scores import ForecastScores
from skytally.streaming.hourly_trends import HourlyTrends
from skytally.streaming.live_tracking import LiveTracking
from skytally.streaming.producer import Producer
from skytally.streaming.rain_spells import RainSpells
from skytally.streaming.rapid_changes import RapidChanges
from skytally.streaming.reading_history import ReadingHistory
from skytally.streaming.regional_windows import RegionalWindows


def produce_weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the responses for resolved locations; return the messages and their main fields."""
    data = DataFolder(spark, data_dir)
    work_dir = scratch_folder(spark, "producer")
    topics = FolderTopics(spark, f"{work_dir}/topics")
    locations = PolledLocations(
        data.runs, data.geocodes, work_dir, data.stream("geocode_responses")
    )
    producer = Producer(spark, work_dir, topics, data.codes(), locations)
    producer.catch_up(data.stream("weather_responses"))
    return decode_messages(topics.read()).selectExpr(
        "topic",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
        "event_id",
        "recorded_at",
        *MEASURES_SCHEMA.names,
        "summary",
        "forecast_hour",
        "message",
    )


def consume_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the messages into copies of both tables and return the readings."""
    return _consume(DataFolder(spark, data_dir)).readings().drop("recorded_date")


def consume_forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the messages into copies of both tables and return the forecasts."""
    return _consume(DataFolder(spark, data_dir)).forecasts().drop("recorded_date")


def responses_to_accuracy_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the pipeline from raw responses to forecast accuracy, starting with empty tables."""
    data = DataFolder(spark, data_dir)
    work_dir = scratch_folder(spark, "system")
    return run_end_to_end(
        data.stream("weather_responses"), data.codes(), work_dir, as_of
    )


def stream_hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly temperature statistics per location from the message stream."""
    job = HourlyTrends(spark, scratch_folder(spark, "hourly-trends"))
    return job.catch_up(DataFolder(spark, data_dir).stream("topic_messages")).result()


def stream_extreme_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each extreme observation in the message stream."""
    job = ExtremeAlerts(spark, scratch_folder(spark, "alerts"))
    return job.catch_up(DataFolder(spark, data_dir).stream("topic_messages")).result()


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast accuracy per state and hour from the message stream."""
    job = ForecastScores(spark, scratch_folder(spark, "forecast-scores"))
    return job.catch_up(DataFolder(spark, data_dir).stream("topic_messages")).result()


def stream_rapid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rapid temperature changes per location and day from the readings stream."""
    job = RapidChanges(spark, scratch_folder(spark, "rapid-changes"))
    return job.catch_up(DataFolder(spark, data_dir).stream("current_weather")).result()


def stream_regional_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the readings stream per region over 24-hour windows that slide hourly."""
    data = DataFolder(spark, data_dir)
    job = RegionalWindows(
        spark, scratch_folder(spark, "regional-windows"), data.regions()
    )
    return job.catch_up(data.stream("current_weather")).result()


def stream_rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track precipitation spells per location from the readings stream."""
    job = RainSpells(spark, scratch_folder(spark, "rain-spells"))
    return job.catch_up(DataFolder(spark, data_dir).stream("current_weather")).result()


def live_tracking_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the messages, keeping four live results in sync, and return their daily totals."""
    data = DataFolder(spark, data_dir)
    job = LiveTracking(
        _create_populated_store(data), scratch_folder(spark, "live"), data.regions()
    )
    return job.catch_up(data.stream("topic_messages")).overview()


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each reading's version history from the stored readings and the message stream."""
    data = DataFolder(spark, data_dir)
    job = ReadingHistory(spark, scratch_folder(spark, "history"))
    job.start_from(data.readings())
    return job.catch_up(data.stream("topic_messages")).result()


def _create_populated_store(data: DataFolder) -> WeatherStore:
    store = WeatherStore(data.spark, scratch_folder(data.spark, "store"))
    load_tables(store, data.readings(), data.forecasts())
    return store


def _consume(data: DataFolder) -> WeatherStore:
    return (
        Consumer(_create_populated_store(data))
        .catch_up(data.stream("topic_messages"))
        .store
    )
