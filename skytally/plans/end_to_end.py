"""End-to-end pipeline from raw responses to forecast accuracy, without a message broker."""

from datetime import datetime

from pyspark.sql import DataFrame

from skytally.analyses.forecasts import REPORT_MIN_PAIRS, forecast_accuracy
from skytally.sources.store import WeatherStore
from skytally.sources.topics import FolderTopics
from skytally.streaming.consumer import Consumer
from skytally.streaming.producer import Producer


def run_end_to_end(
    responses: DataFrame, codes: DataFrame, work_dir: str, as_of: datetime
) -> DataFrame:
    """Publish a stream of responses, consume the messages, and score the stored forecasts.

    Writes to the `producer`, `topics` and `store` subdirectories of `work_dir`. Both stages
    checkpoint their progress there, so a rerun processes only new or unfinished input.
    """
    spark = responses.sparkSession
    topics = FolderTopics(spark, f"{work_dir}/topics")
    store = WeatherStore(spark, f"{work_dir}/store")
    Producer(spark, f"{work_dir}/producer", topics, codes).catch_up(responses)
    Consumer(store, order=topics.arrival_order).catch_up(topics.subscribe())
    return forecast_accuracy(
        store.readings(), store.forecasts(), as_of, min_pairs=REPORT_MIN_PAIRS
    )
