"""Model training and scoring queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.ingest.locations import geocoded_entries, latest_coordinates
from skytally.models import (
    climate_zones,
    daily_cycle,
    faulty_feeds,
    forecast_bias,
    outlook,
    rain,
)
from skytally.queries import AS_OF
from skytally.session import scratch_folder
from skytally.sources.exports import export
from skytally.sources.landing import DataFolder

# Default train/test split: models train on data before this time and are evaluated on the rest.
HOLDOUT_START = datetime(2024, 2, 14)


def condition_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of each condition for each location's next twelve polls."""
    return outlook.condition_outlook(DataFolder(spark, data_dir).readings())


def daily_cycle_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit a sine wave to each location's daily temperature cycle."""
    return daily_cycle.daily_cycle_model(DataFolder(spark, data_dir).readings(), as_of)


def climate_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster locations into five climate zones."""
    return climate_zones.climate_clusters(DataFolder(spark, data_dir).readings(), as_of)


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Return bias-corrected holdout forecasts and export them with their error metrics."""
    data = DataFolder(spark, data_dir)
    output = scratch_folder(spark, "bias")
    corrected = forecast_bias.forecast_bias_correction(
        data.readings(), data.forecasts(), split, "id"
    )
    exported_df = export(corrected, output, "corrected_forecasts")
    export(
        forecast_bias.correction_errors(exported_df), output, "held_out_errors", "json"
    )
    return exported_df


def rain_next_hour(
    spark: SparkSession, data_dir: str, split: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict next-hour precipitation probability on the holdout; export it with error metrics."""
    output = scratch_folder(spark, "rain")
    predictions = rain.rain_next_hour(DataFolder(spark, data_dir).readings(), split)
    exported_df = export(predictions, output, "predictions")
    export(rain.prediction_errors(exported_df), output, "held_out_errors", "json")
    return exported_df.drop("baseline")


def faulty_feed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each location's feed for stuck values, zero-filling and incorrect geocoding."""
    data = DataFolder(spark, data_dir)
    coordinates = latest_coordinates(geocoded_entries(data.runs(), data.geocodes()))
    return faulty_feeds.faulty_feed_scores(
        data.readings(), data.forecasts(), coordinates
    )
