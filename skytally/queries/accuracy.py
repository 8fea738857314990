"""Forecast accuracy queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.analyses import forecasts
from skytally.queries import AS_OF
from skytally.sources.landing import DataFolder


def forecast_accuracy(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return temperature and condition forecast accuracy per location over the last week."""
    data = DataFolder(spark, data_dir)
    return forecasts.forecast_accuracy(data.readings(), data.forecasts(), as_of)


def forecast_accuracy_min3(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return accuracy for locations with at least three forecast-reading pairs, as in reports."""
    data = DataFolder(spark, data_dir)
    return forecasts.forecast_accuracy(
        data.readings(), data.forecasts(), as_of, min_pairs=forecasts.REPORT_MIN_PAIRS
    )


def forecast_accuracy_by_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the temperature error by hour of day over the last 14 days."""
    data = DataFolder(spark, data_dir)
    return forecasts.forecast_accuracy_by_hour(data.readings(), data.forecasts(), as_of)


def forecast_best_worst(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top ten and bottom ten locations by forecast accuracy over the last week."""
    data = DataFolder(spark, data_dir)
    return forecasts.forecast_best_worst(data.readings(), data.forecasts(), as_of)


def forecast_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of forecast versus observed conditions."""
    data = DataFolder(spark, data_dir)
    return forecasts.forecast_confusion(data.readings(), data.forecasts())


def forecast_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail percentiles of temperature error per state."""
    data = DataFolder(spark, data_dir)
    return forecasts.forecast_error_percentiles(data.readings(), data.forecasts())


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bias and error for all five measures per location, against the nearest reading."""
    data = DataFolder(spark, data_dir)
    return forecasts.forecast_verification(data.readings(), data.forecasts())


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast skill against a persistence (no-change) baseline, per state and day."""
    data = DataFolder(spark, data_dir)
    return forecasts.forecast_skill(data.readings(), data.forecasts())
