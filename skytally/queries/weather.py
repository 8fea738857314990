"""Batch queries over weather observations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.analyses import (
    correlation,
    geography,
    maps,
    patterns,
    storms,
    timeseries,
    trends,
)
from skytally.ingest.locations import geocoded_entries, latest_coordinates
from skytally.queries import AS_OF
from skytally.sources.landing import DataFolder


def hourly_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return temperature statistics per location and hour for the last 24 hours."""
    return trends.hourly_trends(DataFolder(spark, data_dir).readings(), as_of)


def hourly_trends_filled(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return hourly trends for export, with null standard deviations filled."""
    return trends.hourly_trends_filled(DataFolder(spark, data_dir).readings(), as_of)


def hourly_trends_brief(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return hourly trends for charting, latest hour first."""
    return trends.hourly_trends_brief(DataFolder(spark, data_dir).readings(), as_of)


def daily_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return temperature statistics and range per location and day for the last 30 days."""
    return trends.daily_trends(DataFolder(spark, data_dir).readings(), as_of)


def weekly_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each location's mean temperature week over week and label the trend."""
    return trends.weekly_comparison(DataFolder(spark, data_dir).readings(), as_of)


def weekly_comparison_raw(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the week-over-week comparison without rounding."""
    return trends.weekly_comparison_raw(DataFolder(spark, data_dir).readings(), as_of)


def monthly_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each location's temperature statistics month over month across six months."""
    return trends.monthly_comparison(DataFolder(spark, data_dir).readings(), as_of)


def condition_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the frequency of each weather condition per location for the last 30 days."""
    return patterns.condition_distribution(
        DataFolder(spark, data_dir).readings(), as_of
    )


def condition_transitions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return transitions between weather conditions per location for the last 30 days."""
    return patterns.condition_transitions(DataFolder(spark, data_dir).readings(), as_of)


def precipitation_patterns(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the days with precipitation per location for the last 30 days."""
    return patterns.precipitation_patterns(
        DataFolder(spark, data_dir).readings(), as_of
    )


def wind_analysis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return wind statistics and a wind category per location for the last week."""
    return patterns.wind_analysis(DataFolder(spark, data_dir).readings(), as_of)


def extreme_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return readings with extreme heat, cold, wind or rain from the last 30 days."""
    return patterns.extreme_events(DataFolder(spark, data_dir).readings(), as_of)


def extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous episodes of extreme weather with their time span and peak."""
    return patterns.extreme_episodes(DataFolder(spark, data_dir).readings())


def state_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize temperature, humidity and wind per state for the last 24 hours."""
    return geography.state_summary(DataFolder(spark, data_dir).readings(), as_of)


def temperature_extremes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the five hottest and five coldest readings from the last 24 hours."""
    return geography.temperature_extremes(DataFolder(spark, data_dir).readings(), as_of)


def regional_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return statistics and the most frequent condition per region for the last 24 hours."""
    data = DataFolder(spark, data_dir)
    return geography.regional_stats(data.readings(), data.regions(), as_of)


def regional_stats_brief(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize temperature, humidity and wind per region for the last 24 hours."""
    data = DataFolder(spark, data_dir)
    return geography.regional_stats_brief(data.readings(), data.regions(), as_of)


def temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature percentiles per state and month."""
    return geography.temperature_percentiles(DataFolder(spark, data_dir).readings())


def temp_humidity_correlation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the temperature-humidity correlation per location for the last 30 days."""
    return correlation.temp_humidity_correlation(
        DataFolder(spark, data_dir).readings(), as_of
    )


def pressure_by_condition(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize surface pressure per weather condition for the last 30 days."""
    return correlation.pressure_by_condition(
        DataFolder(spark, data_dir).readings(), as_of
    )


def temperature_change_rates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return temperature changes of more than 2 °F per hour from the last 48 hours."""
    return timeseries.temperature_change_rates(
        DataFolder(spark, data_dir).readings(), as_of
    )


def temperature_change_rates_inclusive(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return temperature changes of at least 2 °F per hour from the last 48 hours."""
    readings = DataFolder(spark, data_dir).readings()
    return timeseries.temperature_change_rates(readings, as_of, inclusive=True)


def moving_average(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily mean temperatures with a moving average over seven observed days."""
    return timeseries.moving_average(DataFolder(spark, data_dir).readings(), as_of)


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperatures to an hourly series per location, filling short gaps."""
    return timeseries.hourly_series_filled(DataFolder(spark, data_dir).readings())


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are outliers relative to their location's preceding week."""
    return timeseries.temperature_anomalies(DataFolder(spark, data_dir).readings())


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster precipitation at nearby locations and adjacent hours into storm systems."""
    data = DataFolder(spark, data_dir)
    coordinates = latest_coordinates(geocoded_entries(data.runs(), data.geocodes()))
    return storms.storm_systems(data.readings(), coordinates)


def temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate hourly temperatures onto a half-degree grid from locations within 100 km."""
    data = DataFolder(spark, data_dir)
    coordinates = latest_coordinates(geocoded_entries(data.runs(), data.geocodes()))
    return maps.temperature_map(data.readings(), coordinates)
