"""Datasets for the report's six charts. Rendering is left to a charting tool."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.analyses.patterns import READING_DETAILS
from skytally.functions import named, stacked
from skytally.functions.exact import ratio, sum_hundredths
from skytally.functions.weather import LOCATION_LABEL
from skytally.operators.lookback import filter_recent
from skytally.schemas import LOCATION_KEY

_LOCATION_WITH_LABEL = (*LOCATION_KEY, f"{LOCATION_LABEL} AS location")

# Maps each heat map label to its source column.
HEAT_MAP_MEASURES = {
    "Avg Temp (°F)": "avg_temp",
    "Avg Humidity (%)": "avg_humidity",
    "Avg Wind Speed (mph)": "avg_wind_speed",
}


def city_time_series(
    readings: DataFrame, as_of: datetime, city: str, state: str, days: int = 7
) -> DataFrame:
    """Return one location's recent readings in chronological order."""
    return (
        filter_recent(readings, as_of, days=days)
        .filter((F.col("city") == city) & (F.col("state") == state))
        .orderBy("recorded_at", "event_id")
        .selectExpr(*READING_DETAILS)
    )


def top_city_trends(hourly: DataFrame, top_n: int = 10) -> DataFrame:
    """Filter `hourly_trends_brief` to the `top_n` locations with the most hourly rows."""
    top_locations = (
        hourly.groupBy(*LOCATION_KEY)
        .count()
        .orderBy(F.desc("count"), *LOCATION_KEY)
        .limit(top_n)
    )
    return (
        hourly.join(F.broadcast(top_locations), list(LOCATION_KEY), "left_semi")
        .selectExpr(
            *_LOCATION_WITH_LABEL,
            "hour",
            "avg_temp",
            "max_temp",
            "min_temp",
            "sample_count",
        )
        .orderBy(F.desc("hour"), *LOCATION_KEY)
    )


def top_weekly_changes(weekly: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the largest absolute changes in `weekly_comparison_raw`. Zero counts as cooling."""
    return (
        weekly.orderBy(F.abs("temp_change").desc(), *LOCATION_KEY)
        .limit(top_n)
        .selectExpr(
            *_LOCATION_WITH_LABEL,
            "* EXCEPT (city, state)",
            "IF(temp_change > 0, 'Warming', 'Cooling') AS color",
        )
    )


def regional_matrix(regional: DataFrame) -> DataFrame:
    """Unpivot the `regional_stats` means to one row per region and measure."""
    return regional.select("region", stacked(HEAT_MAP_MEASURES, "measure", "value"))


def forecast_accuracy_points(accuracy: DataFrame) -> DataFrame:
    """Return `forecast_accuracy` scatter points: error vs. condition accuracy, sized by pair count."""
    return accuracy.selectExpr(
        *_LOCATION_WITH_LABEL,
        "avg_temp_error_f",
        "condition_accuracy_pct",
        "total_forecasts",
    )


def condition_hierarchy(
    readings: DataFrame, as_of: datetime, state: str = "CA", days: int = 30
) -> DataFrame:
    """Roll up one state's reading count and mean temperature by state, city and condition."""
    return (
        filter_recent(readings, as_of, days=days)
        .filter(F.col("state") == state)
        .groupBy("state", "city", "summary")
        .agg(*named(readings="count(*)", total=sum_hundredths("temperature_f")))
        .groupingSets(
            [["state"], ["state", "city"], ["state", "city", "summary"]],
            "state",
            "city",
            "summary",
        )
        .agg(
            *named(
                level="decode(grouping_id(), 0, 'condition', 1, 'city', 'state')",
                occurrence_count="sum(readings)",
                avg_temp_during=ratio("sum(total)", "sum(readings)"),
            )
        )
        .select(
            "level", "state", "city", "summary", "occurrence_count", "avg_temp_during"
        )
    )
