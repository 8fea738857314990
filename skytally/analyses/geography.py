"""Comparisons between states and regions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.analyses.trends import ROUNDED_TEMPERATURE_AGGS
from skytally.functions import named
from skytally.functions.clock import month_start
from skytally.functions.exact import rounded_mean, value_range
from skytally.operators.lookback import filter_recent
from skytally.operators.quantiles import compute_histogram_quantiles
from skytally.schemas import LOCATION_KEY

_HUMIDITY_AND_WIND_AGGS = {
    "avg_humidity": rounded_mean("humidity"),
    "avg_wind_speed": rounded_mean("wind_speed_mph"),
}


def state_summary(readings: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Rounded temperature, humidity and wind for every state code that occurs, warmest first."""
    return (
        filter_recent(readings, as_of, hours=hours)
        .groupBy("state")
        .agg(
            *named(
                cities_tracked="count(DISTINCT city)",
                **ROUNDED_TEMPERATURE_AGGS,
                temp_range=value_range("temperature_f"),
                **_HUMIDITY_AND_WIND_AGGS,
            )
        )
        .orderBy(F.desc("avg_temp"), "state")
    )


def temperature_extremes(
    readings: DataFrame, as_of: datetime, hours: int = 24, k: int = 5
) -> DataFrame:
    """The `k` hottest readings, then the `k` coldest. Ties go to the lowest event id."""
    period = filter_recent(readings, as_of, hours=hours)

    def first(category: str, place: str) -> DataFrame:
        listed = period.select("*", *named(category=f"'{category}'", place=place))
        return listed.orderBy("place", "event_id").limit(k)

    return (
        first("Hottest", "-temperature_f")
        .unionByName(first("Coldest", "temperature_f"))
        .orderBy(F.desc("category"), "place", "event_id")
        .selectExpr(
            "category",
            *LOCATION_KEY,
            "double(temperature_f) AS temperature_f",
            "humidity",
            "recorded_at",
        )
    )


def regional_stats(
    readings: DataFrame, regions: DataFrame, as_of: datetime, hours: int = 24
) -> DataFrame:
    """Rounded statistics and the commonest condition per region, the warmest first.

    States without a region are left out. Equally common conditions go to the lowest label.
    """
    return (
        filter_recent(readings, as_of, hours=hours)
        .join(regions, "state")
        .groupBy("region")
        .agg(
            *named(
                locations="count(DISTINCT city, state)",
                **ROUNDED_TEMPERATURE_AGGS,
                **_HUMIDITY_AND_WIND_AGGS,
                most_common_weather="mode(summary, true)",
            )
        )
        .orderBy(F.desc("avg_temp"), "region")
    )


def regional_stats_brief(
    readings: DataFrame, regions: DataFrame, as_of: datetime, hours: int = 24
) -> DataFrame:
    """`regional_stats` without the number of locations and the commonest condition."""
    return regional_stats(readings, regions, as_of, hours).drop(
        "locations", "most_common_weather"
    )


def temperature_percentiles(readings: DataFrame) -> DataFrame:
    """The 5th, 50th and 95th percentile of temperature per state and month: what is normal."""
    month = named(month=month_start("recorded_at"))
    histogram = readings.groupBy("state", *month, "temperature_f").agg(
        *named(weight="count(*)")
    )
    return compute_histogram_quantiles(
        histogram,
        by=["state", "month"],
        value="double(temperature_f)",
        weight="weight",
        percents={"p05": 5, "p50": 50, "p95": 95},
        readings="sum(weight)",
    )
