"""Patterns in conditions, precipitation, wind and extreme weather."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import named
from skytally.functions.clock import day_start
from skytally.functions.exact import (
    highest,
    lowest,
    mean,
    percentage,
    rounded_mean,
    sum_hundredths,
)
from skytally.functions.weather import (
    EXTREME_COLD,
    extreme_type,
    extreme_value,
    is_extreme,
)
from skytally.operators.lookback import filter_recent
from skytally.operators.segments import (
    READING_ORDER,
    with_previous,
    with_running_totals,
)
from skytally.schemas import LOCATION_KEY
from skytally.session import materialize

# Exclusive upper bound on mean speed (mph) for each wind class. The strongest class is unbounded.
WIND_CLASSES = {"Calm": 5, "Moderate": 15, "Breezy": 25}
STRONGEST_WIND_CLASS = "Windy"

# Select expressions for results that list individual readings.
READING_DETAILS = (
    "recorded_at",
    "double(temperature_f) AS temperature_f",
    "humidity",
    "double(wind_speed_mph) AS wind_speed_mph",
    "double(precipitation_inch) AS precipitation_inch",
    "summary",
)


def condition_distribution(
    readings: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Compute each condition's frequency, mean temperature and mean humidity per location."""
    location_total = "sum(occurrence_count) OVER (PARTITION BY city, state)"
    return (
        filter_recent(readings, as_of, days=days)
        .groupBy(*LOCATION_KEY, "summary")
        .agg(
            *named(
                occurrence_count="count(*)",
                avg_temp_during=mean("temperature_f"),
                avg_humidity=mean("humidity"),
            )
        )
        .select("*", *named(readings=location_total))
        .selectExpr(
            *LOCATION_KEY,
            "summary",
            "occurrence_count",
            f"{percentage('occurrence_count', 'readings')} AS percentage",
            "avg_temp_during",
            "avg_humidity",
        )
        .orderBy(*LOCATION_KEY, F.desc("occurrence_count"), "summary")
    )


def condition_transitions(
    readings: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Count condition transitions per location, keeping those that occur at least twice.

    Self-transitions and transitions across a gap are included. The temperature is the rounded
    mean over the earlier reading of each transition.
    """
    series = filter_recent(readings, as_of, days=days).select(
        *LOCATION_KEY, *READING_ORDER, "summary", "temperature_f"
    )
    return (
        with_previous(series, "summary", "temperature_f")
        .filter("previous_summary IS NOT NULL")
        .groupBy(
            *LOCATION_KEY,
            *named(current_weather="previous_summary", next_weather="summary"),
        )
        .agg(
            *named(
                transition_count="count(*)",
                avg_temp_at_transition=rounded_mean("previous_temperature_f"),
            )
        )
        .filter("transition_count > 1")
        .orderBy(
            *LOCATION_KEY, F.desc("transition_count"), "current_weather", "next_weather"
        )
    )


def precipitation_patterns(
    readings: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return each location's wet days with total precipitation and rain percentage, wettest first."""
    rainy_count = "count_if(precipitation_inch > 0)"
    return (
        filter_recent(readings, as_of, days=days)
        .groupBy(*LOCATION_KEY, *named(day=day_start("recorded_at")))
        .agg(
            *named(
                total_precip="double(sum(precipitation_inch))",
                avg_humidity=mean("humidity"),
                rainy_readings=rainy_count,
                total_readings="count(*)",
                rain_percentage=percentage(rainy_count, "count(*)"),
            )
        )
        .filter("total_precip > 0")
        .orderBy(F.desc("total_precip"), *LOCATION_KEY, "day")
    )


def wind_analysis(readings: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Compute rounded wind statistics per location and classify each by its unrounded mean speed."""
    when_clauses = " ".join(
        f"WHEN {sum_hundredths('wind_speed_mph')} < {100 * upper_bound} * count(*) THEN '{label}'"
        for label, upper_bound in WIND_CLASSES.items()
    )
    return (
        filter_recent(readings, as_of, days=days)
        .groupBy(*LOCATION_KEY)
        .agg(
            *named(
                avg_wind_speed=rounded_mean("wind_speed_mph"),
                max_wind_speed=highest("wind_speed_mph"),
                min_wind_speed=lowest("wind_speed_mph"),
                wind_classification=f"CASE {when_clauses} ELSE '{STRONGEST_WIND_CLASS}' END",
                readings="count(*)",
            )
        )
        .orderBy(F.desc("avg_wind_speed"), *LOCATION_KEY)
    )


def extreme_events(readings: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Return readings with extreme heat, cold, wind or rain, most recent first."""
    return (
        filter_recent(readings, as_of, days=days)
        .filter(is_extreme())
        .orderBy(F.desc("recorded_at"), "event_id")
        .selectExpr(*LOCATION_KEY, *READING_DETAILS, f"{extreme_type()} AS event_type")
    )


def extreme_episodes(readings: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Sessionize extreme readings into episodes, numbered per location, with their peak values.

    An episode ends at a different event type, a non-extreme reading or a gap over `max_gap_minutes`.
    """
    series = readings.select(
        *LOCATION_KEY,
        *READING_ORDER,
        *named(event_type=extreme_type(), value=extreme_value()),
    )
    is_same_episode = (
        "event_type <=> previous_event_type"
        f" AND recorded_at - previous_recorded_at <= INTERVAL {max_gap_minutes:d} MINUTES"
    )
    extreme_readings = materialize(
        with_previous(series, "event_type", "recorded_at")
        .filter("event_type IS NOT NULL")
        .select(*series.columns, "segment", *named(opens=f"NOT ({is_same_episode})"))
    )
    return (
        with_running_totals(extreme_readings, READING_ORDER, episode="int(opens)")
        .groupBy(*LOCATION_KEY, "episode", "event_type")
        .agg(
            *named(
                started_at="min(recorded_at)",
                ended_at="max(recorded_at)",
                readings="count(*)",
                peak=f"IF(event_type = '{EXTREME_COLD}', {lowest('value')}, {highest('value')})",
            )
        )
    )
