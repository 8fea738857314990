"""Hourly, daily, weekly and monthly temperature trends."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import named
from skytally.functions.clock import day_start, hour_start, month_start, time_literal
from skytally.functions.exact import (
    sample_stddev,
    difference_of_means,
    highest,
    lowest,
    mean,
    ratio,
    rounded_mean,
    rounded_ratio,
    value_range,
    sum_hundredths,
    to_wide_decimal,
)
from skytally.operators.lookback import filter_recent
from skytally.schemas import LOCATION_KEY

# Week-over-week trend labels.
WARMING = "🔥 Warming"
COOLING = "❄️ Cooling"
STABLE = "→ Stable"

TEMPERATURE_AGGS = {
    "avg_temp": mean("temperature_f"),
    "max_temp": highest("temperature_f"),
    "min_temp": lowest("temperature_f"),
}

ROUNDED_TEMPERATURE_AGGS = {
    **TEMPERATURE_AGGS,
    "avg_temp": rounded_mean("temperature_f"),
}

# Week-over-week change and percent change (relative to last week's signed mean), as
# (numerator, denominator) pairs over the `weekly_totals` columns.
WEEKLY_CHANGE = difference_of_means(
    "this_total", "this_count", "last_total", "last_count"
)
_WEEKLY_PERCENT_CHANGE = (
    f"10000 * {WEEKLY_CHANGE[0]}",
    f"{to_wide_decimal('last_total')} * this_count",
)


def hourly_statistics(readings: DataFrame) -> DataFrame:
    """Return unrounded temperature statistics per location and hour, unsorted.

    `temp_variance` holds the sample standard deviation and is null for a single reading.
    """
    return readings.groupBy(*LOCATION_KEY, *named(hour=hour_start("recorded_at"))).agg(
        *named(
            **TEMPERATURE_AGGS,
            temp_variance=sample_stddev("temperature_f"),
            sample_count="count(*)",
        )
    )


def hourly_trends(readings: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Return `hourly_statistics` for the last `hours`, sorted by location, latest hour first."""
    statistics = hourly_statistics(filter_recent(readings, as_of, hours=hours))
    return statistics.orderBy(*LOCATION_KEY, F.desc("hour"))


def hourly_trends_filled(
    readings: DataFrame, as_of: datetime, hours: int = 24
) -> DataFrame:
    """Format `hourly_trends` for export: rename `hour` to `timestamp`, fill null stddev with 0."""
    trends = hourly_trends(readings, as_of, hours)
    return trends.withColumnRenamed("hour", "timestamp").fillna({"temp_variance": 0.0})


def hourly_trends_brief(
    readings: DataFrame, as_of: datetime, hours: int = 24
) -> DataFrame:
    """Format `hourly_trends` for charts: drop the stddev, sort by latest hour, then location."""
    statistics = hourly_statistics(filter_recent(readings, as_of, hours=hours))
    return statistics.drop("temp_variance").orderBy(F.desc("hour"), *LOCATION_KEY)


def daily_trends(readings: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Return unrounded temperature statistics and range per location and day."""
    return (
        filter_recent(readings, as_of, days=days)
        .groupBy(*LOCATION_KEY, *named(day=day_start("recorded_at")))
        .agg(
            *named(
                **TEMPERATURE_AGGS,
                daily_range=value_range("temperature_f"),
                readings="count(*)",
            )
        )
        .orderBy(*LOCATION_KEY, F.desc("day"))
    )


def weekly_totals(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return counts and temperature sums for this week and last, for locations with data in both.

    Weeks start on Monday. `change_size`, used for ranking, is the absolute difference of the means.
    """
    week_start = datetime.combine(
        as_of.date() - timedelta(days=as_of.weekday()), time.min
    )
    is_current_week = f"recorded_at >= {time_literal(week_start)}"
    return (
        filter_recent(readings, week_start, days=7)
        .groupBy(*LOCATION_KEY)
        .agg(
            *named(
                this_count=f"count_if({is_current_week})",
                this_total=sum_hundredths(f"IF({is_current_week}, temperature_f, 0)"),
                last_count=f"count_if(NOT {is_current_week})",
                last_total=sum_hundredths(f"IF({is_current_week}, 0, temperature_f)"),
            )
        )
        .filter("this_count > 0 AND last_count > 0")
        .select("*", *named(change_size=f"abs({ratio(*WEEKLY_CHANGE)})"))
    )


def weekly_comparison(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Compare this week's rounded mean temperature with last week's, largest change first.

    The percent change is relative to last week's signed mean and is null if that mean is 0. The
    trend uses the unrounded change, so it can show warming when the rounded change is 0.
    """
    change_numerator = WEEKLY_CHANGE[0]
    return (
        weekly_totals(readings, as_of)
        .orderBy(F.desc("change_size"), *LOCATION_KEY)
        .select(
            *LOCATION_KEY,
            *named(
                current_week_avg=rounded_ratio("this_total", "this_count"),
                last_week_avg=rounded_ratio("last_total", "last_count"),
                temp_change=rounded_ratio(*WEEKLY_CHANGE),
                percent_change=rounded_ratio(*_WEEKLY_PERCENT_CHANGE),
                trend=f"""CASE WHEN {change_numerator} > 0 THEN '{WARMING}'
                               WHEN {change_numerator} < 0 THEN '{COOLING}' ELSE '{STABLE}' END""",
            ),
        )
    )


def weekly_comparison_raw(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the `weekly_comparison` metrics unrounded and without the trend label."""
    return (
        weekly_totals(readings, as_of)
        .select(
            *LOCATION_KEY,
            *named(
                avg_temp_current=ratio("this_total", "this_count"),
                avg_temp_last=ratio("last_total", "last_count"),
                temp_change=ratio(*WEEKLY_CHANGE),
                # Zero change divided by a negative mean gives -0.0; adding 0 normalizes it to 0.0.
                percent_change=f"{ratio(*_WEEKLY_PERCENT_CHANGE)} + 0",
            ),
        )
        .orderBy(F.abs("temp_change").desc(), *LOCATION_KEY)
    )


def monthly_comparison(
    readings: DataFrame, as_of: datetime, months: int = 6
) -> DataFrame:
    """Return rounded monthly stats per location and the change from the prior month with data."""
    window = "OVER (PARTITION BY city, state ORDER BY month)"
    change = difference_of_means(
        "total", "readings", "previous.total", "previous.readings"
    )
    return (
        filter_recent(readings, as_of, months=months)
        .groupBy(*LOCATION_KEY, *named(month=month_start("recorded_at")))
        .agg(
            *named(
                **ROUNDED_TEMPERATURE_AGGS,
                variability=sample_stddev("temperature_f", rounded=True),
                total=sum_hundredths("temperature_f"),
                readings="count(*)",
            )
        )
        .select("*", *named(previous=f"lag(struct(total, readings)) {window}"))
        .select("*", *named(change_from_prev_month=rounded_ratio(*change)))
        .drop("total", "readings", "previous")
        .orderBy(*LOCATION_KEY, F.desc("month"))
    )
