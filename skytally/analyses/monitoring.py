"""Feed health monitoring: volume, freshness, gaps and data quality."""

from datetime import datetime

from pyspark.sql import DataFrame

from skytally.functions import named, stacked
from skytally.functions.clock import (
    MICROS_PER_MINUTE,
    day_start,
    micros_between,
    format_timestamp,
    time_literal,
)
from skytally.functions.weather import LOCATION_LABEL
from skytally.operators.joins import join_by_location
from skytally.schemas import DEFAULT_POLL_MINUTES, LOCATION_KEY

# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def table_totals(readings: DataFrame) -> DataFrame:
    """Return one row with the `readings`, `locations` and `labels` counts and the time range.

    The labels of two distinct locations can collide if a name contains a comma.
    """
    return (
        readings.groupBy(*LOCATION_KEY)
        .agg(
            *named(
                readings="count(*)",
                oldest="min(recorded_at)",
                latest="max(recorded_at)",
            )
        )
        .select(
            *named(
                readings="nvl(sum(readings), 0)",
                locations="count(*)",
                labels=f"count(DISTINCT {LOCATION_LABEL})",
                oldest="min(oldest)",
                latest="max(latest)",
            )
        )
    )


def system_health(readings: DataFrame) -> DataFrame:
    """Return six health metrics as strings. An empty table yields two zeros and four nulls."""
    readings_per_location = "(2 * readings + locations) DIV nullif(2 * locations, 0)"
    metrics = {
        "Total Cities Tracked": "string(labels)",
        "Total Weather Readings": "string(readings)",
        "Latest Reading Time": format_timestamp("latest"),
        "Oldest Reading Time": format_timestamp("oldest"),
        "Data Coverage (Days)": "string((latest - oldest) DIV INTERVAL 24 HOURS)",
        "Average Readings Per City": f"string({readings_per_location})",
    }
    return table_totals(readings).select(stacked(metrics, "metric", "value"))


def data_quality(readings: DataFrame) -> DataFrame:
    """Count null measures, out-of-range humidity values and duplicate event ids.

    The stored table's constraints keep all four counts at 0, so this is most useful on readings
    that have not been validated yet. A null id counts as a duplicate.
    """
    counts = readings.select(
        *named(
            no_temperature="count_if(temperature_f IS NULL)",
            no_humidity="count_if(humidity IS NULL)",
            impossible="count_if(humidity NOT BETWEEN 0 AND 100)",
            repeated="count(*) - count(DISTINCT event_id)",
        )
    )
    checks = {
        "Null Temperature Values": "no_temperature",
        "Null Humidity Values": "no_humidity",
        "Invalid Humidity Range (>100 or <0)": "impossible",
        "Duplicate Event IDs": "repeated",
    }
    return counts.select(stacked(checks, "check_type", "count"))


def latest_conditions(
    readings: DataFrame, forecasts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each location's latest reading up to `as_of` and any forecast active at that reading.

    A forecast is active from its observation time until its predicted hour. If several are active,
    the latest is used, with ties broken by shortest lead time.
    """
    latest_readings = (
        readings.filter(f"recorded_at <= {time_literal(as_of)}")
        .groupBy(*LOCATION_KEY)
        .agg(
            *named(reading="max(struct(recorded_at, event_id, temperature_f, summary))")
        )
    )
    active_forecasts = (
        join_by_location(
            forecasts, latest_readings, spread_by=["current_at", "forecast_hour"]
        )
        .filter(
            "current_at <= reading.recorded_at AND reading.recorded_at < forecast_hour"
        )
        .groupBy(*LOCATION_KEY)
        .agg(
            *named(
                forecast="""max_by(struct(forecast_hour, temperature_f, forecast_summary, message),
                                   struct(current_at, current_at - forecast_hour))"""
            )
        )
    )
    return latest_readings.join(
        active_forecasts, list(LOCATION_KEY), "left"
    ).selectExpr(
        *LOCATION_KEY,
        "reading.event_id",
        "reading.recorded_at",
        "double(reading.temperature_f) AS temperature_f",
        "reading.summary",
        "forecast.forecast_hour",
        "double(forecast.temperature_f) AS forecast_temp",
        "forecast.forecast_summary",
        "forecast.message",
    )


def location_coverage(
    readings: DataFrame,
    geocoded_entries: DataFrame,
    as_of: datetime,
    freshness_hours: int = 24,
) -> DataFrame:
    """Report geocoding status, reading count and freshness for each configured or stored location.

    Args:
        readings: The stored readings.
        geocoded_entries: Configured locations from `skytally.ingest.locations.geocoded_entries`.
        as_of: Reference time for the freshness check.
        freshness_hours: Maximum age of a location's latest reading for it to count as live.
    """
    configured_locations = (
        geocoded_entries.groupBy(*LOCATION_KEY, "run_id")
        .agg(*named(resolved="any(reason IS NULL)"))
        .groupBy(*LOCATION_KEY)
        .agg(*named(runs_configured="count(*)", runs_resolved="count_if(resolved)"))
    )
    reading_stats = readings.groupBy(*LOCATION_KEY).agg(
        *named(readings="count(*)", last_recorded_at="max(recorded_at)")
    )
    status_expr = f"""CASE
        WHEN runs_configured = 0 THEN 'unlisted'
        WHEN last_recorded_at >= {time_literal(as_of)} - INTERVAL {freshness_hours:d} HOURS THEN 'live'
        WHEN readings > 0 THEN 'stale'
        WHEN runs_resolved = 0 THEN 'unresolved'
        ELSE 'no_data' END"""
    return (
        configured_locations.join(reading_stats, list(LOCATION_KEY), "full")
        .fillna(0, ["runs_configured", "runs_resolved", "readings"])
        .select("*", *named(status=status_expr))
    )


def unpaired_events(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Count readings with no forecast for the same event id, and vice versa, per location."""
    event_key = [*LOCATION_KEY, "event_id"]
    return (
        readings.selectExpr(*event_key, "true AS is_reading")
        .unionByName(forecasts.selectExpr(*event_key, "false AS is_reading"))
        .groupBy(*event_key)
        .agg(
            *named(
                readings="count_if(is_reading)", forecasts="count_if(NOT is_reading)"
            )
        )
        .groupBy(*LOCATION_KEY)
        .agg(
            *named(
                readings="sum(readings)",
                forecasts="sum(forecasts)",
                readings_without_forecast="sum(IF(forecasts = 0, readings, 0))",
                forecasts_without_reading="sum(IF(readings = 0, forecasts, 0))",
            )
        )
    )


def reading_gaps(
    readings: DataFrame, poll_minutes: int = DEFAULT_POLL_MINUTES
) -> DataFrame:
    """Find gaps longer than two poll intervals per location and count the missed polls in each.

    Such a gap cannot fit inside a time bucket of two intervals, so only the first and last
    timestamps of each bucket need to be sorted.
    """
    poll_micros = poll_minutes * MICROS_PER_MINUTE
    time_bucket = f"{micros_between(time_literal(datetime.min), 'recorded_at')} DIV {2 * poll_micros:d}"
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        readings.groupBy(*LOCATION_KEY, *named(period=time_bucket))
        .agg(*named(first_at="min(recorded_at)", last_at="max(recorded_at)"))
        .select(
            *LOCATION_KEY,
            *named(
                gap_start="lag(last_at) OVER (PARTITION BY city, state ORDER BY period)",
                gap_end="first_at",
            ),
        )
        .filter(f"{gap_micros} > {2 * poll_micros:d}")
        .select(
            "*",
            *named(
                gap_minutes=f"{gap_micros} / {MICROS_PER_MINUTE}",
                missed_polls=f"({gap_micros} - 1) DIV {poll_micros:d}",
            ),
        )
    )


def active_locations_estimate(readings: DataFrame) -> DataFrame:
    """Estimate the number of active locations per day and over the trailing 7-day window.

    `observations` estimates the distinct (location, timestamp) pairs. The 7-day count merges the
    daily HyperLogLog sketches, so the readings are scanned once and only sketches are shuffled.
    """

    def hll_sketch_expr(columns: str) -> str:
        return f"hll_sketch_agg(xxhash64({columns}), {_SKETCH_BITS})"

    same_day_filter = "FILTER (WHERE age = 0)"
    return (
        readings.groupBy(*named(date="date(recorded_at)"))
        .agg(
            *named(
                readings="count(*)",
                locations=hll_sketch_expr("city, state"),
                observations=f"hll_sketch_estimate({hll_sketch_expr('city, state, recorded_at')})",
            )
        )
        .select("*", *named(age="explode(sequence(0, 6))"))
        .groupBy(*named(day=day_start("date + age")))
        .agg(
            *named(
                readings=f"max(readings) {same_day_filter}",
                locations=f"max(hll_sketch_estimate(locations)) {same_day_filter}",
                observations=f"max(observations) {same_day_filter}",
                locations_7day="hll_sketch_estimate(hll_union_agg(locations))",
            )
        )
        .filter("readings IS NOT NULL")
    )
