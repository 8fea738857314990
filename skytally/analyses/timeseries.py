"""Per-location temperature time series: change rates, smoothing, gap filling and anomalies."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import named
from skytally.functions.clock import MICROS_PER_HOUR, day_start, micros_between
from skytally.functions.exact import (
    LIMB_BASE,
    stddev_from_sums,
    to_hundredths,
    ratio,
    rounded_mean,
    rounded_ratio,
    scaled_covariance,
    sum_hundredths,
    to_wide_decimal,
)
from skytally.operators.lookback import filter_recent
from skytally.operators.pairing import aggregate_hourly_temperatures
from skytally.operators.segments import (
    READING_ORDER,
    with_segments,
    with_previous,
    with_running_totals,
)
from skytally.schemas import LOCATION_KEY

# Degrees per hour since the previous reading, as (numerator, denominator).
# The rate is undefined when both readings have the same timestamp.
CHANGE_RATE = (
    f"{to_hundredths('(temperature_f - previous_temperature_f)')} * {MICROS_PER_HOUR}",
    micros_between("previous_recorded_at", "recorded_at"),
)


def with_change_rate(readings: DataFrame) -> DataFrame:
    """Add the previous reading's timestamp and temperature, and the unrounded, nullable `rate`."""
    series = readings.select(*LOCATION_KEY, *READING_ORDER, "temperature_f")
    lagged = with_previous(series, "recorded_at", "temperature_f")
    return lagged.select("*", *named(rate=ratio(*CHANGE_RATE)))


def rapid_changes(
    readings: DataFrame,
    as_of: datetime,
    hours: int = 48,
    min_rate: float = 2.0,
    inclusive: bool = False,
) -> DataFrame:
    """Return unsorted `temperature_change_rates` rows plus `speed`, the unrounded absolute rate."""
    return (
        with_change_rate(filter_recent(readings, as_of, hours=hours))
        .filter(F.abs("rate") >= min_rate if inclusive else F.abs("rate") > min_rate)
        .select(
            *LOCATION_KEY,
            "recorded_at",
            *named(
                current_temp="double(temperature_f)",
                previous_temp="double(previous_temperature_f)",
                temp_change_rate_per_hour=rounded_ratio(*CHANGE_RATE),
                speed="abs(rate)",
            ),
        )
    )


def temperature_change_rates(
    readings: DataFrame,
    as_of: datetime,
    hours: int = 48,
    min_rate: float = 2.0,
    inclusive: bool = False,
) -> DataFrame:
    """Return changes between consecutive readings above `min_rate` °F per hour, fastest first.

    If `inclusive` is true, also include changes at exactly that rate.
    """
    changes = rapid_changes(readings, as_of, hours, min_rate, inclusive)
    return changes.orderBy(F.desc("speed"), *LOCATION_KEY, "recorded_at").drop("speed")


def moving_average(
    readings: DataFrame, as_of: datetime, days: int = 30, window_rows: int = 7
) -> DataFrame:
    """Return the rounded daily mean temperature and its moving average over `window_rows` rows.

    The moving average uses unrounded daily means. Days without readings are skipped, so the window
    can span more calendar days than it has rows.
    """
    window = (
        "OVER (PARTITION BY city, state ORDER BY day"
        f" ROWS BETWEEN {window_rows - 1:d} PRECEDING AND CURRENT ROW)"
    )
    return (
        filter_recent(readings, as_of, days=days)
        .groupBy(*LOCATION_KEY, *named(day=day_start("recorded_at")))
        .agg(
            *named(
                daily_avg_temp=rounded_mean("temperature_f"),
                fine_mean=f"CAST({sum_hundredths('temperature_f')} AS DECIMAL(19, 0)) / count(*)",
            )
        )
        # Repeating decimals are held at scale 19. Casting their sum to scale 17 removes the
        # accumulated error, so exact ties still round correctly.
        .select(
            "*",
            *named(
                total=f"CAST(sum(fine_mean) {window} AS DECIMAL(30, 17))",
                means=f"int(count(*) {window})",
            ),
        )
        .select(
            *LOCATION_KEY,
            "day",
            "daily_avg_temp",
            *named(moving_avg_7day=rounded_ratio("total", "means")),
        )
        .orderBy(*LOCATION_KEY, F.desc("day"))
    )


def hourly_series_filled(readings: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Resample each location's temperatures hourly, linearly interpolating short gaps."""
    window = "OVER (PARTITION BY city, state ORDER BY hour)"
    hours_to_fill = f"IF(hours - 1 <= {max_gap_hours:d}, hours - 1, 0)"
    return (
        aggregate_hourly_temperatures(readings)
        .select("*", *named(level=ratio("total", "readings")))
        .select(
            "*",
            *named(
                rise=f"lead(level) {window} - level",
                hours=f"(lead(hour) {window} - hour) DIV INTERVAL 1 HOUR",
            ),
        )
        .select("*", *named(step=f"explode(sequence(0, {hours_to_fill}))"))
        .select(
            *LOCATION_KEY,
            *named(
                hour="hour + make_dt_interval(0, int(step))",
                avg_temp="IF(step = 0, level, level + rise * step / hours)",
                sample_count="IF(step = 0, readings, 0)",
                filled="step > 0",
            ),
        )
    )


def temperature_anomalies(
    readings: DataFrame,
    days: int = 7,
    min_baseline_count: int = 20,
    threshold: float = 3.0,
) -> DataFrame:
    """Return readings whose absolute z-score against their location's baseline exceeds `threshold`.

    The rolling baseline covers `[recorded_at - days, recorded_at)`. A reading is never flagged if
    its baseline has fewer than `min_baseline_count` readings or zero variance.
    """
    scaled_residual = f"double({to_wide_decimal('baseline_count')} * temp - total)"
    scaled_variance = (
        f"double({scaled_covariance('baseline_count', 'total', 'total', 'squares')})"
    )
    # Compare squares to avoid rounding errors from sqrt and division at exactly the threshold.
    exceeds_threshold = (
        f"{scaled_residual} * {scaled_residual} * (baseline_count - 1)"
        f" > {float(threshold) ** 2}D * baseline_count * {scaled_variance}"
    )
    stddev = stddev_from_sums("baseline_count", "total", "squares")
    return (
        _with_baselines(readings, days)
        .filter(
            f"baseline_count >= {min_baseline_count:d} AND {exceeds_threshold} AND {scaled_variance} > 0"
        )
        .select(
            "event_id",
            *LOCATION_KEY,
            *named(
                recorded_at="at",
                temperature_f="temp / 100",
                baseline_count="baseline_count",
                baseline_avg=ratio("total", "baseline_count"),
                baseline_stddev=stddev,
                z_score=f"{ratio(scaled_residual, 'baseline_count')} / {stddev}",
            ),
        )
    )


def _with_baselines(readings: DataFrame, days: int) -> DataFrame:
    """Compute `baseline_count`, `total` and `squares` over the `days` before each reading.

    A sliding window frame would re-aggregate the whole baseline for every row. Instead, each
    reading expands into three rows: a baseline lookup (sign 0), an addition (+1) and a retraction
    `days` later (-1). Running totals per location then compute all baselines in one pass.
    """
    order_cols = ("at", "after_lookups", "tiebreak")
    deltas = readings.selectExpr(
        *LOCATION_KEY,
        f"{to_hundredths('temperature_f')} AS temp",
        "hash(event_id) AS tiebreak",
        f"""stack(3,
            recorded_at, false, 0, event_id,
            recorded_at, true, 1, NULL,
            recorded_at + INTERVAL {24 * days:d} HOURS, true, -1, NULL
        ) AS (at, after_lookups, sign, event_id)""",
    )
    return (
        with_running_totals(
            with_segments(deltas, order_cols),
            order_cols,
            baseline_count="sign",
            total="sign * temp",
            squares_high=f"sign * (temp * temp DIV {LIMB_BASE})",
            squares_low=f"sign * (temp * temp % {LIMB_BASE})",
        )
        .filter("sign = 0")
        .select(
            "*",
            *named(
                squares=f"{to_wide_decimal('squares_high')} * {LIMB_BASE} + squares_low"
            ),
        )
    )
