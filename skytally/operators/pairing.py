"""Compute statistics over forecast-reading pairs without materializing the pairs.

Each forecast is compared with every reading for its location in the forecast hour. For a location
polled by many producers, that would be a large many-to-many join per hour. Both sides are therefore
pre-aggregated to counts per temperature, whose cardinality is bounded by the column type.
"""

from math import ceil

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.functions.clock import hour_start
from skytally.functions.exact import (
    to_hundredths,
    percentage,
    rounded_ratio,
    sum_hundredths,
    to_wide_decimal,
)
from skytally.operators.lookback import filter_by_matching_dates
from skytally.schemas import LOCATION_KEY

LOCATION_HOUR = (*LOCATION_KEY, "hour")

_LOCATION_HOUR_WINDOW = "PARTITION BY city, state, hour"

# Accuracy metrics for a group of hours, aggregated from `compute_pair_partial_sums` output.
ACCURACY_METRICS = {
    "avg_temp_error_f": rounded_ratio("sum(error_total)", "sum(pairs)"),
    "max_temp_error_f": "max(error_max) / 100",
    "condition_accuracy_pct": percentage("sum(matches)", "sum(pairs)"),
}


def count_forecasts_and_readings(
    forecasts: DataFrame, readings: DataFrame, *by: str
) -> DataFrame:
    """Count `forecasts` and `readings` per location, hour and the `by` columns.

    `by` may include `temp` (the temperature in hundredths) and `summary` (the condition).
    """

    def to_common_schema(
        df: DataFrame, time_col: str, summary_col: str, is_forecast: str
    ) -> DataFrame:
        return df.select(
            *LOCATION_KEY,
            *named(
                hour=hour_start(time_col),
                temp=to_hundredths("temperature_f"),
                summary=summary_col,
                is_forecast=is_forecast,
            ),
        )

    observed = filter_by_matching_dates(readings, forecasts, "forecast_hour")
    return (
        to_common_schema(forecasts, "forecast_hour", "forecast_summary", "true")
        .unionByName(to_common_schema(observed, "recorded_at", "summary", "false"))
        .groupBy(*LOCATION_HOUR, *by)
        .agg(
            *named(
                forecasts="count_if(is_forecast)", readings="count_if(NOT is_forecast)"
            )
        )
    )


def compute_pair_partial_sums(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute partial sums of pair statistics, to be aggregated over complete location-hours.

    When summed, `pairs` is the pair count, `matches` counts pairs with the same condition, and
    `error_total` and `error_squares` are the total absolute and squared temperature errors, with
    temperatures in hundredths. The maximum of `error_max` is the largest absolute error.

    Each temperature is added to the total error once per lower paired value and subtracted once
    per higher paired value, so a single pass in temperature order is enough.
    """
    window_prefix = f"{_LOCATION_HOUR_WINDOW} ORDER BY temp, summary ROWS BETWEEN UNBOUNDED PRECEDING AND"
    preceding_window = f"OVER ({window_prefix} 1 PRECEDING)"
    full_window = f"OVER ({window_prefix} UNBOUNDED FOLLOWING)"
    pair_count = "(forecasts * all_readings + readings * all_forecasts)"
    pairs_below = "(forecasts * lower_readings + readings * lower_forecasts)"
    pairs_above = f"({pair_count} - {pairs_below} - 2 * forecasts * readings)"
    return (
        count_forecasts_and_readings(forecasts, readings, "temp", "summary")
        .select(
            "*",
            *named(
                lower_forecasts=f"nvl(sum(forecasts) {preceding_window}, 0)",
                lower_readings=f"nvl(sum(readings) {preceding_window}, 0)",
                all_forecasts=f"sum(forecasts) {full_window}",
                all_readings=f"sum(readings) {full_window}",
                observed_total=f"sum(readings * temp) {full_window}",
                coldest=f"min(IF(readings > 0, temp, NULL)) {full_window}",
                warmest=f"max(IF(readings > 0, temp, NULL)) {full_window}",
            ),
        )
        .filter("all_forecasts > 0 AND all_readings > 0")
        .select(
            *LOCATION_HOUR,
            *named(
                pairs="forecasts * all_readings",
                matches=f"forecasts * sum(readings) OVER ({_LOCATION_HOUR_WINDOW}, summary)",
                error_total=f"{to_wide_decimal(f'{pairs_below} - {pairs_above}')} * temp",
                error_squares=(
                    f"({to_wide_decimal(pair_count)} * temp - 2 * forecasts * {to_wide_decimal('observed_total')}) * temp"
                ),
                error_max="IF(forecasts > 0, greatest(temp - coldest, warmest - temp), 0)",
            ),
        )
    )


def build_error_histogram(
    forecasts: DataFrame, readings: DataFrame, rank_error: float
) -> DataFrame:
    """Count the `pairs` per state and absolute `error`, in hundredths.

    Within a location and hour, each side is bucketed into 2 / `rank_error` equal-frequency bins,
    and bins are compared instead of rows. Each bin is represented by its highest temperature, which
    shifts the cumulative weight at any point by less than one bin, so the rank error stays below
    `rank_error`. The counts are always exact, and so is each state's maximum `error_max`.
    """
    if not 0 < rank_error <= 1:
        raise ValueError("The rank error must be above 0 and at most 1.")
    num_bins = ceil(2 / rank_error)
    counts = count_forecasts_and_readings(forecasts, readings, "temp")

    def bin_index_sql(side: str) -> str:
        count_below = (
            f"sum({side}) OVER ({_LOCATION_HOUR_WINDOW} ORDER BY temp) - {side}"
        )
        return f"({count_below}) * {num_bins:d} DIV nullif(sum({side}) OVER ({_LOCATION_HOUR_WINDOW}), 0)"

    def collect_bins_sql(side: str) -> str:
        return f"collect_list(IF(side = '{side}', struct(low, high, weight), NULL))"

    return (
        counts.select(
            "*",
            *named(
                forecast_bin=bin_index_sql("forecasts"),
                reading_bin=bin_index_sql("readings"),
            ),
        )
        .selectExpr(
            *LOCATION_HOUR,
            "temp",
            "stack(2, 'forecast', forecast_bin, forecasts, 'reading', reading_bin, readings)"
            " AS (side, bin, weight)",
        )
        .filter("weight > 0")
        .groupBy(*LOCATION_HOUR, "side", "bin")
        .agg(*named(low="min(temp)", high="max(temp)", weight="sum(weight)"))
        .groupBy(*LOCATION_HOUR)
        .agg(
            *named(
                forecast_bins=collect_bins_sql("forecast"),
                reading_bins=collect_bins_sql("reading"),
            )
        )
        .selectExpr("state", "reading_bins", "explode(forecast_bins) AS f")
        .selectExpr("state", "f", "explode(reading_bins) AS r")
        .groupBy("state", *named(error="abs(f.high - r.high)"))
        .agg(
            *named(
                pairs="sum(f.weight * r.weight)",
                error_max="max(greatest(f.high - r.low, r.high - f.low))",
            )
        )
    )


def aggregate_hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Return the `readings` count and temperature `total` (in hundredths) per location and hour."""
    return readings.groupBy(*LOCATION_KEY, *named(hour=hour_start("recorded_at"))).agg(
        *named(readings="count(*)", total=sum_hundredths("temperature_f"))
    )
