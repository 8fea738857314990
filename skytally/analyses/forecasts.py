"""Accuracy metrics for next-hour forecasts.

A *pair* is a forecast joined to a reading from the same location in the predicted clock hour. Two
polls per hour produce four pairs. Counts in these results are pair counts unless documented
otherwise.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import named
from skytally.functions.clock import day_start, hour_start
from skytally.functions.exact import stddev_from_sums, percentage, ratio
from skytally.operators.joins import SaltingPlan
from skytally.operators.lookback import filter_by_matching_dates, filter_recent
from skytally.operators.nearest import find_nearest_readings
from skytally.operators.pairing import (
    ACCURACY_METRICS,
    LOCATION_HOUR,
    build_error_histogram,
    aggregate_hourly_temperatures,
    compute_pair_partial_sums,
    count_forecasts_and_readings,
)
from skytally.operators.quantiles import compute_histogram_quantiles
from skytally.schemas import LOCATION_KEY, MEASURES_SCHEMA

# Minimum number of pairs a location needs to appear in reports.
REPORT_MIN_PAIRS = 3

# Labels for the top- and bottom-ranked locations.
BEST, WORST = "🎯 Best", "❌ Worst"


def forecast_accuracy(
    readings: DataFrame,
    forecasts: DataFrame,
    as_of: datetime,
    days: int = 7,
    min_pairs: int = 1,
) -> DataFrame:
    """Compute rounded temperature error and condition accuracy per location, lowest error first.

    The lookback window filters forecasts by fetch time; they can pair with readings of any age.
    Conditions are compared by label, not by code.
    """
    return (
        compute_pair_partial_sums(filter_recent(forecasts, as_of, days=days), readings)
        .groupBy(*LOCATION_KEY)
        .agg(*named(total_forecasts="sum(pairs)", **ACCURACY_METRICS))
        .filter(f"total_forecasts >= {min_pairs:d}")
        .orderBy("avg_temp_error_f", *LOCATION_KEY)
    )


def forecast_accuracy_by_hour(
    readings: DataFrame, forecasts: DataFrame, as_of: datetime, days: int = 14
) -> DataFrame:
    """Compute the rounded mean and stddev of the temperature error by predicted hour of day."""
    return (
        compute_pair_partial_sums(filter_recent(forecasts, as_of, days=days), readings)
        .groupBy(*named(hour_of_day="hour(hour)"))
        .agg(
            *named(
                forecast_count="sum(pairs)",
                avg_error_f=ACCURACY_METRICS["avg_temp_error_f"],
                error_stddev=stddev_from_sums(
                    "sum(pairs)", "sum(error_total)", "sum(error_squares)", rounded=True
                ),
            )
        )
        .orderBy("hour_of_day")
    )


def forecast_best_worst(
    readings: DataFrame,
    forecasts: DataFrame,
    as_of: datetime,
    days: int = 7,
    k: int = 10,
    min_pairs: int = 5,
) -> DataFrame:
    """Return the `k` best and `k` worst locations, ranked by unrounded mean error.

    If there are few locations, the two lists can overlap.
    """
    errors = (
        compute_pair_partial_sums(filter_recent(forecasts, as_of, days=days), readings)
        .groupBy(*LOCATION_KEY)
        .agg(
            *named(
                error=ratio("sum(error_total)", "sum(pairs)"),
                avg_error_f=ACCURACY_METRICS["avg_temp_error_f"],
                forecast_count="sum(pairs)",
            )
        )
        .filter(f"forecast_count >= {min_pairs:d}")
    )
    best = errors.orderBy("error", *LOCATION_KEY).limit(k)
    worst = errors.orderBy(F.desc("error"), *LOCATION_KEY).limit(k)
    return (
        best.withColumn("performance", F.lit(BEST))
        .unionByName(worst.withColumn("performance", F.lit(WORST)))
        .orderBy("performance", "error", *LOCATION_KEY)
        .drop("error")
    )


def forecast_confusion(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Build the confusion matrix of forecast vs. observed conditions across all locations."""
    counts = count_forecasts_and_readings(forecasts, readings, "summary")

    def collect_label_counts(count_col: str) -> str:
        return f"collect_list(IF({count_col} > 0, struct(summary, {count_col} AS weight), NULL))"

    return (
        counts.groupBy(*LOCATION_HOUR)
        .agg(
            *named(
                predicted=collect_label_counts("forecasts"),
                observed=collect_label_counts("readings"),
            )
        )
        .selectExpr("observed", "inline(predicted) AS (forecast_summary, forecasts)")
        .selectExpr("*", "inline(observed) AS (actual_summary, readings)")
        .groupBy("forecast_summary", "actual_summary")
        .agg(*named(pair_count="sum(forecasts * readings)"))
        .select(
            "*",
            *named(
                of_forecast="sum(pair_count) OVER (PARTITION BY forecast_summary)",
                of_actual="sum(pair_count) OVER (PARTITION BY actual_summary)",
            ),
        )
        .select(
            "forecast_summary",
            "actual_summary",
            "pair_count",
            *named(
                pct_of_forecast=percentage("pair_count", "of_forecast"),
                pct_of_actual=percentage("pair_count", "of_actual"),
            ),
        )
    )


def forecast_error_percentiles(
    readings: DataFrame, forecasts: DataFrame, rank_error: float = 1 / 128
) -> DataFrame:
    """Estimate the median and upper percentiles of the absolute temperature error per state.

    Each estimate's rank error, as a fraction of the pair count, is below `rank_error` for any
    input size. Halving `rank_error` quadruples the cost of the highest-volume hours.
    """
    return compute_histogram_quantiles(
        build_error_histogram(forecasts, readings, rank_error),
        by=["state"],
        value="error / 100",
        weight="pairs",
        percents={"p50": 50, "p90": 90, "p95": 95},
        pair_count="sum(pairs)",
        max_error="max(error_max) / 100",
    )


def forecast_verification(
    readings: DataFrame, forecasts: DataFrame, tolerance_minutes: int = 30
) -> DataFrame:
    """Compute bias, MAE and RMSE per location and measure, counting each forecast once.

    Each forecast is matched to the reading nearest its predicted hour, if one exists within
    `tolerance_minutes`. Error is the forecast value minus the observed value.
    """
    tolerance = f"INTERVAL {tolerance_minutes:d} MINUTES"
    dates_expr = f"sequence(date(forecast_hour - {tolerance}), date(forecast_hour + {tolerance}))"
    observed = filter_by_matching_dates(
        readings, forecasts.selectExpr(f"explode({dates_expr}) AS day"), "day"
    )
    nearest = find_nearest_readings(
        observed, forecasts, "forecast_hour", MEASURES_SCHEMA.names, tolerance_minutes
    )

    def build_error_metrics(measure: str) -> str:
        error_thousandths = f"bigint(({measure} - nearest.{measure}) * 1000)"
        return f"""'{measure}',
            sum({error_thousandths}) / (1000 * count(*)),
            sum(abs({error_thousandths})) / (1000 * count(*)),
            sqrt(avg(pow({error_thousandths}, 2))) / 1000"""

    metric_structs = ", ".join(
        f"struct({build_error_metrics(measure)})" for measure in MEASURES_SCHEMA.names
    )
    return (
        SaltingPlan.of(forecasts, *LOCATION_KEY)
        .join(forecasts, nearest, "current_at", "inner", "forecast_hour")
        .groupBy(*LOCATION_KEY)
        .agg(*named(forecasts="count(*)", scores=f"array({metric_structs})"))
        .selectExpr("*", "inline(scores) AS (measure, bias, mae, rmse)")
        .select(*LOCATION_KEY, "measure", "forecasts", "bias", "mae", "rmse")
    )


def with_observed_mean(
    forecasts: DataFrame,
    readings: DataFrame,
    time_col: str,
    output_col: str,
    salting_plan: SaltingPlan | None = None,
) -> DataFrame:
    """Add `output_col`, the mean observed temperature in the clock hour of `time_col`, or null.

    Pass `salting_plan` to reuse a precomputed plan for salting skewed location keys.
    """
    salting_plan = salting_plan or SaltingPlan.of(forecasts, *LOCATION_KEY)
    hourly_means = aggregate_hourly_temperatures(readings).select(
        *LOCATION_HOUR, *named(**{output_col: ratio("total", "readings")})
    )
    forecasts_with_hour = forecasts.select("*", *named(hour=hour_start(time_col)))
    return salting_plan.join(
        forecasts_with_hour, hourly_means, "*", "left", "hour"
    ).drop("hour")


def forecast_skill(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compare forecast MAE with a persistence (no-change) baseline per state and day.

    Both errors are measured against the mean temperature of the predicted hour, once per forecast.
    An `error_ratio` below 1 means the forecasts outperform the baseline.
    """
    timestamps = forecasts.selectExpr(
        "explode(array(current_at, forecast_hour)) AS time"
    )
    observed = filter_by_matching_dates(readings, timestamps, "time")
    # Pre-aggregate before joining: forecasts with the same hours and temperature have equal errors.
    hour_cols = named(
        predicted_hour=hour_start("forecast_hour"), base_hour=hour_start("current_at")
    )
    weighted_forecasts = forecasts.groupBy(
        *LOCATION_KEY, *hour_cols, "temperature_f"
    ).agg(*named(weight="count(*)"))
    salting_plan = SaltingPlan.of(forecasts, *LOCATION_KEY)
    with_actuals = with_observed_mean(
        weighted_forecasts, observed, "predicted_hour", "actual", salting_plan
    )
    return (
        with_observed_mean(
            with_actuals, observed, "base_hour", "baseline", salting_plan
        )
        .filter("actual IS NOT NULL AND baseline IS NOT NULL")
        .groupBy("state", *named(day=day_start("predicted_hour")))
        .agg(
            *named(
                forecasts="sum(weight)",
                forecast_mae="sum(weight * abs(double(temperature_f) - actual)) / sum(weight)",
                baseline_mae="sum(weight * abs(baseline - actual)) / sum(weight)",
            )
        )
        .select("*", *named(error_ratio="try_divide(forecast_mae, baseline_mae)"))
    )
