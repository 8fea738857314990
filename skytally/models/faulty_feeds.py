"""Anomaly detection for feeds that look stuck, zero-filled or incorrectly geocoded.

Five symptom metrics are computed per location from its history, its forecasts and the other towns
in its state. Each metric's baseline is its median and upper quartile across all locations, which
makes it robust to the faulty ones.
"""

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.functions.clock import hour_start
from skytally.functions.exact import mean
from skytally.functions.sphere import great_circle_km
from skytally.operators.joins import SaltingPlan
from skytally.operators.pairing import LOCATION_HOUR
from skytally.operators.quantiles import compute_histogram_quantiles
from skytally.schemas import LOCATION_KEY
from skytally.session import materialize

# Maps each symptom to its fault label and the minimum spread used for scoring. Causes are listed
# before their effects: a zero-filled feed is also stuck, and a stuck feed deviates from forecasts.
_SYMPTOMS = {
    "zero_share": ("zero_filled", 0.02),
    "stuck_share": ("stuck", 0.03),
    "km_from_state": ("misplaced", 150.0),
    "forecast_gap": ("off_forecast", 1.5),
    "neighbour_gap": ("off_neighbours", 3.0),
}

# Pseudocount of normal hours, added to smooth the metrics of locations with a short history.
_PRIOR_HOURS = 3

# Minimum number of towns for a state's median to be meaningful.
_MIN_TOWNS = 3


def faulty_feed_scores(
    readings_df: DataFrame,
    forecasts_df: DataFrame,
    coordinates_df: DataFrame,
    threshold: float = 4.0,
) -> DataFrame:
    """Return the symptoms, anomaly `score` and `suspected_fault` for each location with readings.

    Symptoms are null when there is no data to compare against:

    - `stuck_share`: fraction of hours that only repeat the previous observed hour's temperature.
    - `zero_share`: fraction of readings with a pressure or humidity of 0, or with a temperature of
      exactly 0 when the forecast for that location and hour was far from 0.
    - `forecast_gap`: mean absolute difference in °F between hourly readings and forecasts.
    - `neighbour_gap`: mean absolute difference in °F between hourly readings and the state median.
    - `km_from_state`: distance from the town's geocoded position to the median position of its
      state's towns, if it was geocoded to another state; otherwise 0.

    The score is the largest excess of any symptom over its median, divided by its spread (upper
    quartile minus median, subject to a minimum). Scores above `threshold` are flagged as faults.

    Args:
        readings_df: The stored readings.
        forecasts_df: The stored forecasts.
        coordinates_df: The result of `skytally.ingest.locations.latest_coordinates`.
        threshold: The highest score still considered normal.
    """
    towns_df = materialize(coordinates_df)
    salting_plan = SaltingPlan.of(towns_df, "state")
    feed_symptoms_df = _feed_symptoms(readings_df, forecasts_df, salting_plan)
    symptoms_df = materialize(
        feed_symptoms_df.join(
            _distance_from_state_centre(towns_df, salting_plan), [*LOCATION_KEY], "left"
        )
    )
    baselines = symptoms_df.selectExpr(
        *[
            f"nvl(percentile_approx({name}, array(0.5, 0.75)), array(0D, 0D))"
            for name in _SYMPTOMS
        ]
    ).first()
    score_exprs = {
        fault: f"({name} - {median!r}D) / {max(p75 - median, min_spread)!r}D"
        for (name, (fault, min_spread)), (median, p75) in zip(
            _SYMPTOMS.items(), baselines
        )
    }
    when_clauses = " ".join(
        f"WHEN {score} > {float(threshold)}D THEN '{fault}'"
        for fault, score in score_exprs.items()
    )
    max_score = f"greatest(0D, {', '.join(score_exprs.values())})"
    return symptoms_df.select(
        "*", *named(score=max_score, suspected_fault=f"CASE {when_clauses} END")
    )


def _feed_symptoms(
    readings_df: DataFrame, forecasts_df: DataFrame, salting_plan: SaltingPlan
) -> DataFrame:
    is_invalid = "pressure_hpa = 0 OR humidity = 0"
    observed_df = readings_df.groupBy(
        *LOCATION_KEY, *named(hour=hour_start("recorded_at"))
    ).agg(
        *named(
            readings="count(*)",
            temp=mean("temperature_f"),
            steady="min(temperature_f) = max(temperature_f)",
            impossible=f"count_if({is_invalid})",
            at_zero=f"count_if(temperature_f = 0 AND NOT ({is_invalid}))",
        )
    )
    predicted_df = forecasts_df.groupBy(
        *LOCATION_KEY, *named(hour=hour_start("forecast_hour"))
    ).agg(*named(predicted=mean("temperature_f")))
    is_stuck = (
        "steady AND temp = lag(temp) OVER (PARTITION BY city, state ORDER BY hour)"
    )
    zero_count = "impossible + IF(abs(predicted) > 15, at_zero, 0)"
    state_medians_df = _median_across_towns(
        observed_df, ["state", "hour"], "temp", "usual"
    )

    def build_smoothed_mae_expr(reference_col: str) -> str:
        return f"sum(abs(temp - {reference_col})) / (count({reference_col}) + {_PRIOR_HOURS})"

    hourly_df = observed_df.join(predicted_df, list(LOCATION_HOUR), "left")
    return (
        salting_plan.join(hourly_df, state_medians_df, "city", "left", "hour")
        .select("*", *named(repeats=is_stuck))
        .groupBy(*LOCATION_KEY)
        .agg(
            *named(
                readings="sum(readings)",
                stuck_share=f"count_if(repeats) / (count(*) + {_PRIOR_HOURS})",
                zero_share=f"sum({zero_count}) / (sum(readings) + {_PRIOR_HOURS})",
                forecast_gap=build_smoothed_mae_expr("predicted"),
                neighbour_gap=build_smoothed_mae_expr("usual"),
            )
        )
    )


def _distance_from_state_centre(
    towns_df: DataFrame, salting_plan: SaltingPlan
) -> DataFrame:
    state_centres_df = _median_across_towns(towns_df, ["state"], "lat", "mid_lat").join(
        _median_across_towns(towns_df, ["state"], "lon", "mid_lon"), "state"
    )
    distance = great_circle_km("lat", "lon", "mid_lat", "mid_lon")
    return salting_plan.join(towns_df, state_centres_df, "city", "left").select(
        *LOCATION_KEY,
        *named(km_from_state=f"IF(upper(found_in) = upper(state), 0D, {distance})"),
    )


def _median_across_towns(
    df: DataFrame, group_cols: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of `value_col` to one decimal place for each group with enough towns."""
    histogram_df = df.groupBy(
        *group_cols, *named(level=f"rint({value_col} * 10) / 10")
    ).count()
    medians_df = compute_histogram_quantiles(
        histogram_df, group_cols, "level", "count", {output_col: 50}, towns="sum(count)"
    )
    return medians_df.filter(f"towns >= {_MIN_TOWNS}").drop("towns")
