"""Estimate and correct systematic bias in temperature forecasts."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.analyses.forecasts import with_observed_mean
from skytally.functions import named
from skytally.functions.clock import time_literal
from skytally.operators.joins import join_by_location
from skytally.operators.lookback import filter_by_matching_dates
from skytally.operators.quantiles import compute_histogram_quantiles
from skytally.schemas import LOCATION_KEY
from skytally.session import materialize

# Clip errors to within this many degrees F of the location's median to limit outlier influence.
_ERROR_CLIP_LIMIT = 4

# Shrink each hour-of-day effect towards zero with a pseudocount of this many forecasts.
_HOUR_PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class BiasModel:
    """Additive model of forecast error: a per-location bias plus an hour-of-day effect.

    Attributes:
        by_location: `location_bias` per location.
        by_hour: `hour_bias` per `hour_of_day`; at most 24 rows.
    """

    by_location: DataFrame
    by_hour: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the model on forecasts that have a `forecast_temp` and an `actual_temp`."""
        error = "round(forecast_temp - actual_temp, 2)"
        histogram = (
            examples.groupBy(
                *LOCATION_KEY, *named(hour_of_day="hour(forecast_hour)", error=error)
            )
            .agg(*named(weight="count(*)"))
            .repartition(*LOCATION_KEY)
        )
        medians = compute_histogram_quantiles(
            histogram, LOCATION_KEY, "error", "weight", {"median": 50}
        )
        residual = _clip_error("error - median")
        residual_sums = materialize(
            histogram.join(medians, list(LOCATION_KEY))
            .groupBy(*LOCATION_KEY, "median", "hour_of_day")
            .agg(*named(residuals=f"sum(weight * {residual})", weight="sum(weight)"))
        )
        by_hour = residual_sums.groupBy("hour_of_day").agg(
            *named(hour_bias=f"sum(residuals) / (sum(weight) + {_HOUR_PRIOR_WEIGHT})")
        )
        by_location = (
            residual_sums.join(F.broadcast(by_hour), "hour_of_day")
            .groupBy(*LOCATION_KEY)
            .agg(
                *named(
                    location_bias="max(median) + sum(residuals - weight * hour_bias) / sum(weight)"
                )
            )
        )
        return cls(by_location, by_hour)

    def correct(self, forecasts: DataFrame) -> DataFrame:
        """Add `corrected_temp`. Unseen locations fall back to the mean clipped location bias."""
        salt_columns = ["forecast_hour", "forecast_temp"]
        mean_bias = self.by_location.selectExpr(
            f"avg({_clip_error('location_bias')})"
        ).scalar()
        bias = F.coalesce("location_bias", mean_bias, F.lit(0)) + F.expr(
            "nvl(hour_bias, 0)"
        )
        return (
            join_by_location(forecasts, self.by_location, salt_columns, "left")
            .join(
                F.broadcast(self.by_hour),
                F.expr("hour(forecast_hour) = hour_of_day"),
                "left",
            )
            .select(
                *forecasts.columns,
                (F.col("forecast_temp") - bias).alias("corrected_temp"),
            )
        )


def forecast_bias_correction(
    readings: DataFrame,
    forecasts: DataFrame,
    split_time: datetime,
    *passthrough_columns: str,
) -> DataFrame:
    """Train on the forecasts for hours before `split_time` and correct those at or after it.

    `actual_temp` is the mean observed temperature in the forecast hour, or null. The
    `passthrough_columns` of `forecasts` come first in the result.
    """
    predicted = forecasts.selectExpr(
        *passthrough_columns,
        *LOCATION_KEY,
        "forecast_hour",
        "double(temperature_f) AS forecast_temp",
    )
    observed = filter_by_matching_dates(readings, forecasts, "forecast_hour")
    examples = materialize(
        with_observed_mean(predicted, observed, "forecast_hour", "actual_temp")
    )
    before_split = f"forecast_hour < {time_literal(split_time)}"
    model = BiasModel.fit(
        examples.filter(f"{before_split} AND actual_temp IS NOT NULL")
    )
    return model.correct(examples.filter(f"NOT {before_split}"))


def correction_errors(corrected: DataFrame) -> DataFrame:
    """Return one row with the held-out mean absolute error before and after correction."""
    return corrected.select(
        *named(
            forecasts="count(actual_temp)",
            mae_before="avg(abs(forecast_temp - actual_temp))",
            mae_after="avg(abs(corrected_temp - actual_temp))",
        )
    )


def _clip_error(error: str) -> str:
    return f"greatest(-{_ERROR_CLIP_LIMIT}, least({_ERROR_CLIP_LIMIT}, {error}))"
