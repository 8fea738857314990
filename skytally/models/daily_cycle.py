"""Single-harmonic regression of each location's daily temperature cycle."""

from datetime import datetime

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.operators.lookback import filter_recent
from skytally.schemas import LOCATION_KEY


def daily_cycle_model(
    readings_df: DataFrame, as_of: datetime, days: int = 30, min_hours: int = 12
) -> DataFrame:
    """Fit `level + cos_coef * cos(a) + sin_coef * sin(a)`, where `a` is the hour of day in radians.

    Locations whose readings cover fewer than `min_hours` distinct hours of the day are excluded; a
    fit requires at least three. Least squares needs only means and covariances, so all locations
    are fitted in a single aggregation. Results are rounded to three decimal places.
    """
    # c, s and t are the cosine, sine and temperature; two-letter columns are their covariances.
    angle = "2 * pi() * hour(recorded_at) / 24"
    determinant = "(cc * ss - cs * cs)"
    fit_exprs = {
        "level": "t - cos_coef * c - sin_coef * s",
        "cos_coef": "cos_coef",
        "sin_coef": "sin_coef",
        "rmse": "sqrt(greatest(tt - cos_coef * ct - sin_coef * st, 0))",
    }
    rounded_exprs = [f"round({expr}, 3) AS {name}" for name, expr in fit_exprs.items()]
    return (
        filter_recent(readings_df, as_of, days=days)
        .select(
            *LOCATION_KEY,
            *named(c=f"cos({angle})", s=f"sin({angle})", t="double(temperature_f)"),
            *named(hour_bit="shiftleft(1, hour(recorded_at))"),
        )
        .groupBy(*LOCATION_KEY)
        .agg(
            *named(readings="count(*)", hours="bit_count(bit_or(hour_bit))"),
            *named(c="avg(c)", s="avg(s)", t="avg(t)"),
            *named(cc="var_pop(c)", ss="var_pop(s)", tt="var_pop(t)"),
            *named(cs="covar_pop(c, s)", ct="covar_pop(c, t)", st="covar_pop(s, t)"),
        )
        .filter(f"hours >= {max(min_hours, 3):d}")
        .select(
            "*",
            *named(
                cos_coef=f"(ct * ss - st * cs) / {determinant}",
                sin_coef=f"(st * cc - ct * cs) / {determinant}",
            ),
        )
        .selectExpr(*LOCATION_KEY, "readings", *rounded_exprs)
    )
