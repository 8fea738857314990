"""Correlations between weather measures, and statistics by condition."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import named
from skytally.functions.exact import (
    sample_stddev,
    highest,
    to_hundredths,
    lowest,
    rounded_mean,
    scaled_covariance,
    sum_of_products,
)
from skytally.operators.lookback import filter_recent
from skytally.schemas import LOCATION_KEY


def temp_humidity_correlation(
    readings: DataFrame, as_of: datetime, days: int = 30, min_samples: int = 20
) -> DataFrame:
    """Compute the Pearson correlation of temperature and humidity per location, to three decimals.

    The correlation is null if either measure has zero variance. Nulls sort first, because a
    constant feed is worth investigating; other rows follow by descending absolute correlation.
    """

    def scaled_cov_expr(x: str, y: str) -> str:
        return f"double({scaled_covariance('count(*)', f'sum({x})', f'sum({y})', sum_of_products(x, y))})"

    temp = to_hundredths("temperature_f")
    humidity = "bigint(humidity)"
    denominator = (
        f"sqrt({scaled_cov_expr(temp, temp)} * {scaled_cov_expr(humidity, humidity)})"
    )
    return (
        filter_recent(readings, as_of, days=days)
        .groupBy(*LOCATION_KEY)
        .agg(
            *named(
                correlation=f"try_divide({scaled_cov_expr(temp, humidity)}, {denominator})",
                sample_size="count(*)",
            )
        )
        .filter(f"sample_size >= {min_samples:d}")
        .orderBy(F.abs("correlation").desc_nulls_first(), *LOCATION_KEY)
        .selectExpr(
            *LOCATION_KEY,
            "round(correlation, 3) AS temp_humidity_correlation",
            "sample_size",
        )
    )


def pressure_by_condition(
    readings: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Compute rounded surface pressure statistics per condition across all locations."""
    return (
        filter_recent(readings, as_of, days=days)
        .groupBy("summary")
        .agg(
            *named(
                occurrences="count(*)",
                avg_pressure=rounded_mean("pressure_hpa"),
                pressure_stddev=sample_stddev("pressure_hpa", rounded=True),
                min_pressure=lowest("pressure_hpa"),
                max_pressure=highest("pressure_hpa"),
            )
        )
        .orderBy(F.desc("avg_pressure"), "summary")
    )
