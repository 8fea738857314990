"""Shared inputs for the reporting jobs."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame

from skytally import lookups
from skytally.analyses.forecasts import REPORT_MIN_PAIRS, forecast_accuracy
from skytally.schemas import FORECAST, READING
from skytally.session import materialize, create_local_df
from skytally.sources.database import Database

# Lookback window per analysis, in days before `as_of`. Unlisted analyses read the full history.
_READING_LOOKBACK_DAYS = {
    **dict.fromkeys(["hourly_trends", "temperature_extremes"], 1),
    **dict.fromkeys(["state_summary", "regional_stats"], 1),
    "temperature_change_rates": 2,
    "wind_analysis": 7,
    "weekly_comparison": 14,
    **dict.fromkeys(["daily_trends", "moving_average", "extreme_events"], 30),
    **dict.fromkeys(["condition_distribution", "condition_transitions"], 30),
    **dict.fromkeys(["precipitation_patterns", "pressure_by_condition"], 30),
    "temp_humidity_correlation": 30,
    "monthly_comparison": 184,
}
_FORECAST_LOOKBACK_DAYS = {
    **dict.fromkeys(["forecast_accuracy", "forecast_best_worst"], 7),
    "forecast_accuracy_by_hour": 14,
}

# The analyses with the longest lookback windows in the export and report jobs.
REPORTED_ANALYSES = ("condition_distribution", "forecast_accuracy")


@dataclass(frozen=True)
class ReportInputs:
    """A snapshot of the stored tables and an `as_of` time, shared by all outputs of a job."""

    readings: DataFrame
    forecasts: DataFrame
    regions: DataFrame
    as_of: datetime

    @classmethod
    def from_database(
        cls,
        database: Database,
        as_of: datetime,
        analyses: Collection[str] | None = None,
    ) -> Self:
        """Snapshot only the tables and date ranges needed by `analyses` (default: all analyses)."""
        names = analyses or [*_FORECAST_LOOKBACK_DAYS, "system_health"]

        def get_start_dates(lookback: dict[str, int]) -> list[date]:
            return [
                as_of.date() - timedelta(lookback[name])
                for name in names
                if name in lookback
            ]

        reading_starts = get_start_dates(_READING_LOOKBACK_DAYS)
        forecast_starts = get_start_dates(_FORECAST_LOOKBACK_DAYS)
        if len(reading_starts) + len(forecast_starts) < len(names):
            reading_starts.append(date.min)
        forecasts = create_local_df(database.spark, [], FORECAST.schema)
        if forecast_starts:
            forecasts = materialize(database.read(FORECAST, since=min(forecast_starts)))
            # Forecasts join to readings on the forecast hour, which may predate the lookback window.
            reading_starts.append(
                forecasts.selectExpr("min(date(forecast_hour))").first()[0] or date.max
            )
        readings = materialize(database.read(READING, since=min(reading_starts)))
        return cls(readings, forecasts, lookups.state_regions(database.spark), as_of)

    def accuracy(self) -> DataFrame:
        """Return forecast accuracy for locations with enough forecast-reading pairs to report."""
        return forecast_accuracy(
            self.readings, self.forecasts, self.as_of, min_pairs=REPORT_MIN_PAIRS
        )
