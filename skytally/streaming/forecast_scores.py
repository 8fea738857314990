"""Forecast accuracy per state and hour, updated as readings and forecasts arrive."""

from pyspark.sql import DataFrame, SparkSession

from skytally.functions import named
from skytally.functions.clock import hour_start
from skytally.operators.joins import SaltingPlan
from skytally.operators.pairing import ACCURACY_METRICS, compute_pair_partial_sums
from skytally.operators.upsert import ArrivalOrder
from skytally.plans.merging import apply_messages
from skytally.plans.summaries import get_readings_in_periods
from skytally.schemas import DOUBLE, FORECAST, LONG, READING, TEXT, TIME, make_schema
from skytally.session import staged
from skytally.sources.keyed_table import KeyedTable
from skytally.sources.store import WeatherStore
from skytally.streaming.job import TableJob

_STATE_HOUR = ["state", "hour"]

_SCORES_SCHEMA = make_schema(
    state=TEXT, hour=TIME, pair_count=LONG, **dict.fromkeys(ACCURACY_METRICS, DOUBLE)
)


class ForecastScores(TableJob):
    """Merges readings and forecasts, then recomputes scores for the hours where either changed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order: ArrivalOrder = ArrivalOrder.BROKER,
    ):
        super().__init__(f"{folder}/progress")
        self._order = order
        self._store = WeatherStore(spark, folder)
        self._scores = KeyedTable(
            spark, f"{folder}/scores", _SCORES_SCHEMA, _STATE_HOUR, "date(hour)"
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        """Merge one batch of messages and recompute the affected scores."""
        apply_messages(self._store, batch, label, order=self._order)
        readings = self._store.table(READING)
        forecasts = self._store.table(FORECAST)
        changed_keys = _hours(readings.changes(label), "recorded_at").union(
            _hours(forecasts.changes(label), "forecast_hour")
        )
        with staged(changed_keys.distinct()) as distinct_keys:
            candidates = forecasts.on_dates("key_date", distinct_keys, "date(hour)")
            forecasts_with_hour = candidates.select(
                "*", *named(hour=hour_start("forecast_hour"))
            )
            partial_sums = compute_pair_partial_sums(
                SaltingPlan.of(changed_keys, "state").join(
                    forecasts_with_hour,
                    distinct_keys,
                    "city, current_at",
                    "left_semi",
                    "hour",
                ),
                get_readings_in_periods(
                    readings, distinct_keys, changed_keys, hour_start
                ),
            )
            scores = partial_sums.groupBy(*_STATE_HOUR).agg(
                *named(pair_count="sum(pairs)", **ACCURACY_METRICS)
            )
            self._scores.replace(label, distinct_keys, scores)

    def result(self) -> DataFrame:
        """Return the scores for each state and hour that has forecast-reading pairs."""
        return self._scores.rows()


def _hours(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.select("state", *named(hour=hour_start(timestamp_col)))
