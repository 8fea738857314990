"""Regional statistics over 24-hour windows that slide hourly, updated as readings change."""

from pyspark.sql import DataFrame, SparkSession

from skytally.functions import named
from skytally.functions.clock import hour_start
from skytally.functions.exact import highest, lowest, rounded_ratio, sum_hundredths
from skytally.schemas import DOUBLE, LONG, TEXT, TIME, make_schema
from skytally.session import staged
from skytally.sources.keyed_table import KeyedTable
from skytally.streaming.follower import IncrementalReadingsJob

WINDOW_HOURS = 24

_WINDOW_KEY = ["region", "window_start"]

_HOURLY_AGGREGATES = {
    "readings": "count(*)",
    "temp_total": sum_hundredths("temperature_f"),
    "max_temp": highest("temperature_f"),
    "min_temp": lowest("temperature_f"),
    "humidity_total": sum_hundredths("humidity"),
    "wind_total": sum_hundredths("wind_speed_mph"),
}

_WINDOW_AGGREGATES = {
    "avg_temp": rounded_ratio("sum(temp_total)", "sum(readings)"),
    "max_temp": "max(max_temp)",
    "min_temp": "min(min_temp)",
    "avg_humidity": rounded_ratio("sum(humidity_total)", "sum(readings)"),
    "avg_wind_speed": rounded_ratio("sum(wind_total)", "sum(readings)"),
}

_WINDOWS_SCHEMA = make_schema(
    make_schema(region=TEXT, window_start=TIME, window_end=TIME, readings=LONG),
    **dict.fromkeys(_WINDOW_AGGREGATES, DOUBLE),
)


class RegionalWindows(IncrementalReadingsJob):
    """Recomputes the sliding windows that a reading entered or left.

    Readings are pre-aggregated by state and hour before any join, so only the hourly aggregates are
    exploded into 24 windows each.
    """

    def __init__(self, spark: SparkSession, folder: str, regions: DataFrame):
        super().__init__(
            spark, folder, "state", "temperature_f", "humidity", "wind_speed_mph"
        )
        self._regions = regions
        self.table = KeyedTable(
            spark,
            f"{folder}/windows",
            _WINDOWS_SCHEMA,
            _WINDOW_KEY,
            "date(window_start)",
        )

    def follow(self, readings: KeyedTable, changes: DataFrame, label: str) -> None:
        """Read the dates covered by the affected windows and replace those windows."""
        with staged(
            self._by_window(changes).select(*_WINDOW_KEY).distinct()
        ) as affected_windows:
            last_hour = f"window_start + INTERVAL {WINDOW_HOURS - 1} HOURS"
            window_bounds = affected_windows.selectExpr(
                f"explode(array(window_start, {last_hour})) AS time"
            )
            updated_windows = (
                self._by_window(
                    readings.on_dates("recorded_date", window_bounds, "date(time)")
                )
                .groupBy(*_WINDOW_KEY)
                .agg(*named(readings="sum(readings)", **_WINDOW_AGGREGATES))
                .join(affected_windows, _WINDOW_KEY, "left_semi")
                .selectExpr(
                    "*", f"window_start + INTERVAL {WINDOW_HOURS} HOURS AS window_end"
                )
            )
            self.table.replace(label, affected_windows, updated_windows)

    def result(self) -> DataFrame:
        """Return rounded statistics per region and non-empty window, including incomplete windows."""
        return self.table.rows()

    def _by_window(self, readings: DataFrame) -> DataFrame:
        """Aggregate by state and hour, then explode each hour into every window that contains it."""
        return (
            readings.groupBy("state", *named(hour=hour_start("recorded_at")))
            .agg(*named(**_HOURLY_AGGREGATES))
            .join(self._regions, "state")
            .selectExpr("*", f"explode(sequence(0, {WINDOW_HOURS - 1})) AS age")
            .selectExpr("*", "hour - make_dt_interval(0, age) AS window_start")
        )
