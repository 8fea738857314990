"""Summary tables of readings, refreshed incrementally for late data and corrections.

A correction can move a reading between periods, and aggregates such as max are not invertible.
Each period in which a merge removed or added a reading is therefore recomputed from the readings
table. Other periods are left unchanged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.functions.clock import day_start
from skytally.functions.exact import highest, lowest, ratio, sum_hundredths
from skytally.operators.joins import SaltingPlan
from skytally.schemas import (
    DOUBLE,
    LOCATION_KEY,
    LONG,
    READING,
    TEXT,
    TIME,
    make_schema,
)
from skytally.session import staged
from skytally.sources.keyed_table import KeyedTable
from skytally.sources.store import WeatherStore


def get_readings_in_periods(
    readings: KeyedTable,
    periods: DataFrame,
    changes: DataFrame,
    period_start: Callable[[str], str],
) -> DataFrame:
    """Return the stored readings that fall in `periods`, with the period column added.

    `periods` has grouping columns, such as the location key, followed by the period start as its
    last column. Hot keys in `changes` are salted to reduce join skew.
    """
    *key_cols, period_col = periods.columns
    candidates = readings.on_dates("recorded_date", periods, f"date({period_col})")
    with_period = candidates.select(
        "*", *named(**{period_col: period_start("recorded_at")})
    )
    return SaltingPlan.of(changes, *key_cols).join(
        with_period, periods, "event_id", "left_semi", period_col
    )


def refresh_summary(
    summary: KeyedTable,
    readings: KeyedTable,
    label: str,
    period_start: Callable[[str], str],
    summarise: Callable[[DataFrame], DataFrame],
) -> None:
    """Refresh a summary keyed by location and period from one change set of readings."""
    period_cols = named(**{summary.key[-1]: period_start("recorded_at")})
    changes = readings.changes(label)
    with staged(
        changes.select(*LOCATION_KEY, *period_cols).distinct()
    ) as affected_keys:
        affected_readings = get_readings_in_periods(
            readings, affected_keys, changes, period_start
        )
        summary.replace(label, affected_keys, summarise(affected_readings))


class DailySummary:
    """Temperature aggregates per location and day, persisted alongside the store's tables."""

    _SCHEMA = make_schema(
        city=TEXT,
        state=TEXT,
        day=TIME,
        readings=LONG,
        total=LONG,
        max_temp=DOUBLE,
        min_temp=DOUBLE,
    )

    def __init__(self, store: WeatherStore):
        self._readings = store.table(READING)
        path = f"{store.path}/daily_summary"
        self.table = KeyedTable(
            store.spark, path, self._SCHEMA, [*LOCATION_KEY, "day"], "date(day)"
        )

    @staticmethod
    def summarise(readings: DataFrame) -> DataFrame:
        """Aggregate readings by location and day; `total` is in hundredths of a degree."""
        return readings.groupBy(
            *LOCATION_KEY, *named(day=day_start("recorded_at"))
        ).agg(
            *named(
                readings="count(*)",
                total=sum_hundredths("temperature_f"),
                max_temp=highest("temperature_f"),
                min_temp=lowest("temperature_f"),
            )
        )

    def rebuild(self) -> None:
        """Rebuild the summary from all stored readings."""
        self.table.write_snapshot(self.summarise(self._readings.read()))

    def refresh(self, label: str) -> DataFrame:
        """Refresh from the change set `label` and return the days whose aggregates changed."""
        refresh_summary(self.table, self._readings, label, day_start, self.summarise)
        metrics_expr = "struct(readings, total, max_temp, min_temp)"
        return (
            self.table.changes(label)
            .groupBy(*self.table.key)
            .agg(
                *named(
                    old=f"max({metrics_expr}) FILTER (WHERE retired)",
                    new=f"max({metrics_expr}) FILTER (WHERE NOT retired)",
                )
            )
            .filter("old IS DISTINCT FROM new")
            .select(
                *self.table.key,
                *named(
                    change="""CASE WHEN old IS NULL THEN 'added'
                                   WHEN new IS NULL THEN 'removed' ELSE 'changed' END""",
                    readings_before="nvl(old.readings, 0)",
                    readings="nvl(new.readings, 0)",
                    avg_temp=ratio("new.total", "new.readings"),
                    max_temp="new.max_temp",
                    min_temp="new.min_temp",
                ),
            )
        )
