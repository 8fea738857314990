"""Rapid temperature changes per location and day, updated when readings arrive out of order or are corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.analyses.timeseries import CHANGE_RATE, with_change_rate
from skytally.functions import named
from skytally.functions.clock import day_start
from skytally.functions.exact import ratio, rounded_ratio
from skytally.plans.summaries import get_readings_in_periods
from skytally.schemas import (
    DOUBLE,
    LOCATION_KEY,
    LONG,
    MEASURES_SCHEMA,
    TEXT,
    TIME,
    make_schema,
)
from skytally.session import staged
from skytally.sources.keyed_table import KeyedTable
from skytally.streaming.follower import IncrementalReadingsJob

_LOCATION_DAY = [*LOCATION_KEY, "day"]

_ROUNDED_ABS_RATE = f"abs({rounded_ratio(*CHANGE_RATE)})"

_POINT_SCHEMA = make_schema(
    recorded_at=TIME,
    event_id=TEXT,
    temperature_f=MEASURES_SCHEMA["temperature_f"].dataType,
)
_CHANGE_STATS_SCHEMA = make_schema(rises=LONG, falls=LONG, fastest_rate=DOUBLE)

# `within` aggregates intraday changes; the daily totals add the change from the last reading before that day.
_DAILY_PARTIALS_SCHEMA = make_schema(
    city=TEXT,
    state=TEXT,
    day=TIME,
    opening=_POINT_SCHEMA,
    closing=_POINT_SCHEMA,
    within=_CHANGE_STATS_SCHEMA,
)
_DAILY_CHANGES_SCHEMA = make_schema(
    _DAILY_PARTIALS_SCHEMA, _CHANGE_STATS_SCHEMA, previous=_POINT_SCHEMA
)

# Each location has an empty sentinel row on this day, so that its latest day also has a successor.
_MAX_TIMESTAMP = "TIMESTAMP_NTZ '+10000-01-01'"


class RapidChanges(IncrementalReadingsJob):
    """Counts rises and falls of at least `min_rate` °F per hour between consecutive readings.

    A reading affects its own day and the first change of the next day with readings. Each daily row
    stores the last reading before that day as `previous`, so a batch needs only the affected days
    and their immediate successors. Earlier history is never read, however long the gap.
    """

    def __init__(self, spark: SparkSession, folder: str, min_rate: float = 2.0):
        super().__init__(spark, folder, *LOCATION_KEY, "temperature_f")
        self._rise = f"rate >= {float(min_rate)}D"
        self._fall = f"-rate >= {float(min_rate)}D"
        self.table = KeyedTable(
            spark, f"{folder}/days", _DAILY_CHANGES_SCHEMA, _LOCATION_DAY, "date(day)"
        )

    def follow(self, readings: KeyedTable, changes: DataFrame, label: str) -> None:
        """Re-aggregate the affected days and link them to the adjacent days."""
        with staged(_get_distinct_location_days(changes)) as affected_days:
            full_day_readings = get_readings_in_periods(
                readings, affected_days, changes, day_start
            )
            with staged(
                full_day_readings.select(*LOCATION_KEY, *_POINT_SCHEMA.names)
            ) as affected_readings:
                self._revise(affected_readings, affected_days, label)

    def start_from(self, readings: KeyedTable, label: str) -> None:
        """Backfill every day. This uses all readings, so there is no need to filter and stage them."""
        history = readings.read()
        with staged(_get_distinct_location_days(history)) as affected_days:
            self._revise(history, affected_days, label)

    def result(self) -> DataFrame:
        """Return `rises`, `falls` and the rounded `fastest_rate` for days with a rapid change."""
        return (
            self.table.rows()
            .filter("rises + falls > 0")
            .select(*_LOCATION_DAY, *_CHANGE_STATS_SCHEMA.names)
        )

    def _revise(
        self, affected_readings: DataFrame, affected_days: DataFrame, label: str
    ) -> None:
        """Recompute `affected_days` from all their readings and commit them with their successors."""
        with staged(self._on_or_next_after(affected_days)) as stored_days:
            updated_days = self._link(
                self._summarise(affected_readings), stored_days, affected_days
            )
            self.table.commit(label, updated_days, stored_days)

    def _on_or_next_after(self, affected_days: DataFrame) -> DataFrame:
        """Return the stored rows for the affected days and their immediate successors."""
        lookup_keys = affected_days.selectExpr(
            "city AS of_city", "state AS of_state", "day AS touched"
        )
        on_or_after_previous = (
            f"previous IS NULL OR touched >= {day_start('previous.recorded_at')}"
        )
        join_condition = F.expr(
            f"city = of_city AND state = of_state AND touched <= day AND ({on_or_after_previous})"
        )
        return self.table.since(affected_days, "date(day)").join(
            lookup_keys, join_condition, "left_semi"
        )

    def _summarise(self, readings: DataFrame) -> DataFrame:
        """Aggregate full days of readings into `_DAILY_PARTIALS_SCHEMA` rows."""
        point = f"struct({', '.join(_POINT_SCHEMA.names)})"
        same_day_filter = "FILTER (WHERE previous_recorded_at >= day)"
        intraday_stats = f"""named_struct(
            'rises', count_if({self._rise}) {same_day_filter},
            'falls', count_if({self._fall}) {same_day_filter},
            'fastest_rate', max({_ROUNDED_ABS_RATE}) {same_day_filter})"""
        return (
            _with_day(with_change_rate(readings))
            .groupBy(*_LOCATION_DAY)
            .agg(
                *named(
                    opening=f"min({point})",
                    closing=f"max({point})",
                    within=intraday_stats,
                )
            )
        )

    def _link(
        self,
        recomputed_days: DataFrame,
        stored_days: DataFrame,
        affected_days: DataFrame,
    ) -> DataFrame:
        """Return the recomputed days and their successors, adding the change from each `previous` reading."""
        new_locations = (
            affected_days.select(*LOCATION_KEY)
            .distinct()
            .join(stored_days, list(LOCATION_KEY), "left_anti")
        )
        predecessors = stored_days.filter("previous IS NOT NULL").select(
            *LOCATION_KEY,
            *named(
                day=day_start("previous.recorded_at"),
                closing="previous",
                lead_in="true",
            ),
        )
        adjacent_days = (
            stored_days.select(*_DAILY_PARTIALS_SCHEMA.names)
            .unionByName(predecessors, allowMissingColumns=True)
            .join(affected_days, _LOCATION_DAY, "left_anti")
            .unionByName(
                new_locations.select("*", *named(day=_MAX_TIMESTAMP)),
                allowMissingColumns=True,
            )
        )
        previous = "lag(closing) OVER (PARTITION BY city, state ORDER BY day, lead_in)"
        return (
            recomputed_days.unionByName(adjacent_days, allowMissingColumns=True)
            .select("*", *named(previous=previous))
            .filter("lead_in IS NULL")
            .select(
                "*",
                "opening.*",
                *named(
                    previous_recorded_at="previous.recorded_at",
                    previous_temperature_f="previous.temperature_f",
                ),
            )
            .select("*", *named(rate=ratio(*CHANGE_RATE)))
            .select(
                *_DAILY_PARTIALS_SCHEMA.names,
                "previous",
                *named(
                    rises=f"within.rises + IF({self._rise}, 1, 0)",
                    falls=f"within.falls + IF({self._fall}, 1, 0)",
                    fastest_rate=f"greatest(within.fastest_rate, {_ROUNDED_ABS_RATE})",
                ),
            )
        )


def _with_day(readings: DataFrame) -> DataFrame:
    return readings.select("*", *named(day=day_start("recorded_at")))


def _get_distinct_location_days(readings: DataFrame) -> DataFrame:
    return _with_day(readings).select(*_LOCATION_DAY).distinct()
