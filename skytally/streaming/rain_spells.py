"""Sessionize precipitation into spells per location, extending, merging or splitting them as readings change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skytally.functions import named
from skytally.functions.clock import hour_start
from skytally.operators.pairing import LOCATION_HOUR
from skytally.plans.summaries import get_readings_in_periods
from skytally.schemas import LOCATION_KEY, LONG, TEXT, TIME, make_schema
from skytally.session import staged
from skytally.sources.keyed_table import KeyedTable
from skytally.streaming.follower import IncrementalReadingsJob

_HAS_PRECIPITATION = "precipitation_inch > 0"

# Maximum gap between consecutive precipitation readings in the same spell.
_SESSION_GAP = "INTERVAL 60 MINUTES"

# Aggregates for a spell or one of its hours. Amounts are in thousandths of an inch.
_TOTALS_SCHEMA = make_schema(
    started_at=TIME, ended_at=TIME, readings=LONG, total=LONG, peak=LONG
)
_SPELLS_SCHEMA = make_schema(
    make_schema(city=TEXT, state=TEXT), _TOTALS_SCHEMA, hours=ArrayType(_TOTALS_SCHEMA)
)

_TOTALS_AGGREGATES = {
    "started_at": "min(started_at)",
    "ended_at": "max(ended_at)",
    "readings": "sum(readings)",
    "total": "sum(total)",
    "peak": "max(peak)",
}


class RainSpells(IncrementalReadingsJob):
    """Re-aggregates hours whose precipitation readings changed and merges them with adjacent spells.

    Readings in the same clock hour always belong to the same spell, so each spell stores its hourly
    totals and can be split later. The per-location sort handles at most one row per hour,
    regardless of polling frequency.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, *LOCATION_KEY, "precipitation_inch")
        self.table = KeyedTable(
            spark,
            f"{folder}/spells",
            _SPELLS_SCHEMA,
            [*LOCATION_KEY, "ended_at"],
            "date(ended_at)",
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the ID, location, timestamp and amount of readings with precipitation."""
        return super().narrow(stream.filter(_HAS_PRECIPITATION))

    def follow(self, readings: KeyedTable, changes: DataFrame, label: str) -> None:
        """Rebuild the spells that have a reading in or adjacent to a changed hour."""
        changes = changes.filter(_HAS_PRECIPITATION)
        hour = named(hour=hour_start("recorded_at"))
        with staged(changes.select(*LOCATION_KEY, *hour).distinct()) as affected_hours:
            precip_readings = get_readings_in_periods(
                readings, affected_hours, changes, hour_start
            ).filter(_HAS_PRECIPITATION)
            stored_spells = self._within_reach(affected_hours)
            unchanged_hours = _explode_spell_hours(stored_spells).join(
                affected_hours, list(LOCATION_HOUR), "left_anti"
            )
            self.table.commit(
                label,
                _sessionize_hours(
                    _aggregate_hourly_totals(precip_readings).unionByName(
                        unchanged_hours
                    )
                ),
                stored_spells,
            )

    def result(self) -> DataFrame:
        """Return all spells, including single-reading and ongoing spells."""
        return self.table.rows().selectExpr(
            "* EXCEPT (total, peak, hours)",
            "total / 1000 AS total_precip",
            "peak / 1000 AS max_precip",
        )

    def _within_reach(self, affected_hours: DataFrame) -> DataFrame:
        """Return the stored spells within the session gap of an affected hour at the same location."""
        spells = self.table.since(affected_hours, f"date(hour - {_SESSION_GAP})")
        hours = affected_hours.selectExpr(
            "city AS of_city", "state AS of_state", "hour"
        )
        within_gap = f"hour BETWEEN {hour_start('started_at')} - {_SESSION_GAP} AND ended_at + {_SESSION_GAP}"
        join_condition = F.expr(f"city = of_city AND state = of_state AND {within_gap}")
        return spells.join(hours, join_condition, "left_semi")


def _aggregate_hourly_totals(precip_readings: DataFrame) -> DataFrame:
    amount = "bigint(precipitation_inch * 1000)"
    per_reading_totals = named(
        started_at="recorded_at",
        ended_at="recorded_at",
        readings="1L",
        total=amount,
        peak=amount,
    )
    return (
        precip_readings.select(*LOCATION_HOUR, *per_reading_totals)
        .groupBy(*LOCATION_HOUR)
        .agg(*named(**_TOTALS_AGGREGATES))
    )


def _explode_spell_hours(spells: DataFrame) -> DataFrame:
    hours = spells.selectExpr(*LOCATION_KEY, "inline(hours)")
    return hours.select("*", *named(hour=hour_start("started_at")))


def _sessionize_hours(hours: DataFrame) -> DataFrame:
    """Merge hourly totals within the session gap of each other into spells."""
    window_sql = "OVER (PARTITION BY city, state ORDER BY started_at)"
    sorted_hours_sql = (
        f"sort_array(collect_list(struct({', '.join(_TOTALS_SCHEMA.names)})))"
    )
    return (
        hours.select(
            "*",
            *named(opens=f"started_at > lag(ended_at) {window_sql} + {_SESSION_GAP}"),
        )
        .select("*", *named(spell=f"count_if(opens) {window_sql}"))
        .groupBy(*LOCATION_KEY, "spell")
        .agg(*named(**_TOTALS_AGGREGATES, hours=sorted_hours_sql))
    )
