"""Nearest-timestamp as-of join that uses a sort instead of a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.operators.segments import segment_window_sql, with_segments
from skytally.schemas import LOCATION_KEY


def find_nearest_readings(
    readings: DataFrame,
    probes: DataFrame,
    time_col: str,
    columns: Sequence[str],
    within_minutes: int,
) -> DataFrame:
    """Return the `nearest` reading's `columns` per distinct location and `time_col` in `probes`.

    Ties go to the earlier reading, then to the lowest event id. Probes with no reading within
    `within_minutes` are dropped.

    Probes and readings are unioned into one timeline. Its segments overlap at boundary readings,
    so each probe's previous and next readings are in the same segment as the probe.
    """
    reading = f"struct(event_id, recorded_at, struct({', '.join(columns)}) AS values)"
    observed = readings.select(*LOCATION_KEY, *named(at="recorded_at", reading=reading))
    timeline = observed.unionByName(
        probes.select(*LOCATION_KEY, *named(at=time_col)), allowMissingColumns=True
    )

    def last_reading_sql(order: str) -> str:
        return f"last(reading, true) {segment_window_sql([order], 'ROWS UNBOUNDED PRECEDING')}"

    later_is_closer = (
        "earlier IS NULL OR later.recorded_at - at < at - earlier.recorded_at"
    )
    return (
        with_segments(timeline, ["at"], cut_at=observed, overlap=True)
        .groupBy(*LOCATION_KEY, "segment", "at")
        .agg(
            *named(
                reading="min(reading)", is_probe="any(reading IS NULL AND NOT lead_in)"
            )
        )
        .select(
            "*",
            *named(earlier=last_reading_sql("at"), later=last_reading_sql("at DESC")),
        )
        .select("*", *named(chosen=f"IF({later_is_closer}, later, earlier)"))
        .filter(
            f"is_probe AND abs(chosen.recorded_at - at) <= INTERVAL {within_minutes:d} MINUTES"
        )
        .select(*LOCATION_KEY, *named(**{time_col: "at"}, nearest="chosen.values"))
    )
