"""Skew-resistant window operations over each location's time series.

A window partitioned by location would sort all rows of a hot location in one task, and partitioning
by location and day would still do so for a busy day. Instead, a bounded number of rows is sampled
uniformly from the whole input, and each series is range-partitioned with its samples as boundaries.
The resulting *segments* are similar in size regardless of skew: a location with a third of the rows
gets a third of the boundaries, and most get none. Boundary placement never affects results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import named
from skytally.schemas import LOCATION_KEY
from skytally.session import get_shuffle_partitions

# Readings can share a timestamp, so the event id is the tiebreaker.
READING_ORDER = ("recorded_at", "event_id")

_BOUNDARIES_PER_PARTITION = 16
_MAX_BOUNDARIES = 2**16 - 1
# Only one in this many rows is a boundary candidate, so sampling sorts few rows.
_ROWS_PER_CANDIDATE = 32


def with_segments(
    df: DataFrame,
    order: Sequence[str],
    *,
    series: Sequence[str] = LOCATION_KEY,
    cut_at: DataFrame | None = None,
    overlap: bool = False,
) -> DataFrame:
    """Add `segment`, the index of each row's segment within its series.

    Args:
        df: The rows to segment.
        order: Sort columns within a series. Tied rows share a segment.
        series: Key columns that identify a series.
        cut_at: The rows to sample boundaries from; defaults to `df`. Sampling requires an extra
            scan, so they should be file-backed.
        overlap: Duplicate each boundary row at the start of the next segment, and add `lead_in`,
            which is true for these duplicates.
    """
    max_boundaries = min(
        _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession) - 1,
        _MAX_BOUNDARIES,
    )
    sort_key = f"struct({', '.join(order)})"
    boundaries = _sample_boundaries(
        df if cut_at is None else cut_at, series, sort_key, max_boundaries
    )

    # Count the boundaries before each row with a binary search, unrolled to stay within codegen.
    search_steps, index = {}, "0"
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = f"{index} + {2**bit}"
        search_steps[f"cuts_{bit}"] = (
            f"IF(get(cuts, {candidate} - 1) < {sort_key}, {candidate}, {index})"
        )
        index = f"cuts_{bit}"
    indexed = df.join(F.broadcast(boundaries), list(series), "left").select(
        "*", *named(**search_steps)
    )

    # Emit the result through a generator, or Catalyst would inline the search into later filters.
    at_boundary = f"get(cuts, {index}) <=> {sort_key}" if overlap else "false"
    segments = f"IF({at_boundary}, array({index}, {index} + 1), array({index}))"
    segmented = indexed.selectExpr(
        *df.columns, f"posexplode({segments}) AS (copy, segment)"
    )
    return segmented.selectExpr(
        "* EXCEPT (copy)", *(["copy > 0 AS lead_in"] if overlap else [])
    )


def segment_window_sql(
    order: Sequence[str], frame: str = "", series: Sequence[str] = LOCATION_KEY
) -> str:
    """Return a SQL window clause partitioned by series and segment."""
    return f"OVER (PARTITION BY {', '.join(series)}, segment ORDER BY {', '.join(order)} {frame})"


def with_previous(readings: DataFrame, *columns: str) -> DataFrame:
    """Add `segment`, and `previous_<column>` from the location's preceding reading or null."""
    window = segment_window_sql(READING_ORDER)
    lag_exprs = {f"previous_{name}": f"lag({name}) {window}" for name in columns}
    return (
        with_segments(readings, READING_ORDER, overlap=True)
        .select("*", *named(**lag_exprs))
        .filter("NOT lead_in")
        .drop("lead_in")
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    series: Sequence[str] = LOCATION_KEY,
    **exprs: str,
) -> DataFrame:
    """Add a per-series running total of each expression in `exprs`, named after its keyword.

    `df` must be segmented by `order`. It is scanned twice: once for the segment totals and once
    for the running totals within each segment.
    """
    preceding_window = (
        f"OVER (PARTITION BY {', '.join(series)} ORDER BY segment"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    # Only segments after a boundary need an offset, so this has at most one row per boundary.
    offsets = (
        df.groupBy(*series, "segment")
        .agg(*named(**{name: f"sum({expr})" for name, expr in exprs.items()}))
        .select(
            *series,
            "segment",
            *named(
                **{
                    f"carried_{name}": f"sum({name}) {preceding_window}"
                    for name in exprs
                }
            ),
        )
        .filter("segment > 0")
    )
    running_window = segment_window_sql(order, "ROWS UNBOUNDED PRECEDING", series)
    totals = {
        name: f"nvl(carried_{name}, 0) + sum({expr}) {running_window}"
        for name, expr in exprs.items()
    }
    joined = df.join(F.broadcast(offsets), [*series, "segment"], "left")
    return joined.select(*df.columns, *named(**totals))


def _sample_boundaries(
    df: DataFrame, series: Sequence[str], sort_key: str, max_boundaries: int
) -> DataFrame:
    """Sample up to `max_boundaries` sort keys in total, returned as a sorted array per series.

    Candidates are hashed into `max_boundaries` buckets, and the lowest hash in each is selected.
    This needs no row count and is deterministic across task retries.
    """
    columns = ", ".join(series)
    return (
        df.select(
            *series, *named(cut=sort_key, draw=f"xxhash64({columns}, {sort_key})")
        )
        .filter(f"draw % {_ROWS_PER_CANDIDATE} = 0")
        .groupBy(*named(lot=f"pmod(draw DIV {_ROWS_PER_CANDIDATE}, {max_boundaries})"))
        .agg(*named(drawn=f"min(struct(draw, {columns}, cut))"))
        .select("drawn.*")
        .groupBy(*series)
        .agg(*named(cuts="sort_array(collect_list(cut))"))
    )
