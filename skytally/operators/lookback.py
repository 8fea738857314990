"""Time filters that enable partition pruning on stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import time_literal


def filter_recent(
    df: DataFrame, as_of: datetime, *, months: int = 0, days: int = 0, hours: int = 0
) -> DataFrame:
    """Return rows recorded no earlier than `as_of` minus the given lookback period.

    There is no upper bound, because a location's time zone can be ahead of that of `as_of`.
    """
    start = (
        f"{time_literal(as_of)} - make_ym_interval(0, {months:d})"
        f" - make_dt_interval({days:d}, {hours:d})"
    )
    if "recorded_date" in df.columns:
        df = df.filter(f"recorded_date >= date({start})")
    return df.filter(f"recorded_at >= {start}")


def filter_by_matching_dates(
    df: DataFrame, other: DataFrame, time_col: str
) -> DataFrame:
    """Return rows recorded on a date that appears in the `time_col` column of `other`."""
    # There is at most one row per calendar day, so the dates are safe to broadcast.
    dates = F.broadcast(other.selectExpr(f"date({time_col}) AS wanted_date").distinct())
    date_expr = (
        "recorded_date" if "recorded_date" in df.columns else "date(recorded_at)"
    )
    return df.join(dates, F.expr(f"{date_expr} = wanted_date"), "left_semi")
