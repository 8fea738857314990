"""Joins and prefix sums that stay balanced under heavy key skew.

These functions scan their input more than once, so it should be materialized or cheap to compute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import named
from skytally.operators.joins import SaltingPlan
from skytally.session import get_shuffle_partitions

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint for up to `BROADCAST_ROWS` rows. Assumes a few fixed-width columns."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join `rows` to a lookup table with one row per `key`, salting the hot keys."""
    return SaltingPlan.of(rows, key).join(rows, lookup_df, spread_by, "left")


def with_exclusive_prefix_sum(
    rows: DataFrame, group_col: str, order: Sequence[str], value: str
) -> DataFrame:
    """Add `total_before`: the sum of `value` over preceding rows with the same `group_col`.

    The first sort key in `order` must be a 64-bit hash. Its leading bits split each group into
    roughly one bucket (`cell`) per shuffle partition. Windows run within a bucket and over a
    group's bucket totals, but never over all rows of a group. Nulls form their own group.
    """
    shift = 64 - get_shuffle_partitions(rows.sparkSession).bit_length()
    bucketed_df = rows.selectExpr(
        "*",
        f"struct({group_col} AS of_group, shiftright({order[0]}, {shift}) AS number) AS cell",
    )
    bucket_totals_df = bucketed_df.groupBy("cell").agg(*named(total=f"sum({value})"))
    offsets_df = bucket_totals_df.selectExpr(
        "cell",
        "sum(total) OVER (PARTITION BY cell.of_group ORDER BY cell.number) - total AS base",
    )
    window_sql = (
        f"PARTITION BY cell ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    )
    return bucketed_df.join(offsets_df, "cell").selectExpr(
        "* EXCEPT (cell, base)",
        f"base + sum({value}) OVER ({window_sql}) - {value} AS total_before",
    )
