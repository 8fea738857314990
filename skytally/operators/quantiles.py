"""Compute exact quantiles from histograms.

Measures have a fixed scale, so a group of any size has a bounded number of distinct values.
Counting them benefits from partial aggregation before the shuffle and, unlike a sketch, is exact.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from skytally.functions import named


def compute_histogram_quantiles(
    histogram: DataFrame,
    by: Sequence[str],
    value: str,
    weight: str,
    percents: Mapping[str, int],
    **aggregates: str,
) -> DataFrame:
    """Return each group's extra `aggregates`, then one quantile column per entry in `percents`.

    A quantile is the smallest value whose cumulative weight reaches the given percentage.
    """
    partition_by = f"PARTITION BY {', '.join(by)}"
    quantiles = {
        name: f"min(IF(share >= {percent:d}, {value}, NULL))"
        for name, percent in percents.items()
    }
    cumulative_pct = f"100D * sum({weight}) OVER ({partition_by} ORDER BY {value}) / sum({weight}) OVER ({partition_by})"
    return (
        histogram.select("*", *named(share=cumulative_pct))
        .groupBy(*by)
        .agg(*named(**aggregates, **quantiles))
    )
