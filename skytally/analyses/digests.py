"""The summary report and leaderboards, built from the results of other analyses."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.analyses.monitoring import table_totals
from skytally.analyses.trends import WEEKLY_CHANGE
from skytally.functions import named, stacked
from skytally.functions.clock import format_timestamp
from skytally.functions.exact import rounded_mean, rounded_ratio, two_decimals_text
from skytally.functions.weather import LOCATION_LABEL
from skytally.operators.ranking import rank_top_n
from skytally.schemas import LOCATION_KEY

_ACCURACY_METRICS = ("avg_temp_error_f", "condition_accuracy_pct")


def summary_report(
    readings: DataFrame, regional: DataFrame, accuracy: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the report's metrics as strings, one row per section, item and metric.

    Args:
        readings: All stored readings.
        regional: The result of `regional_stats`.
        accuracy: The result of `forecast_accuracy`. Locations are weighted equally in the overall
            metrics. If it is empty, both forecast sections are omitted.
        top_n: Number of most accurate locations to list.
    """

    def build_section(
        name: str, df: DataFrame, item_expr: str, metrics: Mapping[str, str]
    ) -> DataFrame:
        return df.select(
            *named(section=f"'{name}'", item=item_expr),
            stacked(metrics, "metric", "value"),
        )

    def format_metrics(*columns: str) -> dict[str, str]:
        return {column: two_decimals_text(column) for column in columns}

    system_metrics = {
        "cities": "string(labels)",
        "readings": "string(readings)",
        "latest_reading": format_timestamp("latest"),
    }
    mean_aggs = {
        metric: rounded_mean(f"CAST({metric} AS DECIMAL(9, 2))")
        for metric in _ACCURACY_METRICS
    }
    overall_accuracy = accuracy.select(
        *named(locations="count(*)", **mean_aggs)
    ).filter("locations > 0")
    most_accurate = rank_top_n(accuracy, top_n, "avg_temp_error_f", *LOCATION_KEY)
    sections = [
        build_section("system", table_totals(readings), "'all'", system_metrics),
        build_section(
            "region",
            regional,
            "region",
            format_metrics("avg_temp", "min_temp", "max_temp"),
        ),
        build_section(
            "forecast", overall_accuracy, "'all'", format_metrics(*_ACCURACY_METRICS)
        ),
        build_section(
            "most_accurate",
            most_accurate,
            f"concat(rank, '. ', {LOCATION_LABEL})",
            format_metrics(*_ACCURACY_METRICS),
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def leaderboards(
    weekly: DataFrame, accuracy: DataFrame, changes: DataFrame, k: int = 10
) -> DataFrame:
    """Rank the `k` largest weekly changes, most accurate locations and fastest temperature changes.

    The inputs are the results of `weekly_totals`, `forecast_accuracy` and `rapid_changes`. Ties
    are broken by city, state and then timestamp, all ascending.
    """

    def build_leaderboard(
        name: str, df: DataFrame, value_expr: str, sort_expr: str, *tiebreakers: str
    ) -> DataFrame:
        entries = df.select(
            *LOCATION_KEY, *tiebreakers, *named(value=value_expr, score=sort_expr)
        )
        return rank_top_n(entries, k, "score", *LOCATION_KEY, *tiebreakers).select(
            F.lit(name).alias("board"), "rank", *LOCATION_KEY, "value"
        )

    boards = [
        build_leaderboard(
            "weekly_change", weekly, rounded_ratio(*WEEKLY_CHANGE), "-change_size"
        ),
        build_leaderboard(
            "forecast_error", accuracy, "avg_temp_error_f", "avg_temp_error_f"
        ),
        build_leaderboard(
            "change_rate", changes, "temp_change_rate_per_hour", "-speed", "recorded_at"
        ),
    ]
    return reduce(DataFrame.unionByName, boards)
