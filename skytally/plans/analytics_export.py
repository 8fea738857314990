"""Export seven analyses as JSON for downstream use, and hourly trends as CSV for spreadsheets."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.analyses import geography, patterns, timeseries, trends
from skytally.functions import named
from skytally.functions.clock import hour_start, format_timestamp
from skytally.functions.exact import sample_stddev, two_decimals_text
from skytally.operators.lookback import filter_recent
from skytally.plans.inputs import ReportInputs
from skytally.schemas import LOCATION_KEY, LONG, TEXT, make_schema
from skytally.session import run_concurrently, create_local_df
from skytally.sources.exports import export, take_first_rows

log = logging.getLogger(__name__)

# Maps each column name to its header in the hourly trends CSV.
TRENDS_HEADER = {
    "city": "City",
    "state": "State",
    "timestamp": "Timestamp",
    "avg_temp": "AvgTemp",
    "max_temp": "MaxTemp",
    "min_temp": "MinTemp",
    "temp_variance": "TempVariance",
    "sample_count": "SampleCount",
}

# Sort column for each export whose top rows are logged.
_RANKING_COLUMNS = {
    "weekly_comparison": "temp_change",
    "forecast_accuracy": "avg_temp_error_f",
    "temperature_change_rates": "temp_change_rate_per_hour",
}
_TOP_N = 10

_MANIFEST_SCHEMA = make_schema(report=TEXT, format=TEXT, status=TEXT, row_count=LONG)


def export_trends_csv(
    readings: DataFrame, as_of: datetime, output: str, hours: int = 24
) -> DataFrame:
    """Write hourly trends to CSV with two decimal places and return them as string columns."""
    metrics = {
        **trends.ROUNDED_TEMPERATURE_AGGS,
        "temp_variance": f"nvl({sample_stddev('temperature_f', rounded=True)}, 0)",
    }
    formatted_df = (
        filter_recent(readings, as_of, hours=hours)
        .groupBy(*LOCATION_KEY, *named(hour=hour_start("recorded_at")))
        .agg(*named(**metrics, sample_count="count(*)"))
        .orderBy(*LOCATION_KEY, F.desc("hour"))
        .selectExpr(
            *LOCATION_KEY,
            format_timestamp("hour"),
            *map(two_decimals_text, metrics),
            "string(sample_count)",
        )
    )
    exported_df = export(
        formatted_df.toDF(*TRENDS_HEADER.values()), output, "hourly_trends", "csv"
    )
    return exported_df.toDF(*TRENDS_HEADER)


def run_analytics_export(inputs: ReportInputs, output: str) -> DataFrame:
    """Write all exports, log the top rows of three, and return one status row per export.

    An export that fails during planning or writing is logged and marked as failed; the others are
    still written.
    """
    readings, as_of = inputs.readings, inputs.as_of
    json_builders = {
        "hourly_trends": partial(trends.hourly_trends_filled, readings, as_of),
        "weekly_comparison": partial(trends.weekly_comparison, readings, as_of),
        "weather_patterns": partial(patterns.condition_distribution, readings, as_of),
        "extreme_events": partial(patterns.extreme_events, readings, as_of),
        "forecast_accuracy": inputs.accuracy,
        "regional_stats": partial(
            geography.regional_stats, readings, inputs.regions, as_of
        ),
        "temperature_change_rates": partial(
            timeseries.temperature_change_rates, readings, as_of, inclusive=True
        ),
    }
    writers = {
        (name, "json"): partial(_export_json, build, output, name)
        for name, build in json_builders.items()
    }
    writers["hourly_trends", "csv"] = partial(
        export_trends_csv, readings, as_of, output
    )
    export_tasks = [
        partial(_try_export, *target, write) for target, write in writers.items()
    ]
    spark = readings.sparkSession
    return create_local_df(
        spark, run_concurrently(spark, export_tasks), _MANIFEST_SCHEMA
    )


def _export_json(build: Callable[[], DataFrame], output: str, name: str) -> DataFrame:
    exported_df = export(build(), output, name, "json")
    if ranking_col := _RANKING_COLUMNS.get(name):
        log_lines = (
            f"{rank}. {row.city}, {row.state}: {row[ranking_col]:.2f}"
            for rank, row in enumerate(take_first_rows(exported_df, _TOP_N), start=1)
        )
        log.info("Leaders of %s:\n%s", name, "\n".join(log_lines))
    return exported_df


def _try_export(name: str, file_format: str, write: Callable[[], DataFrame]) -> tuple:
    try:
        return name, file_format, "written", write().count()
    except (PySparkException, Py4JJavaError):
        log.exception("Could not export %s as %s.", name, file_format)
        return name, file_format, "failed", None
