"""The periodic report: five CSV extracts, six chart datasets, and a summary."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from skytally.analyses import charts, digests, geography, patterns, trends
from skytally.functions.weather import LOCATION_LABEL
from skytally.plans.inputs import ReportInputs
from skytally.schemas import LONG, TEXT, make_schema
from skytally.session import run_concurrently, create_local_df
from skytally.sources.exports import export_if_nonempty

_FORMATS = {"csv": "csv", "chart": "parquet", "summary": "json"}

_LOCATION_EXPR = f"{LOCATION_LABEL} AS location"

_MANIFEST_SCHEMA = make_schema(report=TEXT, kind=TEXT, status=TEXT, row_count=LONG)


class _ExportResult(NamedTuple):
    """The data read back from an export, and its manifest row."""

    rows: DataFrame
    outcome: tuple


def run_chart_report(
    inputs: ReportInputs, output: str, city: str, state: str
) -> DataFrame:
    """Write the report and return one status row per output. Empty outputs are skipped.

    The time-series chart is filtered by `city` and `state`, and the conditions chart by `state`.
    """
    readings, as_of = inputs.readings, inputs.as_of
    spark = readings.sparkSession

    def write_outputs(outputs: list[tuple[str, str, DataFrame]]) -> list[_ExportResult]:
        return run_concurrently(
            spark, [partial(_write, output, *entry) for entry in outputs]
        )

    regional_stats = geography.regional_stats_brief(readings, inputs.regions, as_of)
    csv_results = write_outputs(
        [
            ("hourly_trends", "csv", trends.hourly_trends_brief(readings, as_of)),
            ("weekly_comparison", "csv", trends.weekly_comparison_raw(readings, as_of)),
            ("regional_stats", "csv", regional_stats),
            (
                "forecast_accuracy",
                "csv",
                inputs.accuracy().selectExpr("*", _LOCATION_EXPR),
            ),
            (
                "weather_patterns",
                "csv",
                patterns.condition_distribution(readings, as_of),
            ),
        ]
    )
    # The CSV extracts round-trip losslessly, so most charts reuse them to avoid recomputation.
    hourly, weekly, regional, accuracy, _ = (result.rows for result in csv_results)
    chart_results = write_outputs(
        [
            ("top_city_trends", "chart", charts.top_city_trends(hourly)),
            ("top_weekly_changes", "chart", charts.top_weekly_changes(weekly)),
            ("regional_matrix", "chart", charts.regional_matrix(regional)),
            (
                "forecast_accuracy_points",
                "chart",
                charts.forecast_accuracy_points(accuracy),
            ),
            (
                "condition_hierarchy",
                "chart",
                charts.condition_hierarchy(readings, as_of, state),
            ),
            (
                "city_time_series",
                "chart",
                charts.city_time_series(readings, as_of, city, state),
            ),
            (
                "summary_report",
                "summary",
                digests.summary_report(readings, regional, accuracy),
            ),
        ]
    )
    return create_local_df(
        spark,
        [result.outcome for result in csv_results + chart_results],
        _MANIFEST_SCHEMA,
    )


def _write(output: str, name: str, kind: str, rows: DataFrame) -> _ExportResult:
    exported_df = export_if_nonempty(rows, output, name, _FORMATS[kind])
    count = exported_df.count()
    return _ExportResult(
        exported_df, (name, kind, "written" if count else "skipped", count)
    )
