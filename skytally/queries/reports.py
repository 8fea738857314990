"""Chart data, digests, exports, and the jobs that write them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.analyses import charts, digests, timeseries, trends
from skytally.plans import analytics_export
from skytally.plans.analysis_suite import run_analysis_suite
from skytally.plans.chart_report import run_chart_report
from skytally.plans.inputs import ReportInputs
from skytally.queries import AS_OF, FEATURED_CITY, FEATURED_STATE, accuracy, weather
from skytally.session import materialize, scratch_folder
from skytally.sources.exports import export, export_if_nonempty
from skytally.sources.landing import DataFolder


def city_time_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    city: str = FEATURED_CITY,
    state: str = FEATURED_STATE,
) -> DataFrame:
    """Return one location's readings for the last week, ordered by time."""
    return charts.city_time_series(
        DataFolder(spark, data_dir).readings(), as_of, city, state
    )


def top_city_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return hourly temperatures for the ten locations with the best data coverage."""
    return charts.top_city_trends(weather.hourly_trends_brief(spark, data_dir, as_of))


def top_weekly_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the twenty largest week-on-week changes, labelled as warming or cooling."""
    return charts.top_weekly_changes(
        weather.weekly_comparison_raw(spark, data_dir, as_of)
    )


def regional_matrix(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the cell values for the regional heat map."""
    return charts.regional_matrix(weather.regional_stats_brief(spark, data_dir, as_of))


def forecast_accuracy_points(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return temperature error versus condition accuracy, one data point per location."""
    return charts.forecast_accuracy_points(
        accuracy.forecast_accuracy_min3(spark, data_dir, as_of)
    )


def condition_hierarchy(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    state: str = FEATURED_STATE,
) -> DataFrame:
    """Roll up one state's conditions over the last 30 days by state, city and condition."""
    return charts.condition_hierarchy(
        DataFolder(spark, data_dir).readings(), as_of, state
    )


def leaderboards(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return top-ten rankings for weekly change, forecast accuracy and rate of change."""
    inputs = _load_report_inputs(spark, data_dir, as_of)
    return digests.leaderboards(
        trends.weekly_totals(inputs.readings, as_of),
        inputs.accuracy(),
        timeseries.rapid_changes(inputs.readings, as_of, inclusive=True),
    )


def summary_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the summary report and return its metrics."""
    inputs = _load_report_inputs(spark, data_dir, as_of)
    regional = weather.regional_stats_brief(spark, data_dir, as_of)
    report = digests.summary_report(
        inputs.readings, regional, materialize(inputs.accuracy())
    )
    return export(report, scratch_folder(spark, "report"), "summary_report", "json")


def export_trends_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the hourly trends as formatted CSV and return them as string columns."""
    readings = DataFolder(spark, data_dir).readings()
    return analytics_export.export_trends_csv(
        readings, as_of, scratch_folder(spark, "export")
    )


def export_weekly_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the unrounded week-on-week comparison as CSV and return the records."""
    weekly = weather.weekly_comparison_raw(spark, data_dir, as_of)
    return export_if_nonempty(
        weekly, scratch_folder(spark, "export"), "weekly_comparison", "csv"
    )


def export_change_rates_json(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export changes of at least 2 degrees Fahrenheit per hour as JSON and return the records."""
    rates = weather.temperature_change_rates_inclusive(spark, data_dir, as_of)
    return export(
        rates, scratch_folder(spark, "export"), "temperature_change_rates", "json"
    )


def analytics_export_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export seven analyses as JSON and one as CSV, and return the status of each."""
    inputs = _load_report_inputs(spark, data_dir, as_of)
    return analytics_export.run_analytics_export(
        inputs, scratch_folder(spark, "export")
    )


def chart_report_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    city: str = FEATURED_CITY,
    state: str = FEATURED_STATE,
) -> DataFrame:
    """Write the CSV extracts, chart data and summary, and return the status of each."""
    inputs = _load_report_inputs(spark, data_dir, as_of)
    return run_chart_report(inputs, scratch_folder(spark, "report"), city, state)


def analysis_suite_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the results of all 21 standard analyses and return their row counts."""
    return run_analysis_suite(
        _load_report_inputs(spark, data_dir, as_of), scratch_folder(spark, "suite")
    )


def _load_report_inputs(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> ReportInputs:
    data = DataFolder(spark, data_dir)
    return ReportInputs(data.readings(), data.forecasts(), data.regions(), as_of)
