"""The standard suite of 21 analyses, grouped into seven sections."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from skytally.analyses import (
    correlation,
    forecasts,
    geography,
    monitoring,
    patterns,
    timeseries,
    trends,
)
from skytally.plans.inputs import ReportInputs
from skytally.schemas import INT, LONG, TEXT, make_schema
from skytally.session import run_concurrently, create_local_df
from skytally.sources.exports import export

_MANIFEST_SCHEMA = make_schema(analysis=TEXT, section=INT, row_count=LONG)


def run_analysis_suite(
    inputs: ReportInputs, output: str, only: Collection[str] | None = None
) -> DataFrame:
    """Write all analyses, or those in `only`, to `<name>.parquet` and return their row counts."""
    analyses = {
        build.func.__name__: (section, build)
        for section, builders in enumerate(_build_sections(inputs), start=1)
        for build in builders
    }
    if unknown := set(only or ()) - analyses.keys():
        raise ValueError(
            f"Unknown analyses {sorted(unknown)}; choose from {list(analyses)}."
        )

    def export_analysis(
        name: str, section: int, build: Callable[[], DataFrame]
    ) -> tuple:
        return name, section, export(build(), output, name).count()

    spark = inputs.readings.sparkSession
    selected = [name for name in analyses if only is None or name in only]
    manifest_rows = run_concurrently(
        spark, [partial(export_analysis, name, *analyses[name]) for name in selected]
    )
    return create_local_df(spark, manifest_rows, _MANIFEST_SCHEMA)


def _build_sections(inputs: ReportInputs) -> list[list[partial]]:
    reading_args = (inputs.readings, inputs.as_of)
    forecast_args = (inputs.readings, inputs.forecasts, inputs.as_of)
    return [
        [
            partial(trends.hourly_trends, *reading_args),
            partial(trends.daily_trends, *reading_args),
            partial(trends.weekly_comparison, *reading_args),
            partial(trends.monthly_comparison, *reading_args),
        ],
        [
            partial(patterns.condition_distribution, *reading_args),
            partial(patterns.condition_transitions, *reading_args),
            partial(patterns.precipitation_patterns, *reading_args),
            partial(patterns.wind_analysis, *reading_args),
            partial(patterns.extreme_events, *reading_args),
        ],
        [
            partial(forecasts.forecast_accuracy, *forecast_args),
            partial(forecasts.forecast_accuracy_by_hour, *forecast_args),
            partial(forecasts.forecast_best_worst, *forecast_args),
        ],
        [
            partial(geography.state_summary, *reading_args),
            partial(geography.temperature_extremes, *reading_args),
            partial(
                geography.regional_stats, inputs.readings, inputs.regions, inputs.as_of
            ),
        ],
        [
            partial(correlation.temp_humidity_correlation, *reading_args),
            partial(correlation.pressure_by_condition, *reading_args),
        ],
        [
            partial(timeseries.temperature_change_rates, *reading_args),
            partial(timeseries.moving_average, *reading_args),
        ],
        [
            partial(monitoring.system_health, inputs.readings),
            partial(monitoring.data_quality, inputs.readings),
        ],
    ]
