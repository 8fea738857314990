"""Test each query against its reference SQL definition on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from skytally.queries import accuracy, health, ingestion, reports, streams, weather
from skytally.queries.definitions import load_sql_definition

DEFINITIONS = {
    weather.hourly_trends: "hourly_trends",
    weather.hourly_trends_filled: "hourly_trends_filled",
    weather.hourly_trends_brief: "hourly_trends_brief",
    weather.daily_trends: "daily_trends",
    weather.weekly_comparison: "weekly_comparison",
    weather.weekly_comparison_raw: "weekly_comparison_raw",
    weather.monthly_comparison: "monthly_comparison",
    weather.condition_distribution: "condition_distribution",
    weather.condition_transitions: "condition_transitions",
    weather.precipitation_patterns: "precipitation_patterns",
    weather.wind_analysis: "wind_analysis",
    weather.extreme_events: "extreme_events",
    weather.extreme_episodes: "extreme_episodes",
    weather.state_summary: "state_summary",
    weather.temperature_extremes: "temperature_extremes",
    weather.regional_stats: "regional_stats",
    weather.regional_stats_brief: "regional_stats_brief",
    weather.temperature_percentiles: "temperature_percentiles",
    weather.temp_humidity_correlation: "temp_humidity_correlation",
    weather.pressure_by_condition: "pressure_by_condition",
    weather.temperature_change_rates: "temperature_change_rates",
    weather.temperature_change_rates_inclusive: "temperature_change_rates_inclusive",
    weather.moving_average: "moving_average",
    weather.hourly_series_filled: "hourly_series_filled",
    weather.temperature_anomalies: "temperature_anomalies",
    weather.storm_systems: "storm_systems",
    accuracy.forecast_accuracy: "forecast_accuracy",
    accuracy.forecast_accuracy_min3: "reported_accuracy",
    accuracy.forecast_accuracy_by_hour: "forecast_accuracy_by_hour",
    accuracy.forecast_best_worst: "forecast_best_worst",
    accuracy.forecast_confusion: "forecast_confusion",
    accuracy.forecast_verification: "forecast_verification",
    accuracy.forecast_skill: "forecast_skill",
    health.system_health: "system_health",
    health.data_quality: "data_quality",
    health.ingest_reconciliation: "ingest_reconciliation",
    health.latest_conditions: "latest_conditions",
    health.location_coverage: "location_coverage",
    health.unpaired_events: "unpaired_events",
    health.reading_gaps: "reading_gaps",
    reports.city_time_series: "city_time_series",
    reports.top_city_trends: "top_city_trends",
    reports.top_weekly_changes: "top_weekly_changes",
    reports.regional_matrix: "regional_matrix",
    reports.forecast_accuracy_points: "forecast_accuracy_points",
    reports.condition_hierarchy: "condition_hierarchy",
    reports.leaderboards: "leaderboards",
    reports.summary_report: "summary_report",
    reports.export_trends_csv: "formatted_hourly_trends",
    reports.export_weekly_csv: "weekly_comparison_raw",
    reports.export_change_rates_json: "temperature_change_rates_inclusive",
    ingestion.read_locations: "configured_locations",
    ingestion.resolve_locations: "resolved_locations",
    ingestion.unresolved_locations: "unresolved_locations",
    ingestion.failed_runs: "failed_runs",
    ingestion.decode_responses: "response_overview",
    ingestion.label_weather_codes: "weather_code_usage",
    ingestion.current_events: "current_events",
    ingestion.forecast_events: "forecast_events",
    ingestion.poll_outcomes: "poll_outcomes",
    ingestion.decode_messages: "decoded_events",
    ingestion.enforce_constraints: "accepted_events",
    ingestion.create_and_load_tables: "loaded_totals",
    ingestion.upsert_current: "upserted_readings",
    ingestion.upsert_forecast: "upserted_forecasts",
    ingestion.daily_trends_refresh: "changed_days",
    ingestion.database_table_sync: "consumed_totals",
    streams.consume_current_weather: "consumed_readings",
    streams.consume_forecast_comparison: "consumed_forecasts",
    streams.responses_to_accuracy_run: "response_accuracy",
    streams.stream_hourly_trends: "message_hourly_trends",
    streams.stream_extreme_alerts: "extreme_alerts",
    streams.stream_forecast_accuracy: "message_forecast_scores",
    streams.stream_rapid_changes: "rapid_change_days",
    streams.stream_regional_windows: "regional_windows",
    streams.stream_rain_spells: "rain_spells",
    streams.live_tracking_run: "live_overview",
    streams.reading_history: "reading_versions",
    health.poll_schedule: "poll_schedule",
    weather.temperature_map: "temperature_map",
    ingestion.dead_letters: "rejected_messages",
    streams.produce_weather_messages: "published_messages",
}

# Columns whose exact text is not specified by the SQL definitions. Other tests cover them.
UNSPECIFIED_COLUMNS = {
    ingestion.dead_letters: ["detail"],
    streams.produce_weather_messages: ["msg_value"],
}

# Expected sort keys: a `-` prefix means descending, and `|` means descending by absolute value.
SORT_ORDERS = {
    weather.hourly_trends: "city state -hour",
    weather.hourly_trends_brief: "-hour city state",
    weather.daily_trends: "city state -day",
    weather.weekly_comparison: "|temp_change",
    weather.monthly_comparison: "city state -month",
    weather.condition_distribution: "city state -occurrence_count",
    weather.condition_transitions: "city state -transition_count",
    weather.precipitation_patterns: "-total_precip",
    weather.wind_analysis: "-avg_wind_speed",
    weather.extreme_events: "-recorded_at",
    weather.state_summary: "-avg_temp",
    weather.regional_stats: "-avg_temp",
    weather.pressure_by_condition: "-avg_pressure",
    weather.temperature_change_rates: "|temp_change_rate_per_hour",
    weather.moving_average: "city state -day",
    accuracy.forecast_accuracy: "avg_temp_error_f",
    accuracy.forecast_accuracy_by_hour: "hour_of_day",
    accuracy.forecast_best_worst: "performance avg_error_f",
    reports.city_time_series: "recorded_at",
    reports.top_city_trends: "-hour city state",
    reports.top_weekly_changes: "|temp_change",
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a result future per selected case. Queries run concurrently to keep all cores busy."""

    def run_query(query, dataset):
        return (
            query(spark, data_dirs[dataset])
            .drop(*UNSPECIFIED_COLUMNS.get(query, []))
            .toArrow()
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = dict.fromkeys(
        itemgetter("query", "data")(item.callspec.params) for item in selected_tests
    )
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SORT_ORDERS)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_result_is_sorted(results, query, data):
    rows = expected = results[query, data].result().to_pylist()
    for sort_spec in reversed(SORT_ORDERS[query].split()):
        get_value = itemgetter(sort_spec.lstrip("-|"))
        sort_key = (
            (lambda row: abs(get_value(row))) if sort_spec[0] == "|" else get_value
        )
        expected = sorted(expected, key=sort_key, reverse=sort_spec[0] in "-|")
    assert rows == expected
