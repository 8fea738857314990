"""Tests for each analysis, covering hand-computed edge cases and result ordering."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from skytally.analyses import (
    charts,
    correlation,
    digests,
    forecasts,
    geography,
    maps,
    monitoring,
    patterns,
    storms,
    timeseries,
    trends,
)
from skytally.lookups import state_regions
from skytally.queries import health
from skytally.schemas import DOUBLE, TEXT, make_schema
from skytally.session import create_local_df
from tests.support.builders import (
    NOW,
    ago,
    forecast,
    make_forecasts_df,
    reading,
    make_readings_df,
)
from tests.support.compare import run_sql, values


def test_lookback_has_inclusive_start_and_no_upper_bound(spark):
    timestamps = [ago(hours=24, microseconds=1), ago(hours=24), ago(days=-400)]
    hourly_df = trends.hourly_trends(
        make_readings_df(spark, *map(reading, timestamps)), NOW
    )
    assert values(hourly_df, "hour") == [ago(days=-400), ago(hours=24)]


def test_single_reading_stddev_is_null_and_zero_filled_for_export(spark):
    readings_df = make_readings_df(
        spark, *(reading(NOW, temp) for temp in (70, 72, 74)), reading(ago(hours=1))
    )
    metric_columns = ("avg_temp", "temp_variance")
    assert values(trends.hourly_trends(readings_df, NOW), *metric_columns) == [
        (72, 2),
        (50, None),
    ]
    assert values(trends.hourly_trends_filled(readings_df, NOW), *metric_columns) == [
        (72, 2),
        (50, 0),
    ]


def test_weekly_percent_change_divides_by_signed_mean(spark):
    weekly_temps = {"Zero": (0, 7), "Cold": (-10, -5), "Same": (3, 3)}
    readings_df = make_readings_df(
        spark,
        *(
            reading(ago(days=7), previous, city=city)
            for city, (previous, _) in weekly_temps.items()
        ),
        *(
            reading(NOW, current, city=city)
            for city, (_, current) in weekly_temps.items()
        ),
        reading(NOW, city="New"),
    )
    weekly_df = trends.weekly_comparison(readings_df, NOW)
    assert values(weekly_df, "temp_change", "percent_change", "trend") == [
        (7, None, "\U0001f525 Warming"),
        (5, -50, "\U0001f525 Warming"),
        (0, 0, "→ Stable"),
    ]
    chart_df = charts.top_weekly_changes(trends.weekly_comparison_raw(readings_df, NOW))
    assert values(chart_df, "color") == ["Warming", "Warming", "Cooling"]


def test_monthly_change_skips_empty_months(spark):
    readings_df = make_readings_df(
        spark, reading(datetime(2023, 11, 5), 30), reading(datetime(2024, 1, 5), 50)
    )
    assert values(
        trends.monthly_comparison(readings_df, NOW), "change_from_prev_month"
    ) == [20, None]


def test_transitions_require_two_occurrences_and_use_earlier_temperature(spark):
    rows = [
        reading(ago(hours=9 - n), 10 * n, summary=label)
        for n, label in enumerate("AAAB", 1)
    ]
    actual = patterns.condition_transitions(
        make_readings_df(spark, *rows), NOW
    ).collect()
    assert [tuple(row)[2:] for row in actual] == [("A", "A", 2, 15)]


def test_wind_classification_uses_unrounded_mean(spark):
    speeds = {"A": (4.99, 5), "B": (5,), "C": (15,), "D": (25,)}
    rows = [
        reading(city=city, wind_speed_mph=mph)
        for city in speeds
        for mph in speeds[city]
    ]
    result_df = patterns.wind_analysis(make_readings_df(spark, *rows), NOW)
    assert values(result_df, "avg_wind_speed", "wind_classification") == [
        (25, "Windy"),
        (15, "Breezy"),
        (5, "Calm"),
        (5, "Moderate"),
    ]


def test_extreme_event_thresholds_are_exclusive_and_use_first_match(spark):
    readings_df = make_readings_df(
        spark,
        reading(temp=100, wind_speed_mph=40),
        reading(temp=0, precipitation_inch=1),
        reading(temp=101, wind_speed_mph=50),
    )
    assert values(patterns.extreme_events(readings_df, NOW), "event_type") == [
        "Extreme Heat"
    ]


def test_episode_ends_on_non_extreme_reading_or_long_gap(spark):
    temps = {300: -1, 240: -4, 179: -2, 150: 5, 140: -3}
    readings_df = make_readings_df(
        spark, *(reading(ago(minutes=age), temp) for age, temp in temps.items())
    )
    actual = values(
        patterns.extreme_episodes(readings_df), "episode", "readings", "peak"
    )
    assert sorted(actual) == [(1, 2, -4), (2, 1, -2), (3, 1, -3)]


def test_forecast_accuracy_joins_forecasts_and_readings_many_to_many(spark):
    readings_df = make_readings_df(
        spark, reading(NOW, 71), reading(ago(minutes=-59), 75, summary="Foggy")
    )
    forecasts_df = make_forecasts_df(
        spark, forecast(NOW, 70), forecast(NOW, 72), forecast(ago(hours=1))
    )
    actual = forecasts.forecast_accuracy(readings_df, forecasts_df, NOW).collect()
    assert [tuple(row)[2:] for row in actual] == [(4, 2.5, 5, 50)]


def test_single_eligible_location_ranks_both_best_and_worst(spark):
    pair_counts = {"Two": 2, "Three": 3, "Five": 5}
    readings_df = make_readings_df(
        spark, *(reading(city=c) for c in pair_counts for _ in range(pair_counts[c]))
    )
    forecasts_df = make_forecasts_df(
        spark, *(forecast(city=city) for city in pair_counts)
    )
    result_df = forecasts.forecast_best_worst(readings_df, forecasts_df, NOW)
    assert values(result_df, "city", "performance") == [
        ("Five", "❌ Worst"),
        ("Five", "🎯 Best"),
    ]


def test_verification_breaks_ties_by_earlier_reading_then_lowest_id(spark):
    readings_df = make_readings_df(
        spark,
        reading(ago(minutes=30), 41, event_id="b"),
        reading(ago(minutes=30), 40, event_id="a"),
        reading(ago(minutes=-30), 60),
    )
    forecasts_df = make_forecasts_df(
        spark, forecast(NOW), forecast(ago(minutes=-60, microseconds=-1))
    )
    result_df = forecasts.forecast_verification(readings_df, forecasts_df).filter(
        "measure = 'temperature_f'"
    )
    assert values(result_df, "forecasts", "bias") == [(1, 10)]


def test_state_without_region_appears_only_in_state_summary(spark):
    labels = ["Overcast", "Overcast", "Clear", "Clear"]
    readings_df = make_readings_df(
        spark, reading(state="DC"), *(reading(summary=label) for label in labels)
    )
    assert values(geography.state_summary(readings_df, NOW), "state") == ["CA", "DC"]
    regional_df = geography.regional_stats(readings_df, state_regions(spark), NOW)
    assert values(regional_df, "region", "most_common_weather") == [("West", "Clear")]


def test_constant_series_has_null_correlation_and_sorts_first(spark):
    rows = [
        *(reading(temp=n, humidity=n, city="Few") for n in range(19)),
        *(reading(temp=n, humidity=50 - n, city="Opposed") for n in range(20)),
        *(reading(temp=n, city="Stuck") for n in range(20)),
    ]
    result_df = correlation.temp_humidity_correlation(
        make_readings_df(spark, *rows), NOW
    )
    assert values(result_df, "city", "temp_humidity_correlation") == [
        ("Stuck", None),
        ("Opposed", -1),
    ]


def test_change_rate_at_threshold_is_reported_only_when_inclusive(spark):
    readings_df = make_readings_df(
        spark, reading(ago(minutes=30), 0.1), reading(NOW, 1.1), reading(NOW, 90)
    )
    assert timeseries.temperature_change_rates(readings_df, NOW).isEmpty()
    inclusive_df = timeseries.temperature_change_rates(readings_df, NOW, inclusive=True)
    assert values(inclusive_df, "temp_change_rate_per_hour") == [2]


def test_moving_average_weights_days_equally_and_rounds_without_precision_loss(spark):
    daily_temps = {25: [0.01, 0, 0], 20: [0.01, 0, 0], 1: [0.05, 0, 0, 0, 0, 0]}
    rows = [
        reading(ago(days=age), temp) for age in daily_temps for temp in daily_temps[age]
    ]
    result_df = timeseries.moving_average(make_readings_df(spark, *rows), NOW)
    assert values(result_df, "moving_avg_7day") == [0.01, 0, 0]


def test_z_score_of_exactly_three_is_not_an_anomaly(spark):
    baseline = [reading(ago(days=7), temp) for temp in [49.9] * 10 + [50.1] * 10 + [50]]
    candidates = [
        reading(NOW, 50.3),
        reading(NOW, 50.31),
        reading(ago(microseconds=-1), 99),
    ]
    anomalies_df = timeseries.temperature_anomalies(
        make_readings_df(spark, *baseline, *candidates)
    )
    assert values(anomalies_df, "temperature_f", "baseline_count") == [(50.31, 21)]


def test_storm_system_spans_weeks_but_does_not_cross_antimeridian(spark):
    locations = [
        ("West", "CA", 0.5, -179.5),
        ("East", "CA", 0.5, 179.5),
        ("North", "CA", 1.0, 178.0),
    ]
    coordinates_df = create_local_df(
        spark, locations, make_schema(city=TEXT, state=TEXT, lat=DOUBLE, lon=DOUBLE)
    )
    rain_readings = [
        reading(ago(hours=age), city=["East", "North"][age % 2], precipitation_inch=0.1)
        for age in range(24 * 70)
    ]
    readings_df = make_readings_df(
        spark, *rain_readings, reading(city="West", precipitation_inch=0.2)
    )
    actual = values(
        storms.storm_systems(readings_df, coordinates_df),
        "origin_lon",
        "cells",
        "locations",
    )
    assert sorted(actual) == [(-180, 1, 1), (178, 24 * 70, 2)]


def test_coverage_counts_complete_24_hour_periods(spark):
    readings_df = make_readings_df(
        spark, reading(datetime(2024, 1, 1, 23)), reading(datetime(2024, 1, 3, 1))
    )
    assert (
        dict(monitoring.system_health(readings_df).collect())["Data Coverage (Days)"]
        == "1"
    )


def test_empty_tables_still_return_summary_metrics(spark):
    empty_df = make_readings_df(spark)
    assert values(monitoring.system_health(empty_df), "value") == [
        "0",
        "0",
        None,
        None,
        None,
        None,
    ]
    assert values(monitoring.data_quality(empty_df), "count") == [0, 0, 0, 0]
    regional_df = geography.regional_stats(empty_df, state_regions(spark), NOW)
    accuracy_df = forecasts.forecast_accuracy(empty_df, make_forecasts_df(spark), NOW)
    report_df = digests.summary_report(empty_df, regional_df, accuracy_df)
    assert values(report_df, "section", "value") == [
        ("system", value) for value in ("0", "0", None)
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_location_estimates_are_within_tolerance(spark, data_dirs, data):
    expected_rows = run_sql(
        data_dirs[data],
        """WITH dated AS (SELECT *, recorded_at::DATE::TIMESTAMP AS day FROM current_weather)
        SELECT day, count(*) AS readings, count(DISTINCT (city, state)) AS locations,
            count(DISTINCT (city, state, recorded_at)) AS observations,
            (SELECT count(DISTINCT (city, state)) FROM dated week
             WHERE week.day BETWEEN dated.day - INTERVAL 6 DAY AND dated.day) AS locations_7day
        FROM dated GROUP BY day ORDER BY day""",
    ).to_pylist()
    actual_rows = (
        health.active_locations_estimate(spark, data_dirs[data])
        .orderBy("day")
        .collect()
    )
    for row, expected in zip(actual_rows, expected_rows, strict=True):
        assert (row.day, row.readings) == (expected["day"], expected["readings"])
        for column in ("locations", "observations", "locations_7day"):
            assert row[column] == pytest.approx(expected[column], rel=0.03)


def test_extremes_list_the_hottest_then_the_coldest(spark):
    rows = [reading(NOW + timedelta(seconds=temp), temp) for temp in (2, 3, 1)]
    result_df = geography.temperature_extremes(make_readings_df(spark, *rows), NOW, k=2)
    assert values(result_df, "category", "temperature_f") == [
        ("Hottest", 3),
        ("Hottest", 2),
        ("Coldest", 1),
        ("Coldest", 2),
    ]


@pytest.mark.parametrize(
    ("lat", "lon"), [(10.0, 179.9), (-89.7, 3.0), (88.9, -180.0), (91.0, 0.0)]
)
def test_temperature_map_wraps_across_antimeridian_and_poles(spark, lat, lon):
    def to_unit_vector(latitude, longitude):
        latitude = np.radians(latitude)
        longitude = np.radians(longitude)
        return np.stack(
            [
                np.cos(latitude) * np.cos(longitude),
                np.cos(latitude) * np.sin(longitude),
                np.sin(latitude),
            ]
        )

    grid = np.mgrid[-89.5:90:0.5, -180:180:0.5].reshape(2, -1)
    within_radius = to_unit_vector(lat, lon) @ to_unit_vector(*grid) >= np.cos(
        100 / 6371
    )
    expected = list(map(tuple, grid.T[within_radius])) if abs(lat) <= 90 else []
    schema = make_schema(city=TEXT, state=TEXT, lat=DOUBLE, lon=DOUBLE)
    coordinates_df = create_local_df(spark, [("Ashby", "CA", lat, lon)], schema)
    actual = maps.temperature_map(
        make_readings_df(spark, reading()), coordinates_df
    ).collect()
    assert sorted((float(row.lat), float(row.lon)) for row in actual) == expected
    assert [row.estimated_temp for row in actual] == pytest.approx([50] * len(actual))
