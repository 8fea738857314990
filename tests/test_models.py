"""Test models against brute-force references, injected faults and holdout baselines."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import groupby, pairwise
from operator import attrgetter
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from skytally.models.climate_zones import climate_clusters
from skytally.models.faulty_feeds import faulty_feed_scores
from skytally.models.forecast_bias import correction_errors, forecast_bias_correction
from skytally.models.outlook import condition_outlook
from skytally.models.rain import prediction_errors, rain_next_hour
from skytally.queries import predictions
from skytally.queries.definitions import load_sql_definition
from skytally.schemas import DOUBLE, TEXT, make_schema
from skytally.session import create_local_df
from skytally.sources.landing import DataFolder
from tests.support.builders import (
    NOW,
    ago,
    forecast,
    make_forecasts_df,
    reading,
    make_readings_df,
)
from tests.support.compare import assert_same_rows, read_export, run_sql, values

SPLIT_TIME = predictions.HOLDOUT_START


@pytest.fixture(scope="module")
def awkward_series(spark, awkward_dir):
    rows = DataFolder(spark, awkward_dir).readings().collect()
    rows.sort(key=attrgetter("city", "state", "recorded_at", "event_id"))
    return {
        location: list(series)
        for location, series in groupby(rows, attrgetter("city", "state"))
    }


def test_outlook_matches_reference_markov_chain(spark, awkward_dir, awkward_series):
    expected = {}
    for location, series in awkward_series.items():
        successors = defaultdict(list)
        for earlier, later in pairwise(series):
            successors[earlier.summary].append(later.summary)
        probs = {series[-1].summary: 1.0}
        for step in range(1, 13):
            previous_probs, probs = probs, Counter()
            for summary, prob in previous_probs.items():
                next_summaries = successors[summary] or [summary]
                for next_summary in next_summaries:
                    probs[next_summary] += prob / len(next_summaries)
            expected |= {
                (*location, step, summary): prob for summary, prob in probs.items()
            }
    actual = predictions.condition_outlook(spark, awkward_dir).collect()
    assert len(actual) == len(expected)
    assert {tuple(row)[:4]: row.probability for row in actual} == pytest.approx(
        expected
    )


def test_condition_without_outgoing_transitions_is_absorbing(spark):
    readings_df = make_readings_df(
        spark, reading(ago(hours=1)), reading(summary="Foggy"), reading(city="Once")
    )
    outlook_df = condition_outlook(readings_df, steps=2)
    assert sorted(values(outlook_df, "city", "step", "summary", "probability")) == [
        ("Ashby", 1, "Foggy", 1),
        ("Ashby", 2, "Foggy", 1),
        ("Once", 1, "Clear", 1),
        ("Once", 2, "Clear", 1),
    ]


def test_daily_cycle_matches_least_squares_fit(spark, awkward_dir, awkward_series):
    expected = {}
    for location, series in awkward_series.items():
        recent_rows = [row for row in series if row.recorded_at >= ago(days=30)]
        angles = np.array(
            [2 * np.pi * row.recorded_at.hour / 24 for row in recent_rows]
        )
        if len(set(angles)) >= 12:
            design = np.column_stack(
                [np.ones_like(angles), np.cos(angles), np.sin(angles)]
            )
            temps = np.array([float(row.temperature_f) for row in recent_rows])
            coeffs = np.linalg.lstsq(design, temps)[0]
            expected[location] = (
                len(recent_rows),
                *coeffs,
                np.sqrt(np.mean((design @ coeffs - temps) ** 2)),
            )
    fits = predictions.daily_cycle_model(spark, awkward_dir).collect()
    actual = {row[:2]: row[2:] for row in fits}
    assert actual == {
        location: pytest.approx(fit, abs=0.000501) for location, fit in expected.items()
    }
    assert actual["Frozen", "CA"][1:] == (-3.33, 0, 0, 0)


def assert_valid_clusters(rows, cluster_count):
    """Assert that the rows form a valid k-means clustering.

    Each distance must be to the assigned centroid, which must be the nearest for at least 98% of
    points. The within-cluster sum of squares must not exceed that of temperature quintiles.
    """
    rows = sorted(rows, key=attrgetter("avg_temp", "city", "state"))
    features = np.array(
        [(row.avg_temp, row.avg_humidity, row.avg_wind_speed) for row in rows]
    )
    has_variance = np.ptp(features, axis=0) > 0
    points = (features - features.mean(axis=0)) / np.where(
        has_variance, features.std(axis=0), np.inf
    )
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(cluster_count))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(cluster_count)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    quintiles = [group for group in np.array_split(points, 5) if len(group)]
    assert (assigned_distances**2).sum() <= sum(
        ((g - g.mean(axis=0)) ** 2).sum() for g in quintiles
    ) + 1e-9


def test_clusters_are_valid_and_independent_of_partitioning(spark, sample_dir):
    clustered_rows = predictions.climate_clusters(spark, sample_dir).collect()
    assert_valid_clusters(clustered_rows, 5)
    repartitioned_df = DataFolder(spark, sample_dir).readings().repartition(7)
    rerun_assignments = values(
        climate_clusters(repartitioned_df, NOW), "city", "state", "cluster"
    )
    assert sorted(rerun_assignments) == sorted(
        (row.city, row.state, row.cluster) for row in clustered_rows
    )


@pytest.mark.parametrize(
    "temps",
    [
        [5],
        [5] * 7,
        [1, 1, 2],
        [0] * 300 + [1, 2, 3, 4],
        [0] * 200 + [9],
        list(range(53)),
    ],
)
def test_clustering_handles_few_or_duplicate_points(spark, temps):
    rows = [
        reading(temp=temp, city=f"Town {index}") for index, temp in enumerate(temps)
    ]
    clustered_rows = climate_clusters(
        make_readings_df(spark, *rows), NOW, min_readings=1
    ).collect()
    assert len(clustered_rows) == len(temps)
    assert_valid_clusters(clustered_rows, min(5, len(set(temps))))


def test_bias_correction_beats_location_mean_bias_baseline(spark, sample_dir):
    expected = run_sql(
        sample_dir,
        f"""SELECT id, f.city, f.state, forecast_hour, temperature_f::DOUBLE AS forecast_temp,
            avg_temp AS actual_temp,
            abs(forecast_temp - actual_temp - coalesce(
                avg(temperature_f - avg_temp) FILTER (forecast_hour < '{SPLIT_TIME}')
                OVER (PARTITION BY f.city, f.state), 0)) AS baseline_error
        FROM forecast_comparison f LEFT JOIN ({load_sql_definition("hourly_means")}) h
            ON (h.city, h.state, hour) = (f.city, f.state, date_trunc('hour', forecast_hour))
        QUALIFY forecast_hour >= '{SPLIT_TIME}'""",
    )
    corrected_df = predictions.forecast_bias_correction(spark, sample_dir)
    assert_same_rows(
        corrected_df.drop("corrected_temp").toArrow(), expected.drop("baseline_error")
    )
    assert np.isfinite(values(corrected_df, "corrected_temp")).all()
    baseline_mae = expected.to_pandas()["baseline_error"].mean()
    assert correction_errors(corrected_df).first().mae_after < 0.9 * baseline_mae


def test_bias_correction_does_not_train_on_holdout_data(spark):
    readings_df = make_readings_df(spark, reading(ago(days=3), 48), reading(NOW, -40))
    forecasts_df = make_forecasts_df(
        spark, forecast(ago(days=3)), forecast(), forecast(city="Unseen")
    )
    trained_df = forecast_bias_correction(readings_df, forecasts_df, SPLIT_TIME)
    assert values(trained_df, "corrected_temp") == [48, 48]
    untrained_df = forecast_bias_correction(
        readings_df, forecasts_df, datetime(2020, 1, 1)
    )
    assert values(untrained_df, "corrected_temp") == [50, 50, 50]


def test_rain_probabilities_beat_persistence_baseline(spark, sample_dir):
    expected = run_sql(
        sample_dir,
        f"""WITH hours AS (
            SELECT city, state, date_trunc('hour', recorded_at) AS hour,
                bool_or(precipitation_inch > 0) AS wet_now
            FROM current_weather GROUP BY ALL)
        SELECT a.*, b.wet_now AS wet_next,
            avg(b.wet_now::INT) FILTER (b.hour < '{SPLIT_TIME}')
                OVER (PARTITION BY a.wet_now) AS baseline
        FROM hours a LEFT JOIN hours b
            ON (b.city, b.state, b.hour) = (a.city, a.state, a.hour + INTERVAL 1 HOUR)
        QUALIFY a.hour >= '{SPLIT_TIME}'""",
    )
    predictions_df = rain_next_hour(
        DataFolder(spark, sample_dir).readings(), SPLIT_TIME
    )
    assert_same_rows(predictions_df.drop("probability").toArrow(), expected)
    assert all(0 <= prob <= 1 for prob in values(predictions_df, "probability"))
    errors = prediction_errors(predictions_df).first()
    assert errors.model_mse < 0.95 * errors.baseline_mse


def test_rain_probabilities_do_not_use_future_data(spark, sample_dir):
    truncated_df = (
        DataFolder(spark, sample_dir)
        .readings()
        .where("recorded_at < '2024-02-14 12:00'")
    )
    columns = ("city", "state", "hour", "probability")
    early_rows = set(values(rain_next_hour(truncated_df, SPLIT_TIME), *columns))
    assert early_rows and early_rows < set(
        values(predictions.rain_next_hour(spark, sample_dir), *columns)
    )


def test_injected_faults_are_detected_and_classified(spark):
    rng = Random(6)
    faults = {
        "Stuck": "stuck",
        "Zeros": "zero_filled",
        "Hot": "off_forecast",
        "Far": "misplaced",
    }
    readings, forecasts, locations = [], [], []
    for city in [*faults, *(f"Town {index}" for index in range(20))]:
        lat, lon, geocoded_state = (
            (44, -70, "ME") if city == "Far" else (36 + rng.random(), -120, "CA")
        )
        locations.append((city, "CA", float(lat), float(lon), geocoded_state))
        for hours_ago in range(48):
            true_temp = round(50 + 8 * np.sin(hours_ago / 4) + rng.gauss(0, 1), 1)
            reported_temp = {"Stuck": 50, "Hot": round(true_temp + 25, 1)}.get(
                city, true_temp
            )
            pressure = 0 if city == "Zeros" and hours_ago % 2 else 1000
            readings.append(
                reading(
                    ago(hours=hours_ago),
                    reported_temp,
                    city=city,
                    pressure_hpa=pressure,
                )
            )
            forecasts.append(
                forecast(
                    ago(hours=hours_ago),
                    round(true_temp + rng.gauss(0, 1), 1),
                    city=city,
                )
            )
    coordinates_df = create_local_df(
        spark,
        locations,
        make_schema(city=TEXT, state=TEXT, lat=DOUBLE, lon=DOUBLE, found_in=TEXT),
    )
    scores = faulty_feed_scores(
        make_readings_df(spark, *readings, reading(city="Alone", state="")),
        make_forecasts_df(spark, *forecasts),
        coordinates_df,
    ).collect()
    assert len(scores) == len(locations) + 1
    assert {
        row.city: row.suspected_fault for row in scores if row.suspected_fault
    } == faults


def test_every_sample_feed_is_scored(spark, sample_dir):
    scores = predictions.faulty_feed_scores(spark, sample_dir).collect()
    locations = (
        DataFolder(spark, sample_dir)
        .readings()
        .select("city", "state")
        .distinct()
        .collect()
    )
    assert sorted((row.city, row.state) for row in scores) == sorted(locations)
    assert all((row.suspected_fault is not None) == (row.score > 4) for row in scores)


@pytest.mark.parametrize(
    ("query", "figure", "to_beat"),
    [
        (predictions.rain_next_hour, "model_mse", "baseline_mse"),
        (predictions.forecast_bias_correction, "mae_after", "mae_before"),
    ],
)
def test_model_exports_holdout_error_metrics(
    spark, sample_dir, tmp_path, query, figure, to_beat
):
    with patch.object(predictions, "scratch_folder", return_value=str(tmp_path)):
        query(spark, sample_dir)
    (errors,) = read_export(spark, f"{tmp_path}/held_out_errors.json").collect()
    assert 0 < errors[figure] < errors[to_beat]
