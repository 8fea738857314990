"""Test operators against brute-force references on skewed input."""

from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise, product
from operator import itemgetter
from random import Random

import numpy as np
import pytest

from skytally.analyses.forecasts import forecast_error_percentiles
from skytally.operators.components import connected_components
from skytally.operators.joins import join_skewed
from skytally.operators.kmeans import kmeans
from skytally.operators.pairing import compute_pair_partial_sums
from skytally.operators.segments import (
    READING_ORDER,
    with_segments,
    with_previous,
    with_running_totals,
)
from skytally.schemas import LONG, make_schema
from skytally.session import create_local_df
from tests.support.builders import (
    NOW,
    ago,
    forecast,
    make_forecasts_df,
    reading,
    make_readings_df,
)
from tests.support.compare import values
from tests.support.spark import get_final_plan, settings


@pytest.fixture(scope="module")
def skewed_rows():
    """Return readings where half share the same city and timestamp."""
    rng = Random(2)
    uniform_rows = [
        reading(
            ago(minutes=rng.randrange(99)),
            city=f"Town {rng.randrange(20)}",
            humidity=n % 99,
        )
        for n in range(2000)
    ]
    return uniform_rows + [
        reading(NOW, city="Town 0", humidity=n % 7) for n in range(2000)
    ]


def group_into_series(rows):
    sorted_rows = sorted(rows, key=itemgetter("city", *READING_ORDER))
    return [list(series) for _, series in groupby(sorted_rows, itemgetter("city"))]


@pytest.mark.parametrize("partitions", [1, 8, 5000])
def test_previous_reading_is_independent_of_partition_count(
    spark, skewed_rows, partitions
):
    expected = {
        row["event_id"]: previous_row and previous_row["event_id"]
        for series in group_into_series(skewed_rows)
        for previous_row, row in pairwise([None, *series])
    }
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        lagged_df = with_previous(make_readings_df(spark, *skewed_rows), "event_id")
    assert Counter(values(lagged_df, "event_id", "previous_event_id")) == Counter(
        expected.items()
    )


def test_running_totals_carry_across_segments(spark, skewed_rows):
    expected = {
        row["event_id"]: total
        for series in group_into_series(skewed_rows)
        for row, total in zip(series, accumulate(row["humidity"] for row in series))
    }
    segmented_df = with_segments(make_readings_df(spark, *skewed_rows), READING_ORDER)
    totals_df = with_running_totals(segmented_df, READING_ORDER, total="humidity")
    assert dict(values(totals_df, "event_id", "total")) == expected


def test_segments_split_rows_with_identical_timestamps(spark, skewed_rows):
    segmented_df = with_segments(make_readings_df(spark, *skewed_rows), READING_ORDER)
    assert (
        max(Counter(values(segmented_df, "city", "segment")).values())
        < len(skewed_rows) / 10
    )


def test_skew_join_splits_hot_key(spark):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 999) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_skewed(facts_df, facts_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").sum("id", "count")
        )


def test_pair_partial_sums_match_cross_join_totals(spark):
    rng = Random(3)

    def make_samples():
        return [(rng.randint(-40, 40) * 25, rng.choice("abc")) for _ in range(300)]

    predicted = make_samples()
    observed = make_samples()
    partial_sums_df = compute_pair_partial_sums(
        make_forecasts_df(
            spark, *(forecast(NOW, t / 100, forecast_summary=s) for t, s in predicted)
        ),
        make_readings_df(
            spark, *(reading(NOW, t / 100, summary=s) for t, s in observed)
        ),
    )
    errors = [abs(f - r) for (f, _), (r, _) in product(predicted, observed)]
    matches = sum(f == r for (_, f), (_, r) in product(predicted, observed))
    totals_df = partial_sums_df.selectExpr(
        "sum(pairs)",
        "sum(matches)",
        "sum(error_total)",
        "sum(error_squares)",
        "max(error_max)",
    )
    assert totals_df.collect() == [
        (
            len(errors),
            matches,
            sum(errors),
            sum(error**2 for error in errors),
            max(errors),
        )
    ]


@pytest.mark.parametrize("rank_error", [2 / 256, 0.002])
def test_error_percentiles_are_within_rank_error(spark, rank_error):
    rng = Random(4)
    temps = {
        "CA": [
            [round(rng.gauss(50, 9), 2) for _ in range(1500)] + [50] * 700
            for _ in range(2)
        ],
        "ME": [[1, 2], [0.5, 7, 7]],
        "": [[-3], [-3]],
    }
    actual = forecast_error_percentiles(
        make_readings_df(
            spark, *(reading(NOW, t, state=s) for s in temps for t in temps[s][1])
        ),
        make_forecasts_df(
            spark, *(forecast(NOW, t, state=s) for s in temps for t in temps[s][0])
        ),
        rank_error,
    ).collect()
    assert {row.state for row in actual} == temps.keys()
    for row in actual:
        errors = np.abs(np.subtract.outer(*temps[row.state])).round(2)
        assert (row.pair_count, row.max_error) == (errors.size, errors.max())
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p95, 0.95)]:
            assert (errors < estimate).mean() <= quantile + rank_error
            assert (errors <= estimate).mean() >= quantile - rank_error


def test_connected_components_handles_long_and_disconnected_chains(spark):
    rng = Random(5)
    chain = rng.sample(range(10_000), 3000)
    block_by_node = {node: index // 2 for index, node in enumerate(chain)}
    edges = [
        edge for index, edge in enumerate(pairwise(chain)) if index < 2200 or index % 7
    ]
    edges_df = create_local_df(
        spark,
        [(a, b, block_by_node[a], block_by_node[b]) for a, b in edges],
        make_schema(source=LONG, target=LONG, source_block=LONG, target_block=LONG),
    )
    component_by_node = defaultdict(set)
    for a, b in edges:
        component_by_node[b] = component_by_node[a]
        component_by_node[a] |= {a, b}
    expected = {(node, min(component)) for node, component in component_by_node.items()}
    assert Counter(values(connected_components(edges_df), "node", "root")) == Counter(
        expected
    )


def test_kmeans_converges_to_nearest_centroid_assignments(spark):
    points_df = spark.range(300).selectExpr("id", "exp(id / 60) AS x")
    clustered_rows = kmeans(points_df, ["x"], ["id"], k=3, tolerance=0).collect()
    centroids = [
        np.mean([row.x for row in clustered_rows if row.cluster == cluster])
        for cluster in range(3)
    ]
    assert all(
        np.abs(np.subtract(centroids, row.x)).argmin() == row.cluster
        for row in clustered_rows
    )
