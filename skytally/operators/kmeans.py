"""Deterministic k-means clustering that is independent of input partitioning.

MLlib's k-means initialises from a random sample, which depends on the partitioning. This version
initialises from equal-sized groups in a given sort order and sums coordinates exactly as decimals.
No iteration increases the within-cluster sum of squares, so it never exceeds that of those groups.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from skytally.functions import named
from skytally.session import materialize

Centroids = list[tuple[float, ...]]


def kmeans(
    points: DataFrame,
    features: Sequence[str],
    init_order: Sequence[str],
    k: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add each point's `cluster` and its `distance` from that cluster's centroid.

    All `k` clusters are used, unless there are fewer distinct points. Iteration continues until
    convergence, which is guaranteed because each step reduces the within-cluster sum of squares.

    Args:
        points: The points to cluster.
        features: Feature columns, which should be standardised.
        init_order: Columns that define a total order, used to assign the initial clusters.
        k: The number of clusters.
        tolerance: Stop once at most this fraction of the points would be reassigned.
    """
    grouped = _assign_initial_clusters(points, init_order, k)
    centroids = [
        _get_centroid(group)
        for group in _collect_cluster_stats(grouped, features, "start_group")
    ]
    if not centroids:
        return points.select("*", *named(cluster="0", distance="0D"))

    # Loop invariant: `centroids` are the means of the clusters defined by `assignment`.
    assignment = "start_group"
    while True:
        nearest = _nearest_centroid_sql(features, centroids)
        clusters = _collect_cluster_stats(
            grouped, features, nearest, previous=assignment
        )
        if len(clusters) < len(centroids):
            nonempty_centroids = [centroids[cluster.cluster] for cluster in clusters]
            nearest, clusters = _reseed_empty_clusters(
                grouped, features, nonempty_centroids, k
            )
        elif sum(c.moved for c in clusters) <= tolerance * sum(
            c.size for c in clusters
        ):
            break
        assignment, centroids = nearest, [
            _get_centroid(cluster) for cluster in clusters
        ]

    distance = f"sqrt({_squared_distances_sql(features, centroids)}[cluster])"
    clustered = grouped.select("*", *named(cluster=assignment))
    return clustered.select(*points.columns, "cluster", *named(distance=distance))


def _assign_initial_clusters(
    points: DataFrame, order: Sequence[str], k: int
) -> DataFrame:
    """Add `start_group`, like `ntile(k)` but without moving all points to a single partition."""
    numbered = materialize(
        points.orderBy(*order).select(
            "*",
            *named(part="spark_partition_id()", serial="monotonically_increasing_id()"),
        )
    )
    # IDs are consecutive within a partition, so one offset per partition gives global ranks.
    partition_stats = numbered.groupBy("part").agg(
        *named(first="min(serial)", size="count(*)")
    )
    partitions = sorted(partition_stats.collect())
    *start_ranks, total = accumulate((p.size for p in partitions), initial=0)
    offsets = {
        p.part: start_rank - p.first for p, start_rank in zip(partitions, start_ranks)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    group_size, remainder = divmod(total, k)
    rank = f"serial + array({offsets_sql})[part]"
    boundary_flags = [
        f"int({rank} >= {group * group_size + min(group, remainder)})"
        for group in range(1, k)
    ]
    return numbered.select(
        *points.columns, *named(start_group=" + ".join(["0", *boundary_flags]))
    )


def _collect_cluster_stats(
    points: DataFrame, features: Sequence[str], assignment: str, previous: str = "0"
) -> list[Row]:
    """Collect each non-empty cluster's `size`, `mean` and count of points that `moved` into it."""
    means = ", ".join(
        f"double(avg(CAST({feature} AS DECIMAL(24, 15))))" for feature in features
    )
    return sorted(
        points.select(*features, *named(cluster=assignment, previous=previous))
        .groupBy("cluster")
        .agg(
            *named(
                size="count(*)",
                moved="count_if(cluster != previous)",
                mean=f"array({means})",
            )
        )
        .collect()
    )


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centroids: Centroids, k: int
) -> tuple[str, list[Row]]:
    """Seed clusters at the farthest points until there are `k` or no distinct points remain."""
    while True:
        nearest = _nearest_centroid_sql(features, centroids)
        clusters = _collect_cluster_stats(points, features, nearest)
        if len(clusters) < len(centroids):
            centroids = [centroids[cluster.cluster] for cluster in clusters]
            continue
        sq_distance = f"array_min({_squared_distances_sql(features, centroids)})"
        max_sq_distance, *point = points.selectExpr(
            f"max(array({sq_distance}, {', '.join(features)}))"
        ).first()[0]
        if len(centroids) == k or max_sq_distance < 1e-24:
            return nearest, clusters
        centroids = [*centroids, tuple(point)]


def _get_centroid(cluster: Row) -> tuple[float, ...]:
    return tuple(cluster.mean)


def _squared_distances_sql(features: Sequence[str], centroids: Centroids) -> str:
    def squared_distance_to(centroid: tuple[float, ...]) -> str:
        return " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(features, centroid)
        )

    return f"array({', '.join(map(squared_distance_to, centroids))})"


def _nearest_centroid_sql(features: Sequence[str], centroids: Centroids) -> str:
    distances = _squared_distances_sql(features, centroids)
    return f"int(array_position({distances}, array_min({distances})) - 1)"
