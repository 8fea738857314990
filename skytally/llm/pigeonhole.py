"""Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, summing to d - m + 1.
Two fingerprints within distance d are then within the threshold of at least one partition. Any
such allocation finds every neighbour, so each fingerprint uses its cheapest one: it skips
partitions where it falls in a hot bucket and searches a larger radius in others.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.workers import prepare_workers
from skytally.operators.joins import SaltingPlan

FINGERPRINT_BITS = 64
# Relative cost of a probe: it is shuffled and sorted, whereas a candidate is only compared.
_CANDIDATES_PER_PROBE = 16
# The cost model uses exact sizes for the largest buckets and assumes the rest are uniform.
_MAX_TRACKED_BUCKETS = 1024
_MIN_HOT_BUCKET_SIZE = 16
_PLANNING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class BitPartition:
    """A subset of fingerprint bits. Fingerprints that match on these bits share a bucket.

    Attributes:
        bits: Bit positions, counted from the least significant bit.
        population: Total number of fingerprints.
        crowds: Sizes of the hot buckets, keyed by masked fingerprint.
    """

    bits: Sequence[int]
    population: int
    crowds: dict[int, int] = field(default_factory=dict)

    def costs(self, fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate each fingerprint's search cost at every threshold from -1 to `max_distance`."""
        hot_buckets = np.array(list(self.crowds), np.int64)
        sizes = np.array(list(self.crowds.values()), np.float64)
        diff_bits = (fingerprints & _bitmask(self.bits))[:, None] ^ hot_buckets
        distances = np.bitwise_count(diff_bits.view(np.uint64))
        probe_cost = _CANDIDATES_PER_PROBE + (self.population - sizes.sum()) / 2 ** len(
            self.bits
        )
        radius_costs = [
            comb(len(self.bits), radius) * probe_cost + (distances == radius) @ sizes
            for radius in range(max_distance + 1)
        ]
        return np.column_stack([np.zeros(len(fingerprints)), *radius_costs]).cumsum(
            axis=1
        )

    def buckets_around(self, fingerprints: np.ndarray, threshold: int) -> np.ndarray:
        """Return the buckets within Hamming distance `threshold` of each fingerprint's bucket."""
        flip_masks = [
            _bitmask(bits)
            for n in range(threshold + 1)
            for bits in combinations(self.bits, n)
        ]
        return (fingerprints & _bitmask(self.bits))[:, None] ^ np.array(
            flip_masks, np.int64
        )


def find_hamming_pairs(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the (`high`, `low`) node pairs whose fingerprints are within `max_distance` bits.

    `fingerprints_df` must have one row per distinct `fingerprint`, each with a unique `node`, so
    the distance bounds the number of neighbours. It is scanned several times.
    """
    prepare_workers(fingerprints_df.sparkSession)
    partitions = _partitions(fingerprints_df, max_distance)

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PLANNING_BATCH_SIZE):
                yield from _generate_probes(
                    batch.slice(start, _PLANNING_BATCH_SIZE), partitions, max_distance
                )

    probes_df = fingerprints_df.mapInArrow(
        generate_probe_batches, "part INT, bucket BIGINT, high BIGINT, sought BIGINT"
    )
    index_df = _build_bucket_index(
        fingerprints_df, [partition.bits for partition in partitions]
    )
    return (
        SaltingPlan.of(index_df, "part", "bucket")
        .join(index_df, probes_df, "fingerprint", "inner")
        .filter(f"node < high AND bit_count(fingerprint ^ sought) <= {max_distance:d}")
        .selectExpr("high", "node AS low")
    )


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's cheapest thresholds that guarantee full recall, and their cost.

    `costs` holds one cost matrix per partition. Thresholds start at -1, and each increment uses one
    unit of a budget of distance + 1, all of which must be allocated. Dynamic programming tracks the
    minimum cost of each budget over the partitions processed so far.
    """
    num_rows, num_options = costs[0].shape
    min_costs, backpointers = costs[0], [np.tile(np.arange(num_options), (num_rows, 1))]
    for cost in costs[1:]:
        splits = [
            min_costs[:, budget::-1] + cost[:, : budget + 1]
            for budget in range(num_options)
        ]
        min_costs = np.column_stack([split.min(axis=1) for split in splits])
        backpointers.append(np.column_stack([split.argmin(axis=1) for split in splits]))
    remaining = np.full(num_rows, num_options - 1)
    thresholds = []
    for choices in reversed(backpointers):
        allocated = choices[np.arange(num_rows), remaining]
        thresholds.insert(0, allocated - 1)
        remaining = remaining - allocated
    return np.column_stack(thresholds), min_costs[:, -1]


def group_correlated_bits(correlation: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into evenly sized groups, greedily adding the most correlated bit to each.

    This concentrates skew in a few partitions, which fingerprints in hot buckets can then skip.
    """
    abs_correlation = np.abs(correlation)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_groups in range(num_groups, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_groups):
            scores = abs_correlation[np.ix_(unassigned, group or unassigned)].sum(
                axis=1
            )
            group.append(unassigned.pop(scores.argmax()))
        groups.append(sorted(group))
    return groups


def _partitions(fingerprints_df: DataFrame, max_distance: int) -> list[BitPartition]:
    num_fingerprints, correlation = _bit_correlation(fingerprints_df)

    def estimate_uniform_cost(groups: list[list[int]]) -> float:
        placeholder = np.zeros(1, np.int64)
        costs = [
            BitPartition(bits, num_fingerprints).costs(placeholder, max_distance)
            for bits in groups
        ]
        return allocate_thresholds(costs)[1][0]

    # Larger inputs favour fewer, wider bit partitions.
    groupings = [
        group_correlated_bits(correlation, n) for n in range(1, max_distance + 2)
    ]
    groups = min(groupings, key=estimate_uniform_cost)
    sizes_df = (
        _build_bucket_index(fingerprints_df, groups).groupBy("part", "bucket").count()
    )
    hot_buckets = (
        sizes_df.filter(f"count >= {_MIN_HOT_BUCKET_SIZE}")
        .orderBy(F.desc("count"))
        .take(_MAX_TRACKED_BUCKETS)
    )
    return [
        BitPartition(
            bits,
            num_fingerprints,
            {bucket: n for part, bucket, n in hot_buckets if part == i},
        )
        for i, bits in enumerate(groups)
    ]


def _bit_correlation(fingerprints_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the pairwise bit correlation matrix."""
    dim = FINGERPRINT_BITS + 1

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((dim, dim), np.int64)
        for batch in batches:
            # An extra column of ones yields the row count and the per-bit counts.
            bits = np.ones((batch.num_rows, dim))
            bits[:, :FINGERPRINT_BITS] = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)
                & 1
            )
            cooccurrences += (bits.T @ bits).astype(np.int64)
        cells = np.flatnonzero(cooccurrences)
        yield pa.record_batch({"cell": cells, "n": cooccurrences.flat[cells]})

    counts_df = fingerprints_df.mapInArrow(count_cooccurrences, "cell BIGINT, n BIGINT")
    cooccurrences = np.zeros((dim, dim))
    for cell, n in counts_df.groupBy("cell").sum("n").collect():
        cooccurrences.flat[cell] = n
    probs = cooccurrences / max(cooccurrences[-1, -1], 1)
    covariance = (probs - np.outer(probs[-1], probs[-1]))[
        :FINGERPRINT_BITS, :FINGERPRINT_BITS
    ]
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return int(cooccurrences[-1, -1]), covariance / np.outer(stddev, stddev)


def _build_bucket_index(
    fingerprints_df: DataFrame, groups: Sequence[Sequence[int]]
) -> DataFrame:
    buckets_sql = ", ".join(f"fingerprint & {_bitmask(bits)}L" for bits in groups)
    return fingerprints_df.selectExpr(
        "*", f"posexplode(array({buckets_sql})) AS (part, bucket)"
    )


def _generate_probes(
    batch: pa.RecordBatch, partitions: Sequence[BitPartition], max_distance: int
) -> Iterator[pa.RecordBatch]:
    nodes = batch["node"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    thresholds, _ = allocate_thresholds(
        [p.costs(fingerprints, max_distance) for p in partitions]
    )
    for part, partition in enumerate(partitions):
        for threshold in set(thresholds[:, part].tolist()) - {-1}:
            row_mask = thresholds[:, part] == threshold
            buckets = partition.buckets_around(fingerprints[row_mask], threshold)
            yield pa.record_batch(
                {
                    "part": np.full(buckets.size, part, np.int32),
                    "bucket": buckets.ravel(),
                    "high": nodes[row_mask].repeat(buckets.shape[1]),
                    "sought": fingerprints[row_mask].repeat(buckets.shape[1]),
                }
            )


def _bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
