"""Size-balanced sharding using range partitioning with sampled splitters."""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Row

from skytally.functions import named
from skytally.session import get_shuffle_partitions, staged

_DOC_ID_HASH_BITS = 24
_SAMPLES_PER_RANGE = 8

# Record size is the UTF-8 byte length of the text plus eight bytes for the id.
DOCUMENT_SIZE = "nvl(octet_length(text), 0) + 8L"
# The high bits randomize the order and colocate duplicate texts; the low bits break ties by id hash.
DOCUMENT_KEY = (
    f"shiftleft(xxhash64(nvl(text, '')), {_DOC_ID_HASH_BITS})"
    f" | shiftrightunsigned(xxhash64(doc_id), {64 - _DOC_ID_HASH_BITS})"
)


@dataclass(frozen=True)
class ShardPlan:
    """A mapping of key ranges to shards. Shards span many ranges so no task must hold a whole one.

    Attributes:
        key: SQL expression for the partition key.
        splitters: Inclusive lower bound of each range except the first.
        shards: Shard id of each range.
        first_slots: Row offset of each range within its shard.
    """

    key: str
    splitters: Sequence[int]
    shards: Sequence[int]
    first_slots: Sequence[int]

    def assign(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows this plan was built from and add `shard` and `slot` columns.

        Slots are contiguous from 0, ordered by key and then `doc_id`. Every row gets a slot,
        including duplicates and null ids. Existing `shard` and `slot` columns are replaced.
        """
        keyed_df = df.drop("shard", "slot").selectExpr(
            f"{self.key} AS key", "struct(*) AS whole"
        )
        rank_sql = (
            "row_number() OVER (PARTITION BY range ORDER BY key, whole.doc_id) - 1"
        )
        return _with_range(keyed_df, self.splitters).selectExpr(
            "whole.*",
            f"int({_array_literal(self.shards)}[range]) AS shard",
            f"{_array_literal(self.first_slots)}[range] + {rank_sql} AS slot",
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write Parquet to a new directory, partitioned by shard, with each file sorted by slot."""
        sharded_df = self.assign(df).sortWithinPartitions("shard", "slot")
        sharded_df.write.partitionBy("shard").parquet(path)


def plan_shards(
    df: DataFrame,
    num_shards: int,
    key: str = DOCUMENT_KEY,
    size: str = DOCUMENT_SIZE,
    tolerance: float = 0.02,
) -> ShardPlan:
    """Compute ranges of the integer `key` that balance total `size` across shards.

    Keys are sampled in proportion to size, and their quantiles become splitters. Exact range sizes
    are then computed, and oversized ranges are resampled and split until none remain. A shard
    deviates from its share of the remaining data by at most about half of `tolerance` or half of
    the largest row. Keys that differ only in their low 24 bits, such as those of duplicate texts,
    form a group. Shard boundaries fall between groups unless a group is too large.

    Rows with the same key are never split. A null key is treated as 0, and a size that is null or
    below 1 as 1. Shards are empty only if there are fewer non-empty ranges than shards.
    """
    if num_shards < 1 or not 0 < tolerance <= 1:
        raise ValueError(
            "There must be a shard, and the tolerance must be above 0 and at most 1."
        )
    key = f"nvl(bigint({key}), 0L)"
    with staged(
        df.selectExpr(f"{key} AS key", f"greatest({size}, 1L) AS size")
    ) as records_df:
        splitters, ranges = [], _compute_range_stats(records_df, [])
        total_size = sum(stats.size for stats in ranges)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        max_size = total_size * min(tolerance / num_shards, 1 / (2 * num_partitions))
        while oversized := [
            r for r in ranges if r.size > max_size and r.lowest < r.highest
        ]:
            splitters = sorted(
                {
                    *splitters,
                    *_split_oversized_ranges(
                        records_df, splitters, oversized, max_size
                    ),
                }
            )
            ranges = _compute_range_stats(records_df, splitters)
    max_deviation = (
        max([total_size * tolerance / num_shards, *(stats.largest for stats in ranges)])
        / 2
    )
    shard_ranges = _assign_ranges_to_shards(ranges, num_shards, max_deviation)
    return ShardPlan(
        key,
        splitters=[stats.lowest for stats in ranges[1:]],
        shards=[shard for shard, assigned in enumerate(shard_ranges) for _ in assigned],
        first_slots=[
            n
            for assigned in shard_ranges
            for n in accumulate((r.rows for r in assigned[:-1]), initial=0)
        ],
    )


def _compute_range_stats(records_df: DataFrame, splitters: Sequence[int]) -> list[Row]:
    """Return statistics for each non-empty range, in key order."""
    size_aggs = named(rows="count(1)", size="sum(size)", largest="max(size)")
    key_bounds = named(lowest="min(key)", highest="max(key)")
    return sorted(
        _with_range(records_df, splitters)
        .groupBy("range")
        .agg(*size_aggs, *key_bounds)
        .collect()
    )


def _split_oversized_ranges(
    records_df: DataFrame,
    splitters: Sequence[int],
    oversized: Sequence[Row],
    max_size: float,
) -> set[int]:
    """Return splitters that divide the oversized ranges into subranges of about `max_size / 2`.

    Each row is sampled with probability `size / stride` and weighted by the larger of `stride` and
    its own size. The sample size depends only on the number of subranges.
    """
    stride = max_size / (2 * _SAMPLES_PER_RANGE)
    expected_samples = round(sum(stats.size for stats in oversized) / stride)
    uniform_sql = f"shiftrightunsigned(xxhash64(key, {len(splitters)}), 11) / {2**53}"
    candidates_df = records_df.filter(f"size > {stride!r}D * {uniform_sql}").distinct()
    sampled_rows = (
        _with_range(candidates_df, splitters)
        .filter(f"range IN ({', '.join(str(r.range) for r in oversized)})")
        .orderBy("key")
        .take(4 * expected_samples)
    )
    samples_by_range = {
        range_id: list(rows)
        for range_id, rows in groupby(sorted(sampled_rows), lambda r: r.range)
    }
    new_splitters = set()
    for stats in oversized:
        range_splitters, subrange_size = set(), 0
        for sample in samples_by_range.get(stats.range, []):
            weight = max(sample.size, stride)
            if subrange_size + weight > max_size / 2 and sample.key > stats.lowest:
                group_start = sample.key >> _DOC_ID_HASH_BITS << _DOC_ID_HASH_BITS
                is_new_boundary = (
                    group_start > stats.lowest and group_start not in range_splitters
                )
                range_splitters.add(group_start if is_new_boundary else sample.key)
                subrange_size = 0
            subrange_size += weight
        new_splitters |= range_splitters or {(stats.lowest + stats.highest + 1) // 2}
    return new_splitters


def _assign_ranges_to_shards(
    ranges: Sequence[Row], num_shards: int, max_deviation: float
) -> list[Sequence[Row]]:
    """Assign consecutive ranges to each shard, targeting an equal share of the remaining size."""
    offsets = list(accumulate((stats.size for stats in ranges), initial=0))

    def boundary_cost(stop: int, target: float) -> float:
        splits_group = (
            ranges[stop - 1].highest ^ ranges[stop].lowest
        ) >> _DOC_ID_HASH_BITS == 0
        deviation = abs(offsets[stop] - target)
        return (
            max_deviation + deviation
            if splits_group or deviation > max_deviation
            else deviation
        )

    shard_ranges, start = [], 0
    for remaining_shards in range(min(num_shards, len(ranges)), 1, -1):
        target = offsets[start] + (offsets[-1] - offsets[start]) / remaining_shards
        max_stop = min(
            bisect_right(offsets, target + max_deviation),
            len(ranges) - remaining_shards + 1,
        )
        stop = min(
            range(start + 1, max_stop + 1), key=lambda stop: boundary_cost(stop, target)
        )
        shard_ranges.append(ranges[start:stop])
        start = stop
    return [*shard_ranges, ranges[start:]] if ranges else []


def _with_range(df: DataFrame, splitters: Sequence[int]) -> DataFrame:
    """Add a `range` column: the number of splitters <= `key`, found by binary search."""
    steps_sql = _array_literal(
        [2**bit for bit in reversed(range(len(splitters).bit_length()))]
    )
    condition = (
        f"try_element_at({_array_literal(splitters)}, int(passed + step)) <= key"
    )
    search_sql = f"aggregate({steps_sql}, 0L, (passed, step) -> if({condition}, passed + step, passed))"
    return df.selectExpr("*", f"int({search_sql}) AS range")


def _array_literal(values: Sequence[int]) -> str:
    """Return SQL for a constant array, JSON-encoded to use one plan node instead of thousands."""
    return f"from_json('{list(values)}', 'ARRAY<BIGINT>')"
