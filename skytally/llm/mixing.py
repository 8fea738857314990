"""Weighted mixing of data sources using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. The mixture is
a sequence of slots holding one block each. Block k of a source with weight w is released at slot
floor(k / w) and is due before slot ceil((k + 1) / w). Each slot is assigned the released block with
the earliest deadline, so after any t slots a source is less than one block away from w * t.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import count, islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.llm.corpus import deduplicate_by_id
from skytally.llm.skew import broadcast_if_small, with_exclusive_prefix_sum
from skytally.llm.workers import prepare_workers
from skytally.session import materialize, get_shuffle_partitions, create_local_df

# Capped because every task needs the weights of all sources.
MAX_SOURCES = 100_000

# Maximum denominator when converting shares to integer quotas, matching float precision.
_MAX_QUOTA_RESOLUTION = 10**16
_SLOTS_PER_CHUNK = 2**16
_QUOTA_SCHEMA = "listed STRING, number BIGINT, quota BIGINT, blocks BIGINT"

Weights = Mapping[str | None, float]


def schedule_mixture(
    docs: DataFrame,
    weights: Weights | None = None,
    block_size: int = 8192,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign documents to mixture slots, returning one row per document span within a block.

    A document's size is its length in code points plus one separator. Output columns: `doc_id`,
    `source`, its `weight`, the `epoch`, the span's `start` and `length`, its `block` and `offset` within
    it, the block's `release`, `deadline` and `slot`, and a `selected` flag. The mixture ends once a
    source has been read `max_epochs` times; any remaining first-epoch spans have a null slot.

    Args:
        docs: Documents with `doc_id`, `source` and `text`. Null is a valid source, and a null text is
            treated as empty. Rows with a null id are dropped and the rest are deduplicated by id.
            More than `MAX_SOURCES` sources raise `ValueError`.
        weights: Relative weights by source; defaults to `compute_damped_weights`. Sources without a
            positive weight get no slots, and sources without documents are ignored. Shares are clamped
            to a minimum of 1/10,000 or 1% of the mean share, whichever is smaller. When a clamped
            source is exhausted, its slots stay empty instead of ending the mixture.
        block_size: Size of each block. Only the last block of an epoch can be smaller.
        max_epochs: Maximum number of passes over a source.
        seed: Seed for shuffling the documents within each source.
    """
    if block_size < 1 or max_epochs < 1:
        raise ValueError("The block size and the number of epochs must be positive.")
    spark = docs.sparkSession
    doc_sizes = materialize(
        deduplicate_by_id(docs).selectExpr(
            "doc_id", "string(source) AS source", "length(nvl(text, '')) + 1L AS size"
        )
    )
    block_counts = _count_blocks_by_source(doc_sizes, block_size)
    shares = _normalize_weights(
        compute_damped_weights(block_counts) if weights is None else weights,
        block_counts,
    )
    min_share = Fraction(1, max(10_000, 100 * len(shares)))
    quotas = _shares_to_quotas(
        {source: max(share, min_share) for source, share in shares.items()}
    )
    period = sum(quotas.values())
    quota_values = list(quotas.values())
    source_indices = {source: index for index, source in enumerate(quotas)}
    block_limits = {
        source_indices[s]: block_counts[s] * max_epochs
        for s in shares
        if shares[s] >= min_share
    }
    quota_rows = [
        (s, source_indices.get(s), quotas.get(s), n) for s, n in block_counts.items()
    ]
    quota_df = F.broadcast(
        create_local_df(spark, quota_rows, StructType.fromDDL(_QUOTA_SCHEMA))
    )
    # Force a sort-merge join: Spark estimates the size from the chunk count and would broadcast the slots.
    slots = assign_slots(
        spark, quota_values, _first_exhausted_slot(quota_values, block_limits)
    ).hint("merge")
    decimal_block = "CAST(block AS DECIMAL(19))"
    return (
        _split_into_block_spans(doc_sizes, block_size, seed)
        .join(quota_df, F.expr("source <=> listed"))
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1:d})) AS epoch")
        .withColumn("block", F.expr("epoch * blocks + block"))
        .join(slots, ["number", "block"], "left")
        .selectExpr(
            "doc_id",
            "source",
            f"nvl(quota / {period}, 0D) AS weight",
            *("epoch", "start", "length", "block", "offset"),
            f"{decimal_block} * {period} DIV quota AS release",
            f"(({decimal_block} + 1) * {period} + quota - 1) DIV quota AS deadline",
            "slot",
            "slot IS NOT NULL AS selected",
        )
        .filter("selected OR epoch = 0")
    )


def mix_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the full documents that start in a selected slot, in schedule order and with all columns."""
    first_spans = schedule.filter("selected AND start = 0").select(
        "doc_id", "slot", "offset"
    )
    return (
        deduplicate_by_id(docs)
        .selectExpr("doc_id", "struct(*) AS whole")
        .join(broadcast_if_small(materialize(first_spans)), "doc_id")
        .orderBy("slot", "offset")
        .select("whole.*")
    )


def compute_damped_weights(
    sizes: Mapping[str | None, int], exponent: float = 0.5
) -> Weights:
    """Weight sources by size, applying power-law damping to those larger than the mean."""
    mean = sum(sizes.values()) / max(len(sizes), 1)
    return {
        source: min(n, round(mean * (n / mean) ** exponent))
        for source, n in sizes.items()
    }


def assign_slots(spark: SparkSession, quotas: Sequence[int], end: int) -> DataFrame:
    """Return each `slot` before `end` with its assigned source index (`number`) and `block`.

    Tasks schedule ranges of slots independently. A range is longer than any block's maximum wait, so
    computing its initial state is cheaper than scheduling it.
    """
    prepare_workers(spark)
    range_size = _SLOTS_PER_CHUNK + sum(quotas) // min(quotas, default=1)

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                assignments = islice(
                    earliest_deadline_first(quotas, start), min(range_size, end - start)
                )
                while rows := list(islice(assignments, _SLOTS_PER_CHUNK)):
                    yield pa.record_batch(list(zip(*rows)), ["slot", "number", "block"])

    range_starts = spark.range(
        0, end, range_size, min(end // range_size + 1, get_shuffle_partitions(spark))
    )
    return range_starts.mapInArrow(
        schedule_partition, "slot BIGINT, number BIGINT, block BIGINT"
    )


def earliest_deadline_first(
    quotas: Sequence[int], start: int = 0
) -> Iterator[tuple[int, int, int]]:
    """Yield `(slot, source, block)` for every slot from `start`, breaking ties by lowest source index.

    Blocks due by `start` take priority over later-due blocks, whose schedule therefore depends on how
    many of the former are pending, not on which ones. Scheduling can thus resume from any fair state
    at the first release of a later-due block, without computing any earlier slots.
    """
    period = sum(quotas)
    resume_slot = min(start * quota // period * period // quota for quota in quotas)
    allocated = [resume_slot * quota // period for quota in quotas]
    lagging_sources = [
        source for source, quota in enumerate(quotas) if resume_slot * quota % period
    ]
    for source in lagging_sources[: resume_slot - sum(allocated)]:
        allocated[source] += 1
    release_queue = sorted(
        (n * period // quotas[source], source) for source, n in enumerate(allocated)
    )
    ready_queue = []
    for slot in count(resume_slot):
        while release_queue and release_queue[0][0] <= slot:
            _, source = heapq.heappop(release_queue)
            deadline = -(-(allocated[source] + 1) * period // quotas[source])
            heapq.heappush(ready_queue, (deadline, source))
        _, source = heapq.heappop(ready_queue)
        if slot >= start:
            yield slot, source, allocated[source]
        allocated[source] += 1
        heapq.heappush(
            release_queue, (allocated[source] * period // quotas[source], source)
        )


def _first_exhausted_slot(
    quotas: Sequence[int], block_limits: Mapping[int, int]
) -> int:
    """Return the first slot at which a source would exceed its block limit, or 0 if there are no sources."""
    if not block_limits:
        return 0
    period = sum(quotas)
    earliest_slot = min(
        limit * period // quotas[source] for source, limit in block_limits.items()
    )
    slots = earliest_deadline_first(quotas, earliest_slot)
    return next(
        slot for slot, source, block in slots if block == block_limits.get(source)
    )


def _count_blocks_by_source(
    doc_sizes: DataFrame, block_size: int
) -> dict[str | None, int]:
    source_sizes = (
        doc_sizes.groupBy("source").sum("size").orderBy("source").take(MAX_SOURCES + 1)
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(f"There are more than {MAX_SOURCES} sources.")
    return {source: -(-size // block_size) for source, size in source_sizes}


def _normalize_weights(
    weights: Weights, sources: Mapping[str | None, int]
) -> dict[str | None, Fraction]:
    positive_weights = {
        s: Fraction(str(weights[s])) for s in sources if weights.get(s, 0) > 0
    }
    total = sum(positive_weights.values())
    return {source: weight / total for source, weight in positive_weights.items()}


def _shares_to_quotas(shares: Mapping[str | None, Fraction]) -> dict[str | None, int]:
    resolution = min(
        lcm(*(share.denominator for share in shares.values())), _MAX_QUOTA_RESOLUTION
    )
    return {
        source: max(round(share * resolution), 1) for source, share in shares.items()
    }


def _split_into_block_spans(
    doc_sizes: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Split each document into one span per `block` it overlaps within its source."""
    offsets = with_exclusive_prefix_sum(
        doc_sizes, "source", [f"xxhash64(doc_id, {seed:d})", "doc_id"], "size"
    )
    first_block = f"total_before DIV {block_size:d}"
    last_block = f"(total_before + size - 1) DIV {block_size}"
    return offsets.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    ).selectExpr(
        *("doc_id", "source", "block"),
        f"greatest(block * {block_size} - total_before, 0) AS start",
        f"least((block + 1) * {block_size} - total_before, size) - start AS length",
        f"greatest(total_before - block * {block_size}, 0) AS offset",
    )
