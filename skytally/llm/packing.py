"""Best-fit packing of documents into training sequences, planned from a histogram of chunk lengths."""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skytally.functions import named
from skytally.llm.corpus import texts_by_id
from skytally.llm.skew import with_exclusive_prefix_sum
from skytally.llm.tokenizing import encoder_for
from skytally.llm.workers import slice_by_bytes, prepare_workers
from skytally.session import materialize, create_local_df

_TOKENIZE_BATCH_BYTES = 1_500_000
_TOKEN_ID_DTYPE = np.dtype("<u4")


class Placement(NamedTuple):
    """Assignment of equal-length chunks to consecutive sequences, `per_sequence` chunks to each."""

    piece_length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each full document, append `eos_token_id`, and return one row per chunk.

    Only documents longer than `capacity` tokens are split: the first chunk holds the remainder and the
    rest are full. Output columns: `doc_id`, `piece` (chunk index), `start` within the document, `length`,
    and `ids` as little-endian uint32 values. `tokenizer_path` must be readable from every executor.

    A null or empty text yields only the EOS token. Rows with a null id are dropped and the rest are
    deduplicated by id; see `corpus.deduplicate_by_id`.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    prepare_workers(docs.sparkSession)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in slice_by_bytes(batch, "text", _TOKENIZE_BATCH_BYTES):
                token_ids, offsets = encoder_for(tokenizer_path).encode(
                    sub_batch["text"]
                )
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_token_id).astype(
                    _TOKEN_ID_DTYPE
                )
                yield _chunk_token_ids(
                    sub_batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
                )
        pa.default_memory_pool().release_unused()

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return texts_by_id(docs).mapInArrow(tokenize_partition, schema)


def pack(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk from `tokenize_and_chunk`.

    The plan is built from chunk counts per length, so its size depends on `capacity` rather than on
    corpus size. Each chunk is joined to the plan by its rank among chunks of the same length, ordered
    by a hash of `doc_id` and `piece`. All other columns are preserved.
    """
    chunks = materialize(chunks)
    histogram = (
        chunks.groupBy("length").count().orderBy(F.desc("length")).take(capacity)
    )
    schema = StructType([StructField(name, LongType()) for name in Placement._fields])
    plan = create_local_df(
        chunks.sparkSession, plan_best_fit(dict(histogram), capacity), schema
    )
    keyed = chunks.drop("sequence_id", "offset").selectExpr(
        "doc_id", "piece", "length", "struct(*) AS whole"
    )
    ranked = with_exclusive_prefix_sum(
        keyed, "length", ["xxhash64(doc_id, piece)", "doc_id", "piece"], "1"
    )
    relative_rank = "(total_before - first_rank)"
    join_condition = F.expr(
        f"length = piece_length AND {relative_rank} BETWEEN 0 AND pieces - 1"
    )
    return ranked.join(F.broadcast(plan), join_condition).selectExpr(
        "whole.*",
        f"first_sequence + {relative_rank} DIV per_sequence AS sequence_id",
        f"first_offset + {relative_rank} % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its chunks' `doc_ids` and `lengths`."""
    sorted_chunks = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return (
        packed.groupBy("sequence_id")
        .agg(*named(pieces=sorted_chunks))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a best-fit decreasing bin packing plan from chunk counts per length.

    Sequences with the same layout form a run of consecutive ids and are filled together. Each length
    adds at most three runs, and filling a run at least halves its free space, so there are
    O(capacity * log(capacity)) placements regardless of the counts.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens.")
    runs: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence id, number of sequences)
    placements, next_sequence_id = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index == len(runs):
                num_new_sequences = -(-(count - num_placed) // (capacity // length))
                runs.append((capacity, next_sequence_id, num_new_sequences))
                next_sequence_id += num_new_sequences
            free_space, first_id, num_seqs = runs.pop(best_fit_index)
            per_seq = free_space // length
            num_to_place = min(count - num_placed, per_seq * num_seqs)
            placements.append(
                Placement(
                    length,
                    num_placed,
                    num_to_place,
                    first_id,
                    per_seq,
                    capacity - free_space,
                )
            )
            num_placed += num_to_place
            num_full, remainder = divmod(num_to_place, per_seq)
            num_partial = int(remainder > 0)
            for num_chunks, run_size in (
                (per_seq, num_full),
                (remainder, num_partial),
                (0, num_seqs - num_full - num_partial),
            ):
                if run_size and free_space > num_chunks * length:
                    insort(runs, (free_space - num_chunks * length, first_id, run_size))
                first_id += run_size
    return placements


def _chunk_token_ids(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split the documents' concatenated `token_ids` into chunks of at most `capacity` tokens."""
    chunk_counts = -(-doc_sizes // capacity)
    doc_index = np.repeat(np.arange(len(doc_sizes)), chunk_counts)
    chunk_index = (
        np.arange(len(doc_index)) - (np.cumsum(chunk_counts) - chunk_counts)[doc_index]
    )
    stop = doc_sizes[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    length = np.minimum(stop, capacity)
    byte_offsets = np.append(0, np.cumsum(length) * _TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": stop - length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )
