"""Cross-document exact substring deduplication using fixed-block anchors.

Each document is split into anchors: non-overlapping blocks of half a window. Every window fully
contains at least one anchor, so probing the anchors with the block at every word position and
extending the hits word by word finds all duplicate windows.

Documents are hash-partitioned into buckets of a few megabytes. Their texts are compressed and
shuffled once, and three of the five steps reuse that shuffle; the other two are partitioned by
content hash. Hashes only select candidates, so a collision costs time but never changes the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skytally.llm.corpus import texts_by_id
from skytally.llm.parcels import (
    compressed,
    decompress_strings,
    items,
    envelope_schema,
    get_item_senders,
    texts,
    concat_envelopes,
    build_envelopes,
)
from skytally.llm.workers import prepare_workers
from skytally.session import get_shuffle_partitions

# A block is shuffled as 32 bits: a hash and three flags. Its address provides additional hash bits.
_HASH_BITS, _FLAG_BITS = 29, 3
_ANCHOR, _REPEATED, _CROWDED = 1, 2, 4
_CONTEXT_BATCH_SIZE = 2**16

# Contexts are numbered per bucket. `hit` is a context's first position there, `twin` a later one.
_HIT_FIELDS = {"number": "INT", "hit": "INT"}
_DUPLICATE_HIT_FIELDS = {"twin": "INT", "twin_of": "INT"}
_SOURCE_FIELDS = {"source_id": "BIGINT", "source_start": "INT"}
_BLOCK_SCHEMA = envelope_schema(block="INT")
_CONTEXT_SCHEMA = envelope_schema(
    **_HIT_FIELDS,
    context="STRING",
    last_id="BIGINT",
    **_SOURCE_FIELDS,
    **_DUPLICATE_HIT_FIELDS,
)
_EXTENSION_SCHEMA = envelope_schema(
    **_HIT_FIELDS, before="INT", length="INT", **_SOURCE_FIELDS, **_DUPLICATE_HIT_FIELDS
)
_RESULT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING, repeats ARRAY<STRUCT<"
    "start: BIGINT, length: BIGINT, source_id: BIGINT, source_start: BIGINT>>"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 4 * 2**20, crowd: int = 2**16
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared verbatim, always against the original input.
    Returns one row per document with `doc_id`, `n_words`, `n_removed`, the remaining `text` joined
    by single spaces, and `repeats`: the duplicate spans and their positions in an earlier document,
    as zero-based word offsets. A span ends where the words differ or an even earlier source matches.

    Null text is treated as empty. Duplicates within a single document are kept. Rows with a null id
    are dropped, and rows that share an id are deduplicated; see `corpus.deduplicate_by_id`.
    `bucket_bytes` is the amount of text a task holds at a time. `crowd` is the skew threshold: if
    an anchor may have more hits, they are spread across many tasks. Neither affects the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    prepare_workers(docs.sparkSession)
    docs = texts_by_id(docs)
    total_bytes = docs.selectExpr("nvl(sum(octet_length(text) + 8), 0)").first()[0]
    num_buckets = max(
        -(-total_bytes // bucket_bytes), get_shuffle_partitions(docs.sparkSession)
    )
    matcher = _SubstringMatcher(
        block=(window + 1) // 2, reach=window // 2, buckets=num_buckets, crowd=crowd
    )

    compressed_df = docs.select(
        "doc_id", F.arrow_udf(compressed, "binary")("text").alias("text")
    )
    bucketed_df = compressed_df.selectExpr(
        "*", f"int(pmod(xxhash64(doc_id), {num_buckets})) AS bucket"
    )
    buckets = bucketed_df.groupBy("bucket")
    blocks_df = buckets.applyInArrow(
        lambda bucket_docs: matcher.hash_blocks(bucket_docs), _BLOCK_SCHEMA
    )
    hits_df = blocks_df.groupBy("address").applyInArrow(
        lambda envelopes: matcher.probe(envelopes), _BLOCK_SCHEMA
    )
    contexts_df = buckets.cogroup(hits_df.groupBy("address")).applyInArrow(
        lambda bucket_docs, envelopes: matcher.surround(bucket_docs, envelopes),
        _CONTEXT_SCHEMA,
    )
    extensions_df = contexts_df.groupBy("address").applyInArrow(
        lambda envelopes: matcher.extend(envelopes), _EXTENSION_SCHEMA
    )
    return buckets.cogroup(extensions_df.groupBy("address")).applyInArrow(
        _remove_duplicate_spans, _RESULT_SCHEMA
    )


class _BucketWords:
    """The words of a bucket's documents, flattened into one array in document id order."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by("doc_id")
        word_lists = pc.ascii_split_whitespace(decompress_strings(docs["text"]))
        is_word = pc.not_equal(word_lists.values, "")
        self.words = word_lists.values.filter(is_word)
        self.doc = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        self.doc_ids = docs["doc_id"].to_numpy()
        self.counts = np.bincount(self.doc, minlength=docs.num_rows)
        self.position = (
            np.arange(len(self.doc)) - _counts_to_offsets(self.counts)[self.doc]
        )

    def remaining(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the number of words from each index to the end of its document."""
        return self.counts[self.doc[indices]] - self.position[indices]


@dataclass(frozen=True)
class _SubstringMatcher:
    """The substring matching steps. A window is `block` words plus `reach` surrounding words."""

    block: int
    reach: int
    buckets: int
    crowd: int

    def hash_blocks(self, docs: pa.Table) -> pa.Table:
        """Hash a bucket's blocks and emit each distinct hash once, partitioned by hash."""
        words = _BucketWords(docs)
        block_starts, keys = self._keys(words)
        anchors_first = np.sort(
            keys << 1 | (words.position[block_starts] % self.block > 0)
        )
        group_starts = np.flatnonzero(np.diff(anchors_first >> 1, prepend=-1))
        keys = anchors_first[group_starts] >> 1
        counts = np.diff(group_starts, append=len(block_starts))
        flags = (
            _ANCHOR * (anchors_first[group_starts] & 1 == 0)
            | _REPEATED * (counts > 1)
            | _CROWDED * (counts > max(self.crowd // self.buckets, 1))
        )
        blocks = (keys << _FLAG_BITS | flags).astype(np.int32)
        return build_envelopes(
            docs["bucket"][0].as_py(), keys >> _HASH_BITS, block=blocks
        )

    def probe(self, parcels: pa.Table) -> pa.Table:
        """Index the anchors, probe with all blocks, and send each hit to both buckets involved."""
        blocks = items(parcels, "block")
        hashes = blocks >> _FLAG_BITS
        matched_idx, anchor_idx = _find_indices(
            hashes, among=np.unique(hashes[blocks & _ANCHOR > 0])
        )
        flags = blocks[matched_idx]
        is_hit = np.bincount(anchor_idx, 1 + (flags & _REPEATED))[anchor_idx] > 1
        is_skewed = np.bincount(anchor_idx, flags & _CROWDED)[anchor_idx] > 0
        responses = (hashes[matched_idx] << _FLAG_BITS | _CROWDED * is_skewed).astype(
            np.int32
        )
        addresses = get_item_senders(parcels, "block")[matched_idx[is_hit]]
        return build_envelopes(
            parcels["address"][0].as_py(), addresses, block=responses[is_hit]
        )

    def surround(self, docs: pa.Table, parcels: pa.Table) -> pa.Table:
        """Emit the context (surrounding words) of each hit, partitioned by anchor.

        Identical contexts are emitted once; the bucket records the duplicate hits in an envelope
        addressed to itself. Hits on a skewed anchor are emitted per window and partitioned by it.
        """
        words = _BucketWords(docs)
        bucket = docs["bucket"][0].as_py()
        block_starts, keys = self._keys(words)
        responses = items(parcels, "block").view(np.uint32)
        hit_keys = (
            get_item_senders(parcels, "block").astype(np.int64) << _HASH_BITS
            | responses >> _FLAG_BITS
        )
        matched_idx, response_idx = _find_indices(keys, among=hit_keys)
        is_skewed = responses[response_idx] & _CROWDED > 0

        contexts, duplicate_hits = self._contexts(
            words, block_starts[matched_idx[~is_skewed]], self.reach, self.reach, 0
        )
        addresses = [keys[np.searchsorted(block_starts, contexts["hit"])] >> _HASH_BITS]
        for before in range(self.reach + 1 if is_skewed.any() else 0):
            windows, window_duplicates = self._contexts(
                words,
                block_starts[matched_idx[is_skewed]],
                before,
                self.reach - before,
                contexts.num_rows,
            )
            addresses.append(
                (_hash_strings(windows["context"]) % self.buckets).astype(np.int64)
            )
            contexts = pa.concat_batches([contexts, windows])
            duplicate_hits = pa.concat_batches([duplicate_hits, window_duplicates])
        return concat_envelopes(
            build_envelopes(
                bucket, np.concatenate(addresses), **_columns_by_name(contexts)
            ),
            build_envelopes(
                bucket,
                np.full(duplicate_hits.num_rows, bucket),
                **_columns_by_name(duplicate_hits),
            ),
        )

    def extend(self, parcels: pa.Table) -> pa.Table:
        """Extend each hit left and right for as long as it matches the earliest source."""
        bucket = parcels["address"][0].as_py()
        source_id = items(parcels, "source_id")
        source_start = items(parcels, "source_start")
        anchors = np.flatnonzero(source_start >= 0)
        anchors = anchors[np.lexsort((source_start[anchors], source_id[anchors]))]
        sources = self._earliest_sources(texts(parcels, "context"), anchors)
        sources[source_id[sources] >= items(parcels, "last_id")[:, None]] = -1

        # Merge adjacent windows with the same source into one extension.
        hit_idx, min_before = np.nonzero(
            (sources >= 0) & (np.diff(sources, prepend=-1) != 0)
        )
        _, before = np.nonzero((sources >= 0) & (np.diff(sources, append=-1) != 0))
        source_idx = sources[hit_idx, before]
        extensions = build_envelopes(
            bucket,
            get_item_senders(parcels, "hit")[hit_idx],
            **{field: items(parcels, field)[hit_idx] for field in _HIT_FIELDS},
            before=before.astype(np.int32),
            length=(before + self.block + self.reach - min_before).astype(np.int32),
            source_id=source_id[source_idx],
            source_start=(source_start[source_idx] - before).astype(np.int32),
        )
        duplicate_hits = {
            field: items(parcels, field) for field in _DUPLICATE_HIT_FIELDS
        }
        return concat_envelopes(
            extensions,
            build_envelopes(
                bucket, np.full(len(duplicate_hits["twin"]), bucket), **duplicate_hits
            ),
        )

    def _keys(self, words: _BucketWords) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's start index and an integer key that packs its address and hash."""
        vocabulary = words.words.dictionary_encode()
        word_hashes = _hash_strings(vocabulary.dictionary)[
            vocabulary.indices.to_numpy()
        ]
        rolling_hashes = np.zeros(max(len(word_hashes) - self.block + 1, 0), np.uint64)
        for offset in range(self.block):
            rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
            rolling_hashes *= 0x9E3779B97F4A7C15
        block_starts = np.flatnonzero(words.remaining(slice(None)) >= self.block)
        hashes = rolling_hashes[block_starts]
        address = (hashes >> 32) * self.buckets >> 32
        return block_starts, (
            address << _HASH_BITS | (hashes >> 3) % 2**_HASH_BITS
        ).view(np.int64)

    def _contexts(
        self,
        words: _BucketWords,
        block_starts: np.ndarray,
        before: int,
        after: int,
        first_context_id: int,
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return the distinct contexts of the given blocks, and the hits with a duplicate context.

        A context has a slot for each word in the block and within `reach` of it. Slots outside the
        document, or beyond the `before` and `after` limits, are padded with empty strings.
        """
        before = np.minimum(words.position[block_starts], before)
        ahead = np.minimum(words.remaining(block_starts), self.block + after)
        has_window = before + ahead >= self.block + self.reach
        block_starts = block_starts[has_window]
        before = before[has_window]
        ahead = ahead[has_window]

        offsets = np.arange(-self.reach, self.block + self.reach)
        encoded = []
        for start in range(0, max(len(block_starts), 1), _CONTEXT_BATCH_SIZE):
            batch_slice = np.s_[start : start + _CONTEXT_BATCH_SIZE, None]
            is_padding = (offsets < -before[batch_slice]) | (
                offsets >= ahead[batch_slice]
            )
            context_words = words.words.take(
                pa.array(
                    (block_starts[batch_slice] + offsets).ravel(),
                    mask=is_padding.ravel(),
                )
            )
            joined = _join_words(
                context_words.fill_null(""), np.full(len(is_padding), len(offsets))
            )
            encoded.append(joined.dictionary_encode())
        contexts = pa.chunked_array(encoded).unify_dictionaries().combine_chunks()

        context_ids = contexts.indices.to_numpy()
        n_words = len(words.doc)
        first_hit, last_hit, first_anchor = (
            np.full(len(contexts.dictionary), n) for n in (n_words, 0, n_words)
        )
        is_anchor = words.position[block_starts] % self.block == 0
        np.minimum.at(first_hit, context_ids, block_starts)
        np.maximum.at(last_hit, context_ids, block_starts)
        np.minimum.at(first_anchor, context_ids[is_anchor], block_starts[is_anchor])
        source_idx = np.minimum(first_anchor, last_hit)
        distinct_contexts = {
            "number": first_context_id + np.arange(len(first_hit), dtype=np.int32),
            "hit": first_hit.astype(np.int32),
            "context": contexts.dictionary,
            "last_id": words.doc_ids[words.doc[last_hit]],
            "source_id": np.where(
                first_anchor < n_words, words.doc_ids[words.doc[source_idx]], 0
            ),
            "source_start": np.where(
                first_anchor < n_words, words.position[source_idx], -1
            ).astype(np.int32),
        }
        duplicate_hits = np.stack([block_starts, first_context_id + context_ids])[
            :, block_starts != first_hit[context_ids]
        ].astype(np.int32)
        return pa.record_batch(distinct_contexts), pa.record_batch(
            dict(zip(_DUPLICATE_HIT_FIELDS, duplicate_hits, strict=True))
        )

    def _earliest_sources(self, contexts: pa.Array, anchors: np.ndarray) -> np.ndarray:
        """For each context and left offset, return the first of `anchors` with that window, or -1.

        Uses partition refinement to avoid pairwise comparisons: contexts with the same block start
        in one equivalence class, and each additional word splits the classes further.
        """
        words = pc.split_pattern(contexts, " ").values
        width = self.block + 2 * self.reach
        codes = words.dictionary_encode().indices.to_numpy().reshape(-1, width)
        is_word = pc.binary_length(words).to_numpy().reshape(-1, width) > 0
        block_classes = np.zeros(len(codes), np.int32)
        for slot in range(self.reach, self.reach + self.block):
            block_classes = _refine_classes(block_classes, codes[:, slot])
        left_classes = [block_classes]
        right_classes = [block_classes]
        for step in range(self.reach):
            left_classes.append(
                _refine_classes(left_classes[-1], codes[:, self.reach - 1 - step])
            )
            right_classes.append(
                _refine_classes(
                    right_classes[-1], codes[:, self.reach + self.block + step]
                )
            )

        sources = []
        for before in range(self.reach + 1):
            window_classes = _refine_classes(
                left_classes[before], right_classes[self.reach - before]
            )
            earliest = np.full(len(codes), len(anchors))
            np.minimum.at(earliest, window_classes[anchors], np.arange(len(anchors)))
            is_full_window = (
                is_word[:, self.reach - before] & is_word[:, width - 1 - before]
            )
            sources.append(
                np.where(
                    is_full_window, np.append(anchors, -1)[earliest[window_classes]], -1
                )
            )
        return np.column_stack(sources)


def _remove_duplicate_spans(docs: pa.Table, parcels: pa.Table) -> pa.Table:
    """Merge a bucket's extended hits into duplicate spans and remove the words they cover."""
    words = _BucketWords(docs)
    start, stop, source_id, shift = _merge_maximal_spans(
        words, *_unpack_extensions(words, parcels)
    )
    size = len(words.doc) + 1
    coverage = np.cumsum(
        np.bincount(start, minlength=size) - np.bincount(stop, minlength=size)
    )
    keep_mask = coverage[:-1] == 0
    n_kept = np.bincount(words.doc[keep_mask], minlength=docs.num_rows)
    spans = pa.StructArray.from_arrays(
        [words.position[start], stop - start, source_id, start + shift],
        ["start", "length", "source_id", "source_start"],
    )
    span_offsets = _counts_to_offsets(
        np.bincount(words.doc[start], minlength=docs.num_rows)
    )
    return pa.table(
        {
            "doc_id": words.doc_ids,
            "n_words": words.counts,
            "n_removed": words.counts - n_kept,
            "text": _join_words(words.words.filter(keep_mask), n_kept),
            "repeats": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )


def _unpack_extensions(words: _BucketWords, parcels: pa.Table) -> np.ndarray:
    """Return start, stop, source id and shift to source positions for all hits and duplicates."""
    context_ids, hits, duplicate_hits, duplicate_context_ids = (
        items(parcels, field) for field in (*_HIT_FIELDS, *_DUPLICATE_HIT_FIELDS)
    )
    order = np.argsort(context_ids)
    low, high = (
        np.searchsorted(context_ids[order], duplicate_context_ids, side)
        for side in ("left", "right")
    )
    counts = high - low
    shared_idx = order[
        np.arange(counts.sum())
        + np.repeat(low - _counts_to_offsets(counts)[:-1], counts)
    ]
    block_starts = np.append(hits, np.repeat(duplicate_hits, counts))
    extension_idx = np.append(np.arange(len(hits)), shared_idx)
    is_earlier = (
        items(parcels, "source_id")[extension_idx]
        < words.doc_ids[words.doc[block_starts]]
    )
    before, length, source_id, source_start = (
        items(parcels, field)[extension_idx[is_earlier]]
        for field in ("before", "length", *_SOURCE_FIELDS)
    )
    start = block_starts[is_earlier] - before
    return np.stack([start, start + length, source_id, source_start - start])


def _merge_maximal_spans(words: _BucketWords, *extensions: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent extensions of the same match, and drop nested spans."""
    start, _, source_id, shift = extensions
    start, stop, source_id, shift = np.stack(extensions)[
        :, np.lexsort((start, shift, source_id))
    ]
    group_keys = np.stack([source_id, shift, words.doc[start]])
    # Offset each group past the previous one so a single running maximum works for all groups.
    group_offsets = np.cumsum(np.diff(group_keys, prepend=-1).any(axis=0)) * (
        len(words.doc) + 1
    )
    first_idx = np.flatnonzero(
        start + group_offsets > _exclusive_prefix_max(stop + group_offsets)
    )
    merged = np.stack([start, stop, source_id, shift])[:, first_idx]
    merged[1] = np.maximum.reduceat(stop, first_idx)
    merged = merged[:, np.lexsort((-merged[1], merged[0]))]
    return merged[:, merged[1] > _exclusive_prefix_max(merged[1])]


def _exclusive_prefix_max(values: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.append(-1, values))[:-1]


def _refine_classes(classes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Assign a zero-based id to each distinct (class, code) pair."""
    return (
        pa.array(classes.astype(np.int64) << 32 | codes)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _find_indices(
    values: np.ndarray, among: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `values` that occur in `among`, and their indices in `among`."""
    lookup_idx = pc.index_in(pa.array(values), pa.array(among)).fill_null(-1).to_numpy()
    matched_idx = np.flatnonzero(lookup_idx >= 0)
    return matched_idx, lookup_idx[matched_idx]


def _hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(encoded))


def _join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(_counts_to_offsets(counts), words), " "
    )


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts)).astype(np.int32)


def _columns_by_name(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.column_names, batch.columns, strict=True))
