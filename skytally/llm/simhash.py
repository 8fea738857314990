"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skytally.functions import named
from skytally.llm.components import find_component_roots
from skytally.llm.corpus import deduplicate_by_id, texts_by_id, exclude_documents
from skytally.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_pairs
from skytally.llm.skew import salted_left_join
from skytally.llm.workers import prepare_workers
from skytally.session import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's `doc_id`, signed 64-bit `fingerprint` and `component_id`.

    Fingerprints match if they differ in at most `max_distance` bits. `component_id` is the minimum
    id in the connected component. Fingerprints are deduplicated before the search, so exact
    duplicates generate no extra pairs.

    Null texts and texts with no words have fingerprint 0 and are matched normally. Texts are not
    truncated. Rows with a null id are dropped, and the rest are deduplicated by id; see
    `corpus.deduplicate_by_id`.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            "A shingle needs a word, and the distance must be from 0 to 63."
        )
    prepare_workers(docs_df.sparkSession)

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in encoded], pa.int64()
        )

    fingerprints_df = materialize(
        texts_by_id(docs_df).select(
            "doc_id", compute_fingerprints("text").alias("fingerprint")
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(*named(node="min(doc_id)"))
    )
    roots_df = find_component_roots(find_hamming_pairs(distinct_df, max_distance))
    components_df = distinct_df.join(roots_df, "node", "left").selectExpr(
        "fingerprint", "nvl(root, node) AS component_id"
    )
    return salted_left_join(
        fingerprints_df, components_df, "fingerprint", spread_by="doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the lowest id in each connected component, preserving all columns."""
    components_df = find_near_duplicates(docs_df, shingle_words, max_distance)
    return exclude_documents(
        deduplicate_by_id(docs_df), components_df.filter("doc_id != component_id")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` words is a single shingle.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
