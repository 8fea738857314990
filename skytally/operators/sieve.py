"""Semi and anti joins that use a Bloom filter to avoid shuffling most unmatched rows.

Once a set of keys is too large to broadcast, a plain join shuffles every row of the other side with
all its columns, however few of them match. Instead, a bounded-size Bloom filter is built from the
keys, and only the rows that pass it go on to the exact join. The filter has no false negatives, so
it never affects results.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import named

# Each key hashes to one block and sets one bit in each of that block's 64-bit words.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
# Caps the filter at 32 MB. Beyond 17 million keys, the false positive rate rises.
_MOST_BLOCKS = 2**19

_MAX_BROADCAST_KEYS = 50_000


def semi_join(rows: DataFrame, keys: DataFrame, expected: int) -> DataFrame:
    """Return rows that match `keys` on all its columns. `expected` is the estimated key count."""
    if expected <= _MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    bloom_filter, might_contain = _build_bloom_filter(rows, keys, expected)
    return rows.join(bloom_filter, might_contain, "left_semi").join(
        keys.distinct(), keys.columns, "left_semi"
    )


def anti_join(rows: DataFrame, keys: DataFrame, expected: int) -> DataFrame:
    """Return rows with no match in `keys`. `rows` may be read twice, so should be file-backed."""
    if expected <= _MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), keys.columns, "left_anti")
    bloom_filter, might_contain = _build_bloom_filter(rows, keys, expected)
    false_positives = rows.join(bloom_filter, might_contain, "left_semi").join(
        keys, keys.columns, "left_anti"
    )
    return false_positives.unionByName(
        rows.join(bloom_filter, might_contain, "left_anti")
    )


def _build_bloom_filter(
    rows: DataFrame, keys: DataFrame, expected: int
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter blocks for `keys` and the join condition that tests `rows`."""
    num_blocks = min(ceil(expected / _KEYS_PER_BLOCK), _MOST_BLOCKS)
    # Cast to the column types of `rows`, since equal values of different types hash differently.
    types = dict(rows.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({n} AS {types[n]})' for n in keys.columns)})"
    )

    def block_index_sql(key_hash: str) -> str:
        return f"pmod(hash({key_hash}), {num_blocks})"

    def bitmask_sql(key_hash: str, word: int) -> str:
        return f"shiftleft(1L, int(shiftright({key_hash}, {6 * word}) & 63))"

    bloom_filter = (
        keys.select(*named(digest=key_hash, sieve_block=block_index_sql(key_hash)))
        .repartition("sieve_block")
        .groupBy("sieve_block")
        .agg(
            *named(
                **{
                    f"sieve_{n}": f"bit_or({bitmask_sql('digest', n)})"
                    for n in range(_WORDS_PER_BLOCK)
                }
            )
        )
    )
    all_bits_set = " AND ".join(
        f"(sieve_{n} & {bitmask_sql(key_hash, n)}) != 0"
        for n in range(_WORDS_PER_BLOCK)
    )
    return F.broadcast(bloom_filter), F.expr(
        f"sieve_block = {block_index_sql(key_hash)} AND {all_bits_set}"
    )
