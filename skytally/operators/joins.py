"""Joins for fact tables with skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.schemas import LOCATION_KEY
from skytally.session import get_shuffle_partitions

_LOCATION_SALTS = 16
_MAX_HOT_KEYS = 1024
_MIN_ROWS_PER_SALT = 64


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salt buckets to use for each hot key in a join.

    Attributes:
        columns: The join key columns, or a subset of them.
        salts: Salt bucket count by key hash. All other keys are left unsalted.
    """

    columns: Sequence[str]
    salts: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> Self:
        """Build a plan that salts keys with more rows than half an average shuffle partition.

        `df` is the fact table or a cheaper proxy with similar skew; it never affects join results.
        """
        key_hashes = df.selectExpr(f"xxhash64({', '.join(columns)}) AS value")
        counts = (
            key_hashes.rollup("value").count().filter(f"count > {_MIN_ROWS_PER_SALT}")
        )
        top_counts = dict(counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1))
        total = top_counts.pop(None, 0)
        bucket_size = max(
            total / (2 * get_shuffle_partitions(df.sparkSession)), _MIN_ROWS_PER_SALT
        )
        return cls(
            columns,
            {
                key_hash: ceil(n / bucket_size)
                for key_hash, n in top_counts.items()
                if n > bucket_size
            },
        )

    def join(
        self,
        facts: DataFrame,
        other: DataFrame,
        spread_by: str,
        how: str,
        *extra_keys: str,
    ) -> DataFrame:
        """Perform a salted inner, left or semi join on `columns` and `extra_keys`.

        Fact rows with hot keys are salted by the SQL expression `spread_by`, and matching rows of
        `other` are replicated per salt. The fact columns come first, in their original order.
        """
        fact_columns = facts.columns
        join_keys = [*self.columns, *extra_keys]
        if self.salts:
            hash_expr = f"xxhash64({', '.join(self.columns)})"
            hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self.salts)
            entries = ", ".join(
                f"{key_hash}L, {num_salts}"
                for key_hash, num_salts in self.salts.items()
            )
            num_salts = (
                f"IF({hash_expr} IN ({hot_hashes}), map({entries})[{hash_expr}], 1)"
            )
            facts = facts.selectExpr(
                "*", f"int(pmod(xxhash64({spread_by}), {num_salts})) AS salt"
            )
            other = other.selectExpr(
                "*", f"explode(sequence(0, {num_salts} - 1)) AS salt"
            )
            join_keys.append("salt")
        joined = facts.join(other, join_keys, how).drop("salt")
        return joined.selectExpr(*dict.fromkeys(fact_columns + joined.columns))


def join_skewed(
    facts: DataFrame, per_key: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to an aggregate with one row per key, in a way that lets Spark split hot keys.

    Adaptive query execution splits a skewed partition only if both sides come straight from a
    shuffle. A plain join would reuse the aggregate's partitioning and send all facts of a hot key
    to one task. Packing the join key into a struct forces a separate shuffle of the aggregate.
    """
    packed_key = F.struct(*join_keys)
    return (
        facts.withColumn("packed_key", packed_key)
        .join(
            per_key.withColumn("packed_key", packed_key).drop(*join_keys),
            "packed_key",
            how,
        )
        .drop("packed_key")
    )


def join_by_location(
    facts: DataFrame,
    per_location: DataFrame,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Apply `join_skewed` on the location key, salting the facts by the `spread_by` columns.

    There are few locations relative to facts, so replicating each once per salt is cheaper than
    counting rows to detect hot keys.
    """
    salted = facts.selectExpr(
        "*", f"pmod(hash({', '.join(spread_by)}), {_LOCATION_SALTS}) AS salt"
    )
    replicated = per_location.selectExpr(
        "*", f"explode(sequence(0, {_LOCATION_SALTS - 1})) AS salt"
    )
    return join_skewed(salted, replicated, [*LOCATION_KEY, "salt"], how).drop("salt")
