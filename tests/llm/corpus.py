"""Helpers for building small document DataFrames. All texts are synthetic test data."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    bucket cell count fingerprint key length offset range salt shard size slot total_before verdict
    whole words a.b
""".split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows, padding short rows with trailing nulls."""
    fields = StructType.fromDDL(schema)
    return create_local_df(
        spark, [(*row, *[None] * (len(fields) - len(row))) for row in rows], fields
    )


def make_documents_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create documents from (doc_id, text, lang, source) rows and add `CONFLICTING_COLUMNS`."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return table(spark, DOCUMENTS_SCHEMA, rows).select("*", *extra_columns)


def random_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate `num_words` random words separated by spaces."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))
