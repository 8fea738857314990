"""Shared conventions and helpers for document tables."""

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.llm.skew import broadcast_if_small
from skytally.session import materialize

# Word separators: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by `doc_id`, for operators whose output references documents by ID.

    Rows with a null ID are dropped. Among rows that share an ID, the one whose text sorts last is
    kept. If there are no duplicates, only the ID column is scanned.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    row_structs = docs.selectExpr("doc_id", "text", "struct(*) AS whole")
    deduplicated = (
        row_structs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(*named(whole="max_by(whole, struct(text, string(whole)))"))
    )
    return exclude_documents(docs, duplicate_ids).union(deduplicated.select("whole.*"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `excluded`, preserving the schema."""
    excluded_ids = broadcast_if_small(materialize(excluded.select("doc_id")))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, deduplicated by ID. Null text becomes an empty string."""
    return deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "nvl(text, '') AS text")
    )
