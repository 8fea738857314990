"""Queries that run each operator with default settings on a directory's `documents` table."""

import os

from pyspark.sql import DataFrame, SparkSession

from skytally.llm import (
    exact_dedup,
    language,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    substring_dedup,
)
from skytally.session import materialize

# Hold out a third of the documents from training to evaluate accuracy.
HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with columns `doc_id`, `text`, `lang` and `source`."""
    return spark.read.parquet(_documents_path(data_dir))


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE tokenizer in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate component id."""
    return simhash.find_near_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(spark, _documents_path(data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to slots in a data mixture that downweights large sources."""
    return mixing.schedule_mixture(read_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Build a byte-balanced shard manifest with each document's size, checksum, shard and slot."""
    docs_df = read_documents(spark, data_dir)
    records_df = materialize(
        docs_df.selectExpr(
            "doc_id",
            f"{sharding.DOCUMENT_SIZE} AS size",
            "crc32(nvl(text, '')) AS text_crc32",
            f"{sharding.DOCUMENT_KEY} AS key",
        )
    )
    plan = sharding.plan_shards(records_df, shards, key="key", size="size")
    return plan.assign(records_df).selectExpr(
        *("doc_id", "size", "text_crc32"),
        *("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and its remaining text's hash."""
    return substring_dedup.remove_duplicate_substrings(
        read_documents(spark, data_dir)
    ).selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in packed 2,048-token sequences and its token id checksum."""
    chunks_df = packing.tokenize_and_chunk(
        read_documents(spark, data_dir), default_tokenizer()
    )
    return packing.pack(
        chunks_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and whether it passes the current policy."""
    ledger_df = quality.write_ledger(read_documents(spark, data_dir))
    return quality.apply_policy(ledger_df).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"NOT {quality.passes_policy(quality.BASE_POLICY)} AS base_failed",
        *("kept", "failures", "policy"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the held-out set."""
    docs_df = read_documents(spark, data_dir)
    profiles = language.train_profiles(docs_df.filter(f"NOT {HELD_OUT}"))
    return language.identify_languages(docs_df, profiles).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "lang_pred", "score"
    )


def _documents_path(data_dir: str) -> str:
    return f"{data_dir}/documents.parquet"
