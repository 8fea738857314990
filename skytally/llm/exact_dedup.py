"""Streaming exact deduplication of documents, using keyed state with no TTL.

Texts are duplicates if they are identical after removing all whitespace. Null is treated as empty.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skytally.functions import named
from skytally.llm.corpus import WHITE_SPACE, deduplicate_by_id, exclude_documents
from skytally.llm.skew import broadcast_if_small, salted_left_join
from skytally.session import materialize, scratch_folder, staged, temporary_folder
from skytally.sources.folders import children, exists
from skytally.streaming.job import StreamJob

_DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
_LEDGER_SCHEMA = (
    "doc_id BIGINT, locator STRUCT<file: BIGINT, row: BIGINT>, n_chars INT, digest BINARY, "
    "key BINARY, collided BOOLEAN"
)
_NORMALIZED_TEXT = reduce(
    lambda expr, c: f"replace({expr}, chr({ord(c)}))", WHITE_SPACE, "nvl(text, '')"
)
# Strip the URI scheme, which streaming and batch reads format differently.
_FILE_PATH_HASH = "xxhash64(regexp_replace(_metadata.file_path, '^[^:]*:/+', ''))"
_LOCATOR = f"struct({_FILE_PATH_HASH} AS file, _metadata.row_index AS row)"

_STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.maxMemoryUsageMB": "128",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
    "rocksdb.allowFAllocate": "false",
}


class ExactDeduplicator(StreamJob):
    """Streaming job that finds duplicate texts in the Parquet files arriving in `source`.

    RocksDB state maps each digest to the id and locator (file and row) of the first document seen
    with it. When another document matches that digest, both texts are fetched by locator and compared
    in full. Only these texts are shuffled. Each micro-batch appends one row per document to a ledger
    in `folder`, exactly once. Files must remain unchanged in `source`, as later matches re-read them.

    Args:
        spark: The Spark session.
        source: A Parquet file or directory with the columns `doc_id` and `text`.
        folder: Directory that persists the checkpoint, state and ledger between runs.
        key_bytes: Length of the SHA-256 digest prefix used as the state key. A shorter prefix reduces
            state size and makes collisions more likely, but never changes the results.
    """

    def __init__(
        self, spark: SparkSession, source: str, folder: str, key_bytes: int = 16
    ):
        super().__init__(f"{folder}/progress")
        self.spark = spark
        self.source = source.rstrip("/")
        self.ledger = f"{folder}/ledger"
        self.key_bytes = key_bytes

    def arrivals(self, max_bytes_per_batch: int = 16 * 2**30) -> DataFrame:
        """Read the documents as a stream, in a separate session configured for RocksDB state."""
        session = self.spark.newSession()
        defaults = session.conf.getAll
        state_conf = {
            f"spark.sql.streaming.stateStore.{name}": v
            for name, v in _STATE_STORE_CONFIG.items()
        }
        for name, value in (state_conf | self.spark.conf.getAll).items():
            if defaults.get(name) != value:
                session.conf.set(name, value)
        reader = session.readStream.schema(_DOCUMENT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        # The file stream source only accepts a single file if its path is a glob pattern.
        parent, slash, name = self.source.rpartition("/")
        return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
            f"{parent}{slash}{{{name}}}"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer whose micro-batches contain the new documents and each key's `retained` entry."""
        entries = stream.selectExpr(
            f"unhex(sha2({_NORMALIZED_TEXT}, 256)) AS digest",
            f"""struct(current_timestamp() AS seen_at, doc_id, {_LOCATOR} AS locator,
                length(nvl(text, '')) AS n_chars) AS entry""",
        )
        # Both union branches reuse this shuffle, so the texts are scanned and hashed only once.
        keyed = entries.repartition("entry").selectExpr(
            "*", f"substring(digest, 1, {self.key_bytes:d}) AS key"
        )
        state = keyed.groupBy("key").agg(*named(retained="min(entry)"))
        combined = keyed.unionByName(state, allowMissingColumns=True)
        return combined.writeStream.outputMode("update").foreachBatch(self._record)

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each processed row.

        Each duplicate group keeps the row with the most code points in its original text. Ties are
        broken by lowest id, nulls last. Identical rows are counted separately, and one of them is kept.
        """
        batch_paths = self._finished_batches().values()
        ledger = self.spark.read.schema(_LEDGER_SCHEMA).parquet(*batch_paths)
        entries = ledger.filter("NOT collided").selectExpr("*", "key AS text_class")
        if not ledger.filter("collided").isEmpty():
            # Resolve hash collisions by appending the normalized text to the grouping key.
            collisions = self._with_content(ledger.filter("collided")).selectExpr(
                "* EXCEPT (content)", "concat(key, X'00', content) AS text_class"
            )
            entries = entries.unionByName(materialize(collisions))
        groups = entries.groupBy("text_class").agg(
            *named(
                best="min(struct(-n_chars, doc_id IS NULL, doc_id, locator))",
                group_size="count(1)",
            )
        )
        return salted_left_join(
            entries, groups, "text_class", spread_by="locator"
        ).selectExpr(
            "doc_id",
            "best.doc_id AS keep_id",
            "group_size",
            "locator = best.locator AS kept",
            "lower(hex(digest)) AS text_sha256",
        )

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_folder(self.spark, "digests") as path:
            # Evaluating the batch updates the state store, so replayed batches must be evaluated too.
            batch.write.parquet(path)
            if self._finished_batches(f"{batch_id}-"):
                return
            combined = self.spark.read.schema(batch.schema).parquet(path)
            entries = combined.filter("entry IS NOT NULL").selectExpr(
                "entry.*", "digest", "key"
            )
            state = combined.filter("entry IS NULL").selectExpr(
                "key", "retained.locator AS retained"
            )
            matches = salted_left_join(
                entries, state, "key", spread_by="locator"
            ).filter("locator != retained")
            to_fetch = matches.select("locator", "retained").union(
                matches.select("retained", "retained").distinct()
            )
            with staged(to_fetch) as locators, staged(
                self._with_content(locators)
            ) as texts:
                ledger_rows = entries.join(
                    _find_hash_collisions(texts), "locator", "left"
                ).selectExpr(
                    "* EXCEPT (seen_at, collided)", "collided IS NOT NULL AS collided"
                )
                ledger_rows.write.parquet(
                    f"{self.ledger}/{batch_id}-{uuid.uuid4().hex}"
                )

    def _with_content(self, df: DataFrame) -> DataFrame:
        """Add the normalized text at each `locator` as `content`, reading only the referenced files."""
        file_hashes = [
            f"{file_hash}L"
            for (file_hash,) in df.select("locator.file").distinct().collect()
        ]
        texts = (
            self.spark.read.schema(_DOCUMENT_SCHEMA)
            .parquet(self.source, recursiveFileLookup=True)
            .filter(f"{_FILE_PATH_HASH} IN ({', '.join(file_hashes) or 'NULL'})")
            .selectExpr(f"{_LOCATOR} AS locator", "text")
        )
        return texts.join(broadcast_if_small(df), "locator").selectExpr(
            "* EXCEPT (text)", f"binary({_NORMALIZED_TEXT}) AS content"
        )

    def _finished_batches(self, prefix: str = "") -> dict[str, str]:
        """Map each committed batch id to its ledger directory, skipping incomplete writes."""
        return {
            name.partition("-")[0]: f"{self.ledger}/{name}"
            for name in children(self.spark, self.ledger)
            if name.startswith(prefix)
            and exists(self.spark, f"{self.ledger}/{name}/_SUCCESS")
        }


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return `ExactDeduplicator.decisions` for all documents currently in `source`."""
    job = ExactDeduplicator(spark, source, scratch_folder(spark, "exact-dedup"))
    return job.catch_up(job.arrivals()).decisions()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document per group of duplicate texts, preserving all columns.

    The stream needs a file source, so the texts are staged in the shared directory while it runs. Rows
    with a null id are dropped and the rest are deduplicated by id; see `corpus.deduplicate_by_id`.
    """
    docs = deduplicate_by_id(docs)
    with temporary_folder(docs.sparkSession, "landed") as staging_path:
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "string(text) AS text"
        ).write.parquet(staging_path)
        return exclude_documents(
            docs,
            find_exact_duplicates(docs.sparkSession, staging_path).filter("NOT kept"),
        )


def _find_hash_collisions(texts: DataFrame) -> DataFrame:
    """Return the locators of documents that match a retained document's key but not its content."""
    retained = texts.filter("locator = retained").selectExpr(
        "retained", "content AS expected"
    )
    matches = texts.filter("locator != retained")
    joined = salted_left_join(matches, retained, "retained", spread_by="locator")
    return joined.filter("NOT content <=> expected").selectExpr(
        "locator", "true AS collided"
    )
