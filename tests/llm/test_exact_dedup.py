"""Tests for streaming exact deduplication across batches, restarts, crashes and hash collisions."""

import re
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from skytally.llm import exact_dedup
from skytally.llm.exact_dedup import ExactDeduplicator
from tests.llm.corpus import make_documents_df
from tests.support.builders import write_stream_file
from tests.support.compare import values


def write_documents(folder, rows):
    ids, texts = zip(*rows)
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    write_stream_file(
        folder, "documents", pa.table({**columns, "key": ids, "locator": ids})
    )
    return str(folder / "documents.parquet")


def reference_dedup_decisions(rows):
    def remove_whitespace(text):
        return re.sub(r"[\x20\x09-\x0D]", "", text or "")

    for doc_id, text in rows:
        group = [
            (-len(other or ""), i)
            for i, other in rows
            if remove_whitespace(other) == remove_whitespace(text)
        ]
        digest = sha256(remove_whitespace(text).encode()).hexdigest()
        yield doc_id, min(group)[1], len(group), min(group)[1] == doc_id, digest


@pytest.mark.parametrize("key_bytes", [16, 1])
def test_matches_reference_despite_restarts_crashes_and_collisions(
    spark, tmp_path, monkeypatch, key_bytes
):
    rng = Random(1)
    separators = ["", " ", "\n\t", "\v\f\r"]
    texts = [rng.choice(separators).join(str(rng.randrange(150))) for _ in range(300)]
    texts += [None, "", " ", "a\xa0b", "a b", "A b", "é" * 300_000, "é " * 300_000]
    rows = rng.sample(list(enumerate(texts)), len(texts))

    def run_job(source):
        job = ExactDeduplicator(spark, source, str(tmp_path / "job"), key_bytes)
        return job.catch_up(job.arrivals())

    run_job(write_documents(tmp_path, rows[:150]))
    source = write_documents(tmp_path, rows[150:])
    original_record = ExactDeduplicator._record
    with monkeypatch.context() as patch:
        patch.setattr(
            ExactDeduplicator, "_record", lambda *args: original_record(*args) or 1 / 0
        )
        with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
            run_job(source)
    actual = run_job(source).decisions().collect()
    assert sorted(map(tuple, actual)) == sorted(reference_dedup_decisions(rows))


def test_uses_rocksdb_state_store_and_reads_input_once(spark, tmp_path):
    source = write_documents(tmp_path, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])
    job = ExactDeduplicator(spark, source, str(tmp_path / "job"))
    query = job.start(job.arrivals())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    progress = query.recentProgress[0]
    assert progress.numInputRows == 4
    assert any("rocksdb" in name for name in progress.stateOperators[0].customMetrics)
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert sorted(
        values(job.decisions(), "doc_id", "keep_id", "group_size", "kept"), key=str
    ) == [
        (1, 1, 3, False),
        (1, 1, 3, True),
        (None, 1, 3, False),
        (None, None, 1, True),
    ]


def test_keeps_longest_text_then_lowest_id_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (2, "a  b", "en"),
        (3, "ab  "),
        (4, None),
        (5, ""),
        (6, "c"),
        (6, "c"),
    ]
    docs = make_documents_df(spark, *rows, (None, "no id"))
    deduplicated_docs = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert sorted(values(deduplicated_docs, "doc_id", "lang")) == [
        (2, "en"),
        (4, None),
        (6, None),
    ]
