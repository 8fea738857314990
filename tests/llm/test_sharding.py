"""Tests that shards are complete, contiguous, ordered by key and balanced by byte size."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from skytally.llm import queries
from skytally.llm.sharding import plan_shards
from tests.llm.corpus import make_documents_df, random_text
from tests.support.compare import values


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_splits_hot_key_and_colocates_small_groups(spark, tmp_path):
    rng = Random(1)
    texts = [random_text(rng, rng.choice([3, 3, 30])) for _ in range(3000)]
    rows = [*enumerate([*texts, *texts[:300], *["the same " * 9] * 2000, None, ""])]
    rows += [rows[0], (None, "no id")]
    docs = make_documents_df(spark, *rows)
    plan_shards(docs, 6).write(docs, str(tmp_path / "shards"))
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert {(row.key, row.range, row["a.b"]) for row in actual} == {
        ("key", "range", "a.b")
    }
    assert_contiguous_slots(actual)
    sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in actual:
        sizes[row.shard] += len(row.text or "") + 8
        shards_by_text[row.text].add(row.shard)
    assert list(sizes.values()) == pytest.approx([sizes.total() / 6] * 6, rel=0.03)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "the same " * 9
    ]


def test_range_partitions_skewed_key_into_balanced_shards(spark):
    df = spark.range(20_000).selectExpr(
        "id * id * id AS doc_id", "IF(id < 900, 500, 1) AS bytes"
    )
    plan = plan_shards(df, 5, key="doc_id", size="bytes")
    actual = plan.assign(df).orderBy("shard", "slot").collect()
    assert [row.doc_id for row in actual] == [n**3 for n in range(20_000)]
    sizes = [
        sum(row.bytes for row in actual if row.shard == shard) for shard in range(5)
    ]
    assert sizes == pytest.approx([sum(sizes) / 5] * 5, rel=0.03)


@pytest.mark.parametrize(("count", "used"), [(1, 1), (3, 3), (40, 4)])
def test_handles_small_inputs_and_oversized_row(spark, count, used):
    docs = make_documents_df(
        spark, *((n, "x" * (10**6 if n == 1 else 20_000 + n)) for n in range(count))
    )
    actual = plan_shards(docs, 4).assign(docs).collect()
    assert (len(actual), {row.shard for row in actual}) == (count, set(range(used)))
    assert_contiguous_slots(actual)


def test_sample_manifest_is_complete_and_balanced(spark, sample_dir):
    texts = values(queries.read_documents(spark, sample_dir), "doc_id", "text")
    expected = [
        (i, len(t.encode()) + 8, zlib.crc32(t.encode()), "bytes") for i, t in texts
    ]
    actual = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert_contiguous_slots(actual)
    sizes = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(24)
    ]
    assert sizes == pytest.approx(
        [sum(sizes) / 24] * 24, abs=max(row.size for row in actual)
    )
