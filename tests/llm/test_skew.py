"""Tests for shared helpers: prefix sums, joins, connected components and deduplication by id."""

from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pytest

from skytally.llm import skew
from skytally.llm.components import find_component_roots
from skytally.llm.corpus import deduplicate_by_id, exclude_documents
from tests.llm.corpus import make_documents_df, table
from tests.support.compare import values
from tests.support.spark import (
    STATIC_SHUFFLE_CONF,
    max_partition_fraction,
    get_physical_plan,
    settings,
)


@pytest.fixture
def skewed(spark):
    source_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 500 END AS source"
    )
    return spark.range(8000).selectExpr(
        "id", source_expr, "id % 5 AS size", "xxhash64(id) AS draw"
    )


def test_prefix_sum_is_exact_and_splits_hot_key(spark, skewed):
    with settings(spark, STATIC_SHUFFLE_CONF):
        totals = skew.with_exclusive_prefix_sum(skewed, "source", ["draw"], "size")
        assert max_partition_fraction(totals) < 0.2
        actual = sorted(totals.collect(), key=lambda row: row.draw)
    for source in {row.source for row in actual}:
        source_rows = [row for row in actual if row.source == source]
        expected = accumulate((row.size for row in source_rows[:-1]), initial=0)
        assert [row.total_before for row in source_rows] == list(expected)


def test_salted_join_splits_hot_key_and_preserves_rows(spark, skewed):
    lookup = spark.range(100).selectExpr("id AS source", "-id AS name")
    with settings(spark, STATIC_SHUFFLE_CONF):
        joined = skew.salted_left_join(skewed, lookup, "source", spread_by="id")
        assert max_partition_fraction(joined) < 0.2
        expected = skewed.join(lookup, "source", "left").select(*skewed.columns, "name")
        assert Counter(joined.collect()) == Counter(expected.collect())


def test_ids_above_threshold_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    docs = make_documents_df(spark, (1, "a"), (2, "b"), (3, "c"))
    with settings(spark, STATIC_SHUFFLE_CONF):
        remaining = exclude_documents(docs, docs.filter("doc_id < 3"))
        assert "Broadcast" not in get_physical_plan(remaining)
        assert values(remaining, "doc_id") == [3]


def test_finds_component_roots_in_path_and_star_graphs(spark):
    shuffled = Random(1).sample(range(-200, 0), 200)
    paths = [shuffled, list(range(100)), [500, 501]]
    edges = [edge for path in paths for edge in pairwise(path)]
    edges += [(2000, leaf) for leaf in range(1000, 1300)]
    roots = find_component_roots(
        table(spark, "low BIGINT, high BIGINT", map(sorted, edges))
    )
    components = [*paths, [2000, *range(1000, 1300)]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node > min(nodes)
    ]
    assert sorted(values(roots, "node", "root")) == sorted(expected)


def test_deduplication_keeps_one_row_per_id(spark):
    rows = [
        (1, "a"),
        (1, "b", "en"),
        (1, None),
        (2, "c"),
        (2, "c"),
        (3, None),
        (None, "d"),
    ]
    docs = make_documents_df(spark, *rows)
    actual = deduplicate_by_id(docs)
    assert actual.columns == docs.columns
    assert sorted(values(actual, "doc_id", "text", "lang")) == [
        (1, "b", "en"),
        (2, "c", None),
        (3, None, None),
    ]
