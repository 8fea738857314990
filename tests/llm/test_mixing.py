"""Tests that source mixing keeps each source within one block of its target share at every slot."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import islice
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skytally.llm import mixing, queries
from tests.llm.corpus import make_documents_df
from tests.support.compare import values
from tests.support.spark import max_partition_fraction, settings


def assert_proportional_mix(sources_by_slot: dict, weights: dict) -> None:
    assert sorted(sources_by_slot) == list(range(len(sources_by_slot)))
    block_counts = Counter()
    for slot in range(len(sources_by_slot)):
        block_counts[sources_by_slot[slot]] += 1
        assert all(
            abs(block_counts[s] - weight * (slot + 1)) < 1
            for s, weight in weights.items()
        )


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = ["hot"] * 6 + ["books", "code", None, "unwanted"]
    random_rows = [
        (n, "x" * rng.randrange(60), None, rng.choice(sources)) for n in range(600)
    ]
    return [*random_rows, (600, None, None, "code"), (601, "é" * 5000, None, "hot")]


@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_period_is_proportional_at_every_slot(quotas):
    period = islice(mixing.earliest_deadline_first(quotas), sum(quotas))
    sources = {slot: source for slot, source, _ in period}
    weights = {
        source: Fraction(quota, sum(quotas)) for source, quota in enumerate(quotas)
    }
    assert Counter(sources.values()) == dict(enumerate(quotas))
    assert_proportional_mix(sources, weights)


@given(st.lists(st.integers(1, 300), min_size=1, max_size=12), st.integers(0, 600))
def test_schedule_can_start_at_any_slot(quotas, start):
    period = sum(quotas)
    counts = [0] * len(quotas)
    expected = []
    for slot in range(start + 40):
        released = [
            s for s, quota in enumerate(quotas) if counts[s] * period // quota <= slot
        ]
        source = min(released, key=lambda s: -(-(counts[s] + 1) * period // quotas[s]))
        expected.append((slot, source, counts[source]))
        counts[source] += 1
    assert (
        list(islice(mixing.earliest_deadline_first(quotas, start), 40))
        == expected[start:]
    )


def test_blocks_meet_their_deadlines_after_billions_of_slots():
    quotas = [3_141_592_653_589_793, 2_718_281_828_459_045, 1_414_213_562_373]
    for slot, source, block in islice(
        mixing.earliest_deadline_first(quotas, 10**11), 10_000
    ):
        weight = Fraction(quotas[source], sum(quotas))
        assert block / weight < slot + 1 and slot < (block + 1) / weight


def test_distributed_slot_assignment_matches_sequential_schedule(spark):
    quotas, end = [70_001, 20_011, 9_973, 17], 200_000
    slots = mixing.assign_slots(spark, quotas, end)
    assert sorted(slots.collect()) == list(
        islice(mixing.earliest_deadline_first(quotas), end)
    )
    assert max_partition_fraction(slots.filter("slot % 100 = 0")) < 0.5


@pytest.mark.parametrize("epochs", [1, 3])
def test_blocks_match_weights_and_cover_every_document(spark, rows, epochs):
    weights = {
        "hot": 0.1,
        "books": 0.3,
        "code": 0.2,
        None: 0.1,
        "absent": 5,
        "unwanted": 0,
    }
    docs = make_documents_df(spark, *rows, rows[0], (None, "no id", None, "hot"))
    spans = mixing.schedule_mixture(
        docs, weights, block_size=50, max_epochs=epochs
    ).collect()
    selected = [span for span in spans if span.selected]
    quotas = {"hot": 1, "books": 3, "code": 2, None: 1}
    shares = {source: Fraction(quota, 7) for source, quota in quotas.items()}
    assert_proportional_mix({span.slot: span.source for span in selected}, shares)
    assert all(span.release <= span.slot < span.deadline for span in selected)

    doc_sizes = Counter()
    slot_sizes = defaultdict(int)
    for span in sorted(
        (span for span in spans if span.epoch == 0), key=lambda span: span.start
    ):
        assert span.start == doc_sizes[span.doc_id]
        doc_sizes[span.doc_id] += span.length
    assert doc_sizes == {doc_id: len(text or "") + 1 for doc_id, text, *_ in rows}
    for span in sorted(selected, key=lambda span: span.offset):
        assert span.offset == slot_sizes[span.slot]
        slot_sizes[span.slot] += span.length
    assert sum(size != 50 for size in slot_sizes.values()) <= len(shares) * epochs
    books_size = sum(
        doc_sizes[doc_id] for doc_id, *_, source in rows if source == "books"
    )
    assert (
        sum(span.length for span in selected if span.source == "books")
        == books_size * epochs
    )


def test_default_weights_downsample_dominant_source_regardless_of_partitioning(
    spark, rows
):
    docs = make_documents_df(spark, *rows)
    schedule = mixing.schedule_mixture(docs, block_size=50)
    mixed = mixing.mix_documents(docs, schedule)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        rerun = mixing.schedule_mixture(docs, block_size=50).filter(
            "selected AND start = 0"
        )
        assert values(mixed, "doc_id") == values(
            rerun.orderBy("slot", "offset"), "doc_id"
        )
    before = Counter(row[3] for row in rows)
    after = Counter(values(mixed, "source"))
    assert mixed.columns == docs.columns
    assert after.pop("hot") < 0.8 * before.pop("hot") and after == before


def test_size_weighted_sources_are_fully_selected(spark):
    sizes = {"large": 30_011, "middle": 9_973, "small": 7}
    docs = make_documents_df(
        spark, *((n, "x" * (n - 1), None, source) for source, n in sizes.items())
    )
    spans = (
        mixing.schedule_mixture(docs, sizes, block_size=1).filter("selected").collect()
    )
    assert Counter(span.source for span in spans) == sizes
    shares = {source: Fraction(n, sum(sizes.values())) for source, n in sizes.items()}
    assert_proportional_mix({span.slot: span.source for span in spans}, shares)


def test_tiny_source_does_not_truncate_mixture(spark):
    docs = make_documents_df(
        spark, (1, "x" * 39_999, None, "large"), (2, "", None, "tiny")
    )
    schedule = mixing.schedule_mixture(docs, {"large": 1, "tiny": 1e-9}, block_size=1)
    assert schedule.filter("NOT selected").isEmpty()


def test_selects_nothing_when_no_source_has_weight(spark):
    schedule = mixing.schedule_mixture(
        make_documents_df(spark, (1, "text", None, "web")), {"books": 1}
    )
    assert values(schedule, "doc_id", "weight", "slot", "selected") == [
        (1, 0, None, False)
    ]


def test_many_small_sources_are_all_mixed(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "'text' AS text", "string(id) AS source"
    )
    assert sorted(values(mixing.schedule_mixture(docs), "slot")) == list(range(12_000))


def test_sample_data_is_mixed_proportionally(spark, sample_dir):
    spans = queries.source_mixture(spark, sample_dir).collect()
    assert (
        len({span.doc_id for span in spans})
        == queries.read_documents(spark, sample_dir).count()
    )
    weights = {span.source: span.weight for span in spans}
    assert_proportional_mix(
        {span.slot: span.source for span in spans if span.selected}, weights
    )
