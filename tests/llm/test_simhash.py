"""Tests for SimHash fingerprints and pigeonhole Hamming search, against brute-force references."""

import re
import string
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64

from skytally.llm import pigeonhole, queries, simhash
from tests.llm.corpus import make_documents_df, random_text, table
from tests.support.compare import values

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text: str | None, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    hashes = [
        xxh64(" ".join(words[i : i + size]).encode(), seed=42).intdigest()
        for i in starts
    ]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(hashes)] for column in columns),
        2,
    )


def reference_connected_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


@given(st.text("aAbÉé \t\n\v\f\r\x1c\xa0\0𝔘", max_size=60), st.integers(1, 4))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text, size):
    assert simhash.fingerprint(text.encode(), size) % 2**64 == reference_fingerprint(
        text, size
    )


def test_fingerprint_does_not_truncate_long_text():
    text = "one two three four " * 10_000 + "five " * 50_000
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(
        "five five five"
    )


def test_thresholds_minimize_cost_with_full_recall():
    increments = np.random.default_rng(1).random((3, 50, 5)) ** 4
    costs = list(np.cumsum(increments, axis=2) - increments[:, :, :1])
    thresholds, min_costs = pigeonhole.allocate_thresholds(costs)
    feasible = [
        choice for choice in product(range(-1, 4), repeat=3) if sum(choice) == 3 - 3 + 1
    ]
    for row, chosen in enumerate(thresholds):
        total_costs = {
            c: sum(cost[row, t + 1] for cost, t in zip(costs, c)) for c in feasible
        }
        assert (
            total_costs[tuple(chosen)]
            == pytest.approx(min_costs[row])
            == min(total_costs.values())
        )


def test_fingerprint_in_hot_bucket_skips_that_bit_partition():
    skewed = pigeonhole.BitPartition(range(20), 10**6, {0: 300_000})
    uniform = [
        pigeonhole.BitPartition(range(start, start + 22), 10**6) for start in (20, 42)
    ]
    costs = [
        partition.costs(np.array([0, 0b11111]), 2) for partition in [skewed, *uniform]
    ]
    hot_thresholds, cold_thresholds = pigeonhole.allocate_thresholds(costs)[0].tolist()
    assert (hot_thresholds[0], sorted(hot_thresholds), cold_thresholds) == (
        -1,
        [-1, 0, 1],
        [0, 0, 0],
    )


def test_correlated_bits_share_a_partition():
    parity = np.arange(64) % 2
    groups = pigeonhole.group_correlated_bits(-1.0 * (parity[:, None] == parity), 2)
    assert sorted(groups) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_hamming_pairs_match_brute_force(spark, distance):
    rng = Random(2)
    base = rng.getrandbits(64)
    bit_masks = [1 << bit for bit in [*rng.sample(range(63), 13), 63]]
    unsigned = {
        base ^ sum(rng.sample(bit_masks, rng.randrange(8))) for _ in range(2500)
    }
    for value in [rng.getrandbits(64) for _ in range(200)]:
        flipped_bits = rng.sample(range(64), rng.randrange(7))
        unsigned |= {value, value ^ sum(1 << bit for bit in flipped_bits)}
    codes = np.array(sorted(unsigned), np.uint64)
    df = table(
        spark,
        "node BIGINT, fingerprint BIGINT",
        enumerate(codes.view(np.int64).tolist()),
    )
    expected = np.tril(np.bitwise_count(codes[:, None] ^ codes) <= distance, -1)
    pairs = pigeonhole.find_hamming_pairs(df, distance).toArrow()
    actual = np.zeros_like(expected)
    actual[pairs["high"].to_numpy(), pairs["low"].to_numpy()] = True
    assert np.array_equal(actual, expected)


def test_sample_components_match_brute_force(spark, sample_dir):
    texts = dict(values(queries.read_documents(spark, sample_dir), "doc_id", "text"))
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_connected_components(fingerprints)
    expected = [(i, f"{fingerprints[i]:016x}", components[i]) for i in sorted(texts)]
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, sample_dir).collect()))
        == expected
    )


def test_keeps_one_document_per_near_duplicate_component(spark):
    rng = Random(3)
    words = random_text(rng, 1500).split()
    texts = {-1: None, 0: "", 1: " \n", 2: "Two words", 3: "two WORDS"}
    for doc_id in rng.sample(range(10, 99), 60):
        words[rng.randrange(len(words))] = "edited"
        texts[doc_id] = " ".join(words)
    docs = make_documents_df(spark, *texts.items(), (2, "Two words"), (None, "no id"))
    deduplicated = simhash.drop_near_duplicates(docs)
    roots = reference_connected_components(
        {doc_id: reference_fingerprint(text) for doc_id, text in texts.items()}
    )
    assert deduplicated.columns == docs.columns
    assert sorted(values(deduplicated, "doc_id")) == sorted(set(roots.values()))
