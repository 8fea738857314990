"""Tests for quality metrics, failure bitmasks, filter policies and rule ablations."""

import re
from collections import Counter
from random import Random

import pytest

from skytally.llm import quality, queries
from tests.llm.corpus import make_documents_df
from tests.support.compare import values


def reference_quality_metrics(text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def random_fixed_length_words(rng: Random, n_words: int, length: int = 5) -> str:
    return " ".join("".join(rng.choices("abcdeféß", k=length)) for _ in range(n_words))


@pytest.fixture(scope="module")
def ledger(spark):
    """Build a quality ledger from a clean text, one failing text per rule, and one failing two."""
    rng = Random(1)
    texts = [
        random_fixed_length_words(rng, 47) + "\nagain" * 3,
        random_fixed_length_words(rng, 49),
        f"{random_fixed_length_words(rng, 20)} " * 3,
        random_fixed_length_words(rng, 60) + "#" * 7,
        random_fixed_length_words(rng, 60) + "\nagain" * 4,
        random_fixed_length_words(rng, 60, length=11),
        random_fixed_length_words(rng, 60)
        .replace("a", "1")
        .replace("b", "2")
        .replace("c", "3"),
        random_fixed_length_words(rng, 60).upper(),
        random_fixed_length_words(rng, 100_001),
        random_fixed_length_words(rng, 10).upper(),
    ]
    return quality.write_ledger(make_documents_df(spark, *enumerate(texts)))


def test_metrics_match_brute_force(spark):
    rng = Random(2)
    fragments = [
        "a ",
        "b ",
        "a",
        "\n",
        "\n",
        "\r",
        "\t\v\f",
        "#",
        "<|>",
        "𝔘 ",
        "\xa0",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    rows = [
        *enumerate([*texts, None, "", "a a a", "a a a a", "a\n" * 200_000]),
        (0, texts[0]),
    ]
    rows.append((None, "no id"))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = values(quality.write_ledger(make_documents_df(spark, *rows)), *columns)
    assert Counter(actual) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_has_its_own_bit(ledger):
    combined_mask = quality.rules_to_bitmask(["too_short", "mostly_capitals"])
    assert values(ledger.orderBy("doc_id"), "failures") == [
        0,
        *(2**n for n in range(8)),
        combined_mask,
    ]


def test_policy_versions_apply_different_bitmasks_to_same_ledger(ledger):
    def get_kept_ids(version):
        return sorted(
            values(quality.apply_policy(ledger, version).filter("kept"), "doc_id")
        )

    assert (get_kept_ids(1), get_kept_ids(2)) == ([0, 3, 4, 5, 6, 7, 8], [0, 8])


def test_ablations_count_documents_rejected_by_single_rule(ledger):
    actual = {row.rule: tuple(row)[1:] for row in quality.ablations(ledger).collect()}
    assert actual.keys() == quality.RULES.keys()
    assert actual["too_short"] == (True, 2, 1, 49)
    assert actual["mostly_capitals"] == (True, 2, 1, 60)
    assert actual["too_long"] == (False, 1, 1, 100_001)


def test_policy_agrees_with_sample_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    verdicts = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    labeled = verdicts.join(labels, "doc_id").selectExpr("quality", "int(kept) AS kept")
    keep_rates = dict(labeled.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1
