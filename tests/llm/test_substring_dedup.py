"""Tests for substring deduplication, against a brute-force n-gram lookup."""

from random import Random

import pytest

from skytally.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import make_documents_df, random_text
from tests.support.compare import values
from tests.support.spark import get_final_plan


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def reference_removed_positions(
    texts: dict[int, str | None], window: int
) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        words = split(texts[doc_id])
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        starts = [i for i, ngram in enumerate(ngrams) if ngram in seen]
        removed[doc_id] = {
            start + offset for start in starts for offset in range(window)
        }
        seen.update(ngrams)
    return removed


@pytest.fixture(scope="module")
def texts():
    """Generate shared passages at every alignment, duplicates, low-vocabulary and edge-case texts."""
    rng = Random(1)
    passages = [random_text(rng, length) for length in (6, 12, 13, 13, 14, 19, 20, 60)]
    corpus = [
        "\n".join(
            [
                random_text(rng, rng.randrange(9)),
                *rng.sample(passages, 2),
                random_text(rng, n % 5),
            ]
        )
        for n in range(150)
    ]
    corpus += [random_text(rng, rng.randrange(80), vocabulary=2) for _ in range(40)]
    corpus += [*corpus[:20], "a " * 40, "a " * 13, "a " * 12]
    corpus += ["é\xa0𝔘\x1c\0 " * 30, "é\xa0𝔘\x1c\0\t" * 15]
    long_text = random_text(rng, 60_000)
    corpus += [
        None,
        "",
        " \r\n",
        long_text,
        long_text[-900:],
        f"{random_text(rng, 30)} " * 2,
    ]
    return dict(zip(rng.sample(range(-300, 300), len(corpus)), corpus))


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (13, {}),
        (13, {"crowd": 1, "bucket_bytes": 20_000}),
        (4, {"crowd": 200}),
        (1, {}),
    ],
)
def test_removes_exactly_the_duplicate_ngrams(spark, texts, window, options):
    actual = remove_duplicate_substrings(
        make_documents_df(spark, *texts.items()), window, **options
    ).collect()
    expected = reference_removed_positions(texts, window)
    words_by_doc = {doc_id: split(text) for doc_id, text in texts.items()}
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        words, removed = words_by_doc[row.doc_id], expected[row.doc_id]
        expected_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        assert (row.n_words, row.n_removed, row.text.encode()) == (
            len(words),
            len(removed),
            expected_text,
        )
        assert {
            r.start + offset for r in row.repeats for offset in range(r.length)
        } == removed
        for start, length, source_id, source_start in row.repeats:
            assert source_id < row.doc_id and length >= window
            assert (
                words[start : start + length]
                == words_by_doc[source_id][source_start:][:length]
            )


def test_reports_long_passage_as_one_span_and_deduplicates_input_rows(spark):
    passage = random_text(Random(2), 200)
    rows = [(1, f"x y z {passage} end"), (2, f"other {passage}"), (None, passage)]
    actual = remove_duplicate_substrings(make_documents_df(spark, *rows, *rows))
    assert sorted(values(actual, "doc_id", "n_removed", "repeats")) == [
        (1, 0, []),
        (2, 200, [(1, 200, 1, 3)]),
    ]


def test_texts_are_shuffled_once(spark, sample_dir):
    plan = get_final_plan(
        remove_duplicate_substrings(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
        )
    )
    assert plan.partition("== Initial Plan ==")[0].count("ReusedExchange") == 2
