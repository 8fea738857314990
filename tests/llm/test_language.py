"""Tests for rank-order language profiles: parity with a reference implementation and held-out accuracy."""

import re
import tracemalloc
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import language, queries
from tests.llm.corpus import make_documents_df
from tests.support.compare import values

TRAINING_TEXTS = {
    "en": "The weather is fine and the children are playing in the garden with their friends.",
    "de": "Das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten.",
    "fr": "Il fait beau et les enfants jouent dans le jardin avec leurs amis, à l'été.",
}


def reference_ngram_counts(text: str) -> Counter:
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3)
        for i in range(len(w) - n + 1)
    )
    del counts[" "]
    return counts


def reference_profile(text: str, size: int) -> list[str]:
    counts = reference_ngram_counts(text)
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [(1, text, lang) for lang, text in TRAINING_TEXTS.items()]
    return make_documents_df(
        spark, *rows, (2, None, "xx"), (3, "unlabelled", None), (4, "42", "yy")
    )


@pytest.mark.parametrize(
    "text", ["the garden", "DIE KINDER!", "à", "le jardin und the friends"]
)
def test_score_matches_reference_out_of_place_measure(lessons, text):
    text_profile = reference_profile(text, 20)
    scores = {}
    for lang, training_text in sorted(TRAINING_TEXTS.items()):
        lang_profile = reference_profile(training_text, 90)
        distance = sum(
            abs(lang_profile.index(g) - i) if g in lang_profile else 90
            for i, g in enumerate(text_profile)
        )
        scores[lang] = 1 - distance / (90 * len(text_profile))
    best_lang = max(scores, key=scores.get)
    profiles = language.train_profiles(lessons, size=90, text_grams=20)
    assert profiles.identify(text) == (best_lang, pytest.approx(scores[best_lang]))


@settings(deadline=None)
@given(st.text("abÉß𝔘字  \n1,"), st.integers(1, 9))
def test_ngram_counts_are_independent_of_chunk_size(text, chunk_size):
    expected = {
        sum(
            ord(char) << 21 * position for position, char in enumerate(reversed(ngram))
        ): count
        for ngram, count in reference_ngram_counts(text).items()
    }
    assert list(zip(*language.count_ngrams(text, chunk_size))) == sorted(
        expected.items()
    )


def test_ngram_counting_uses_bounded_memory_on_long_text():
    text = "the garden " * 500_000
    _, base_counts = language.count_ngrams("the garden")
    tracemalloc.start()
    try:
        _, counts = language.count_ngrams(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(counts) == list(500_000 * base_counts) and peak_bytes < 4 * len(text)


def test_handles_edge_case_rows_and_rejects_unknown_scripts(spark, lessons):
    mixed_text = "the garden " * 300 + "die Kinder spielen " * 3000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (4, "Погода хорошая"),
        (5, mixed_text, "en"),
        (5, mixed_text),
    ]
    docs = make_documents_df(spark, *rows, (None, "the children"))
    profiles = language.train_profiles(lessons)
    predictions = values(
        language.identify_languages(docs, profiles), "lang_pred", "score"
    )
    assert predictions[:4] == [("und", 0)] * 3 + [("de", 0)]
    assert [lang for lang, _ in predictions[4:]] == ["de", "de", "en"]
    filtered_docs = language.filter_by_language_score(docs, profiles)
    assert (filtered_docs.columns, values(filtered_docs, "doc_id")) == (
        docs.columns,
        [5, 5, None],
    )


def test_without_labels_predicts_und_and_keeps_documents_with_words(spark):
    docs = make_documents_df(spark, (1, "words"), (2, "123"))
    profiles = language.train_profiles(docs)
    assert values(language.identify_languages(docs, profiles), "lang_pred") == [
        "und",
        "und",
    ]
    assert values(language.filter_by_language_score(docs, profiles), "doc_id") == [1]


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    docs = queries.read_documents(spark, sample_dir)
    masked_label_sql = f"IF({queries.HELD_OUT}, 'leaked', lang) AS lang"
    docs.selectExpr("* EXCEPT (lang)", masked_label_sql).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    true_labels = dict(values(docs, "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(row.lang_pred != "leaked" and 0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) > 0.99 * len(is_correct)
