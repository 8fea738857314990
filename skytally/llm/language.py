"""Language identification using rank-order character n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists n-grams of one to three characters in descending frequency. Words are lowercased
runs of letters, padded with a space on each side. Each n-gram is encoded as an integer with 21 bits
per character. Frequency ties are broken by the lower encoded value.
"""

import sys
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import named
from skytally.llm.workers import slice_by_bytes, prepare_workers

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_SPACE_CODE_POINT = ord(" ")
_CHARACTER_BITS = 21
_NGRAM_CHUNK_SIZE = 2**20
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


class LanguageProfiles:
    """Language classifier backed by per-language n-gram profiles.

    Args:
        ranked_ngrams: The n-grams of each language, most frequent first.
        penalty: Out-of-place distance for an n-gram missing from a language's profile.
        text_grams: Number of a text's most frequent n-grams to compare.
    """

    def __init__(
        self, ranked_ngrams: Mapping[str, Sequence[int]], penalty: int, text_grams: int
    ):
        self.languages = sorted(ranked_ngrams)
        self.penalty = penalty
        self.text_grams = min(text_grams, penalty)
        # The last row is a sentinel for out-of-vocabulary n-grams.
        self.grams = np.unique(
            np.concatenate([*ranked_ngrams.values(), [np.iinfo(np.int64).max]])
        )
        self.ranks = np.full(
            (len(self.grams), len(ranked_ngrams)), 2 * penalty, np.int32
        )
        for column, language in enumerate(self.languages):
            rows = np.searchsorted(self.grams, ranked_ngrams[language])
            self.ranks[rows, column] = np.arange(len(rows))

    def identify(self, text: str | None) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance and a similarity score in [0, 1]."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text)
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: self.text_grams]]
        rows = np.searchsorted(self.grams, top_ngrams)
        ranks = self.ranks[np.where(self.grams[rows] == top_ngrams, rows, -1)]
        out_of_place = np.minimum(
            np.abs(ranks - np.arange(len(top_ngrams))[:, None]), self.penalty
        )
        distances = out_of_place.sum(axis=0)
        return self.languages[distances.argmin()], 1 - distances.min() / (
            len(top_ngrams) * self.penalty
        )


def train_profiles(
    labelled_docs: DataFrame,
    size: int = 1000,
    text_grams: int = 300,
    max_documents: int = 20_000,
) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams in `text` for each `lang`.

    Languages with more than `max_documents` rows are downsampled to about that many by text hash.
    Rows with a null text or language are ignored. Only the profiles are collected to the driver.
    Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    prepare_workers(labelled_docs.sparkSession)
    docs = labelled_docs.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna(subset="lang")
    doc_counts = docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    if not doc_counts:
        return LanguageProfiles({}, size, text_grams)
    sample_rates = F.create_map(
        *(F.lit(x) for lang, n in doc_counts for x in (lang, max_documents / n))
    )
    sampled = docs.dropna().filter(
        F.expr("pmod(xxhash64(text), 1e12) / 1e12") < sample_rates[F.col("lang")]
    )
    ngram_counts = sampled.mapInArrow(
        _count_ngrams_by_language, "lang STRING, gram BIGINT, n BIGINT"
    )
    ranks = (
        ngram_counts.groupBy("lang", "gram")
        .agg(*named(n="sum(n)"))
        .selectExpr(
            "lang",
            "row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram) r",
            "gram",
        )
    )
    ranked_ngrams = {}
    for lang, _, ngram in sorted(ranks.filter(f"r <= {size:d}").collect()):
        ranked_ngrams.setdefault(lang, []).append(ngram)
    return LanguageProfiles(ranked_ngrams, size, text_grams)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Classify each row's full text, regardless of its id, and return `doc_id`, `lang_pred` and `score`.

    Null texts and texts without letters get `und` with a score of 0, as do all texts if `profiles` is
    empty. Ties are broken by language sort order.
    """
    prepare_workers(docs.sparkSession)
    return docs.select("doc_id", _predict_language(profiles).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.25
) -> DataFrame:
    """Keep the rows whose text contains a letter and scores at least `min_score`, unchanged.

    The default threshold rejects unseen scripts and gibberish, but not short texts. If `profiles` is
    empty, scoring is skipped and only texts without letters are dropped.
    """
    prepare_workers(docs.sparkSession)
    with_letters = docs.filter(r"text RLIKE r'\p{L}'")
    return (
        with_letters.filter(_predict_language(profiles).score >= min_score)
        if profiles.languages
        else with_letters
    )


def count_ngrams(text: str, chunk_size: int = 2**16) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the full text in ascending order, with their counts.

    Counting uses about 90 bytes per character, so the text is processed `chunk_size` characters at a time.
    """
    padded = f" {text.lower()} "
    ngrams, counts = _count_chunk_ngrams(padded[: chunk_size + 2])
    for start in range(chunk_size, len(padded) - 2, chunk_size):
        chunk_ngrams, chunk_counts = _count_chunk_ngrams(
            padded[start : start + chunk_size + 2]
        )
        ngrams, inverse = np.unique(
            np.append(ngrams, chunk_ngrams), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(np.int64)
    return ngrams, counts


def _count_chunk_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams at each letter. The first and last characters are used only as context."""
    chars = _build_letter_table()[
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ].astype(np.int64)
    positions = np.flatnonzero(chars[1:-1] != _SPACE_CODE_POINT)
    prev_chars = chars[positions]
    letters = chars[1:][positions]
    next_chars = chars[2:][positions]
    bigrams = prev_chars << _CHARACTER_BITS | letters
    end_bigrams = (
        letters[next_chars == _SPACE_CODE_POINT] << _CHARACTER_BITS | _SPACE_CODE_POINT
    )
    trigrams = bigrams << _CHARACTER_BITS | next_chars
    return np.unique(
        np.concatenate([letters, bigrams, end_bigrams, trigrams]), return_counts=True
    )


def _predict_language(profiles: LanguageProfiles) -> Column:
    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [profiles.identify(text.as_py()) for text in texts], _PREDICTION_TYPE
        )

    return predict(F.expr("string(text)"))


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sub_batch in slice_by_bytes(batch, "text", _NGRAM_CHUNK_SIZE):
            by_language = (
                pa.table(sub_batch).group_by("lang").aggregate([("text", "list")])
            )
            for row in by_language.to_pylist():
                ngrams, counts = count_ngrams(" ".join(row["text_list"]))
                languages = pa.repeat(row["lang"], len(ngrams))
                yield pa.record_batch({"lang": languages, "gram": ngrams, "n": counts})


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letters and marks to themselves and other code points to a space."""
    codes = range(sys.maxunicode + 1)
    mapped = (
        code if unicodedata.category(chr(code))[0] in "LM" else _SPACE_CODE_POINT
        for code in codes
    )
    return np.fromiter(mapped, np.uint32)
