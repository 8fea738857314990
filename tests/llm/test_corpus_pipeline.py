"""Tests that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import corpus_pipeline
from skytally.llm import queries
from skytally.session import materialize
from tests.llm.corpus import make_documents_df
from tests.support.compare import values


def test_injected_documents_are_dropped_at_expected_stage(spark, sample_dir):
    clean_docs = queries.read_documents(spark, sample_dir).filter(
        "length(text) BETWEEN 900 AND 6000"
    )
    docs_by_prefix = {
        text[:300].lower(): (text, lang)
        for text, lang in values(clean_docs, "text", "lang")
    }
    rows = [
        (n, text, lang, ["hot", "hot", "hot", "other", None][n % 5])
        for n, (text, lang) in enumerate(sorted(docs_by_prefix.values())[::4])
    ]
    # Synthetic rows: texts in no known language, and duplicates differing only in whitespace or case.
    unknown_language_rows = [(-1, None), (-2, "12 34"), (-3, "Погода сегодня хорошая")]
    duplicate = (1000, rows[3][1].replace(" ", "", 5), *rows[3][2:])
    near_duplicate = (1001, rows[4][1].replace("e", "E"), *rows[4][2:])
    docs = make_documents_df(
        spark,
        *rows,
        *unknown_language_rows,
        duplicate,
        near_duplicate,
        rows[0],
        (None, *rows[1][1:])
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(
            stage(spark, [docs, *results.values()][-1], sample_dir)
        )
    ids = {name: Counter(values(result, "doc_id")) for name, result in results.items()}
    original_ids = list(range(len(rows)))
    assert ids["language_id"] == Counter([*original_ids, 1000, 1001, 0, None])
    assert ids["exact_dedup"] == Counter([*original_ids, 1001])
    assert ids["simhash_near_dedup"] == Counter(original_ids)
    assert {rows[n][3] for n in ids["simhash_near_dedup"] - ids["source_mixing"]} == {
        "hot"
    }
    assert ids["best_fit_packing"].keys() == ids["source_mixing"].keys()
    assert all(result.dtypes == docs.dtypes for result in list(results.values())[:-1])


def test_empty_input_returns_no_sequences(spark, tmp_path):
    make_documents_df(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
