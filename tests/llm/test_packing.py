"""Tests for tokenization and sequence packing, against the raw tokenizer and a naive best fit."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytally.llm import packing, queries
from skytally.llm.tokenizing import BatchEncoder, encoder_for
from tests.llm.corpus import make_documents_df, random_text
from tests.support.compare import values

FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0\u2003\u3000é𝔘。1.'\0",
    "'s",
    "the",
    "ing",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1)
)
def test_batch_encoding_matches_per_text_encoding(name, texts):
    encoder = encoder_for(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_splitting_at_word_boundaries_preserves_token_ids(ids_of):
    rng = Random(3)
    fragments = [*FRAGMENTS, *"ωяのン中한、，！-_<|", "'re", "'ll", "42", "😀"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    ids, offsets = BatchEncoder(queries.default_tokenizer(), stretch=1).encode(
        pa.array(texts)
    )
    assert [[*part, 0] for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("phrase", ["今日は晴れです。", "😀sun,rain,", "맑음\n"])
def test_long_text_without_spaces_is_tokenized_in_chunks(ids_of, phrase):
    encoder = BatchEncoder(queries.default_tokenizer(), stretch=100)
    encoder.tokenizer = Mock(wraps=encoder.tokenizer)
    assert [*encoder.encode(pa.array([phrase * 1000]))[0], 0] == ids_of(phrase * 1000)
    calls = encoder.tokenizer.encode_batch_fast.call_args_list
    assert max(len(text) for call in calls for text in call.args[0]) <= 100 + len(
        phrase
    )


def test_character_splitting_matches_tokenizer():
    encoder = encoder_for(queries.default_tokenizer())
    for code_point in [*range(0x600), *range(0x1F00, 0x2100)]:
        text = "a{0}1{0}{0}. {0} {0}\n{0}'s".format(chr(code_point))
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_best_fit_decreasing(histogram):
    loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        best_load = max((load for load in loads if load + length <= 24), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    planned_loads = Counter()
    placed_counts = Counter()
    for length, first_rank, count, first_seq, per_seq, offset in packing.plan_best_fit(
        histogram, 24
    ):
        assert (placed_counts[length], planned_loads[first_seq]) == (first_rank, offset)
        placed_counts[length] += count
        for rank in range(count):
            planned_loads[first_seq + rank // per_seq] += length
    assert (placed_counts, sorted(planned_loads.values())) == (histogram, sorted(loads))


def test_plan_size_is_bounded_for_large_counts():
    rng = Random(1)
    histogram = {length: rng.randrange(1, 10**12) for length in range(1, 2049)}
    assert len(packing.plan_best_fit(histogram, 2048)) < 20_000


def test_packing_preserves_all_document_tokens(spark, ids_of):
    rng = Random(2)
    texts = {n: random_text(rng, rng.randrange(40)) for n in range(60)}
    texts |= {60: None, 61: "", 62: " a" * 31, 63: " a" * 32, 64: " a" * 63}
    texts[65] = random_text(rng, 30_000)
    docs = make_documents_df(spark, *texts.items(), (62, texts[62]), (None, "no id"))
    chunks = packing.tokenize_and_chunk(docs, queries.default_tokenizer(), capacity=32)
    packed = packing.pack(
        chunks.selectExpr("*", "1 AS offset", "2 AS cell"), capacity=32
    )
    ids_by_doc = defaultdict(list)
    sequences = defaultdict(bytes)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.length == 32 or row.piece == 0
        )
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert ids_by_doc == {doc_id: ids_of(text) for doc_id, text in texts.items()}
    for row in packed.orderBy("offset").collect():
        assert (
            4 * row.offset == len(sequences[row.sequence_id])
            and row.offset + row.length <= 32
        )
        sequences[row.sequence_id] += row.ids
    assert (
        dict(values(packing.assemble_sequences(packed), "sequence_id", "ids"))
        == sequences
    )


def test_sample_data_is_packed_efficiently(spark, sample_dir, ids_of):
    texts = values(queries.read_documents(spark, sample_dir), "doc_id", "text")
    ids = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts}
    sequences = defaultdict(list)
    for row in queries.packed_pieces(spark, sample_dir).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start :][: row.length])
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and end <= 2048
    total_tokens = sum(map(len, ids.values()))
    assert (
        sum(chunk.length for chunks in sequences.values() for chunk in chunks)
        == total_tokens
    )
    assert len(sequences) <= 1.01 * total_tokens / 2048
