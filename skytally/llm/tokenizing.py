"""Batch tokenization using a tokenizer file from the `tokenizers` library."""

import json
import re
import string
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

_WORDS_PER_CALL = 256
# Bytes that may begin a whitespace character in UTF-8.
_MAYBE_WHITESPACE_MASK = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# The byte-level pre-tokenizer's split pattern, and the bytes that it maps to themselves.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Outside Latin, Greek, Cyrillic and punctuation, regex engines may disagree on what is a letter.
_FALLBACK_CHAR_PATTERN = "[^\0-\u052f\u2000-\u206f]"
# Characters that all engines classify as letters (Latin, Greek, Cyrillic, kana, Han, Hangul) or as
# non-letters. A token never contains one of these letters followed by one of these non-letters.
_LETTER = "[A-Za-zα-ωА-яぁ-ゖァ-ヺ一-龥가-힣]"
_NON_LETTERS = f"{string.whitespace}{string.digits}{string.punctuation}、。，！？"


class BatchEncoder:
    """Encodes batches of texts to the same ids as the tokenizer, without adding special tokens.

    A byte-level BPE never merges across a word's leading space, so texts are split there and only
    the distinct words of a batch are tokenized, using `tiktoken` with the same vocabulary wherever
    it is guaranteed to match. This is several times faster. Other tokenizers encode the full texts.

    A call uses about 200 bytes per token, so long text without spaces is also split at the end of
    a run of letters, roughly every `stretch` characters.
    """

    def __init__(self, path: str, stretch: int = 2**14):
        self._path = path
        self._stretch = stretch
        self._ranked = None
        config = json.loads(Path(path).read_bytes())
        if _is_plain_bpe(config):
            added_tokens = {
                token["content"]: token["id"] for token in config["added_tokens"]
            }
            vocabulary = config["model"]["vocab"] | added_tokens
            self._ranked = _build_tiktoken_encoding(config["model"]["vocab"])
            self._needs_tokenizer = re.compile(
                "|".join([_FALLBACK_CHAR_PATTERN, *map(re.escape, added_tokens)])
            )
            delimiters = "".join(
                c for c in _NON_LETTERS if c not in "".join(added_tokens)
            )
            self._after_letters = re.compile(f"(?<={_LETTER})[{re.escape(delimiters)}]")
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, loaded lazily to save memory."""
        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the `len(texts) + 1` offsets delimiting the texts."""
        if self._ranked is None:
            ids = [self._ids(text.as_py()) for text in texts]
            return np.fromiter(chain(*ids), np.int32), np.cumsum([0, *map(len, ids)])
        data, text_offsets = _to_bytes_and_offsets(texts)
        is_boundary = np.append(_word_start_mask(data), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _from_bytes_and_offsets(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_idx]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Tokenize words in batches, then use byte lengths to regroup the token ids by word."""
        data, word_offsets = _to_bytes_and_offsets(words)
        continues_batch = _word_start_mask(data)[word_offsets[:-1]] & (
            np.diff(word_offsets) > 1
        )
        continues_batch[::_WORDS_PER_CALL] = False
        batches = _from_bytes_and_offsets(
            data, word_offsets[np.append(~continues_batch, True)]
        )
        chunks = chain.from_iterable(map(self._stretches, batches.to_pylist()))
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), np.int32)
        token_offsets = np.append(0, np.cumsum(self._token_bytes[ids]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )

    def _stretches(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := self._after_letters.search(text, start + self._stretch):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _ids(self, text: str) -> list[int]:
        if self._ranked is not None and not self._needs_tokenizer.search(text):
            return self._ranked.encode_ordinary(text)
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


@cache
def encoder_for(path: str) -> BatchEncoder:
    """Return the encoder for a tokenizer file, cached per process."""
    return BatchEncoder(path)


def _is_plain_bpe(config: dict) -> bool:
    """Check for a byte-level BPE with no extra options and with token ids in merge rank order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        ),
        *(re.search("[^!-~]", token["content"]) for token in config["added_tokens"]),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        return False
    # A merge is serialized as either a pair of tokens or a single space-separated string.
    merged_ids = (
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    )
    return all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))


def _build_tiktoken_encoding(vocabulary: dict[str, int]) -> Encoding:
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    codepoint_to_byte = dict(enumerate(non_printable_bytes, start=256))
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return Encoding(
        "ranked",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are definitely followed by a non-whitespace character."""
    is_word_start = np.zeros(len(data), bool)
    space_idx = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[space_idx] = ~_MAYBE_WHITESPACE_MASK[data[space_idx + 1]]
    return is_word_start


def _to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    strings = strings.cast(pa.large_string())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _from_bytes_and_offsets(
    data: np.ndarray, offsets: np.ndarray
) -> pa.LargeStringArray:
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
