"""Tests for word splitting, hashing and token encoding within a task."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendscope.errors import ConfigurationError
from lendscope.llm.runtime import CHUNK_BYTES, iter_chunks
from lendscope.llm.tokens import encode, get_vocabulary_path
from lendscope.llm.words import ALPHANUMERIC, VERBATIM, SpanHasher, Words
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text

# Fragments whose normalization, lowercasing or splitting depends on adjacent characters.
EDGE_CASE_FRAGMENTS = [
    *"aAJ.,!'s7 \n\v\x1c\x85\xa0\xd7\xe9\u0301\u030c\u03a3\u0130\u2000\u4e2d\U0001f3e0",
    "'ll",
    "<|endoftext|>",
]
texts = st.lists(
    st.one_of(
        st.none(),
        st.text(),
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
    ),
    max_size=8,
)


@given(texts)
def test_word_splitting_matches_regex(input_texts):
    for rule, pattern in (
        (VERBATIM, rb"[^ \t-\r]+"),
        (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+"),
    ):
        words = Words(pa.array(["skipped", *input_texts], pa.string()).slice(1), rule)
        encoded = [(text or "").encode() for text in input_texts]
        expected = [
            re.findall(pattern, text.lower() if rule.fold_case else text)
            for text in encoded
        ]
        assert words.counts.tolist() == [len(matches) for matches in expected]
        assert words.spelling(np.arange(len(words))).to_pylist() == sum(expected, [])


def test_word_hash_depends_on_length_and_every_byte():
    words = ["a" * size for size in range(1, 90)] + [
        "a" * offset + "b" + "a" * (88 - offset) for offset in range(89)
    ]
    words += ["a" + "\x00" * size for size in range(1, 20)]
    space_hashes, tab_hashes = np.split(
        Words(pa.array([" ".join(words), "\t\t".join(words)]), VERBATIM).hashes, 2
    )
    assert len(set(space_hashes)) == len(words)
    assert (space_hashes == tab_hashes).all()


def test_span_hash_is_position_independent_and_order_sensitive():
    hasher = SpanHasher(Words(pa.array(["a b c b a c", "x a b c"]), VERBATIM))
    original, reordered, shifted = hasher(np.array([0, 3, 7]), np.array([3, 6, 10]))
    assert original == shifted != reordered


def test_chunks_are_bounded_and_never_split_a_text():
    input_texts = [None, "a" * (3 * CHUNK_BYTES), *["b" * (CHUNK_BYTES // 4)] * 9]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": input_texts})])
    ]
    assert (sum(chunks, []), [*map(len, chunks)]) == (input_texts, [2, 4, 4, 1])


@settings(deadline=None, max_examples=300)
@given(texts)
def test_cached_word_encoding_matches_full_text_encoding(plain_ids, input_texts):
    token_counts, token_ids = encode(
        pa.array(input_texts, pa.string()), get_vocabulary_path(), 1
    )
    expected = [[*plain_ids(text), 1] for text in input_texts]
    assert (token_counts.tolist(), token_ids.tolist()) == (
        [*map(len, expected)],
        sum(expected, []),
    )


def test_token_ids_are_correct_with_small_cache(plain_ids, monkeypatch):
    monkeypatch.setattr("lendscope.llm.tokens.SLOT_BITS", 3)
    monkeypatch.setattr("lendscope.llm.tokens.REMEMBERED_IDS", 100)
    aliased_path = get_vocabulary_path().replace("/word", "/./word")
    for text in (
        random_text(size, size, vocabulary=40) for size in (5, 6, 300, 7, 200)
    ):
        assert encode(pa.array([text]), aliased_path, 0)[1].tolist() == [
            *plain_ids(text),
            0,
        ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = get_vocabulary_path("byte_bpe_50k.json")
    input_texts = [*EDGE_CASE_TEXTS, "a  a\na a"]
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in input_texts], add_special_tokens=False
    )
    assert encode(pa.array(input_texts), path, 70_000)[1].tolist() == sum(
        ([*encoding.ids, 70_000] for encoding in encodings), []
    )


def test_missing_tokenizer_dir_raises_configuration_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError):
        get_vocabulary_path()
