"""Encode texts with a ``tokenizers`` vocabulary file, which must exist at the same path on every executor."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lendscope.errors import ConfigurationError
from lendscope.llm.arrays import sizes_to_offsets, concat_ranges
from lendscope.llm.words import VERBATIM, Words
from lendscope.llm.worker_memory import get_or_build_cached

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Tokenizer steps that never cross whitespace. With only these steps, a word's token ids do not depend on its context.
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Each worker caches up to 2 ** SLOT_BITS words and resets the cache above REMEMBERED_IDS token ids (about 50 MB total).
SLOT_BITS = 21
REMEMBERED_IDS = 8_000_000
WORDS_PER_CALL = 64
# Between a letter and whitespace, each of these characters is a separate token, so the word is cached without it.
TRAILING_PUNCTUATION = b".,;:!?"


def get_vocabulary_path(
    name: str = DEFAULT_VOCABULARY, folder: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigurationError(
            f"Give the path of a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return os.path.join(folder, name)


def encode(
    texts: pa.Array, tokenizer_file: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text token counts and the flattened token ids. Appends ``end_id`` to every text, including nulls."""
    offsets, token_ids = get_or_build_cached(
        tokenizer_file, lambda: _load_encoder(tokenizer_file)
    ).encode(texts)
    return np.diff(offsets) + 1, np.insert(
        token_ids.astype("<u4", copy=False), offsets[1:], end_id
    )


class TextEncoder:
    """Encoder that passes whole texts to the tokenizer. Works with any vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes, token_ids = self._each([text or "" for text in texts.to_pylist()])
        return sizes_to_offsets(sizes), token_ids

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(map(len, encoded), np.int64), np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )


class WordEncoder(TextEncoder):
    """Encoder that caches token ids by 64-bit word hash and calls the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer, end_of_word_suffix: str):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._closes_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(end_of_word_suffix)
            ]
        ] = True
        self._mark_ids = np.full(256, -1)
        for byte in TRAILING_PUNCTUATION:
            self._mark_ids[byte] = vocabulary.get(chr(byte) + end_of_word_suffix, -1)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > REMEMBERED_IDS:
            self._forget()
        words = Words(texts, VERBATIM)
        punctuation_ids = self._mark_ids.take(words.data.take(words.ends - 1))
        punctuated_indices = np.flatnonzero(punctuation_ids >= 0)
        punctuated_indices = punctuated_indices[
            _ends_latin_letter(words.data, words.ends[punctuated_indices] - 2)
        ]
        words.ends[punctuated_indices] -= 1
        entries = self._look_up(words)
        sizes = entries["size"].astype(np.int64)
        sizes[punctuated_indices] += 1
        offsets = sizes_to_offsets(sizes)
        token_ids = self._ids.take(concat_ranges(entries["start"], sizes), mode="clip")
        token_ids[offsets[punctuated_indices + 1] - 1] = punctuation_ids[
            punctuated_indices
        ]
        return offsets[words.offsets], token_ids

    def _look_up(self, words: Words) -> np.ndarray:
        slots = (words.hashes >> (64 - SLOT_BITS)).view(np.int64)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        _, first_indices, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_entries = self._learn(
            words.hashes[unique_misses],
            words.spelling(unique_misses).cast(pa.large_string()),
        )
        entries[misses], self._entries[slots[unique_misses]] = (
            new_entries[inverse],
            new_entries,
        )
        return entries

    def _forget(self) -> None:
        self._entries = np.zeros(
            1 << SLOT_BITS, [("hash", "u8"), ("start", "u4"), ("size", "u4")]
        )
        self._ids, self._used = (
            np.zeros(REMEMBERED_IDS, np.min_scalar_type(len(self._closes_word))),
            0,
        )

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> np.ndarray:
        entries = np.zeros(len(hashes), self._entries.dtype)
        entries["hash"] = hashes
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, encode_words in (
            (is_alpha, self._in_phrases),
            (~is_alpha, self._each),
        ):
            sizes, token_ids = encode_words(
                words.filter(mask).to_numpy(zero_copy_only=False).tolist()
            )
            entries["start"][mask], entries["size"][mask] = (
                self._used + sizes_to_offsets(sizes)[:-1],
                sizes,
            )
            if self._used + len(token_ids) > len(self._ids):
                self._ids = np.resize(self._ids, self._used + len(token_ids))
            self._ids[self._used : self._used + len(token_ids)] = token_ids
            self._used += len(token_ids)
        return entries

    def _in_phrases(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in batches and split the result on end-of-word tokens.

        Every such word has an end-of-word token. If any has more than one, fall back to encoding word by word.
        """
        _, token_ids = self._each(
            [
                " ".join(words[i : i + WORDS_PER_CALL])
                for i in range(0, len(words), WORDS_PER_CALL)
            ]
        )
        last_indices = np.flatnonzero(self._closes_word[token_ids])
        return (
            (np.diff(last_indices, prepend=-1), token_ids)
            if len(last_indices) == len(words)
            else self._each(words)
        )


def _ends_latin_letter(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether an ASCII or Latin-1 letter ends at each byte position in the UTF-8 data."""
    last = data[positions]
    lower = data[positions] | 0x20
    # U+00C0 to U+00FF have lead byte 0xC3 and are all letters, except the multiplication and division signs.
    return ((lower >= ord("a")) & (lower <= ord("z"))) | (
        (data[positions - 1] == 0xC3) & (last != 0x97) & (last != 0xB7)
    )


def _load_encoder(tokenizer_file: str) -> TextEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    normalizer = config["normalizer"] or {"normalizers": []}
    end_of_word_suffix = config["model"].get("end_of_word_suffix")
    can_cache_words = (
        all(
            step in WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and (config["pre_tokenizer"] or {}).get("pretokenizers", [])[:1]
        == [WORDWISE_SPLIT]
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not any(token["content"].isalpha() for token in config["added_tokens"])
        and not config["model"].get("dropout")
    )
    return (
        WordEncoder(tokenizer, end_of_word_suffix)
        if end_of_word_suffix and can_cache_words
        else TextEncoder(tokenizer)
    )
