"""Split a batch of texts into words and hash them, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from lendscope.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    to_binary_array,
)

# Odd multipliers for two independent polynomial hashes of word sequences.
SEQUENCE_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)
# Words up to this length use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
LONG_WORD_BYTES = 64

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordRule:
    """Word-splitting settings: the ASCII separators (which must include space) and whether to lowercase A-Z."""

    separators: bytes
    fold_case: bool

    @cached_property
    def word_bytes(self) -> bytes:
        return bytes(byte not in self.separators for byte in range(256))


WHITE_SPACE = b" \t\n\v\f\r"
VERBATIM = WordRule(WHITE_SPACE, fold_case=False)
CASELESS = WordRule(WHITE_SPACE, fold_case=True)
ALPHANUMERIC = WordRule(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. A null text has no words.

    Text ``i`` contains the words from ``offsets[i]`` to ``offsets[i + 1]``. Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Prefix each text with a space and pad the end with eight, so an 8-byte read within any word stays in bounds.
        joined = b" ".join([b"", *encoded, b" " * 8])
        self._bytes = joined.lower() if rule.fold_case else joined
        self.data = np.frombuffer(self._bytes, np.uint8)
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
        is_word_byte = np.frombuffer(self._bytes.translate(rule.word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spelling(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the given words."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(boundaries, self.data).take(2 * word_indices)

    def characters(
        self, positions: np.ndarray, text_indices: np.ndarray | int
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within their texts."""
        text_starts = self.text_starts[text_indices]
        n_continuation_bytes = np.searchsorted(
            self._trailing_bytes, positions
        ) - np.searchsorted(self._trailing_bytes, text_starts)
        return positions - text_starts - n_continuation_bytes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``length`` words within a single text."""
        sizes = np.maximum(self.counts - length + 1, 0)
        return sizes_to_row_indices(sizes), concat_ranges(self.offsets[:-1], sizes)

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ``length``-byte prefix hashes of words at least that long. Needs ``length <= 8``."""
        word_indices = np.flatnonzero(self.ends - self.starts >= length)
        return word_indices, mix64(~(self._heads[word_indices] & _LOW_BYTES[length]))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(self._heads ^ (lengths.view(np.uint64) * SEQUENCE_BASES[0]))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._read(self.starts[pending] + offset, lengths[pending] - offset)
            )
            pending = pending[lengths[pending] > offset + 8]
        for word_index in pending:
            digest = blake2b(
                self._bytes[self.starts[word_index] : self.ends[word_index]],
                digest_size=8,
            ).digest()
            hashes[word_index] = int.from_bytes(digest)
        return hashes

    @cached_property
    def _heads(self) -> np.ndarray:
        return self._read(self.starts, self.ends - self.starts)

    @cached_property
    def _trailing_bytes(self) -> np.ndarray:
        return np.flatnonzero((self.data & 0xC0) == 0x80)

    def _read(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian uint64."""
        strided_view = np.ndarray(
            len(self._bytes) - 7, "<u8", self._bytes, strides=(1,)
        )
        return strided_view[positions] & _LOW_BYTES.take(lengths, mode="clip")


class SpanHasher:
    """Hashes any span of words in constant time. Equal word sequences have equal hashes regardless of position."""

    def __init__(self, words: Words, base: int = SEQUENCE_BASES[0]):
        powers, self._inverses = _powers(base, 1 << len(words).bit_length())
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words.hashes * powers[: len(words)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums.take(ends) - self._sums.take(starts))
            * self._inverses.take(starts)
        )


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> tuple[np.ndarray, ...]:
    """Return the powers of an odd ``base`` and of its multiplicative inverse, modulo 2 ** 64."""
    return tuple(
        np.cumprod(np.full(count, factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
