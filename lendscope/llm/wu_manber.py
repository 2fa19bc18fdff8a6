"""Wu-Manber multi-pattern matching over sequences of words rather than characters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendscope.llm.arrays import mix64, concat_ranges
from lendscope.llm.words import SEQUENCE_BASES, Words

BLOCK_WORDS = 2
# The text is split into lanes of this many words. Each has its own cursor, and all advance in one vectorized step.
LANE_WORDS = 128
# Candidate matches are verified against their patterns in batches of this size.
COMPARISON_BATCH_SIZE = 50_000


class WuManber:
    """Finds every occurrence of patterns that have the same number of words.

    ``patterns`` has one row of word ids per pattern. The ids index into ``vocabulary`` and ``hashes``.
    """

    def __init__(self, patterns: np.ndarray, vocabulary: pa.Array, hashes: np.ndarray):
        self.length = patterns.shape[1]
        self._patterns = patterns
        self._spellings = vocabulary
        self._block = min(BLOCK_WORDS, self.length)
        self._slot_bits = min(max(len(patterns).bit_length() + 5, 16), 24)

        hashes = hashes[patterns.ravel()]
        last_indices = np.arange(1, len(patterns) + 1) * self.length - 1
        max_shift = min(self.length - self._block + 1, np.iinfo(np.uint8).max)
        self._shifts = np.full(1 << self._slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(hashes, last_indices - shift)] = shift
        keys = self._bucket_keys(hashes, last_indices)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and pattern index of every match within a single text."""
        last_indices = self._unskippable(words.hashes)
        last_indices = last_indices[
            last_indices - self.length + 1 >= words.offsets[words.text_of(last_indices)]
        ]
        keys = self._bucket_keys(words.hashes, last_indices)
        bucket_starts = np.searchsorted(self._keys, keys, "left")
        sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        starts = np.repeat(last_indices - self.length + 1, sizes)
        pattern_indices = self._bucketed[concat_ranges(bucket_starts, sizes)]
        is_match = np.zeros(len(starts), bool)
        for offset in range(0, len(starts), COMPARISON_BATCH_SIZE):
            batch = slice(offset, offset + COMPARISON_BATCH_SIZE)
            is_match[batch] = self._spelled_alike(
                words, starts[batch], pattern_indices[batch]
            )
        return starts[is_match], pattern_indices[is_match]

    def _unskippable(self, hashes: np.ndarray) -> np.ndarray:
        """Return the word indices where a match may end, according to the shift table."""
        cursors = np.arange(self.length - 1, len(hashes), LANE_WORDS)
        lane_ends = np.minimum(cursors + LANE_WORDS, len(hashes))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(hashes, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _slots(self, hashes: np.ndarray, last_indices: np.ndarray) -> np.ndarray:
        return _hash_sequences(hashes, last_indices, self._block) >> (
            64 - self._slot_bits
        )

    def _bucket_keys(self, hashes: np.ndarray, last_indices: np.ndarray) -> np.ndarray:
        """Build sort keys from the last block's slot (the bucket) and a hash of the preceding words.

        The hash orders patterns within a bucket, so lookups use binary search instead of a scan.
        """
        prefix_hashes = _hash_sequences(
            hashes, last_indices - self._block, self.length - self._block
        )
        return (
            self._slots(hashes, last_indices) << (64 - self._slot_bits)
            | prefix_hashes >> self._slot_bits
        )

    def _spelled_alike(
        self, words: Words, starts: np.ndarray, pattern_indices: np.ndarray
    ) -> np.ndarray:
        candidate_words = words.spelling(
            (starts[:, None] + np.arange(self.length)).ravel()
        )
        pattern_words = self._spellings.take(self._patterns[pattern_indices].ravel())
        return (
            pc.equal(candidate_words, pattern_words)
            .to_numpy(zero_copy_only=False)
            .reshape(-1, self.length)
            .all(axis=1)
        )


def _hash_sequences(
    hashes: np.ndarray, last_indices: np.ndarray, length: int
) -> np.ndarray:
    combined = np.zeros(len(last_indices), np.uint64)
    for offset in range(length):
        combined = combined * SEQUENCE_BASES[0] + hashes[last_indices - offset]
    return mix64(combined)
