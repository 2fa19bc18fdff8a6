"""A wavelet matrix: an integer sequence stored as one bit plane per bit of the values.

The first plane holds the most significant bit of each value. The values are then stably partitioned, zeros first, and
the next plane holds the next bit in that order. Rank (counting the ones before a position) maps a position to the next
plane, and select (finding the n-th one) maps it back, so access, count and occurrence queries need no decoding.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The rank directory stores the number of ones before each block of this many bytes, a space overhead of 1/16.
BLOCK_BYTES = 64
BLOCK_BITS = 8 * BLOCK_BYTES
# Rank and select unpack one block per position, so positions are processed in batches of this size.
POSITION_BATCH_SIZE = 8192


@dataclass(frozen=True)
class WaveletMatrix:
    """Bit planes and their rank directory.

    ``planes`` is indexed by (level, block, byte), in little-endian bit order. ``ones_before`` has one extra block.
    """

    size: int
    planes: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        max_value = int(values.max(initial=1))
        n_blocks = len(values) // BLOCK_BITS + 1
        values = values.astype(np.min_scalar_type(max_value))
        depth = max_value.bit_length()
        planes = np.zeros((depth, n_blocks * BLOCK_BYTES), np.uint8)
        for level, plane in enumerate(planes):
            bits = (values & (1 << depth - 1 - level)) != 0
            plane[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        planes = planes.reshape(depth, n_blocks, BLOCK_BYTES)
        ones_before = np.zeros((depth, n_blocks + 1), "<u4")
        ones_before[:, 1:] = (
            np.bitwise_count(planes.view(np.uint64)).sum(axis=2).cumsum(axis=1)
        )
        return cls(len(values), planes, ones_before)

    @classmethod
    def from_buffers(
        cls, size: int, planes: bytes, ones_before: bytes
    ) -> WaveletMatrix:
        n_blocks = size // BLOCK_BITS + 1
        return cls(
            size,
            np.frombuffer(planes, np.uint8).reshape(-1, n_blocks, BLOCK_BYTES),
            np.frombuffer(ones_before, "<u4").reshape(-1, n_blocks + 1),
        )

    @property
    def depth(self) -> int:
        return len(self.planes)

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting the stable partition at each level."""
        values = np.zeros(self.size, np.min_scalar_type((1 << self.depth) - 1))
        for level in reversed(range(self.depth)):
            bits = np.unpackbits(
                self.planes[level], count=self.size, bitorder="little"
            ).view(bool)
            partitioned = values
            values = np.empty_like(values)
            n_zeros = self._zeros(level)
            values[np.flatnonzero(~bits)] = partitioned[:n_zeros]
            values[np.flatnonzero(bits)] = partitioned[n_zeros:] | (
                1 << self.depth - 1 - level
            )
        return values.astype("<u4")

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        return np.concatenate(
            [
                self._access(batch)
                for batch in _split_into_batches(np.asarray(positions, np.int64))
            ]
        )

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``value`` in ``[start, end)``."""
        leaf_start, leaf_end = self._descend(
            value, start, self.size if end is None else end
        )
        return int(leaf_end - leaf_start)

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        leaf_positions = np.arange(*self._descend(value, 0, self.size))
        return np.concatenate(
            [
                self._ascend(value, batch)
                for batch in _split_into_batches(leaf_positions)
            ]
        )

    def _access(self, positions: np.ndarray) -> np.ndarray:
        values = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.ravel()[positions // 8] >> positions % 8 & 1
            ranks = self._rank(level, positions)
            values = values << 1 | bits
            positions = np.where(bits, self._zeros(level) + ranks, positions - ranks)
        return values

    def _descend(self, value: int, start: int, end: int) -> np.ndarray:
        """Map the occurrences of ``value`` in ``[start, end)`` to their leaf range, below the last plane."""
        bounds = np.array([start, end if 0 <= value < 1 << self.depth else start])
        for level in range(self.depth):
            ranks = self._rank(level, bounds)
            bounds = (
                self._zeros(level) + ranks
                if self._bit(value, level)
                else bounds - ranks
            )
        return bounds

    def _ascend(self, value: int, positions: np.ndarray) -> np.ndarray:
        for level in reversed(range(self.depth)):
            bit = self._bit(value, level)
            positions = self._select(level, bit, positions - bit * self._zeros(level))
        return positions

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        block_indices, bit_offsets = np.divmod(positions, BLOCK_BITS)
        preceding_bits = self._block_bits(level, block_indices) & (
            np.arange(BLOCK_BITS) < bit_offsets[:, None]
        )
        return self.ones_before[level, block_indices] + preceding_bits.sum(
            axis=1, dtype=np.int64
        )

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        block_ranks = self.ones_before[level].astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * BLOCK_BITS - block_ranks
        block_indices = np.searchsorted(block_ranks, ranks, "right") - 1
        running_counts = np.cumsum(
            self._block_bits(level, block_indices) == bit, axis=1, dtype=np.int16
        )
        return block_indices * BLOCK_BITS + (
            running_counts <= (ranks - block_ranks[block_indices])[:, None]
        ).sum(axis=1)

    def _block_bits(self, level: int, block_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            self.planes[level, block_indices], axis=1, bitorder="little"
        )

    def _zeros(self, level: int) -> int:
        return self.size - int(self.ones_before[level, -1])

    def _bit(self, value: int, level: int) -> int:
        return value >> (self.depth - 1 - level) & 1


def _split_into_batches(positions: np.ndarray) -> list[np.ndarray]:
    return np.array_split(positions, len(positions) // POSITION_BATCH_SIZE + 1)
