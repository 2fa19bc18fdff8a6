"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus row start offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively with the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first entry and wherever any sorted key differs from the previous entry."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans of flat positions within each row. The result is sorted."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    rows = rows[order]
    is_start = mark_run_starts(rows)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)], rows[is_start]


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sizes and flat values of a list column. Null lists are treated as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return sizes, lists.flatten().to_numpy(zero_copy_only=False)


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_list_array(
    rows: np.ndarray, row_count: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list of structs per row from flat field arrays that are ordered by ``rows``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return to_list_array(np.bincount(rows, minlength=row_count), structs)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Return a zero-copy view of ``values`` with one binary element per pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class HashIndex:
    """A static index of 64-bit hashes. A prefilter on their leading bits rejects most misses before binary search."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        prefix_bits = min(max(len(hashes).bit_length() + 6, 16), 24)
        self._shift = 64 - prefix_bits
        self._present = np.zeros(1 << prefix_bits, bool)
        self._present[hashes >> self._shift] = True

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (position in ``hashes``, indexed position) pairs with equal hashes, sorted by the former."""
        candidates = np.flatnonzero(
            self._present.take((hashes >> self._shift).view(np.int64))
        )
        starts = np.searchsorted(self._sorted, hashes[candidates], "left")
        match_counts = (
            np.searchsorted(self._sorted, hashes[candidates], "right") - starts
        )
        return (
            np.repeat(candidates, match_counts),
            self._order[concat_ranges(starts, match_counts)],
        )
