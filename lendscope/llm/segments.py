"""Shingle sets and the partitioning of the shingle universe into segments, used by the Jaccard join.

Two similar sets differ in at most H shingles. If the universe is partitioned into more than H segments, the two sets
match exactly on at least one. More generally, a set allocates H + 1 *units* across its segments: the first unit on a
segment finds candidates that match it exactly, and a second also finds those that differ there by one shingle. This
guarantees that every similar set is found (Deng et al., 2015).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from lendscope.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    mark_run_starts,
)
from lendscope.llm.words import CASELESS, SpanHasher, Words

# Maximum ratio between set sizes within a band. Values between 1.5 and 2 minimize the number of signatures.
BAND_RATIO = Fraction(7, 4)
# Multiplier on a band's minimum segment count, so that a set can skip its most frequent segments.
SEGMENT_SLACK = 1.2
# The low bits of a signature store its band.
BAND_MASK = 63


def build_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's set size and sorted 64-bit shingles. A text of 1 to ``length`` words yields one shingle."""
    words = Words(texts, CASELESS)
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    rows = sizes_to_row_indices(counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = SpanHasher(words)(
        starts, starts + np.repeat(np.minimum(words.counts, length), counts)
    )
    for text_shingles in np.split(shingles, sizes_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    is_first = mark_run_starts(rows, shingles)
    return (
        counts - np.bincount(rows[~is_first], minlength=len(counts)),
        shingles[is_first],
    )


@dataclass(frozen=True)
class BandAssignments:
    """Set-to-band assignments: the set's row index, the band, its segment count, and the units to allocate in it."""

    rows: np.ndarray
    bands: np.ndarray
    segments: np.ndarray
    units: np.ndarray


@dataclass(frozen=True)
class Banding:
    """Size bands for a threshold. Pairs are compared in the smaller set's band, so each set has one or two bands."""

    threshold: Fraction

    @cached_property
    def tops(self) -> np.ndarray:
        """The maximum set size of each band."""
        upper_bounds = [4]
        ratio = max(BAND_RATIO, 1 / self.threshold)
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(math.ceil(upper_bounds[-1] * ratio))
        return np.array(upper_bounds)

    def seats(self, sizes: np.ndarray) -> BandAssignments:
        numerator, denominator = self.threshold.as_integer_ratio()
        primary_bands = np.searchsorted(self.tops, sizes)
        lower_bands = np.searchsorted(self.tops, -(-sizes * numerator // denominator))
        rows = np.append(
            np.flatnonzero(sizes), np.flatnonzero(lower_bands < primary_bands)
        )
        bands = np.append(
            primary_bands[sizes > 0], lower_bands[lower_bands < primary_bands]
        )
        return BandAssignments(rows, bands, *self.demands(sizes[rows], bands))

    def demands(
        self, sizes: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each band's segment count and the units that a set of the given size must allocate in it."""
        (numerator, denominator), upper_bounds = (
            self.threshold.as_integer_ratio(),
            self.tops[bands],
        )
        max_candidate_sizes = np.where(
            sizes <= upper_bounds, sizes * denominator // numerator, upper_bounds
        )
        max_units = self._units(upper_bounds, upper_bounds * denominator // numerator)
        return (max_units * SEGMENT_SLACK).astype(np.int64) + 2, self._units(
            sizes, max_candidate_sizes
        )

    def are_similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def _units(self, size: np.ndarray, candidate_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between similar sets of these sizes, plus one."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (size + candidate_size) * (denominator - numerator) // (
            denominator + numerator
        ) + 1


class Subsets:
    """Each set's shingles, grouped by segment within each of its assigned bands.

    A subset's signature is the sum of its shingle hashes and a per-segment seed, so a shingle is removed by subtraction.
    """

    def __init__(
        self, sizes: np.ndarray, shingles: np.ndarray, assignments: BandAssignments
    ):
        self.seats = sizes_to_row_indices(assignments.segments)
        self.numbers = concat_ranges(0, assignments.segments)
        self._bands = assignments.bands[self.seats].astype(np.uint64)
        set_sizes = sizes[assignments.rows]
        self._shingles = shingles.take(
            concat_ranges(sizes_to_offsets(sizes)[assignments.rows], set_sizes)
        )
        segment_idx = (self._shingles >> 32).view(np.int64) * np.repeat(
            assignments.segments, set_sizes
        ) >> 32
        self.of_shingles = (
            np.repeat(sizes_to_offsets(assignments.segments)[:-1], set_sizes)
            + segment_idx
        )
        self.sizes = np.bincount(self.of_shingles, minlength=len(self.seats))

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = mix64(self.numbers * (BAND_MASK + 1) + self._bands.view(np.int64) + 1)
        np.add.at(sums, self.of_shingles, self._shingles)
        return sums

    def signatures(self) -> np.ndarray:
        """Return one signature per subset."""
        return _with_band(self._sums, self._bands)

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, the signature of its subset with that shingle removed."""
        return _with_band(
            self._sums[self.of_shingles] - self._shingles, self._bands[self.of_shingles]
        )


def allocate_units(
    assignment_idx: np.ndarray,
    first_costs: np.ndarray,
    second_costs: np.ndarray,
    surplus: np.ndarray,
) -> np.ndarray:
    """Allocate 0 to 2 units per segment by dropping the ``surplus`` most expensive units of each band assignment.

    Segments must be sorted by ``assignment_idx``. Zero-cost segments may be omitted, as they are never dropped first.
    """
    costs = np.append(np.maximum(first_costs, second_costs), first_costs)
    # The sort is stable, so a segment's second unit is dropped before its first even when their costs are equal.
    segment_idx = np.lexsort((-costs, np.tile(assignment_idx, 2))) % len(assignment_idx)
    keep_mask = (
        concat_ranges(0, 2 * np.bincount(assignment_idx))
        >= surplus[assignment_idx[segment_idx]]
    )
    return np.bincount(segment_idx[keep_mask], minlength=len(assignment_idx))


def _with_band(sums: np.ndarray, bands: np.ndarray) -> np.ndarray:
    return sums & ~np.uint64(BAND_MASK) | bands
