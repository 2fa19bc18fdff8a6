"""Detect licence texts and notices in documents, including slightly reworded ones.

Templates and documents are both fingerprinted by winnowing (Schleimer et al., 2003): only the minimum hash in each
window of word n-grams is kept, so identical passages produce the same fingerprints. An inverted index of the template
fingerprints maps a document's fingerprints to votes for a template at an offset. Where enough votes agree, a banded
alignment of the template and the document is run around that offset.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendscope.llm.alignment import Alignment, align_banded
from lendscope.llm.arrays import HashIndex, mark_run_starts
from lendscope.llm.license_templates import Template, build_standard_templates
from lendscope.llm.runtime import Columns, annotate_documents, prepare_documents
from lendscope.llm.words import ALPHANUMERIC, SpanHasher, Words

# Winnowing parameters as (minimum template words, n-gram size, window size). A common run of n + window - 1 words
# guarantees a shared fingerprint, so short notices need a finer scale than whole paragraphs.
SCALES = ((1, 1, 1), (3, 2, 2), (12, 3, 3))
# Templates shorter than this must match every word, as a single word can distinguish one licence from another.
EXACT_MATCH_WORD_LIMIT = 12
# Limit on the total number of words across all templates, because they are broadcast.
MAX_TEMPLATE_WORDS = 2_000_000

_SCAN_SCHEMA = (
    "n_words long, licenses array<string>, matches array<struct<license: string, template: int, coverage: double, "
    "start: long, end: long, spans: array<struct<start: long, end: long>>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
    band: int = 16,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Scan each full text for ``templates`` (default: the standard ones) in a single pass, without shuffling the text.

    Matching ignores case, punctuation and layout. A match contains at least ``min_coverage`` of its template's words,
    in order, and drifts at most ``band`` words from its fingerprints. Overlaps are resolved by alignment score, then
    completeness, then template order. Null or empty texts and templates without words never match. See the package
    docstring for other edge cases.

    Returns ``doc_id``, the ``carry`` columns, ``n_words``, the sorted ``licenses``, and the ``matches`` in text order.
    Each match has its licence, template index and ``coverage``, its ``start`` and ``end``, and the ``spans`` of
    consecutive matching words. All ranges are half-open and measured in code points.
    """
    index = TemplateIndex(
        build_standard_templates() if templates is None else templates,
        min_coverage,
        band,
    )
    broadcast_index = documents.sparkSession.sparkContext.broadcast(index)
    return annotate_documents(
        prepare_documents(documents, carry),
        lambda texts: broadcast_index.value.scan(texts),
        _SCAN_SCHEMA,
        carry,
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the minimum hashes in each sliding window of size ``window``."""
    num_windows = max(len(hashes) - window + 1, 0)
    min_hashes = np.minimum.reduce(
        [hashes[offset : offset + num_windows] for offset in range(window)]
    )
    is_selected = np.zeros(len(hashes), bool)
    for offset in range(window):
        is_selected[offset : offset + num_windows] |= (
            hashes[offset : offset + num_windows] == min_hashes
        )
    return np.flatnonzero(is_selected)


class TemplateIndex:
    """Tokenized templates, with one inverted index per scale from fingerprint to template ids and positions."""

    def __init__(self, templates: Sequence[Template], min_coverage: float, band: int):
        words = Words(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        if len(words) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"The templates have more than {MAX_TEMPLATE_WORDS} words; scan for them in parts."
            )
        self._licenses = [template.license for template in templates]
        self._band = band
        self._words = np.split(words.hashes, words.offsets[1:-1])
        self._sizes = words.counts
        self._needed = [
            size if size < EXACT_MATCH_WORD_LIMIT else math.ceil(size * min_coverage)
            for size in words.counts
        ]

        self._scales = []
        self._least_votes = np.ones(len(templates), np.int64)
        template_scales = (
            np.searchsorted(
                [min_words for min_words, _, _ in SCALES], words.counts, "right"
            )
            - 1
        )
        for scale in np.unique(template_scales[template_scales >= 0]):
            (_, ngram_size, window), hasher, postings = (
                SCALES[scale],
                SpanHasher(words),
                [],
            )
            for template_id in np.flatnonzero(template_scales == scale):
                starts = np.arange(
                    words.offsets[template_id],
                    words.offsets[template_id + 1] - ngram_size + 1,
                )
                hashes = hasher(starts, starts + ngram_size)
                positions = winnow(hashes, window)
                postings.append(
                    (hashes[positions], np.full(len(positions), template_id), positions)
                )
                # One missing word can change the fingerprints of several windows, so keep the vote threshold low.
                self._least_votes[template_id] = max(
                    int(len(positions) * min_coverage ** (ngram_size + window) / 2), 1
                )
            hashes, template_ids, positions = map(np.concatenate, zip(*postings))
            self._scales.append(
                (ngram_size, window, HashIndex(hashes), template_ids, positions)
            )

    def scan(self, texts: pa.Array) -> Columns:
        words = Words(texts, ALPHANUMERIC)
        alignments: list[list[tuple[int, Alignment]]] = [[] for _ in words.counts]
        for text_id, template_id, min_diagonal, max_diagonal in self._candidates(words):
            text_words, template_words = (
                words.hashes[words.offsets[text_id] : words.offsets[text_id + 1]],
                self._words[template_id],
            )
            band_words = set(
                text_words[
                    max(min_diagonal, 0) : max_diagonal + len(template_words)
                ].tolist()
            )
            if (
                sum(word in band_words for word in template_words.tolist())
                >= self._needed[template_id]
            ):
                alignment = align_banded(
                    template_words, text_words, min_diagonal, max_diagonal
                )
                if len(alignment.matched) >= max(self._needed[template_id], 1):
                    alignments[text_id].append((template_id, alignment))
        matches = [
            [
                self._describe(words, text_id, *match)
                for match in self._best_apart(text_matches, words.counts[text_id])
            ]
            for text_id, text_matches in enumerate(alignments)
        ]
        return (
            words.counts,
            [
                sorted({match["license"] for match in text_matches})
                for text_matches in matches
            ],
            matches,
        )

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Return (text index, template index, min diagonal, max diagonal) for each cluster with enough votes."""
        hasher = SpanHasher(words)
        votes = [np.zeros((3, 0), np.int64)]
        for ngram_size, window, index, template_ids, template_positions in self._scales:
            starts = np.arange(max(len(words) - ngram_size + 1, 0))
            hashes = hasher(starts, starts + ngram_size)
            positions = winnow(hashes, window)
            hits, postings = index.matches(hashes[positions])
            text_ids = words.text_of(positions[hits])
            diagonals = (
                positions[hits] - words.offsets[text_ids] - template_positions[postings]
            )
            votes.append(np.stack([text_ids, template_ids[postings], diagonals]))
        votes = np.concatenate(votes, axis=1)
        text_ids, template_ids, diagonals = votes[:, np.lexsort(votes[::-1])]

        is_cluster_start = mark_run_starts(text_ids, template_ids)
        is_cluster_start[1:] |= np.diff(diagonals) > np.minimum(
            self._sizes[template_ids[1:]] // 2, self._band
        )
        # Repetitive text can chain votes indefinitely. No match drifts more than its own length, so split there.
        drift = diagonals - diagonals[is_cluster_start][np.cumsum(is_cluster_start) - 1]
        first_votes = np.flatnonzero(
            is_cluster_start | mark_run_starts(drift // self._sizes[template_ids])
        )
        vote_counts = np.diff(first_votes, append=len(text_ids))
        has_enough_votes = vote_counts >= self._least_votes[template_ids[first_votes]]
        first_votes, last_votes = (
            first_votes[has_enough_votes],
            (first_votes + vote_counts - 1)[has_enough_votes],
        )
        # Keep the margin below the template length so that the alignment cannot jump to an adjacent occurrence.
        margins = np.minimum(self._sizes[template_ids[first_votes]] - 1, self._band)
        bands = diagonals[first_votes] - margins, diagonals[last_votes] + margins
        return zip(
            *(
                column.tolist()
                for column in (text_ids[first_votes], template_ids[first_votes], *bands)
            )
        )

    def _best_apart(
        self, matches: list[tuple[int, Alignment]], word_count: int
    ) -> list[tuple[int, Alignment]]:
        if len(matches) < 2:
            return matches
        is_covered = np.zeros(word_count, bool)
        selected = []
        for template_id, alignment in sorted(
            matches,
            key=lambda match: (-match[1].score, self._sizes[match[0]], match[0]),
        ):
            span_mask = is_covered[alignment.matched[0] : alignment.matched[-1] + 1]
            if not span_mask.any():
                span_mask[:] = True
                selected.append((template_id, alignment))
        return sorted(selected, key=lambda match: match[1].matched[0])

    def _describe(
        self, words: Words, text_id: int, template_id: int, alignment: Alignment
    ) -> dict[str, Any]:
        matched = words.offsets[text_id] + alignment.matched
        is_span_start = mark_run_starts(matched - np.arange(len(matched)))
        starts = words.characters(
            words.starts[matched[is_span_start]], text_id
        ).tolist()
        ends = words.characters(
            words.ends[matched[np.roll(is_span_start, -1)]], text_id
        ).tolist()
        return {
            "license": self._licenses[template_id],
            "template": template_id,
            "coverage": len(matched) / self._sizes[template_id],
            "start": starts[0],
            "end": ends[-1],
            "spans": [{"start": start, "end": end} for start, end in zip(starts, ends)],
        }
