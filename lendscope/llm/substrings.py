"""Corpus-wide substring deduplication using difference-cover anchors.

A difference cover modulo a period contains a pair of positions for every possible distance. If anchors are hashed only
at cover positions, two copies of a long passage therefore still share an anchor at the same relative offset, regardless
of their alignment. Only about a quarter of all positions then go through the corpus-wide shuffle.

A shared anchor is extended in two steps. Its *reach* is the span of all windows that contain it. If every occurrence
has the same reach, the entire span is a duplicate. Otherwise a match ends nearby, and each of those windows is compared
individually.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.llm.arrays import (
    flatten_list_array,
    merge_spans,
    mix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    mark_run_starts,
    to_binary_array,
    to_struct_list_array,
)
from lendscope.llm.runtime import (
    Columns,
    IdSet,
    StepMaterializer,
    prepare_documents,
    get_passthrough_columns,
    iter_chunks,
    map_batches,
    map_chunks,
    quoted,
)
from lendscope.llm.words import SEQUENCE_BASES, VERBATIM, SpanHasher, Words

# Perfect difference sets, keyed by period: each nonzero residue is the difference of exactly one pair.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# A longer period gives fewer but shorter anchors. Below this fraction of a window, common phrases match too often.
MIN_ANCHOR_SHARE = 0.4
# Number of fingerprints a task buffers for the map-side combine before the shuffle.
COMBINE_BUFFER_ROWS = 400_000

_OCCURRENCES_SCHEMA = (
    "fingerprint long, detail long, doc_id long, position int, repeated boolean"
)
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor positions and length, chosen so that any two identical windows share an anchor."""

    window: int

    @property
    def period(self) -> int:
        return max(
            period
            for period in DIFFERENCE_COVERS
            if self.window - period + 1 >= MIN_ANCHOR_SHARE * self.window
        )

    @property
    def length(self) -> int:
        return self.window - self.period + 1

    def reach(
        self, words: Words, text_idx: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of the first and the end of the last window containing each anchor."""
        return (
            np.maximum(anchors - self.period + 1, words.offsets[text_idx]),
            np.minimum(anchors + self.window, words.offsets[text_idx + 1]),
        )


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 35, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once anywhere in the corpus.

    Words are split on ASCII whitespace and compared verbatim using 128-bit fingerprints. All occurrences are removed,
    including the first, and duplicates are detected on the original input. Documents shorter than a window are never
    changed, and null texts stay null. See the package docstring for other edge cases.

    Returns one row per document: ``doc_id``, the ``carry`` columns, the remaining ``text`` with its original spacing,
    ``n_words``, ``n_removed``, and the ``removed`` spans as half-open ranges of word positions.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    spark = documents.sparkSession
    anchoring = AnchorScheme(window)
    cleaned_schema = StructType.fromDDL(_CLEANED_SCHEMA)
    retained_cols = [
        "doc_id",
        *map(quoted, get_passthrough_columns(carry, "doc_id", *cleaned_schema.names)),
    ]
    documents = prepare_documents(documents, carry)
    texts = documents.select("doc_id", "text")
    with StepMaterializer(spark) as materializer:
        anchors = materializer.keep(
            _find_shared_fingerprints(
                texts, partial(_hash_anchors, anchoring), by="fingerprint"
            )
        )
        diverging = anchors.filter("size(diverging) > 0").select("doc_id", "diverging")
        diverging_ids = IdSet(diverging, materializer)
        diverging_texts = (
            diverging_ids.only(texts) if diverging_ids.fits_broadcast else texts
        ).join(diverging, "doc_id")
        windows = _find_shared_fingerprints(
            diverging_texts,
            partial(_extend_anchors, anchoring),
            by="fingerprint, detail",
        )
        duplicates = StepMaterializer(spark).keep(
            anchors.selectExpr("doc_id", "repeated AS anchors")
            .join(windows.selectExpr("doc_id", "repeated AS windows"), "doc_id", "left")
            .filter("size(anchors) > 0 OR windows IS NOT NULL")
        )
    annotated = _join_marks(
        documents.select("doc_id", "text", F.struct(*retained_cols).alias("kept")),
        duplicates,
    )
    result = map_chunks(
        annotated.drop("doc_id"),
        partial(_remove_duplicate_spans, anchoring),
        StructType([annotated.schema["kept"], *cleaned_schema]),
    )
    return result.select("kept.*", *cleaned_schema.names)


def _join_marks(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Left join ``duplicates`` onto documents, shuffling only the matching documents if their ids can be broadcast."""
    matched_ids = IdSet(duplicates, StepMaterializer(documents.sparkSession))
    if not matched_ids.fits_broadcast:
        return documents.join(duplicates, "doc_id", "left")
    joined = matched_ids.only(documents).join(duplicates, "doc_id")
    return joined.unionByName(matched_ids.without(documents), allowMissingColumns=True)


def _find_shared_fingerprints(
    texts: DataFrame, fingerprint_func: Callable[[pa.RecordBatch], Columns], by: str
) -> DataFrame:
    """Return the positions in each document whose fingerprint also occurs elsewhere.

    ``repeated`` positions are known to match on ``detail`` too. ``diverging`` positions have a fingerprint that occurs
    with several ``detail`` values; they include every position that is not ``repeated``, and at least one per value.
    """
    occurrences = _build_occurrences(texts, fingerprint_func)
    window_spec = f"OVER (PARTITION BY {by})"
    return (
        occurrences.selectExpr(
            "doc_id",
            "position",
            "repeated",
            f"count(*) {window_spec} AS size",
            f"count(detail) {window_spec} < count(*) {window_spec} OR min(detail) {window_spec} < max(detail) {window_spec} AS diverging",
        )
        .filter("repeated OR diverging OR size > 1")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "collect_list(position) FILTER (WHERE repeated OR NOT diverging) AS repeated"
            ),
            F.expr("collect_list(position) FILTER (WHERE diverging) AS diverging"),
        )
    )


def _build_occurrences(
    texts: DataFrame, fingerprint_func: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Build the fingerprint occurrence rows to be shuffled.

    After an executor is lost, a task's output may be read partly from its first attempt and partly from the retry, so
    it must be deterministic. The output depends on document order, which a shuffled input does not preserve.
    """
    sorted_texts = texts.sortWithinPartitions("doc_id")
    return map_batches(
        sorted_texts,
        lambda batches: _combine_occurrences(
            map(fingerprint_func, iter_chunks(batches))
        ),
        _OCCURRENCES_SCHEMA,
    )


def _hash_anchors(anchoring: AnchorScheme, chunk: pa.RecordBatch) -> Columns:
    """Fingerprint each text's anchors. ``detail`` is a hash of the anchor's reach and its offset within that span."""
    words = Words(chunk["text"], VERBATIM)
    text_idx, anchors = words.windows(anchoring.length)
    in_cover = np.isin(np.arange(anchoring.period), DIFFERENCE_COVERS[anchoring.period])
    positions = anchors - words.offsets[text_idx]
    selected = np.flatnonzero(
        in_cover[positions % anchoring.period]
        & (words.counts >= anchoring.window)[text_idx]
    )
    text_idx = text_idx[selected]
    anchors = anchors[selected]
    hasher = SpanHasher(words)
    starts, ends = anchoring.reach(words, text_idx, anchors)
    detail_hashes = hasher(starts, ends) + mix64(anchors - starts)
    return (
        hasher(anchors, anchors + anchoring.length),
        detail_hashes,
        chunk["doc_id"].to_numpy()[text_idx],
        positions[selected],
    )


def _extend_anchors(anchoring: AnchorScheme, chunk: pa.RecordBatch) -> Columns:
    """Compute two independent hashes for each window containing a diverging anchor, emitting each window once."""
    words = Words(chunk["text"], VERBATIM)
    starts, ends = anchoring.reach(
        words, *_flatten_word_positions(words, chunk["diverging"])
    )
    is_window_start = np.zeros(len(words), bool)
    is_window_start[concat_ranges(starts, ends - starts - anchoring.window + 1)] = True
    windows = np.flatnonzero(is_window_start)
    text_idx = words.text_of(windows)
    hashes = [
        SpanHasher(words, base)(windows, windows + anchoring.window)
        for base in SEQUENCE_BASES
    ]
    return (
        *hashes,
        chunk["doc_id"].to_numpy()[text_idx],
        windows - words.offsets[text_idx],
    )


def _combine_occurrences(batches: Iterator[Columns]) -> Iterator[Columns]:
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch[0])
        if num_rows >= COMBINE_BUFFER_ROWS:
            yield _resolve_local_duplicates(*map(np.concatenate, zip(*pending)))
            pending, num_rows = [], 0
    if num_rows:
        yield _resolve_local_duplicates(*map(np.concatenate, zip(*pending)))


def _resolve_local_duplicates(
    fingerprints: np.ndarray,
    detail_hashes: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
) -> Columns:
    """Resolve duplicates on the map side, so that a very frequent passage does not skew the shuffle.

    Local duplicates are flagged as repeated, or get a null ``detail`` if they diverge. One representative per group
    keeps its fingerprint for the shuffle; the others get salted fingerprints that match nothing.
    """
    order = np.argsort(fingerprints)
    is_first = mark_run_starts(fingerprints[order])
    group_starts = np.flatnonzero(is_first)
    group_idx = np.empty_like(order)
    group_idx[order] = np.cumsum(is_first) - 1
    sorted_details = detail_hashes[order]
    is_diverging = (
        np.minimum.reduceat(sorted_details, group_starts)
        < np.maximum.reduceat(sorted_details, group_starts)
    )[group_idx]
    is_repeated = (np.diff(group_starts, append=len(order)) > 1)[
        group_idx
    ] & ~is_diverging
    dup_idx = order[~is_first]
    fingerprints[dup_idx] = mix64(
        fingerprints[dup_idx]
        + mix64(mix64(doc_ids[dup_idx]) + positions[dup_idx].astype(np.uint64))
    )
    return (
        fingerprints,
        pa.array(detail_hashes.view(np.int64), mask=is_diverging),
        doc_ids,
        positions,
        is_repeated,
    )


def _remove_duplicate_spans(anchoring: AnchorScheme, chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"], VERBATIM)
    anchor_text_idx, anchors = _flatten_word_positions(words, chunk["anchors"])
    window_text_idx, windows = _flatten_word_positions(words, chunk["windows"])
    starts, ends = anchoring.reach(words, anchor_text_idx, anchors)
    starts, ends, text_idx = merge_spans(
        np.append(starts, windows),
        np.append(ends, windows + anchoring.window),
        np.append(anchor_text_idx, window_text_idx),
    )
    cleaned_texts = pc.if_else(
        chunk["text"].is_valid(),
        _remove_word_spans(words, text_idx, starts, ends),
        None,
    )
    n_removed = np.bincount(text_idx, ends - starts, len(chunk)).astype(np.int64)
    removed_spans = to_struct_list_array(
        text_idx,
        len(chunk),
        start=starts - words.offsets[text_idx],
        end=ends - words.offsets[text_idx],
    )
    return chunk["kept"], cleaned_texts, words.counts, n_removed, removed_spans


def _remove_word_spans(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    text_ends = words.text_starts[1:] - 1
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(np.append(words.starts, len(words.data))[ends], text_ends[text_idx])
        - byte_starts
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_starts - 1] = False
    keep_mask[concat_ranges(byte_starts, byte_lengths)] = False
    output_lengths = (
        text_ends
        - words.text_starts[:-1]
        - np.bincount(text_idx, byte_lengths, len(text_ends)).astype(np.int64)
    )
    return to_binary_array(
        sizes_to_offsets(output_lengths), words.data[keep_mask]
    ).view(pa.large_string())


def _flatten_word_positions(
    words: Words, positions: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text position lists into text indices and chunk-level word indices."""
    sizes, flat_positions = flatten_list_array(positions)
    text_idx = sizes_to_row_indices(sizes)
    return text_idx, words.offsets[text_idx] + flat_positions
