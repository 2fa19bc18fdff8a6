"""Best-fit packing of documents into training sequences. Only documents longer than a sequence are split.

Packing runs in bulk-synchronous supersteps, each of which matches all pending pieces against all gaps (the unused
space in each sequence) at once:

1. Pieces and gaps are range-sorted together by descending size and ranked.
2. The sorted rows are paired by parenthesis matching, with gaps opening and pieces closing. This pairs each piece with
   its successor: the smallest free gap that fits it. Matched rows are adjacent within their nesting depth, and depth
   can be computed from rank, so each depth is scanned independently across the cluster.
3. Pieces that compete for the same gap have consecutive ranks and therefore consecutive depths: the first takes that
   gap, the second takes the next gap, and so on.
4. The longest unmatched pieces start new sequences. The rest are retried against the updated gaps in the next
   superstep.

Only the size histograms, whose length is bounded by the sequence capacity, are collected to the driver. The maximum
length of a pending piece roughly halves with each superstep.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    to_binary_array,
)
from lendscope.llm.runtime import (
    Columns,
    StepMaterializer,
    prepare_documents,
    map_chunks,
)
from lendscope.llm.tokens import encode
from lendscope.operators.ordered import with_row_numbers
from lendscope.sources.base import create_empty_df

SEQUENCE_TOKENS = 2048
# Unmatched pieces go straight into new sequences once that would add at most this fraction of the total capacity.
TOLERANCE = 0.001

_PLACEMENTS_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"
_GAPS_SCHEMA = "sequence_id long, room long"


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    A null or empty text yields one piece containing only ``end_id``. See the package docstring for other edge cases.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` as little-endian unsigned 32-bit integers.
    """

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        token_counts, token_ids = encode(chunk["text"], tokenizer_file, end_id)
        piece_counts = (token_counts - 1) // capacity + 1
        text_idx = sizes_to_row_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        lengths = np.minimum(token_counts[text_idx] - piece_idx * capacity, capacity)
        return (
            chunk["doc_id"].take(text_idx),
            piece_idx,
            piece_idx * capacity,
            lengths,
            to_binary_array(sizes_to_offsets(lengths), token_ids),
        )

    return map_chunks(
        prepare_documents(documents),
        tokenize_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_and_split``. Both are zero-based and contiguous.

    The supersteps use only ``doc_id``, ``piece`` and ``length``; other columns are passed through. Ties on length are
    broken by id, so the result does not depend on partitioning. Raises ``ValueError`` if a piece is empty, exceeds
    ``capacity`` or has a null length.
    """
    spark = pieces.sparkSession
    materializer = StepMaterializer(spark)
    placements = [create_empty_df(spark, StructType.fromDDL(_PLACEMENTS_SCHEMA))]
    pieces = materializer.keep(pieces.drop("sequence_id", "offset"))
    pending = pieces.selectExpr(
        "doc_id",
        "piece",
        f"if(length BETWEEN 1 AND {capacity}, bigint(length), 0) AS size",
    )
    gaps = create_empty_df(spark, StructType.fromDDL(_GAPS_SCHEMA))
    num_sequences = 0
    while True:
        piece_counts, gap_counts = _count_by_size(pending, gaps, capacity)
        if piece_counts[0]:
            raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
        if not piece_counts.any():
            return pieces.join(reduce(DataFrame.union, placements), ["doc_id", "piece"])
        slots, slot_counts = _slots(gaps, gap_counts, piece_counts)
        carryover, num_sequences = _compute_carryover(
            piece_counts, slot_counts, gap_counts, num_sequences
        )
        matched = _match_pieces_to_slots(
            pending, slots, spark.createDataFrame(carryover), capacity, materializer
        )
        assigned = materializer.keep(_assign_offsets(matched, capacity))
        placements.append(
            assigned.filter("doc_id IS NOT NULL AND sequence_id IS NOT NULL").select(
                placements[0].columns
            )
        )
        pending = assigned.filter("sequence_id IS NULL").select(pending.columns)
        gaps = assigned.filter("room > 0").select(gaps.columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``lengths`` for attention masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (earlier, next) -> concat(earlier, next)) AS ids",
        )
    )


def _count_by_size(pending: DataFrame, gaps: DataFrame, capacity: int) -> np.ndarray:
    sizes = pending.selectExpr("0 AS kind", "size").union(gaps.selectExpr("1", "room"))
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in sizes.groupBy("kind", "size").count().collect():
        counts[kind, size] = count
    return counts


def _slots(
    gaps: DataFrame, gap_counts: np.ndarray, piece_counts: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Split gaps into single-piece slots, and return the slots and their counts by size.

    A gap that fits the longest piece several times is split into that many slots, capped by the number of pieces
    available. Otherwise, filling a gap with many tiny pieces would take one superstep per piece.
    """
    piece_sizes = np.flatnonzero(piece_counts)
    gap_sizes = np.arange(len(gap_counts))
    min_size = piece_sizes[0]
    max_size = piece_sizes[-1]
    max_slots_per_gap = -(
        -piece_counts.sum() // max(gap_counts[2 * max_size :].sum(), 1)
    )
    slots_per_gap = np.clip(gap_sizes // max_size, 1, max_slots_per_gap)
    slot_counts = np.zeros_like(gap_counts)
    np.add.at(
        slot_counts,
        gap_sizes // slots_per_gap,
        slots_per_gap * gap_counts * (gap_sizes >= min_size),
    )
    usable_gaps = gaps.filter(f"room >= {min_size}")
    split_gaps = usable_gaps.selectExpr(
        "*", f"least(greatest(room div {max_size}, 1), {max_slots_per_gap}) AS parts"
    )
    return (
        split_gaps.selectExpr(
            *gaps.columns,
            "room div parts AS size",
            "explode(sequence(1, parts)) AS slot",
        ),
        slot_counts,
    )


def _compute_carryover(
    piece_counts: np.ndarray,
    slot_counts: np.ndarray,
    gap_counts: np.ndarray,
    num_sequences: int,
) -> tuple[pa.Table, int]:
    """Return the scan state carried into each size from the larger sizes, and the updated sequence count.

    A piece is unmatched when it reaches a new minimum depth, so unmatched pieces have depths -1, -2 and so on. They
    fill new sequences in that order, down to half the length of the first. Shorter pieces are deferred because they may
    fit the resulting gaps, as are pieces that fit twice into an existing gap. The largest gap is ignored, since the
    last new sequence is usually half empty.
    """
    capacity = len(piece_counts) - 1
    cum_pieces, cum_slots, cum_gaps = (
        np.cumsum(counts[::-1])[::-1]
        for counts in (piece_counts, slot_counts, gap_counts)
    )
    cum_unmatched = np.maximum.accumulate(np.maximum(cum_pieces - cum_slots, 0)[::-1])[
        ::-1
    ]
    unmatched_counts = -np.diff(cum_unmatched, append=0)
    size_cutoff = (
        np.flatnonzero((unmatched_counts > 0) | (cum_gaps > 1)).max(initial=0) // 2
    )
    if (
        unmatched_counts[: size_cutoff + 1] @ np.arange(size_cutoff + 1)
        <= TOLERANCE * num_sequences * capacity
    ):
        size_cutoff = 0

    slot_offsets = [None] * len(piece_counts)
    free_space = 0
    for size in (
        size for size in range(capacity, size_cutoff, -1) if unmatched_counts[size]
    ):
        count = int(unmatched_counts[size])
        per_sequence = capacity // size
        free_slots = free_space // size
        slot_offsets[size] = (
            num_sequences * per_sequence
            - free_slots
            - (int(cum_unmatched[size]) - count)
            - 1
        )
        num_new = -((free_slots - count) // per_sequence) if count > free_slots else 0
        num_in_last = count - free_slots - (num_new - 1) * per_sequence
        num_sequences = num_sequences + num_new
        free_space = (
            capacity - num_in_last * size if num_new else free_space - count * size
        )
    carryover = {
        "size": np.arange(len(piece_counts)),
        "larger_pieces": cum_pieces - piece_counts,
        "slots_so_far": cum_slots,
        "opening": pa.array(slot_offsets, pa.int64()),
    }
    return pa.table(carryover).filter(piece_counts + slot_counts > 0), num_sequences


def _match_pieces_to_slots(
    pending: DataFrame,
    slots: DataFrame,
    carryover: DataFrame,
    capacity: int,
    materializer: StepMaterializer,
) -> DataFrame:
    """Return slots and pieces, giving pieces the ``sequence_id`` and ``room`` of their matched slot or new sequence."""
    sort_keys = [
        F.desc("size"),
        F.asc_nulls_first("doc_id"),
        "piece",
        "sequence_id",
        "slot",
    ]
    ranked = with_row_numbers(
        pending.unionByName(slots, allowMissingColumns=True),
        sort_keys,
        "rank",
        0,
        dtype="bigint",
        work=materializer,
    )
    depth = F.expr(
        "if(doc_id IS NULL, rank - 2 * larger_pieces, 2 * slots_so_far - rank - 1)"
    )
    # Window partitions are bounded: each depth has at most one slot and one piece per size, regardless of row count.
    depth_window = "OVER (PARTITION BY depth ORDER BY rank)"
    new_sequence_id = f"(opening - depth) div ({capacity} div size)"
    return (
        ranked.join(F.broadcast(carryover), "size")
        .withColumn("depth", depth)
        .selectExpr(
            *pending.columns,
            "rank",
            f"coalesce(sequence_id, lag(sequence_id) {depth_window}, {new_sequence_id}) AS sequence_id",
            f"coalesce(room, lag(room) {depth_window}, {capacity}) AS room",
        )
    )


def _assign_offsets(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign each placed piece an ``offset``, and set ``room`` on each sequence's last row to its free space."""
    window_prefix = "OVER (PARTITION BY coalesce(sequence_id, ~rank) ORDER BY rank"
    running_total = f"sum(if(doc_id IS NULL, 0, size)) {window_prefix} ROWS UNBOUNDED PRECEDING) AS filled"
    return (
        matched.selectExpr(
            "*", running_total, f"lead(rank) {window_prefix}) IS NULL AS is_last"
        )
        .filter("doc_id IS NOT NULL OR is_last")
        .selectExpr(
            "doc_id",
            "piece",
            "size",
            "sequence_id",
            f"{capacity} - room + filled - size AS offset",
            "if(is_last AND sequence_id IS NOT NULL, room - filled, 0) AS room",
        )
    )
