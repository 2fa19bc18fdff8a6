"""Tests for best-fit packing, using a sequential reference implementation and round-trip checks."""

from __future__ import annotations

import random
from bisect import bisect_left, insort
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest

from lendscope.llm.packing import assemble_sequences, tokenize_and_split, pack_best_fit
from lendscope.llm.tokens import get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_documents_with_edge_cases,
)
from tests.support import session_settings


def make_pieces(spark, lengths):
    columns = {
        "doc_id": range(len(lengths)),
        "piece": [0] * len(lengths),
        "length": lengths,
        "offset": lengths,
    }
    return spark.createDataFrame(pa.table(columns))


def count_sequential_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_sequences(rows, capacity):
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = {
        sequence_id: list(pieces)
        for sequence_id, pieces in groupby(sorted_rows, lambda row: row.sequence_id)
    }
    assert list(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    return sequences


@pytest.mark.parametrize(
    "draw_length",
    [
        lambda rng: min(int(rng.lognormvariate(4.5, 1)) + 1, 512),
        lambda rng: rng.randint(1, 512),
        lambda rng: rng.choices([257, 250, 126, 1], [500, 1, 1000, 1500])[0],
    ],
    ids=["long tail", "uniform", "gaps that hold two"],
)
def test_superstep_packing_efficiency_is_close_to_sequential_best_fit(
    spark, draw_length
):
    rng = random.Random(0)
    lengths = [draw_length(rng) for _ in range(5000)]
    rows = pack_best_fit(make_pieces(spark, lengths), 512).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert (
        len(validate_sequences(rows, 512))
        <= count_sequential_bins(lengths, 512) * 1.005
    )


def test_assigns_pieces_to_best_fit_bin_and_resolves_conflicts_by_rank(spark):
    sequences = validate_sequences(
        pack_best_fit(make_pieces(spark, [60, 70, 80, 90, 25, 25, 9]), 100).collect(),
        100,
    )
    assert [[row.doc_id for row in pieces] for pieces in sequences.values()] == [
        [3, 6],
        [2],
        [1, 4],
        [0, 5],
    ]


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces_df = make_pieces(spark, [1] * 200 + [34] * 20 + [100] * 3)
    single_partition_rows = sorted(pack_best_fit(pieces_df.coalesce(1), 100).collect())
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with session_settings(spark, no_coalesce_conf):
        repartitioned_rows = sorted(
            pack_best_fit(pieces_df.repartition(4), 100).collect()
        )
    assert (
        single_partition_rows == repartitioned_rows
        and len(single_partition_rows) == 223
    )
    validate_sequences(single_partition_rows, 100)


def test_sequences_round_trip_all_documents_and_split_only_long_ones(spark, plain_ids):
    texts = ["a " * 63, "a " * 64, random_text(30_000, 1), *EDGE_CASE_TEXTS]
    packed_df = pack_best_fit(
        tokenize_and_split(
            make_documents_with_edge_cases(spark, texts), get_vocabulary_path(), 0, 64
        ),
        64,
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for sequence_id, pieces in validate_sequences(rows, 64).items():
        assert list(
            zip(sequences[sequence_id].doc_ids, sequences[sequence_id].lengths)
        ) == [(row.doc_id, row.length) for row in pieces]
    actual = {
        row[:3]: np.frombuffer(
            sequences[row.sequence_id].ids, "<u4", row.length, 4 * row.offset
        )
        for row in rows
    }
    encoded = enumerate([*plain_ids(text), 0] for text in texts)
    expected = {
        (doc_id, pos // 64, pos): ids[pos : pos + 64]
        for doc_id, ids in encoded
        for pos in range(0, len(ids), 64)
    }
    assert len(rows) == len(expected)
    assert {key: ids.tolist() for key, ids in actual.items()} == expected


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_best_fit(
            tokenize_and_split(documents(spark, []), get_vocabulary_path(), 0)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_best_fit(make_pieces(spark, [3, 9]), 8)
