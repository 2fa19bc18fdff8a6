"""Tests for wavelet matrices and the token shards built on them."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from lendscope.llm.token_shards import TokenShards, write_token_shards
from lendscope.llm.tokens import get_vocabulary_path
from lendscope.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_documents_with_edge_cases,
)
from tests.support import session_settings

TEXTS = [
    random_text(20, 0),
    *EDGE_CASE_TEXTS,
    random_text(40_000, 1),
    *(random_text(seed, seed, 50) for seed in range(60)),
]


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 20_000])
@pytest.mark.parametrize("highest", [0, 1, 5, 255, 49_407, 2**32 - 1])
def test_wavelet_access_count_and_lookup_match_source_array(size, highest):
    values = (
        np.random.default_rng(size)
        .choice([0, highest // 3, highest // 2, highest], size)
        .astype(np.uint32)
    )
    original = WaveletMatrix.build(values)
    matrix = WaveletMatrix.from_buffers(
        size, original.planes.tobytes(), original.ones_before.tobytes()
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(size)).tolist()
        == values.tolist()
    )
    for value in (-1, 0, 3, highest // 2, highest, 2 * highest + 2):
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
        assert matrix.count(value) == (values == value).sum()
        assert (
            matrix.count(value, size // 3, size // 2)
            == (values[size // 3 : size // 2] == value).sum()
        )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "shards"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(
            make_documents_with_edge_cases(spark, TEXTS),
            str(path),
            get_vocabulary_path(),
            1,
            shard_tokens=500,
        )
    return path


@pytest.fixture(scope="module")
def stream(plain_ids):
    """Return (global position, document ID, position in document, token ID) for every token."""
    tokens = [
        (doc_id, *token)
        for doc_id, text in enumerate(TEXTS)
        for token in enumerate([*plain_ids(text), 1])
    ]
    return [(position, *token) for position, token in enumerate(tokens)]


def test_shards_round_trip_all_documents_in_order(spark, folder, stream):
    rows = sorted(TokenShards(spark, str(folder)).documents().collect())
    assert np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist() == [
        token_id for *_, token_id in stream
    ]
    assert [(row.start, row.doc_id) for row in rows] == [
        token[:2] for token in stream if token[2] == 0
    ]
    assert all(4 * row.n_tokens == len(row.ids) for row in rows)


def test_each_file_is_one_compressed_shard(folder):
    files = [pq.ParquetFile(path) for path in sorted(folder.glob("*.parquet"))]
    assert len(files) > 8
    assert {file.metadata.num_rows for file in files} == {1}
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }
    assert sum((file.read()["doc_ids"][0].as_py() for file in files), []) == list(
        range(len(TEXTS))
    )


def test_counts_locates_and_fetches_tokens_across_shards(spark, folder, stream):
    shards = TokenShards(spark, str(folder))
    counts = Counter(token_id for *_, token_id in stream)
    common_id = stream[1][3]
    assert dict(shards.counts([1, common_id, 60_000]).collect()) == {
        1: len(TEXTS),
        common_id: counts[common_id],
        60_000: 0,
    }
    assert sorted(shards.occurrences(common_id).collect()) == [
        token[:3] for token in stream if token[3] == common_id
    ]
    assert (
        sorted(shards.tokens_at(range(-997, len(stream) + 2000, 997)).collect())
        == stream[::997]
    )


def test_handles_empty_input_and_rejects_existing_output_path(spark, tmp_path):
    args = (documents(spark, []), str(tmp_path / "shards"), get_vocabulary_path(), 1)
    assert write_token_shards(*args).documents().collect() == []
    with pytest.raises(AnalysisException):
        write_token_shards(*args)
