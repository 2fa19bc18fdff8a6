"""Tests for the built-in queries on the sample corpus against reference SQL, the tokenizer library or brute force."""

from __future__ import annotations

import re
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendscope.llm import queries
from lendscope.llm.chat import (
    audit_conversations,
    format_conversations,
    wrap_text_as_parts,
)
from lendscope.llm.sql import load_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus
from tests.llm.test_neighbours import check_and_compute_recall
from tests.llm.test_packing import validate_sequences, count_sequential_bins
from tests.support import assert_same_rows, collect_by_key, run_sql


@pytest.fixture(scope="module")
def corpus(medium_data, tmp_path_factory):
    """Write a copy of the sample corpus with the first texts of each table replaced by synthetic edge cases."""
    tables = {}
    for name, column in (
        ("documents", "text"),
        ("benchmark", "text"),
        ("conversations", "text"),
        ("pages", "url"),
    ):
        table = pq.read_table(f"{medium_data}/{name}.parquet")
        values = pa.array(
            EDGE_CASE_TEXTS + table[column].to_pylist()[len(EDGE_CASE_TEXTS) :]
        )
        tables[name] = table.drop_columns(column).append_column(column, values)
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="module")
def texts(corpus):
    table = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.repeated_passages,
        queries.url_verdicts,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_same_rows(query(spark, corpus), run_sql(load_sql(query.__name__), corpus))


def test_conversations_match_reference_sql(spark, corpus):
    formatted_df = format_conversations(
        wrap_text_as_parts(queries.read_table(spark, corpus, "conversations"))
    )
    assert_same_rows(
        audit_conversations(formatted_df),
        run_sql(load_sql("conversation_digests"), corpus),
    )


def test_license_matches(spark, corpus, texts):
    rows = collect_by_key(queries.find_license_matches(spark, corpus), "doc_id")
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search(r"(?i)licensed?\b|rights\W+reserved", text or "")
    }
    assert rows.keys() == texts.keys()
    assert (
        {doc_id for doc_id, row in rows.items() if row.licenses}
        == expected_ids
        != set()
    )


def test_stored_token_ids(spark, corpus, texts, plain_ids):
    encoded = [[*plain_ids(text), 1] for text in texts.values()]
    expected = zip(
        texts,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(checksum, encoded),
    )
    assert sorted(queries.round_trip_token_shards(spark, corpus).collect()) == list(
        expected
    )


def test_packed_pieces(spark, corpus, texts, plain_ids):
    encoded = {doc_id: [*plain_ids(text), 0] for doc_id, text in texts.items()}
    pieces = [
        (doc_id, pos, ids[pos : pos + 2048])
        for doc_id, ids in encoded.items()
        for pos in range(0, len(ids), 2048)
    ]
    rows = sorted(queries.pack_documents(spark, corpus).collect())
    assert [row[:5] for row in rows] == [
        (doc_id, pos // 2048, pos, len(ids), checksum(ids))
        for doc_id, pos, ids in pieces
    ]
    assert (
        len(validate_sequences(rows, 2048))
        <= count_sequential_bins([row.length for row in rows], 2048) * 1.005
    )


def test_nearest_neighbours(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    neighbours_df = queries.find_nearest_neighbours(spark, str(data_root / "sf0.1"))
    assert (
        check_and_compute_recall(
            neighbours_df, np.stack(table["embedding"].to_numpy()), 20, 20
        )
        > 0.93
    )
