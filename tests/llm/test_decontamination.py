"""Tests for benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendscope.llm.decontamination import (
    SHARD_BYTES,
    BenchmarkSearcher,
    find_contamination,
)
from lendscope.llm.words import ALPHANUMERIC, Words
from lendscope.llm.wu_manber import WuManber
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_table,
    documents,
    random_text,
    make_documents_with_edge_cases,
)
from tests.support import collect_by_key


def brute_force_contamination(text, items, window):
    def tokenize(value):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower()))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in ((item_id, tokenize(item)) for item_id, item in items):
        size = min(len(item_words), window)
        ngrams = {
            item_words[pos : pos + size]
            for pos in range(len(item_words) - size + 1)
            if size
        }
        for pos in (
            pos for pos in range(len(words)) if words[pos : pos + size] in ngrams
        ):
            hit_positions.update(range(pos, pos + size))
            matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def short_text_strategy(max_words):
    return st.lists(
        st.sampled_from(["a", "A,", "b", "cc", "-"]), max_size=max_words
    ).map(" ".join)


@settings(deadline=None)
@given(
    st.lists(short_text_strategy(300), max_size=5),
    st.lists(short_text_strategy(9), max_size=6),
    st.integers(1, 6),
)
def test_search_finds_all_occurrences(texts, items, window):
    table = make_text_table(items, key="item_id").cast(
        pa.schema({"item_id": pa.string(), "text": pa.string()})
    )
    counts, hits, ids = BenchmarkSearcher(table, window).scan(
        pa.array(texts, pa.string())
    )
    actual = [
        (count, positions, sorted(item_ids))
        for count, positions, item_ids in zip(counts, hits.to_pylist(), ids.to_pylist())
    ]
    assert actual == [
        brute_force_contamination(text, enumerate(items), window) for text in texts
    ]


def test_wu_manber_skips_most_positions_and_rejects_hash_collisions(monkeypatch):
    pattern, text = (
        Words(pa.array([random_text(size, size)]), ALPHANUMERIC)
        for size in (10, 20_000)
    )
    searcher = WuManber(
        np.arange(10)[None], pattern.spelling(np.arange(10)), pattern.hashes
    )
    probed_positions = []
    original_slots = searcher._slots
    monkeypatch.setattr(
        searcher,
        "_slots",
        lambda hashes, ends: probed_positions.extend(ends)
        or original_slots(hashes, ends),
    )
    text.hashes[500:510] = pattern.hashes
    assert not len(searcher.find(text)[0])
    assert 509 in probed_positions and len(probed_positions) < len(text) / 7


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 300])
def test_handles_edge_cases_with_single_or_multiple_shards(spark, shard_bytes):
    passage = random_text(30, 1)
    items = [
        (10, passage),
        (9, passage[:120]),
        (9, passage[:120]),
        (None, "one"),
        (3, None),
        (4, "?"),
        (5, "y z"),
    ]
    texts = [
        passage.upper(),
        "ends in y",
        "z starts",
        f"{random_text(140_000, 2)} {passage[80:]}, Y-z",
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = spark.createDataFrame(
        make_text_table(
            [text for _, text in items], [item_id for item_id, _ in items], "item_id"
        )
    )
    result_df = find_contamination(
        make_documents_with_edge_cases(spark, texts),
        benchmark_df,
        10,
        ["spans", "a.b`c"],
        shard_bytes,
    )
    rows = collect_by_key(result_df, "doc_id")
    assert len(rows) == len(texts)
    for doc_id, row in rows.items():
        hit_positions = [
            pos for span in row.spans for pos in range(span.start, span.end)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            texts[doc_id], items, 10
        )
        assert (row.n_hit, row.contaminated, row["a.b`c"]) == (
            len(hit_positions),
            bool(hit_positions),
            "other",
        )
    assert rows[0].item_ids == ["10", "9"]


def test_empty_tables(spark):
    non_empty_df = documents(spark, ["a b"])
    empty_df = documents(spark, [])
    assert (
        find_contamination(empty_df, non_empty_df.toDF("item_id", "text")).collect()
        == []
    )
    assert tuple(
        find_contamination(non_empty_df, empty_df.toDF("item_id", "text")).first()
    ) == (0, 2, 0, [], [], False)
