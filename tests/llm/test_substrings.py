"""Tests for substring deduplication against brute-force n-gram counts."""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pytest

from lendscope.llm.substrings import (
    DIFFERENCE_COVERS,
    AnchorScheme,
    _hash_anchors,
    _build_occurrences,
    _resolve_local_duplicates,
    remove_duplicate_substrings,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_documents_with_edge_cases,
)
from tests.support import collect_by_key


def assert_matches_brute_force(result_df, texts, window):
    tokenized = [(text or "").encode().split() for text in texts]
    ngrams = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    rows = collect_by_key(result_df, "doc_id")
    assert rows.keys() == set(range(len(texts)))
    for doc_id, row in rows.items():
        removed = {
            pos + offset
            for pos, ngram in enumerate(ngrams[doc_id])
            if counts[ngram] > 1
            for offset in range(window)
        }
        assert (row.n_words, row.n_removed) == (len(tokenized[doc_id]), len(removed))
        assert [
            pos for span in row.removed for pos in range(span.start, span.end)
        ] == sorted(removed)
        assert (row.text or "").encode().split() == [
            word for pos, word in enumerate(tokenized[doc_id]) if pos not in removed
        ]
        assert removed or row.text == texts[doc_id]


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_default_window_hashes_under_a_quarter_of_positions():
    scheme = AnchorScheme(35)
    assert (len(DIFFERENCE_COVERS[scheme.period]), scheme.period, scheme.length) == (
        5,
        21,
        15,
    )


def test_detects_window_length_duplicates_at_all_offsets_and_ignores_shorter_ones(
    spark,
):
    texts = [
        f"{random_text(offset, 2 * case + side)} {random_text(length, 10**6 + case)} {random_text(case % 3, 10**7 + case + side)}"
        for length in (34, 35)
        for case in range(length * 441, length * 441 + 441)
        for side, offset in enumerate(divmod(case % 441, 21))
    ]
    reordered_texts = texts[0::2] + texts[1::2]
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, reordered_texts)),
        reordered_texts,
        35,
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 5000), (12, 2)])
def test_removes_random_overlapping_duplicates_without_broadcast_joins(
    spark, large_scale, window, vocabulary
):
    texts = [random_text(seed, seed, vocabulary) for seed in range(60)]
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, texts), window), texts, window
    )


def test_handles_edge_cases_duplicates_and_long_text(spark):
    shared_text = random_text(80, 1)
    long_text = random_text(150_000, 3)
    texts = [
        random_text(50, 2),
        shared_text,
        shared_text,
        f"{long_text}\n{shared_text[:400]} end",
        "la " * 36,
        "lo " * 35,
        *EDGE_CASE_TEXTS,
    ]
    result_df = remove_duplicate_substrings(
        make_documents_with_edge_cases(spark, texts), carry=["kept", "n_words", "a.b`c"]
    )
    assert result_df.columns == [
        "doc_id",
        "kept",
        "a.b`c",
        "text",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert_matches_brute_force(result_df, texts, 35)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = collect_by_key(
        remove_duplicate_substrings(
            documents(spark, [" a\n\nb c d\te  f", "b  c\nd"]), window=3
        ),
        "doc_id",
    )
    assert (rows[0].text, rows[1].text) == (" a\n\ne  f", "")


def test_task_keeps_one_row_under_a_hot_fingerprint_key():
    hashes = np.full(1000, 7, np.uint64)
    fingerprints, *_, is_duplicate = _resolve_local_duplicates(
        hashes.copy(), hashes, np.arange(1000) // 2, np.arange(1000) % 2
    )
    assert (len(set(fingerprints)), (fingerprints == 7).sum(), is_duplicate.all()) == (
        1000,
        1,
        True,
    )


def test_retried_task_shuffles_same_rows_regardless_of_input_order(spark):
    ids = [0, 1, 2, 3]
    texts = [random_text(60, 1)] * 4
    first, second = (
        sorted(
            _build_occurrences(
                documents(spark, texts, order, partitions=1),
                partial(_hash_anchors, AnchorScheme(35)),
            ).collect()
        )
        for order in (ids, ids[::-1])
    )
    assert first == second != []


def test_no_documents(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
