"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lendscope.llm.blocks import connect_visitors, list_links
from lendscope.llm.components import connected_components
from lendscope.llm.jaccard import BLOCK_SHINGLES, JaccardJoin
from lendscope.llm.runtime import StepMaterializer
from lendscope.llm.segments import Banding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_documents_with_edge_cases,
    random_words,
)
from tests.support import session_settings, get_shuffle_stats


def shingles(text, length):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[pos : pos + length])
        for pos in range(max(len(words) - length + 1, bool(words)))
    )


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_brute_force(join, texts, length, threshold):
    sets = [shingles(text, length) for text in texts]
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    overlaps = (
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(
            [doc_id for doc_id in sorted(set(canonical_ids)) if sets[doc_id]], 2
        )
    )
    candidates = (
        (left, right, overlap, len(sets[left]) + len(sets[right]) - overlap)
        for left, right, overlap in overlaps
    )
    pairs = [
        pair for pair in candidates if pair[2] >= Fraction(str(threshold)) * pair[3]
    ]
    components = brute_force_components(canonical_ids, [pair[:2] for pair in pairs])
    assert sorted(tuple(row)[:4] for row in join.pairs().collect()) == pairs
    assert sorted(join.membership().collect()) == [
        (doc_id, len(shingle_set), canonical_ids[doc_id])
        for doc_id, shingle_set in enumerate(sets)
    ]
    expected = [
        (doc_id, len(shingle_set), components[canonical_ids[doc_id]])
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert sorted(join.components().collect()) == expected
    return pairs


def make_near_duplicate_chains(seed):
    """Generate chains of edited texts so that many pairs are near the threshold and straddle band boundaries."""
    rng, texts = random.Random(seed), []
    for size in (1, 3, 5, 8, 13, 21, 24, 40, 45, 70, 76, 130):
        variants = [random_words(size, size)]
        for _ in range(24):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + size // 6)):
                pos = rng.randint(0, len(edited))
                edited[pos : pos + rng.randint(0, 2)] = random_words(
                    rng.randint(0, 2), rng.random(), vocabulary=60
                )
            variants.append(edited)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


class ShuffleRecordingSteps(StepMaterializer):
    """Step materializer that records the columns and row count of every shuffle."""

    def __init__(self, spark):
        super().__init__(spark)
        self.shuffles = []

    def keep(self, df):
        self.shuffles += get_shuffle_stats(df)
        return super().keep(df)


@pytest.mark.parametrize("threshold", ["0.8", "0.5", "0.97", "1"])
def test_compatible_set_sizes_share_a_band_with_enough_units(threshold):
    threshold = Fraction(threshold)
    assignments = Banding(threshold).seats(np.arange(400))
    assert (assignments.units <= assignments.segments).all()
    units = dict(
        zip(
            zip(assignments.rows.tolist(), assignments.bands.tolist()),
            assignments.units.tolist(),
        )
    )
    for smaller in range(1, 400):
        band = assignments.bands[smaller - 1]
        for larger in range(smaller, min(int(smaller / threshold) + 1, 400)):
            min_overlap = -(-threshold * (smaller + larger) // (1 + threshold))
            assert (
                min(units[smaller, band], units[larger, band])
                > smaller + larger - 2 * min_overlap
            )


@pytest.mark.parametrize(
    ("length", "threshold", "block"), [(1, 0.8, 400), (2, 0.55, BLOCK_SHINGLES)]
)
def test_finds_all_pairs_near_threshold_and_across_blocks(
    spark, length, threshold, block
):
    texts = make_near_duplicate_chains(length)
    join = JaccardJoin(documents(spark, texts), length, threshold, block)
    assert len(assert_matches_brute_force(join, texts, length, threshold)) > 200


def test_handles_edge_cases_duplicates_exact_thresholds_and_long_texts(spark):
    base_words = random_words(104, 1)
    long_text = random_text(140_000, 2)
    texts = [" ".join(base_words[:size]) for size in (104, 84, 67)]
    texts += [
        "A b",
        "a\nB",
        "a b c",
        long_text,
        f"{long_text} more",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    pairs = assert_matches_brute_force(
        JaccardJoin(make_documents_with_edge_cases(spark, texts)), texts, 5, 0.8
    )
    assert [pair[:2] for pair in pairs] == [(0, 1), (6, 7)]


def test_connects_near_duplicate_cluster_with_few_cross_block_probes(
    spark, monkeypatch
):
    probe_docs = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, probes_df, *args):
        probe_docs.extend(probes_df.select("doc_id").distinct().collect())
        return original_verify(join, probes_df, *args)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    base_words = random_words(150, 1)
    texts = [
        " ".join([*base_words[: i % 150], f"edit{i}", *base_words[i % 150 + 1 :]])
        for i in range(1500)
    ]
    components_df = JaccardJoin(
        documents(spark, texts), block_shingles=30_000
    ).components()
    assert {row.component_id for row in components_df.collect()} == {0}
    assert len(probe_docs) < len(texts) / 20


def test_unshared_subsets_are_not_shuffled_back_to_their_sets(spark):
    texts = [random_text(300, seed) for seed in range(200)]
    with ShuffleRecordingSteps(spark) as materializer:
        assert JaccardJoin(documents(spark, texts), work=materializer)._sets.isEmpty()
    assert max(
        n_rows for columns, n_rows in materializer.shuffles if "band" in columns
    ) <= 2 * len(texts)


def test_resolved_pairs_shuffle_shingles_once_and_deduplicate_shared_posting_lists(
    spark,
):
    texts = [
        random_text(100, seed) + suffix
        for seed in range(1000)
        for suffix in ("", " more")
    ]
    with ShuffleRecordingSteps(spark) as materializer, session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}
    ):
        components = (
            JaccardJoin(documents(spark, texts), work=materializer)
            .components()
            .collect()
        )
    assert {row.doc_id: row.component_id for row in components} == {
        doc_id: doc_id - doc_id % 2 for doc_id in range(len(texts))
    }
    assert max(
        n_rows
        for columns, n_rows in materializer.shuffles
        if {"deleted", "hub"} <= columns
    ) < 5 * len(texts)
    assert sum(
        n_rows
        for columns, n_rows in materializer.shuffles
        if columns == {"doc_id", "shingles"}
    ) == len(texts)


@pytest.mark.parametrize("tasks", [1, 5])
def test_exact_duplicates_do_not_mask_near_duplicates_regardless_of_partitioning(
    spark, tasks
):
    suffixes = ("", "", "", " more", " more", " and more")
    texts = [
        random_text(size, size) + suffix
        for size in (12, 25, 44, 75, 300)
        for suffix in suffixes
    ]
    texts += [random_text(80, 1)] * 20 + [None, "", " "] * 2
    random.Random(tasks).shuffle(texts)
    docs_df = (
        make_documents_with_edge_cases(spark, texts)
        .repartition(tasks)
        .sortWithinPartitions("doc_id", ascending=False)
    )
    assert len(assert_matches_brute_force(JaccardJoin(docs_df), texts, 5, 0.8)) == 14


def test_block_without_probe_rows_yields_no_pairs():
    block = pa.table(
        {"doc_id": [1, 2], "visiting": [False, False], "shingles": [[7], [7]]}
    )
    for compare in (connect_visitors, list_links):
        assert {len(column) for column in compare(Banding(Fraction(4, 5)), block)} == {
            0
        }


def test_no_documents(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_connected_components_of_long_path_and_random_graph(spark):
    rng = random.Random(1)
    path = rng.sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(-30, 30), rng.randrange(-30, 30)) for _ in range(40)),
    ]
    left, right = zip(*edges)
    edges_df = spark.createDataFrame(pa.table({"left": left, "right": right}))
    with StepMaterializer(spark) as materializer:
        actual = dict(connected_components(edges_df, materializer).collect())
    assert actual == {
        node: root
        for node, root in brute_force_components(left + right, edges).items()
        if node != root
    }
