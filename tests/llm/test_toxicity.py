"""Tests for the toxicity classifier trained on document-level labels. The insults are synthetic nonsense words."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest

from lendscope.llm import queries
from lendscope.llm.toxicity import train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    make_documents_with_edge_cases,
)
from tests.support import collect_by_key

INSULTS = ("snarfle", "blorgish", "blorgful", "quizzock")


def make_clean_text(n_sentences, seed):
    return " ".join(
        f"{random_text(8, seed * 100_000 + i, vocabulary=300)}."
        for i in range(n_sentences)
    )


def labels(spark, values, ids=None):
    ids = range(len(values)) if ids is None else ids
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "toxic": pa.array(values, pa.int32())}
        )
    )


@pytest.fixture(scope="module")
def examples(spark):
    is_toxic = [doc_id % 5 == 0 for doc_id in range(400)]
    texts = [
        f"{make_clean_text(2, doc_id)} {f'w1 {INSULTS[doc_id % 4]} w{doc_id}!' * is_toxic[doc_id]} {make_clean_text(doc_id % 7, -doc_id)}"
        for doc_id in range(400)
    ]
    return documents(spark, texts), labels(
        spark, [*map(int, is_toxic), None, 7, 1, 1], [*range(400), 1, 2, 999, None]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


def test_toxic_sentence_spans_use_code_point_offsets(spark, model):
    text = f"Zo\xeb \N{HOUSE BUILDING} w3. W4 Snarfle w5? {make_clean_text(3, 900)}\nw6 blorgness"
    row = model.score(documents(spark, [text])).first()
    assert [text[sentence.start : sentence.end] for sentence in row.sentences] == [
        "W4 Snarfle w5",
        "w6 blorgness",
    ]
    assert row.score == pytest.approx(
        1 - math.prod(1 - sentence.score for sentence in row.sentences), abs=1e-3
    )


def test_text_length_does_not_cause_false_positives_or_negatives(spark, model):
    long_text = make_clean_text(30_000, 901)
    rows = collect_by_key(
        model.score(
            make_documents_with_edge_cases(
                spark, [f"{long_text} quizzock", long_text, *EDGE_CASE_TEXTS]
            ),
            carry=["Score"],
        ),
        "doc_id",
    )
    assert [rows[doc_id].predicted for doc_id in sorted(rows)] == [1] + [0] * (
        1 + len(EDGE_CASE_TEXTS)
    )
    assert all(
        0 < row.score < 0.1 and row.sentences == []
        for doc_id, row in rows.items()
        if doc_id
    )


def test_training_on_bounded_sample_is_independent_of_partitioning(examples):
    model_a, model_b = (
        train_toxicity(
            *(df.repartition(n_partitions) for df in examples),
            max_rows=250,
            max_cues=40,
            max_entries=150,
        )
        for n_partitions in (1, 5)
    )
    assert (model_a.cues.tolist(), model_a.weights.tolist()) == (
        model_b.cues.tolist(),
        model_b.weights.tolist(),
    )
    assert model_a.score_texts(pa.array(["a blorgish", "w1 w2"]), 0.5)[1].tolist() == [
        1,
        0,
    ]


def test_handles_empty_labels_single_class_labels_and_empty_input(spark, model):
    docs_df = documents(spark, ["snarfle", None])
    assert {
        row.predicted
        for row in train_toxicity(docs_df, labels(spark, [])).score(docs_df).collect()
    } == {0}
    assert {
        row.predicted
        for row in train_toxicity(docs_df, labels(spark, [1, 1]))
        .score(docs_df)
        .collect()
    } == {1}
    assert model.score(documents(spark, [])).collect() == []


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    held_out_df = queries.compute_toxicity_scores(spark, corpus_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    true_positives, n_toxic, n_flagged = labelled_df.selectExpr(
        "sum(toxic * predicted)", "sum(toxic)", "sum(predicted)"
    ).first()
    assert n_toxic > 50
    # About 10% of this corpus's toxic labels are on junk texts whose insults were overwritten, which limits recall.
    assert true_positives / n_flagged > 0.95 and true_positives / n_toxic > 0.85
