"""End-to-end tests for the corpus pipeline on a synthetic corpus with one injected case per stage."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

import corpus_pipeline
from tests.llm.corpora import make_text_table, random_text, write_corpus
from tests.support import collect_by_key

PASSAGE = random_text(60, 1000)
QUESTION = random_text(15, 1001)
INJECTED_DOCUMENTS = {
    100: f"{random_text(40, 100)}. You snarfle.",
    101: random_text(100, 1),
    102: f"{random_text(100, 2)} and more",
    103: f"{random_text(50, 103)} {PASSAGE}",
    104: f"{PASSAGE} {random_text(50, 104)}",
    105: PASSAGE,
    106: f"{random_text(80, 106)} {QUESTION}",
    107: None,
    108: "",
}


def test_each_stage_handles_injected_case_and_preserves_clean_documents(
    spark, tmp_path, plain_ids, monkeypatch
):
    toxic = [int(doc_id % 4 == 0) for doc_id in range(60)]
    texts = {
        doc_id: random_text(100, doc_id) + ". Snarfle!" * toxic[doc_id]
        for doc_id in range(60)
    } | INJECTED_DOCUMENTS
    table = make_text_table([*texts.values(), texts[3], "no id"], [*texts, 3, None])
    table = table.append_column(
        "n_chars", pc.utf8_length(table["text"]).cast(pa.int64())
    )
    for name in ("predicted", "others", "n_words"):
        table = table.append_column(name, pa.array([name] * len(table)))
    labels = pa.table({"doc_id": range(60), "toxic": toxic})
    corpus_dir = write_corpus(
        tmp_path,
        documents=table,
        labels=labels,
        benchmark=make_text_table([QUESTION], key="item_id"),
    )

    stage_inputs = []

    def spy_on(stage):
        def wrapper(session, docs_df, tables):
            stage_inputs.append((docs_df.dtypes, docs_df.collect()))
            return stage(session, docs_df, tables)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = collect_by_key(corpus_pipeline.run(spark, corpus_dir), "doc_id")

    ids_by_stage = [{row.doc_id for row in rows} for _, rows in stage_inputs]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{*range(0, 60, 4), 100, None}, {101, 102}, {105}, {106}]
    assert all(dtypes == stage_inputs[0][0] for dtypes, _ in stage_inputs)
    expected = {doc_id: texts[doc_id] for doc_id in ids_by_stage[-1]} | {
        103: f"{random_text(50, 103)} ",
        104: random_text(50, 104),
    }
    assert sorted(stage_inputs[-1][1]) == [
        (
            doc_id,
            text,
            None if text is None else len(text),
            "predicted",
            "others",
            "n_words",
        )
        for doc_id, text in sorted(expected.items())
    ]
    assert {
        doc_id: np.frombuffer(row.ids, "<u4").tolist() for doc_id, row in pieces.items()
    } == {doc_id: [*plain_ids(text), 0] for doc_id, text in expected.items()}


def test_empty_tables(spark, tmp_path):
    labels = pa.table(
        {"doc_id": pa.array([], pa.int64()), "toxic": pa.array([], pa.int32())}
    )
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_text_table([]),
        labels=labels,
        benchmark=make_text_table([], key="item_id"),
    )
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
