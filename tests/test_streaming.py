"""Tests for the streaming jobs across multiple micro-batches, failures, replays and restarts."""

from __future__ import annotations

import time
from datetime import date

import pytest
from lendscope.plans.inputs import bundles
from lendscope.schemas import EXTRACTS, REPAYMENTS, SCORES
from lendscope.sources.folder import TableFolder
from lendscope.sources.store import StoredTable
from lendscope.streaming.extracts import (
    REASON_COUNTS,
    EXTRACT_QUARANTINE,
    SEEN_IDS,
    start_extract_validation,
)
from lendscope.streaming.repayments import LOAN_FIGURES, start_repayment_rollup
from lendscope.streaming.runner import TriggerConfig, run_with_restarts
from tests.books import (
    NOW,
    customer,
    append_table_files,
    line,
    make_loan,
    message,
    make_model_tables,
    make_repayment,
    write_tables,
)
from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    collect_by_key,
    run_named_sql,
)

DRAIN = TriggerConfig.drain_at(NOW)


@pytest.fixture
def inbox(spark, tmp_path):
    return TableFolder(spark, tmp_path / "inbox")


def fail_once_after(monkeypatch, method_name: str, spec) -> None:
    """Patch a write method to raise once after a successful write to the given table, forcing a batch replay."""
    original_method = getattr(StoredTable, method_name)
    failures = [SimulatedFailure()]

    def write_then_fail(table, *args, **kwargs):
        original_method(table, *args, **kwargs)
        if table.spec.name == spec.name and failures:
            raise failures.pop()

    monkeypatch.setattr(StoredTable, method_name, write_then_fail)


def get_model_versions_by_loan(workspace):
    return {
        loan_id: row.model_version
        for loan_id, row in collect_by_key(workspace.store.read(SCORES)).items()
    }


def test_repayment_rollup_counts_each_instalment_exactly_once(
    inbox, workspace, monkeypatch
):
    def start_query():
        return start_repayment_rollup(
            inbox.stream(REPAYMENTS, max_files_per_batch=1), workspace, DRAIN
        )

    append_table_files(
        inbox.folder,
        repayments=[
            make_repayment(1, 1, 31, "Missed"),
            make_repayment(2, 1, 0),
            make_repayment(3, 2, None, None),
        ],
    )
    start_query().awaitTermination()
    append_table_files(
        inbox.folder, repayments=[make_repayment(4, 1, 0), make_repayment(5, 3, -2)]
    )
    append_table_files(
        inbox.folder, repayments=[make_repayment(6, 1, None), make_repayment(7, 3, -3)]
    )
    fail_once_after(monkeypatch, "merge", LOAN_FIGURES)
    run_with_restarts(start_query, retry_seconds=0)
    assert_same_rows(
        workspace.store.read(LOAN_FIGURES),
        run_named_sql("stream_repayment_rollup", inbox.folder),
    )


@pytest.mark.parametrize(
    ("scale", "write", "spec"),
    [("spark", "replace", REASON_COUNTS), ("large_scale", "merge", SEEN_IDS)],
)
def test_duplicate_loan_id_in_later_batch_rejects_earlier_rows(
    inbox, workspace, monkeypatch, request, scale, write, spec
):
    request.getfixturevalue(scale)
    batches = [
        [
            line(1, sender="early"),
            line(2, city="", sender=None),
            line(3, loan_id=None),
            line(4),
            line(5, loan_id=4),
        ],
        [
            line(6, loan_id=1),
            line(7, loan_id=2),
            line(8, loan_id=None),
            line(9, loan_id=4),
            line(10),
        ],
        [line(11, loan_id=1), line(12, loan_id=None, loan_amount="48,500")],
    ]
    for index, extract_rows in enumerate(batches):
        append_table_files(inbox.folder, dataset_extracts=extract_rows)
        if index == 1:
            fail_once_after(monkeypatch, write, spec)
        run_with_restarts(
            lambda: start_extract_validation(inbox.stream(EXTRACTS), workspace, DRAIN),
            retry_seconds=0,
        )

    data_dir = write_tables(inbox.folder)
    assert_same_rows(
        workspace.store.read(REASON_COUNTS),
        run_named_sql("stream_extract_validation", data_dir),
    )
    quarantined = collect_by_key(
        workspace.store.read(EXTRACT_QUARANTINE), "extract_row_id"
    )
    expected_rows = run_named_sql("validate_extract_rows", data_dir).to_pylist()
    assert {row_id: row.rejection_reasons for row_id, row in quarantined.items()} == {
        row["extract_row_id"]: row["rejection_reasons"]
        for row in expected_rows
        if not row["is_valid"]
    }
    assert quarantined[12].loan_amount == "48,500"
