"""Tests for feed ingestion. The invalid messages are synthetic."""

from __future__ import annotations

from dataclasses import astuple
from datetime import timedelta
from decimal import Decimal

import pytest

from lendscope.jobs.dataset import MaterializedDataset
from lendscope.jobs.intake import (
    load_feed,
    reprocess_orphans,
    read_ingested_rows,
    run_daily_cycle,
)
from lendscope.operators.dataset import LoanBook, model_dataset
from lendscope.operators.feeds import (
    BORROWER_CHANGES,
    NEW_LOANS,
    NEW_REPAYMENTS,
    QUARANTINE,
)
from lendscope.plans.inputs import bundles, create_seeded_workspace
from lendscope.schemas import (
    BOOK_TABLES,
    CUSTOMERS,
    LOANS,
    MODEL_DATASET,
    REPAYMENTS,
    SCORES,
    SCORING_TABLES,
)
from lendscope.sources.folder import TableFolder
from tests.books import (
    EARLIER,
    NOW,
    customer,
    make_df,
    make_loan,
    make_loan_message,
    message,
    make_model_tables,
    make_repayment,
    write_tables,
)
from tests.support import collect_by_key, stop_at

DUE_DATE_PAYLOAD = {"due_date": "2024-12-01"}


@pytest.fixture
def store(spark, tmp_path):
    tables = {
        "customers": [customer(1)],
        "loan": [make_loan(1, 1), make_loan(2, 1)],
        "repayments": [make_repayment(1, 1, 1)],
    }
    return create_seeded_workspace(
        spark, write_tables(tmp_path / "book", **tables), str(tmp_path / "workspace")
    ).store


def load(store, feed, messages):
    return astuple(
        load_feed(store, feed, make_df(store.spark, feed.messages, messages), NOW)
    )


def get_quarantine_reasons(store):
    return {
        message_id: row.reason
        for message_id, row in collect_by_key(
            store.read(QUARANTINE), "message_id"
        ).items()
    }


@pytest.mark.parametrize("scale", ["spark", "large_scale"])
def test_invalid_loan_messages_are_quarantined_with_first_matching_reason(
    store, request, scale
):
    request.getfixturevalue(scale)
    cases = [
        (message(1, '{"loan_type":"Gold"', loan_id=None, customer_id=99), "malformed"),
        (make_loan_message(2, None, 99, loan_type="gold"), "bad_value"),
        (make_loan_message(3, None, 99), "missing_required"),
        (make_loan_message(4, 1, 99), "unknown_parent"),
        (make_loan_message(5, 1, 1), "duplicate_key"),
        (make_loan_message(6, 10, 1, intrest_rate="9.555"), "bad_value"),
        (make_loan_message(8, 10, 1, loan_name="second"), "duplicate_key"),
        (
            make_loan_message(
                7, 10, 1, loan_name=" first ", loan_amount="-5", note="x" * 5000
            ),
            None,
        ),
        (make_loan_message(9, -11, None, loan_status=None), None),
    ]
    messages = [msg for msg, _ in cases]
    assert load(store, NEW_LOANS, messages * 2) == (2, 7)
    assert load(store, NEW_LOANS, messages) == (0, 7)
    assert get_quarantine_reasons(store) == {
        msg["message_id"]: reason for msg, reason in cases if reason
    }
    loans = collect_by_key(store.read(LOANS))
    assert loans.keys() == {1, 2, 10, -11}
    assert (loans[10].loan_name, loans[10].loan_amount, loans[10].loan_status) == (
        " first ",
        Decimal(-5),
        "Active",
    )
    assert (loans[-11].loan_status, loans[-11].colletral_type) == (None, None)


def test_omitted_fields_use_defaults_and_explicit_nulls_are_preserved(store):
    messages = [
        message(1, DUE_DATE_PAYLOAD, repayment_id=10, loan_id=1),
        message(
            2,
            DUE_DATE_PAYLOAD | dict.fromkeys(["days_late", "status", "created_at"]),
            repayment_id=11,
            loan_id=1,
        ),
        message(3, {}, repayment_id=12, loan_id=1),
        message(4, {"due_date": None}, repayment_id=13, loan_id=1),
        message(5, DUE_DATE_PAYLOAD, repayment_id=14, loan_id=None),
        message(6, DUE_DATE_PAYLOAD, repayment_id=15, loan_id=99),
    ]
    assert load(store, NEW_REPAYMENTS, messages) == (2, 4)
    rows = collect_by_key(store.read(REPAYMENTS), "repayment_id")
    assert [tuple(rows[key])[-3:] for key in (10, 11)] == [
        (0, "Missed", NOW),
        (None, None, None),
    ]
    assert get_quarantine_reasons(store) == {
        **dict.fromkeys([3, 4, 5], "missing_required"),
        6: "unknown_parent",
    }


@pytest.mark.parametrize(
    "batches",
    [[[0, 1, 2, 3, 4, 5]], [[2, 5], [4, 1, 3], [0, 1]]],
    ids=["at_once", "late"],
)
def test_borrower_upsert_keeps_latest_value_per_field_regardless_of_arrival_order(
    store, batches
):
    next_day = EARLIER + timedelta(days=1)
    messages = [
        message(
            9,
            {"city": "oldest", "state": "S", "first_name": "Old"},
            EARLIER,
            customer_id=1,
        ),
        message(
            2,
            {"city": "same time, lower id", "first_name": None},
            next_day,
            customer_id=1,
        ),
        message(3, {"city": " newest "}, next_day, customer_id=1),
        message(4, {"city": "refused", "gender": "unknown"}, NOW, customer_id=1),
        message(5, {"first_name": "New"}, customer_id=2),
        message(6, {"account_created_at": None}, customer_id=3),
    ]
    for batch in batches:
        load(store, BORROWER_CHANGES, [messages[index] for index in batch])
    null_row = dict.fromkeys(CUSTOMERS.columns)
    assert [
        row.asDict() for row in store.read(CUSTOMERS).orderBy("customer_id").collect()
    ] == [
        customer(1, city=" newest ", state="S", first_name=None),
        null_row | {"customer_id": 2, "first_name": "New", "account_created_at": NOW},
        null_row | {"customer_id": 3},
    ]
    assert get_quarantine_reasons(store) == {4: "bad_value"}


def test_materialized_dataset_counts_each_repayment_exactly_once(spark, store):
    dataset = MaterializedDataset(store, "loans_to_model")

    def assert_refresh_matches_full_recompute():
        dataset.refresh()
        assert collect_by_key(dataset.read()) == collect_by_key(
            model_dataset(LoanBook.read(store))
        )

    store.table(REPAYMENTS).append(
        make_df(spark, REPAYMENTS, [make_repayment(2, 1, 0), make_repayment(3, 1, 0)])
    )
    assert_refresh_matches_full_recompute()
    days_late = {4: "31", 5: None}
    messages = [
        message(
            key,
            DUE_DATE_PAYLOAD | {"days_late": days_late[key]},
            repayment_id=key,
            loan_id=1,
        )
        for key in days_late
    ]
    load(store, NEW_REPAYMENTS, messages[:1])
    with stop_at("lendscope.sources.versions.VersionLog.publish"):
        dataset.refresh()
    load(store, NEW_REPAYMENTS, messages)
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr("lendscope.jobs.dataset.model_dataset")
        assert_refresh_matches_full_recompute()
        assert_refresh_matches_full_recompute()
    assert collect_by_key(dataset.read())[1].avg_days_late == 8.0
    store.table(REPAYMENTS).merge(deletes=spark.range(4, 5).toDF("repayment_id"))
    assert_refresh_matches_full_recompute()


def test_incremental_refresh_merges_only_affected_loans(
    spark, tmp_path, workspace, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "book",
        customers=[*map(customer, (1, 2, 3))],
        loan=[
            make_loan(1, 1),
            make_loan(2, 1),
            make_loan(3, 2),
            make_loan(4, 3),
            make_loan(5, 4),
            make_loan(6, 2),
        ],
        repayments=[
            make_repayment(1, 1, 10),
            make_repayment(2, 5, 20),
            make_repayment(3, 7, 40),
        ],
    )
    store = workspace.store.adopt(TableFolder(spark, data_dir), *BOOK_TABLES)
    dataset = MaterializedDataset(store)
    dataset.refresh()
    write_tables(data_dir, repayments=[make_repayment(9, 3, 99)])
    load(
        store,
        BORROWER_CHANGES,
        [message(1, {"city": "C"}, customer_id=1), message(2, {}, customer_id=4)],
    )
    load(store, NEW_LOANS, [make_loan_message(1, 7, 2)])
    load(
        store,
        NEW_REPAYMENTS,
        [
            message(key, DUE_DATE_PAYLOAD, repayment_id=10 + key, loan_id=key)
            for key in (1, 5, 7)
        ],
    )
    store.table(BORROWER_CHANGES.tracked).merge(
        deletes=spark.range(3, 4).toDF("customer_id")
    )
    store.table(NEW_LOANS.tracked).merge(deletes=spark.range(6, 7).toDF("loan_id"))
    monkeypatch.delattr("lendscope.jobs.dataset.model_dataset")
    dataset.refresh()
    assert collect_by_key(dataset.read()) == collect_by_key(
        model_dataset(LoanBook.read(store))
    )
    assert collect_by_key(store.table(MODEL_DATASET).changes_since(1)).keys() == {
        1,
        2,
        4,
        5,
        6,
        7,
    }


def test_reprocess_orphans_recovers_from_failure_and_is_idempotent(store):
    load(
        store,
        NEW_REPAYMENTS,
        [message(1, DUE_DATE_PAYLOAD, repayment_id=50, loan_id=20)],
    )
    orphans = [
        make_loan_message(1, 20, 70),
        make_loan_message(2, 20, 70),
        make_loan_message(3, 21, 70),
        make_loan_message(4, 22, 71),
    ]
    load(store, NEW_LOANS, [*orphans, make_loan_message(5, 21, 1)])
    load(store, BORROWER_CHANGES, [message(1, {}, customer_id=70)])
    for write_method in ("append", "merge"):
        with stop_at(f"lendscope.sources.store.StoredTable.{write_method}"):
            reprocess_orphans(store, NOW)
    for _ in range(2):
        reprocess_orphans(store, NOW)
        assert get_quarantine_reasons(store) == {
            2: "duplicate_key",
            3: "duplicate_key",
            4: "unknown_parent",
        }
        assert sorted(
            read_ingested_rows(store, NEW_LOANS)
            .select("loan_id", "message_id")
            .collect()
        ) == [(20, 1), (21, 5)]
        assert collect_by_key(read_ingested_rows(store, NEW_REPAYMENTS)).keys() == {20}


def test_daily_cycle_loads_parents_first_and_is_idempotent_after_failure(
    spark, tmp_path
):
    payload = {
        name: str(value) for name, value in customer(2).items() if name != "customer_id"
    }
    data_dir = write_tables(
        tmp_path / "book",
        customers=[customer(1, gender=None)],
        loan=[make_loan(1, 1)],
        customer_feed=[message(1, payload, customer_id=2)],
        loan_feed=[make_loan_message(1, 2, 2)],
        repayment_feed=[message(1, DUE_DATE_PAYLOAD, repayment_id=1, loan_id=2)],
        **make_model_tables(),
    )
    workspace = create_seeded_workspace(spark, data_dir, None)

    def run_cycle():
        run_daily_cycle(
            TableFolder(spark, data_dir), workspace, bundles(spark, data_dir), NOW
        )
        return {
            spec: collect_by_key(workspace.store.read(spec), *spec.key)
            for spec in BOOK_TABLES + SCORING_TABLES
        }

    with stop_at("lendscope.jobs.scoring.Scorer.append_scores"):
        run_cycle()
    tables = run_cycle()
    assert [len(rows) for rows in tables.values()] == [2, 2, 1, 1, 1]
    assert tables[SCORES].keys() == {2}
    assert run_cycle() == tables
    assert get_quarantine_reasons(workspace.store) == {}
