"""Tests for the model dataset, table row counts and constraint audit."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from lendscope.domain import REPAYMENT_FEATURES
from lendscope.errors import MissingColumnsError, UnreadableTableError
from lendscope.plans import book
from lendscope.schemas import BOOK_TABLES, CUSTOMERS
from lendscope.sources.folder import TableFolder
from lendscope.sources.reports import CSV_WRITE_OPTIONS
from tests.books import (
    EARLIER,
    make_arrow_table,
    customer,
    append_table_files,
    ledger_entry,
    make_loan,
    make_repayment,
    score,
    write_tables,
)
from tests.support import assert_same_rows, collect_by_key, run_named_sql


def test_repayment_features(spark, tmp_path):
    cases = {
        1: ([], (0.0, 0, 0, 0)),
        2: ([(0, "Paid"), (30, "Partial"), (31, "Missed")], (20.3333, 1, 1, 3)),
        3: ([(None, "Missed"), (10, "Paid")], (10.0, 0, 1, 2)),
        4: ([(None, None)], (0.0, 0, 0, 1)),
        5: ([(-3, "missed")] + [(0, "Paid")] * 159, (-0.0188, 0, 0, 160)),
        6: ([(2**31 - 1, "Paid")] * 2, (2**31 - 1, 2, 0, 2)),
    }
    repayments = [
        (loan_id, *entry)
        for loan_id, (history, _) in cases.items()
        for entry in history
    ]
    data_dir = write_tables(
        tmp_path,
        customers=[customer(1)],
        loan=[make_loan(loan_id, 1) for loan_id in cases],
        repayments=[
            make_repayment(index, *entry)
            for index, entry in enumerate([*repayments, (99, 5, "Paid")])
        ],
    )
    rows = collect_by_key(book.model_dataset(spark, data_dir))
    features = {
        loan_id: tuple(row[name] for name in REPAYMENT_FEATURES)
        for loan_id, row in rows.items()
    }
    assert features == {loan_id: expected for loan_id, (_, expected) in cases.items()}


def test_dataset_view_has_borrower_name_and_default_label(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customers=[customer(1), customer(2, last_name=None)],
        loan=[
            make_loan(1, 1, loan_status="Default"),
            make_loan(2, 2, loan_status=None),
            make_loan(3, None),
            make_loan(4, 99),
        ],
    )
    book.model_dataset(spark, data_dir, name="loans_to_model")
    rows = collect_by_key(spark.table("loans_to_model"))
    actual = {
        loan_id: (row.full_name, row.default_flag) for loan_id, row in rows.items()
    }
    assert actual == {1: ("Ada Example", 1), 2: (None, 0)}
    assert tuple(book.table_census(spark, data_dir).first()) == (2, 4, 0, 2)


def test_repayment_history_is_split_at_scoring_time(spark, tmp_path):
    after_scoring = EARLIER + timedelta(microseconds=1)
    data_dir = write_tables(
        tmp_path,
        model_score=[score(1, 1), score(2, 1), score(3, 1, prediction_date=None)],
        repayments=[
            make_repayment(1, 1, 4, created_at=EARLIER),
            make_repayment(2, 1, 40, "Missed", created_at=after_scoring),
            make_repayment(3, 1, 90, "Missed", created_at=None),
        ],
    )
    rows = sorted(map(tuple, book.history_at_scoring_time(spark, data_dir).collect()))
    assert rows == [(1, 4.0, 0, 0, 1, 1, 1, 1), (2, 0.0, 0, 0, 0, 0, 0, 0)]


def test_empty_tables_return_zero_counts_and_empty_inspection(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert tuple(book.table_census(spark, data_dir).first()) == (0, 0, 0, 0)
    assert book.inspect_training_dataset(spark, data_dir).isEmpty()


def test_row_counts_raise_on_missing_table_or_columns(spark, tmp_path):
    append_table_files(tmp_path, loan=[], repayments=[])
    with pytest.raises(UnreadableTableError, match="customers"):
        book.table_census(spark, str(tmp_path))
    pq.write_table(
        make_arrow_table(CUSTOMERS, [customer(1)]).drop_columns(["state", "city"]),
        tmp_path / "customers.parquet",
    )
    with pytest.raises(MissingColumnsError, match="customers: city, state$"):
        book.table_census(spark, str(tmp_path))


@pytest.mark.parametrize("scale", ["spark", "large_scale"])
def test_constraint_audit_detects_all_violation_types(spark, tmp_path, request, scale):
    request.getfixturevalue(scale)
    data_dir = write_tables(
        tmp_path,
        customers=[
            customer(1),
            customer(1),
            customer(None),
            customer(None),
            customer(2, gender="", city="x" * 101),
        ],
        loan=[
            make_loan(1, 1),
            make_loan(2, None),
            make_loan(3, 7),
            make_loan(4, 7, loan_name="\N{HOUSE BUILDING}" * 100),
        ],
        repayments=[
            make_repayment(1, 9, due_date=None),
            make_repayment(2, 1, status=" Paid"),
        ],
        model_score=[score(8, 7)],
        model_score_rejections=[ledger_entry(5, rejection_stage="x" * 51)],
    )
    audit = book.constraint_audit(spark, data_dir).toArrow()
    assert_same_rows(audit, run_named_sql("constraint_audit", data_dir))
    assert {tuple(row.values()) for row in audit.to_pylist() if row["violations"]} == {
        ("customers", "customer_id", "unique", 2),
        ("customers", "customer_id", "not_null", 2),
        ("customers", "gender", "allowed_values", 1),
        ("customers", "city", "max_length", 1),
        ("loan", "customer_id", "foreign_key", 2),
        ("repayments", "loan_id", "foreign_key", 1),
        ("repayments", "due_date", "not_null", 1),
        ("repayments", "status", "allowed_values", 1),
        ("model_score", "loan_id", "foreign_key", 1),
        ("model_score", "customer_id", "foreign_key", 1),
        ("model_score_rejections", "rejection_stage", "max_length", 1),
    }


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_tables_round_trip_through_csv_and_orc(spark, tmp_path, file_format):
    tables = {
        "customers": [customer(1, first_name=' "A",\nb ')],
        "loan": [make_loan(1, 1)],
        "repayments": [make_repayment(1, 1)],
    }
    original = TableFolder(spark, write_tables(tmp_path, **tables))
    converted = TableFolder(spark, tmp_path, file_format)
    for spec in BOOK_TABLES:
        original.read(spec).write.save(
            converted.path(spec), file_format, **CSV_WRITE_OPTIONS
        )
    converted.verify(*BOOK_TABLES)
    assert all(
        converted.read(spec).collect() == original.read(spec).collect()
        for spec in BOOK_TABLES
    )
