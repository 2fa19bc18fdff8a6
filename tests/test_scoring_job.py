"""Tests for scoring runs, the rejection ledger and the portfolio export."""

from __future__ import annotations

import json
import math
from dataclasses import astuple
from datetime import timedelta
from decimal import Decimal

import pytest
from lendscope.jobs.export import export_portfolio
from lendscope.model.bundle import score_frame
from lendscope.operators.ledger import build_rejection_records
from lendscope.operators.portfolio import EXPORT_COLUMNS
from lendscope.plans import book, reporting, scoring
from lendscope.plans.inputs import bundles, create_scorer, create_seeded_workspace
from lendscope.schemas import EXTRACTS, LEDGER, MODEL_DATASET, SCORES
from lendscope.sources.folder import TableFolder
from tests.books import (
    EARLIER,
    NOW,
    customer,
    make_df,
    ledger_entry,
    line,
    make_loan,
    make_model_tables,
    make_repayment,
    score,
    write_tables,
)
from tests.support import collect_by_key, read_csv_rows, stop_at

# Synthetic name with characters that commonly break text formats such as CSV and JSON.
SPECIAL_CHARS_NAME = (
    ' "Zo\N{LATIN SMALL LETTER E WITH DIAERESIS}", \\ \r\n\N{HOUSE BUILDING}\r'
)
LATER = NOW + timedelta(seconds=10)


@pytest.mark.parametrize(
    "steps",
    [["append_scores"], ["report_rejects"], ["update_ledger", "update_ledger"]],
    ids=str,
)
def test_scoring_recovers_from_interruption_at_any_write(spark, tmp_path, steps):
    data_dir = write_tables(
        tmp_path / "book",
        customers=[customer(1), customer(2, state=" ")],
        loan=[make_loan(1, 1), make_loan(2, 1), make_loan(3, 2), make_loan(4, 2)],
        model_score=[score(1, 1)],
        model_score_rejections=[
            ledger_entry(1),
            ledger_entry(2),
            ledger_entry(3, created_at=None),
            ledger_entry(9),
        ],
        **make_model_tables(),
    )

    def run_scoring():
        workspace = create_seeded_workspace(
            spark, data_dir, str(tmp_path / "workspace")
        )
        create_scorer(workspace, data_dir).run(NOW)
        return workspace.store

    for step in steps:
        with stop_at(f"lendscope.jobs.scoring.Scorer.{step}"):
            run_scoring()
    store = run_scoring()
    assert {
        key: row.prediction_date
        for key, row in collect_by_key(store.read(SCORES)).items()
    } == {1: EARLIER, 2: NOW}
    assert {
        key: (row.rejection_reasons, row.created_at)
        for key, row in collect_by_key(store.read(LEDGER)).items()
    } == {
        3: ("state is required", None),
        4: ("state is required", NOW),
        9: ("an earlier reason", EARLIER),
    }


def test_stale_ledger_entry_is_cleared_when_no_loans_are_pending(spark, tmp_path):
    tables = {"model_score": [score(1, 1)], "model_score_rejections": [ledger_entry(1)]}
    data_dir = write_tables(
        tmp_path, customers=[customer(1)], loan=[make_loan(1, 1)], **tables
    )
    workspace = create_seeded_workspace(spark, data_dir, None)
    assert create_scorer(workspace, data_dir).run(NOW).cleared_rejections is None
    assert workspace.store.read(LEDGER).isEmpty()


def test_snapshot_payload_round_trips_row(spark, tmp_path):
    borrower = customer(1, first_name=SPECIAL_CHARS_NAME, annual_income=None)
    data_dir = write_tables(tmp_path, customers=[borrower], loan=[make_loan(1, 1)])
    snapshot = json.loads(
        scoring.rejection_records(spark, data_dir).first().snapshot_payload
    )
    assert len(snapshot) == 28
    assert snapshot["full_name"] == f"{SPECIAL_CHARS_NAME} Example"
    assert (
        snapshot["annual_income"],
        snapshot["age_years"],
        snapshot["date_of_birth"],
    ) == (None, 40, "1985-01-01")


def test_snapshot_change_detection(spark, tmp_path):
    current_values = {"annual_income": math.nan, "city": " A"}
    current_values |= {
        "intrest_rate": 10,
        "loan_amount": 2.5e5,
        "loan_terms_month": 36.0,
    }
    # The corrupt snapshots are synthetic.
    cases = {
        1: (json.dumps(current_values), "unchanged", None),
        2: (json.dumps(current_values | {"state": math.nan}), "unchanged", None),
        3: (
            json.dumps(current_values | {"state": "NaN", "annual_income": 0}),
            "changed",
            "annual_income,state",
        ),
        4: (
            json.dumps(current_values | {"state": "", "city": "a"}),
            "changed",
            "city,state",
        ),
        5: (json.dumps(current_values)[:-1], "unreadable", None),
        6: (None, "unreadable", None),
        7: (None, "gone", None),
    }
    data_dir = write_tables(
        tmp_path,
        customers=[
            customer(1, annual_income=None, state=None, city="A\N{NO-BREAK SPACE}")
        ],
        loan=[make_loan(key, 1 if key < 7 else 99) for key in cases],
        model_score_rejections=[
            ledger_entry(key, snapshot_payload=case[0]) for key, case in cases.items()
        ],
    )
    actual = collect_by_key(scoring.ledger_snapshot_changes(spark, data_dir))
    assert {key: tuple(row)[1:] for key, row in actual.items()} == {
        key: case[1:] for key, case in cases.items()
    }


def test_score_frame_handles_extreme_values_and_null_or_blank_categories(
    spark, tmp_path
):
    categories = [
        ("colletral_type", None, 1.0),
        ("colletral_type", "", 2.0),
        ("city", None, 5.0),
        ("city", None, 5.0),
    ]
    weights = {
        "avg_days_late": 9.0,
        "total_sheduled_payments": -2.0,
        "intrest_rate": -1.0,
    }
    bundle = bundles(
        spark,
        write_tables(
            tmp_path, **make_model_tables(1, weights, categories, intercept=10.0)
        ),
    ).current()
    cases = [
        ({}, "0.5000", "Very High"),
        ({"colletral_type": None}, "0.7311", "Very High"),
        ({"colletral_type": " "}, "0.8808", "Very High"),
        (
            {"avg_days_late": "1.7e308", "total_sheduled_payments": "1.7e308"},
            "1.0000",
            "Very High",
        ),
        (
            {"avg_days_late": "3e307", "total_sheduled_payments": "1.7e308"},
            "0.0000",
            "Low",
        ),
        ({"intrest_rate": str(10 + math.log(1 / 0.09996 - 1))}, "0.1000", "Low"),
    ]
    input_rows = [
        line(index, **overrides) for index, (overrides, _, _) in enumerate(cases)
    ]
    result = score_frame(
        make_df(spark, EXTRACTS, [*input_rows, line(99, city=None)]), bundle, NOW
    )
    rows = collect_by_key(result.rows)
    assert [
        (str(rows[index].prob_default), rows[index].risk_band) for index in range(6)
    ] == [c[1:] for c in cases]
    assert (rows[99].prob_default, rows[99].risk_band, rows[99].model_version) == (
        None,
        None,
        None,
    )
    assert astuple(result.summary()) == (7, 6, 1, {"city is required": 1})
    assert (result.scored.count(), result.rejected.count()) == (6, 1)


def test_contribution_ties_are_broken_by_feature_name(spark, tmp_path):
    tables = make_model_tables(
        weights={"intrest_rate": 0.05, "age_years": -1.0, "annual_income": -0.0},
        categories=[],
    )
    data_dir = write_tables(
        tmp_path, customers=[customer(1)], loan=[make_loan(1, 1)], **tables
    )
    actual = [
        tuple(row)[1:]
        for row in reporting.leading_score_factors(spark, data_dir).collect()
    ]
    assert actual == [
        (1, "intrest_rate", 0.5),
        (2, "annual_income", 0.0),
        (3, "avg_days_late", 0.0),
    ]


def test_csv_export_round_trips(spark, tmp_path, workspace):
    source = TableFolder(spark, write_tables(tmp_path / "book"))
    assert export_portfolio(source, source, workspace.export).row_count == 0
    write_tables(
        source.folder,
        customers=[
            customer(1, first_name=SPECIAL_CHARS_NAME, city=" padded ", state=None)
        ],
        loan=[
            make_loan(1, 1, loan_amount=Decimal(25_000_000), colletral_type="back\\"),
            make_loan(2, 1),
            make_loan(3, 99),
        ],
        model_score=[score(1, 77, prob_default=Decimal(0)), score(3, 1), score(4, 1)],
    )
    export = export_portfolio(source, source, workspace.export)
    (row,) = read_csv_rows(export.folder)
    assert (export.row_count, tuple(row)) == (1, EXPORT_COLUMNS)
    assert list(row.values()) == [
        *(
            "1",
            "1",
            f"{SPECIAL_CHARS_NAME} Example",
            "Female",
            "Married",
            "Employed",
            "99999.00",
            " padded ",
            "",
        ),
        *(
            "25000000.00",
            "10.00",
            "36",
            "Home",
            "back\\",
            "0.0000",
            "High",
            "2024-12-01 00:00:00",
            "retired",
        ),
    ]
