"""Tests for reports and metrics on small datasets with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal as D

import pytest

from lendscope.plans import evaluation, extracts, reporting, scoring, training
from tests.books import (
    EARLIER,
    NOW,
    customer,
    ledger_entry,
    line,
    make_loan,
    make_model_tables,
    predictions,
    score,
    write_tables,
)

BORROWER_FEATURES = ("gender", "marital_status", "employment_status", "city", "state")


@pytest.fixture
def rows_of(spark, tmp_path):
    """Return a function that runs a query on the given tables and maps each row's first ``num_keys`` values to the rest."""

    def run_query(query, num_keys, **tables):
        rows = [
            tuple(row)
            for row in query(spark, write_tables(tmp_path, **tables)).collect()
        ]
        rows_by_key = {
            row[:num_keys] if num_keys > 1 else row[0]: pytest.approx(row[num_keys:])
            for row in rows
        }
        assert len(rows_by_key) == len(rows)
        return rows_by_key

    return run_query


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def concat_tables(*table_sets):
    return {
        name: [row for tables in table_sets for row in tables[name]]
        for name in table_sets[0]
    }


def test_band_migration(rows_of):
    # The current model scores an interest rate of 10 as 0.44 (High) and a rate of 20 as 0.56 (Very High).
    loans = [
        make_loan(1, 1),
        make_loan(2, 1, intrest_rate=D(20)),
        make_loan(3, 1, loan_amount=D(-5)),
        make_loan(4, 1, loan_amount=D(7)),
    ]
    loans += [make_loan(5, 1, loan_amount=None), make_loan(6, 9), make_loan(7, 1)]
    scores = [
        *(score(loan_id, 1) for loan_id in (1, 2, 3, 4, 6, 8)),
        score(5, 1, risk_band=None),
    ]
    tables = {
        "customers": [customer(1)],
        "loan": loans,
        "model_score": scores,
        **make_model_tables(),
    }
    assert rows_of(reporting.band_migration, 2, **tables) == {
        ("High", "High"): (2, 0.5, D(250_007)),
        ("High", "Very High"): (1, 0.25, D(250_000)),
        ("High", "Rejected"): (1, 0.25, D(-5)),
        (None, "Rejected"): (1, 1.0, D(0)),
    }


def test_compare_stored_bundles(rows_of):
    loans = [
        make_loan(1, 1),
        make_loan(2, 1),
        make_loan(3, 1, loan_status="Default"),
        make_loan(4, 1, intrest_rate=D(20)),
    ]
    model_tables = concat_tables(
        make_model_tables(1, model_version=None, low_max=0.9),
        make_model_tables(2, low_max=0.5, medium_max=0.2, high_max=0.6),
        make_model_tables(3) | {"model_terms": []},
    )
    empty_stats = (0, 0, 0.0, None)
    three_loan_stats = (3, 1, 0.3333, sigmoid(-0.25))
    one_loan_stats = (1, 0, 0.0, sigmoid(0.25))
    tables = {
        "customers": [customer(1)],
        "loan": [*loans, make_loan(5, 1, loan_type="")],
        **model_tables,
    }
    assert rows_of(reporting.compare_stored_bundles, 3, **tables) == {
        (1, "v2_logreg_guarded", "Low"): empty_stats,
        (1, "v2_logreg_guarded", "Medium"): empty_stats,
        (1, "v2_logreg_guarded", "High"): three_loan_stats,
        (1, "v2_logreg_guarded", "Very High"): one_loan_stats,
        (2, "first", "Low"): three_loan_stats,
        (2, "first", "Medium"): empty_stats,
        (2, "first", "High"): one_loan_stats,
        (2, "first", "Very High"): empty_stats,
    }


def test_portfolio_by_band(rows_of):
    customers = [
        customer(customer_id, state=state)
        for customer_id, state in enumerate(["B", " B\t", "b", " ", None])
    ]
    amounts = [
        (0, D(100)),
        (0, D("-0.01")),
        (1, D(10)),
        (2, None),
        (3, D(1)),
        (4, D(2)),
    ]
    loans = [
        make_loan(loan_id, customer_id, loan_amount=amount, loan_status="Close")
        for loan_id, (customer_id, amount) in enumerate(amounts)
    ]
    scores = [
        *(score(loan_id, 9) for loan_id in (0, 1, 3, 4)),
        score(2, 9, prob_default=None),
        score(5, 9, risk_band=None),
    ]
    assert rows_of(
        reporting.portfolio_by_band,
        3,
        customers=customers,
        loan=loans,
        model_score=scores,
    ) == {
        ("B", "Home", "High"): (3, 2, D("109.99"), D("29.997")),
        ("b", "Home", "High"): (1, 1, D(0), D(0)),
        ("", "Home", "High"): (1, 1, D(1), D("0.3")),
        (None, "Home", None): (1, 1, D(2), D("0.6")),
    }


def test_riskiest_loans_by_state(rows_of):
    customers = [
        customer(customer_id, state=state)
        for customer_id, state in enumerate(["B", " B", "b", "", None])
    ]
    loans = [
        make_loan(1, 0, loan_amount=None),
        make_loan(2, 1, loan_amount=D(5)),
        *(make_loan(loan_id, 0) for loan_id in range(3, 13)),
    ]
    loans += [
        make_loan(13, 0, loan_status="Close"),
        make_loan(14, 2),
        make_loan(15, 2),
        make_loan(16, 3),
        make_loan(17, 4),
        make_loan(18, 9),
    ]
    probs = dict.fromkeys([1, 2, 11, 12, 13], D("0.9")) | {15: None}
    scores = [
        score(loan_id, 0, prob_default=probs.get(loan_id, D("0.1")))
        for loan_id in range(1, 19)
    ]
    actual = rows_of(
        reporting.riskiest_loans_by_state,
        3,
        customers=customers,
        loan=loans,
        model_score=scores,
    )
    expected_state_b = [
        ("B", *ranked_loan)
        for ranked_loan in enumerate([11, 12, 2, 1, 3, 4, 5, 6, 7, 8], 1)
    ]
    assert sorted(actual) == [*expected_state_b, ("b", 1, 14)]
    assert actual["B", 3, 2] == (1, D(5), D("0.9"), "High")


def test_unseen_categories(rows_of):
    known_categories = [(name, customer(1)[name], 0.0) for name in BORROWER_FEATURES]
    known_categories += [("loan_type", "Home", 0.0), ("colletral_type", None, 0.0)]
    previous_model_tables = make_model_tables(2, categories=[("city", "a", 0.0)])
    model_tables = concat_tables(
        make_model_tables(1, categories=known_categories, trained_at=NOW),
        previous_model_tables,
    )
    loans = [
        make_loan(1, 1, colletral_type=None),
        make_loan(2, 1, colletral_type=" "),
        make_loan(3, 2),
        make_loan(4, 2),
    ]
    loans += [make_loan(5, 2, loan_type="X")]
    tables = {
        "customers": [customer(1, city=" A "), customer(2, city="a")],
        "loan": loans,
    }
    assert rows_of(reporting.unseen_categories, 2, **tables, **model_tables) == {
        ("city", "a"): (2, 0.5),
        ("colletral_type", "House"): (2, 0.5),
        ("colletral_type", ""): (1, 0.25),
    }


def test_feature_drift(rows_of):
    model_tables = make_model_tables()
    model_tables["model_terms"][1] |= {"center": 10.0, "spread": 2.0}
    disbursements = [
        (date(2023, 1, 1), "16"),
        (date(2023, 3, 31), "16.02"),
        (date(2023, 4, 1), "3"),
        (None, "50"),
    ]
    loans = [
        make_loan(loan_id, 1, disdursment_date=day, intrest_rate=D(rate))
        for loan_id, (day, rate) in enumerate(disbursements)
    ]
    actual = rows_of(
        reporting.feature_drift, 2, customers=[customer(1)], loan=loans, **model_tables
    )
    assert len(actual) == 24
    assert actual[date(2023, 1, 1), "intrest_rate"] == (2, 16.01, 3.005, 1)
    assert actual[date(2023, 4, 1), "intrest_rate"] == (1, 3, -3.5, 1)


def test_stored_score_backtest(rows_of):
    loans = [
        make_loan(loan_id, None, loan_status=status)
        for loan_id, status in enumerate(["Default", "default", None, "Default"])
    ]
    scores = [
        score(0, 1, prob_default=D("0.9")),
        score(1, 1),
        score(2, 1, prob_default=None),
        score(9, 1),
    ]
    scores += [score(3, 1, prob_default=None, risk_band=None, model_version=None)]
    assert rows_of(
        reporting.stored_score_backtest, 2, loan=loans, model_score=scores
    ) == {
        ("retired", "High"): (3, 1, 1 / 3, 0.6, 0.05, 0.35),
        (None, None): (1, 1, 1.0, None, None, None),
    }


def test_scoring_coverage(rows_of):
    orphan_loans = [
        make_loan(2, None, loan_amount=D(-3)),
        make_loan(3, 9, loan_amount=D(1)),
    ]
    tables = {
        "customers": [customer(1)],
        "loan": [make_loan(1, 1), *orphan_loans, make_loan(4, 1, loan_amount=None)],
        "model_score": [score(1, 1, prob_default=None), score(7, 1)],
        "model_score_rejections": map(ledger_entry, (1, 8, 9)),
    }
    assert rows_of(scoring.scoring_coverage, 4, **tables) == {
        (True, True, True, True): (1, D(250_000), 1),
        (True, False, False, False): (2, D(-2), 2),
        (True, True, False, False): (1, D(0), 4),
        (False, False, True, False): (1, D(0), 7),
        (False, False, False, True): (2, D(0), 8),
    }


def test_ledger_reason_breakdown(rows_of):
    rejections = [
        ("b;  b ; a;b", NOW),
        ("b; ; \N{NO-BREAK SPACE}", EARLIER),
        ("B; b", None),
        ("", EARLIER),
    ]
    entries = [
        ledger_entry(loan_id, rejection_reasons=reasons, created_at=created_at)
        for loan_id, (reasons, created_at) in enumerate(rejections)
    ]
    assert rows_of(
        scoring.ledger_reason_breakdown, 5, model_score_rejections=entries
    ).keys() == {
        ("B", 1, 1, 1, None),
        ("a;b", 2, 1, 1, NOW),
        ("b", 3, 4, 3, EARLIER),
    }


def test_segment_decision_metrics(rows_of):
    tables = {
        "customers": [customer(1), customer(2, gender=None), customer(3, gender="")],
        "loan": [
            make_loan(loan_id, customer_id)
            for loan_id, customer_id in enumerate([1, 1, 1, 2, 3, 9])
        ],
        "holdout_predictions": predictions(
            "m", [1, 1, 0, 0, 1, 1, 1], [0.5, 0.49, 0.1, 0.7, 0.2, 0.9, 0.9]
        ),
    }
    overall_metrics = (1, 1, 1, 2, 0.4, 1 / 3, 0.5)
    assert rows_of(evaluation.segment_decision_metrics, 3, **tables) == {
        ("m", "gender", "Female"): (1, 0, 1, 1, 1 / 3, 0.5, 0),
        ("m", "gender", None): (0, 1, 0, 0, 1, 0, 1),
        ("m", "gender", ""): (0, 0, 0, 1, 0, 0, 0),
        ("m", "marital_status", "Married"): overall_metrics,
        ("m", "employment_status", "Employed"): overall_metrics,
        ("m", "loan_type", "Home"): overall_metrics,
    }


def test_decision_metrics(rows_of):
    holdout_rows = predictions(
        "mixed", [1, 1, 1, 0, 0, 0, 0], [0.5, 0.9, 0.49999, 0.5, 0.6, 0.1, 0]
    )
    holdout_rows += predictions("sound", [0, 0], [0.1, 0.2]) + predictions(
        "half", [1] * 32, [1] + [0] * 31
    )
    assert rows_of(
        evaluation.decision_metrics, 1, holdout_predictions=holdout_rows
    ) == {
        "mixed": (2, 2, 2, 1, 0.5833, 0.5714, 0.5, 0.6667),
        "sound": (0, 0, 2, 0, 1, 0, 0, 0),
        "half": (1, 0, 0, 31, 0.0313, 0.0606, 1, 0.0313),
    }


def test_classification_report(rows_of):
    # For model version "m", the best threshold classifies 0.2 and 0.3 as defaults: two true positives and one false positive.
    holdout_rows = predictions(
        "m", [1, 1, 0, 0, 0], [0.3, 0.2, 0.2, 0.1, 0.1]
    ) + predictions("sound", [0, 0], [0.1, 0.2])
    assert rows_of(
        evaluation.classification_report, 2, holdout_predictions=holdout_rows
    ) == {
        ("m", "0"): (1, 2 / 3, 0.8, 3),
        ("m", "1"): (2 / 3, 1, 0.8, 2),
        ("m", "accuracy"): (None, None, 0.8, 5),
        ("m", "macro avg"): (5 / 6, 5 / 6, 0.8, 5),
        ("m", "weighted avg"): (13 / 15, 0.8, 0.8, 5),
        ("sound", "0"): (1, 1, 1, 2),
        ("sound", "1"): (0, 0, 0, 0),
        ("sound", "accuracy"): (None, None, 1, 2),
        ("sound", "macro avg"): (0.5, 0.5, 0.5, 2),
        ("sound", "weighted avg"): (1, 1, 1, 2),
    }


def test_band_candidates(rows_of):
    # The eight quantiles lie at positions 0.6, 1, 1.4, ..., 3.4: 0.006, 0.01, 0.086, 0.162, 0.2, 0.2, 0.2 and 0.4.
    holdout_rows = predictions(
        "m", [0, 1, 0, 1, 1], [0, 0.01, 0.2, 0.2, 0.7]
    ) + predictions("sure", [1, 1], [0.99, 1])
    assert rows_of(evaluation.band_candidates, 2, holdout_predictions=holdout_rows) == {
        ("m", 1): (0.086, 2, 1),
        ("m", 2): (0.162, 2, 1),
        ("m", 3): (0.2, 2, 1),
        ("m", 4): (0.4, 4, 2),
    }


def test_category_vocabulary(rows_of):
    collateral_types = [
        None,
        "",
        " None",
        "None",
        "null",
        "\N{HOUSE BUILDING}",
        "\N{FULLWIDTH TILDE}",
    ]
    loans = [
        make_loan(
            loan_id, 1, colletral_type=category, loan_status="Default" * (loan_id == 2)
        )
        for loan_id, category in enumerate(collateral_types)
    ]
    borrower_categories = [
        (name, customer(1)[name], 7, 1) for name in BORROWER_FEATURES
    ]
    collateral_categories = [
        ("", 1, 0),
        ("None", 2, 1),
        ("null", 1, 0),
        (collateral_types[6], 1, 0),
        (collateral_types[5], 1, 0),
        (None, 1, 0),
    ]
    expected = [
        *borrower_categories,
        ("loan_type", "Home", 7, 1),
        *(("colletral_type", *entry) for entry in collateral_categories),
    ]
    tables = {
        "customers": [customer(1)],
        "loan": [*loans, make_loan(9, 1, loan_type="X")],
    }
    assert rows_of(training.category_vocabulary, 1, **tables) == dict(
        enumerate(expected, 12)
    )


def test_encode_supplied_rows(spark, tmp_path):
    loans = [
        make_loan(1, 1, intrest_rate=D(8)),
        make_loan(2, 1, intrest_rate=D(12), colletral_type=None),
    ]
    extract_rows = [
        line(1, intrest_rate="16", default_flag=7),
        line(2, city="a", colletral_type=None),
        line(3, state=""),
    ]
    data_dir = write_tables(
        tmp_path, customers=[customer(1)], loan=loans, dataset_extracts=extract_rows
    )
    assert sorted(extracts.encode_supplied_rows(spark, data_dir).collect()) == [
        (1, 20, [0, 3, 0, 0, 2, 1, 1, 9, 0, 0, 0.1, 1], [12, 13, 14, 15, 16, 17, 18]),
        (2, 20, [0, 0, 0, 0, 2, 1, 1, 9, 0, 0, 0.1, -1], [12, 13, 14, 16, 17, 19]),
    ]


def test_supplied_rejection_breakdown(rows_of):
    extract_rows = [
        line(1, default_flag=None),
        line(2, city=""),
        line(3, loan_id=2),
        line(4, city=None, state=" "),
    ]
    assert rows_of(
        extracts.supplied_rejection_breakdown, 1, dataset_extracts=extract_rows
    ) == {
        "city is required": (2, 4, 1, 3),
        "duplicate loan_id in dataset": (2, 4, 1, 3),
        "state is required": (1, 4, 1, 3),
    }
