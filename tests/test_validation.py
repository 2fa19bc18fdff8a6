"""Tests for derived features and validation rules on extract rows. The invalid values are synthetic."""

from __future__ import annotations

import math
import time
from datetime import timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lendscope.domain import DERIVED_FEATURES
from lendscope.errors import MissingColumnsError
from lendscope.operators.quality import (
    summarize_duplicate_loan_ids,
    summarize_validation_by,
)
from lendscope.operators.validation import (
    SCORING_RULES,
    TRAINING_RULES,
    rejected_rows,
    summarize_validation,
    valid_rows,
    validate,
)
from lendscope.schemas import EXTRACTS
from tests.books import NOW, make_df, line
from tests.support import collect_by_key

DUPLICATE_LOAN_ID_ERROR = "duplicate loan_id in dataset"
AGE_RANGE_ERROR = "age_years must be between 18 and 100"
MISSED_PAYMENTS_ERROR = "num_missed_payments cannot exceed total_sheduled_payments"
LATE_PAYMENTS_ERROR = "num_30_plus_late cannot exceed total_sheduled_payments"


def make_birth_date(days_ago: int) -> str:
    return f"{NOW - timedelta(days=days_ago):%Y-%m-%d}"


VALIDATION_CASES = [
    ({}, []),
    ({"loan_id": None}, ["missing loan_id"]),
    ({"customer_id": None}, ["missing customer_id"]),
    (
        {"date_of_birth": "2020-02-30"},
        ["invalid or missing date_of_birth", AGE_RANGE_ERROR],
    ),
    ({"date_of_birth": make_birth_date(6574)}, [AGE_RANGE_ERROR]),
    ({"date_of_birth": make_birth_date(6575)}, []),
    ({"date_of_birth": make_birth_date(36525)}, []),
    ({"date_of_birth": make_birth_date(36526)}, [AGE_RANGE_ERROR]),
    ({"loan_amount": "abc"}, ["loan_amount must be greater than 0"]),
    ({"loan_amount": "NaN"}, ["loan_amount must be greater than 0"]),
    ({"loan_amount": "inf"}, ["loan_amount must be greater than 0"]),
    ({"annual_income": "0"}, ["annual_income must be greater than 0"]),
    ({"intrest_rate": "60.01"}, ["intrest_rate must be between 0 and 60"]),
    ({"intrest_rate": "60"}, []),
    ({"intrest_rate": "0"}, []),
    ({"loan_terms_month": "481"}, ["loan_terms_month must be between 1 and 480"]),
    ({"loan_terms_month": "0"}, ["loan_terms_month must be between 1 and 480"]),
    ({"loan_terms_month": "480"}, []),
    ({"loan_terms_month": "0.5"}, []),
    ({"avg_days_late": "-0.1"}, ["avg_days_late cannot be negative"]),
    ({"avg_days_late": "inf"}, ["avg_days_late cannot be negative"]),
    ({"avg_days_late": "abc"}, []),
    ({"num_30_plus_late": "-1"}, ["num_30_plus_late cannot be negative"]),
    ({"num_missed_payments": "-1"}, ["num_missed_payments cannot be negative"]),
    (
        {"total_sheduled_payments": "-1"},
        [
            "total_sheduled_payments cannot be negative",
            MISSED_PAYMENTS_ERROR,
            LATE_PAYMENTS_ERROR,
        ],
    ),
    (
        {"total_sheduled_payments": "inf"},
        ["total_sheduled_payments cannot be negative"],
    ),
    ({"num_missed_payments": "99"}, [MISSED_PAYMENTS_ERROR]),
    ({"num_30_plus_late": "99"}, [LATE_PAYMENTS_ERROR]),
    ({"city": "\t\N{NO-BREAK SPACE}"}, ["city is required"]),
    ({"state": None}, ["state is required"]),
    ({"gender": "female"}, ["gender must match allowed values"]),
    ({"gender": "  Female "}, []),
    ({"marital_status": None}, ["marital_status must match allowed values"]),
    (
        {"employment_status": "Freelance"},
        ["employment_status must match allowed values"],
    ),
    ({"loan_type": "Auto"}, ["loan_type must match allowed values"]),
    ({"colletral_type": None}, []),
    ({"default_flag": 2}, ["default_flag must be 0 or 1"]),
    ({"default_flag": None}, ["default_flag must be 0 or 1"]),
]


def checked(spark, extract_rows, rules=TRAINING_RULES):
    return validate(make_df(spark, EXTRACTS, extract_rows), rules, NOW)


@pytest.fixture(scope="module")
def verdicts(spark):
    extract_rows = [
        line(index, **overrides)
        for index, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    return collect_by_key(checked(spark, extract_rows), "extract_row_id")


@pytest.mark.parametrize(
    "index",
    range(len(VALIDATION_CASES)),
    ids=[ascii(overrides) for overrides, _ in VALIDATION_CASES],
)
def test_rules_produce_expected_rejection_reasons(verdicts, index):
    assert verdicts[index].rejection_reasons == (
        "; ".join(VALIDATION_CASES[index][1]) or None
    )


def test_derived_features(spark):
    cases = [
        ({}, (40.0, 2.5, 0.1, 1)),
        (
            {"annual_income": "-1", "total_sheduled_payments": "-1"},
            (40.0, None, None, 1),
        ),
        (
            {"annual_income": None, "date_of_birth": None, "colletral_type": " NONE "},
            (None, 250_000.0, 0.1, 0),
        ),
        (
            {"loan_amount": "1e308", "annual_income": "-0.9", "colletral_type": "N/A"},
            (40.0, None, 0.1, 1),
        ),
        ({"date_of_birth": "2029-01-01", "colletral_type": None}, (-4.0, 2.5, 0.1, 0)),
    ]
    rows = collect_by_key(
        checked(
            spark,
            [line(index, **overrides) for index, (overrides, _) in enumerate(cases)],
        )
    )
    for index, (_, expected) in enumerate(cases):
        assert tuple(rows[index][name] for name in DERIVED_FEATURES) == expected


def test_double_columns_follow_same_rules_as_string_columns(spark):
    values = {
        "loan_amount": math.nan,
        "avg_days_late": math.nan,
        "num_30_plus_late": -math.inf,
        "extra": math.inf,
    }
    typed_df = make_df(spark, EXTRACTS, [line(1)]).withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )
    row = validate(typed_df, SCORING_RULES, NOW).first()
    assert [row[name] for name in values] == [None, 0.0, None, None]


@pytest.mark.parametrize("scale", ["spark", "large_scale"])
def test_rejects_all_duplicate_loan_ids_using_null_safe_equality(spark, request, scale):
    request.getfixturevalue(scale)
    extract_rows = [
        line(1),
        line(1),
        line(2),
        line(3, loan_id=None),
        line(4, loan_id=None),
        line(5, loan_id=0),
    ]
    actual = sorted(
        (row.extract_row_id, row.rejection_reasons)
        for row in checked(spark, extract_rows).collect()
    )
    null_id_reasons = f"{DUPLICATE_LOAN_ID_ERROR}; missing loan_id"
    assert actual == [
        (1, DUPLICATE_LOAN_ID_ERROR),
        (1, DUPLICATE_LOAN_ID_ERROR),
        (2, None),
        (3, null_id_reasons),
        (4, null_id_reasons),
        (5, None),
    ]


def test_scoring_validation_allows_missing_label_and_preserves_extra_columns(spark):
    extracts_df = (
        make_df(spark, EXTRACTS, [line(1), line(2, city="")])
        .drop("default_flag")
        .withColumn("my.note", F.lit("x"))
    )
    validated_df = validate(extracts_df, SCORING_RULES, NOW)
    assert [
        (row.loan_id, row["my.note"]) for row in valid_rows(validated_df).collect()
    ] == [(1, "x")]
    assert [
        (row.loan_id, row["my.note"]) for row in rejected_rows(validated_df).collect()
    ] == [(2, "x")]


def test_missing_columns_are_reported_in_sorted_order(spark):
    extracts_df = make_df(spark, EXTRACTS, [line(1)]).drop(
        "state", "default_flag", "annual_income"
    )
    with pytest.raises(
        MissingColumnsError, match=": annual_income, default_flag, state$"
    ):
        validate(extracts_df, TRAINING_RULES, NOW)


def test_missing_birth_date_column_is_treated_as_null(spark):
    row = validate(
        make_df(spark, EXTRACTS, [line(1)]).drop("date_of_birth"), SCORING_RULES, NOW
    ).first()
    assert (
        row.rejection_reasons == f"invalid or missing date_of_birth; {AGE_RANGE_ERROR}"
    )


def test_summaries_count_row_under_each_rejection_reason(spark):
    extract_rows = [
        line(1),
        line(2, city="", state=""),
        line(3, state=None, sender=None),
        line(4, sender="careful"),
    ]
    summary = summarize_validation(checked(spark, extract_rows))
    assert (summary.total_rows, summary.valid_rows, summary.rejected_rows) == (4, 2, 2)
    assert list(summary.rejection_breakdown.items()) == [
        ("city is required", 1),
        ("state is required", 2),
    ]
    assert set(
        map(
            tuple,
            summarize_validation_by(checked(spark, extract_rows), "sender").collect(),
        )
    ) == {
        ("partner", 2, 1, 1, "city is required", 1),
        (None, 1, 0, 1, "state is required", 1),
        ("careful", 1, 1, 0, None, 0),
    }


def test_no_rule_message_is_substring_of_another():
    assert not any(
        rule.message in other_rule.message
        for rule, other_rule in permutations(TRAINING_RULES, 2)
    )


def test_duplicate_summary_distinguishes_exact_duplicates_from_conflicts(spark):
    extract_rows = [
        line(1),
        line(2, loan_id=1),
        line(3),
        line(4, loan_id=3, city="a", sender=None),
        line(5),
    ]
    actual = sorted(
        map(
            tuple,
            summarize_duplicate_loan_ids(
                make_df(spark, EXTRACTS, extract_rows)
            ).collect(),
        )
    )
    assert actual == [(1, 2, 1, 1, 1), (3, 2, 2, 1, 3)]


def test_rejected_rows_can_be_joined_without_stalling_the_optimizer(spark, small_data):
    extracts_df = spark.read.parquet(f"{small_data}/{EXTRACTS.name}.parquet")
    rejected_df = rejected_rows(validate(extracts_df, SCORING_RULES[1:], NOW))
    start = time.monotonic()
    rejected_df.join(spark.range(5).toDF("loan_id"), "loan_id").collect()
    assert time.monotonic() - start < 60
