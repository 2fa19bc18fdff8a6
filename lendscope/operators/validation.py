"""Validation rules that a loan must pass before it is used for training or scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.domain import (
    ALLOWED_VALUES,
    LABEL,
    REASON_SEPARATOR,
    REASONS,
    REPAYMENT_FEATURES,
)
from lendscope.functions.planning import evaluate_once
from lendscope.functions.text import to_sql_literals
from lendscope.operators.dataset import LoanBook, model_dataset
from lendscope.operators.features import INPUT_COLUMNS, with_features
from lendscope.operators.joins import skew_aware_join, materialize_unless_small
from lendscope.schemas import require_columns
from lendscope.sources.scratch import Scratch

DUPLICATE_FLAG_COLUMN = "loan_id_is_repeated"
# Required input columns for scoring and training.
SCORING_COLUMNS = ("loan_id", "customer_id", *INPUT_COLUMNS)
TRAINING_COLUMNS = (*SCORING_COLUMNS, LABEL)


class ValidationRule(NamedTuple):
    """A SQL predicate and its rejection message. A row fails the rule if the predicate is false or null."""

    holds: str
    message: str


# These messages are persisted and reported. Each row's rejection reasons follow this order.
UNIQUE_ID_RULE = ValidationRule(
    f"NOT {DUPLICATE_FLAG_COLUMN}", "duplicate loan_id in dataset"
)
ROW_RULES = (
    *(
        ValidationRule(f"{name} IS NOT NULL", f"missing {name}")
        for name in ("loan_id", "customer_id")
    ),
    ValidationRule("date_of_birth IS NOT NULL", "invalid or missing date_of_birth"),
    ValidationRule(
        "age_years BETWEEN 18 AND 100", "age_years must be between 18 and 100"
    ),
    *(
        ValidationRule(f"{name} > 0", f"{name} must be greater than 0")
        for name in ("loan_amount", "annual_income")
    ),
    ValidationRule(
        "intrest_rate BETWEEN 0 AND 60", "intrest_rate must be between 0 and 60"
    ),
    ValidationRule(
        "loan_terms_month > 0 AND loan_terms_month <= 480",
        "loan_terms_month must be between 1 and 480",
    ),
    *(
        ValidationRule(f"{name} >= 0", f"{name} cannot be negative")
        for name in REPAYMENT_FEATURES
    ),
    *(
        ValidationRule(
            f"({name} > total_sheduled_payments) IS NOT TRUE",
            f"{name} cannot exceed total_sheduled_payments",
        )
        for name in ("num_missed_payments", "num_30_plus_late")
    ),
    *(
        ValidationRule(f"{name} != ''", f"{name} is required")
        for name in ("city", "state")
    ),
    *(
        ValidationRule(
            f"{name} IN ({to_sql_literals(ALLOWED_VALUES[name])})",
            f"{name} must match allowed values",
        )
        for name in ("gender", "marital_status", "employment_status", "loan_type")
    ),
)
LABEL_RULE = ValidationRule(
    f"try_cast({LABEL} AS double) IN (0, 1)", "default_flag must be 0 or 1"
)

SCORING_RULES = (UNIQUE_ID_RULE, *ROW_RULES)
TRAINING_RULES = (*SCORING_RULES, LABEL_RULE)


@dataclass(frozen=True)
class ValidationSummary:
    """Validation row counts, with a breakdown by observed rejection reason in code point order."""

    total_rows: int
    valid_rows: int
    rejected_rows: int
    rejection_breakdown: dict[str, int]


def validate(
    df: DataFrame,
    rules: Sequence[ValidationRule],
    as_of: date,
    date_formats: Sequence[str] = (),
    work: Scratch | None = None,
) -> DataFrame:
    """Add features and ``rejection_reasons`` (null for valid rows) to every row. Extra columns are preserved.

    Missing required columns raise an error. The exception is ``date_of_birth``: if it is absent, every row is rejected.
    """
    require_columns(
        df.columns, TRAINING_COLUMNS if LABEL_RULE in rules else SCORING_COLUMNS
    )
    features_df = with_features(df, as_of, date_formats)
    if UNIQUE_ID_RULE in rules:
        features_df = flag_duplicate_ids(features_df, work)
    return features_df.withColumn(
        REASONS, evaluate_once(build_rejection_reasons(rules))
    ).drop(DUPLICATE_FLAG_COLUMN)


def validate_book(book: LoanBook, as_of: date) -> DataFrame:
    """Validate the model dataset with the row rules only, as ids are unique and labels are 0 or 1 by construction."""
    return validate(model_dataset(book), ROW_RULES, as_of)


def get_valid_loans(book: LoanBook, as_of: date) -> DataFrame:
    """Return the loans that pass validation, with their features.

    The rules are applied as plain predicates that Spark can push down below the joins. No rejection messages are built.
    """
    return with_features(model_dataset(book), as_of).filter(
        " AND ".join(f"({rule.holds})" for rule in ROW_RULES)
    )


def build_rejection_reasons(rules: Sequence[ValidationRule]) -> Column:
    """Build a column that concatenates the messages of all failed rules, or is null if every rule passes."""
    messages = ", ".join(
        f"if({rule.holds}, NULL, {to_sql_literals([rule.message])})" for rule in rules
    )
    return F.expr(f"nullif(concat_ws('{REASON_SEPARATOR}', {messages}), '')")


def flag_duplicate_ids(df: DataFrame, work: Scratch | None = None) -> DataFrame:
    """Flag every row with a duplicate loan id, including the first occurrence. Null ids are treated as equal."""
    duplicate_ids = (
        df.groupBy("loan_id")
        .agg(F.expr(f"count(*) > 1 AS {DUPLICATE_FLAG_COLUMN}"))
        .filter(DUPLICATE_FLAG_COLUMN)
    )
    flagged_df = skew_aware_join(
        df,
        materialize_unless_small(duplicate_ids, work),
        "loan_id",
        "left",
        nulls_match=True,
    )
    return flagged_df.withColumn(
        DUPLICATE_FLAG_COLUMN, F.expr(f"{DUPLICATE_FLAG_COLUMN} IS NOT NULL")
    )


def valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(f"{REASONS} IS NULL").drop(REASONS)


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(f"{REASONS} IS NOT NULL")


def count_validation_results(
    validated_df: DataFrame, *group_columns: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``total_rows``, ``valid_rows``, ``rejected_rows``, ``breakdown`` and the ``also`` aggregates per group.

    The breakdown lists ``(reason, row_count)`` for each observed reason, in code point order. Using one counter per
    rule keeps this to a single aggregation that shuffles one row per group per task.
    """
    counters = ", ".join(
        f"struct({literal} AS reason, count_if(contains({REASONS}, {literal})) AS row_count)"
        for literal in (
            to_sql_literals([message])
            for message in sorted(rule.message for rule in TRAINING_RULES)
        )
    )
    return validated_df.groupBy(*group_columns).agg(
        F.expr("count(*) AS total_rows"),
        F.expr(f"count(*) - count({REASONS}) AS valid_rows"),
        F.expr(f"count({REASONS}) AS rejected_rows"),
        F.expr(
            f"filter(array({counters}), counter -> counter.row_count > 0) AS breakdown"
        ),
        *also,
    )


def summarize_validation(validated_df: DataFrame) -> ValidationSummary:
    counts = count_validation_results(validated_df).first()
    return ValidationSummary(
        counts.total_rows,
        counts.valid_rows,
        counts.rejected_rows,
        dict(counts.breakdown),
    )
