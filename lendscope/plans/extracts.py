"""Queries on partner-supplied loan extracts, in which every value is a raw string."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendscope.concurrency import run_concurrently
from lendscope.domain import ALL_FEATURES, LABEL, REASONS
from lendscope.jobs.training import read_report_summary, train_on_dataset
from lendscope.jobs.workspace import Workspace
from lendscope.model.bundle import SCORE_COLUMNS, score_frame
from lendscope.model.encoding import Vocabulary, encode, fit_scales
from lendscope.operators.features import INPUT_COLUMNS, coerce_inputs
from lendscope.operators.quality import (
    summarize_duplicate_loan_ids,
    summarize_validation_by,
)
from lendscope.operators.validation import (
    SCORING_RULES,
    TRAINING_RULES,
    valid_rows,
    validate,
    count_validation_results,
)
from lendscope.plans.inputs import (
    DEFAULT_AS_OF,
    load_current_bundle,
    read_raw_extracts,
    table,
    read_valid_loans,
)
from lendscope.schemas import EXTRACTS
from lendscope.sources.scratch import Scratch


def coerce_extract_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each extract row's raw inputs to numbers, a date and trimmed categorical values."""
    return coerce_inputs(read_raw_extracts(spark, data_dir)).select(
        "extract_row_id", "date_of_birth", *INPUT_COLUMNS
    )


def validate_extract_rows(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Validate each extract row against the training rules, returning a validity flag and all rejection reasons."""
    validated_df = validate(read_raw_extracts(spark, data_dir), TRAINING_RULES, now)
    return validated_df.selectExpr(
        "extract_row_id", f"{REASONS} IS NULL AS is_valid", REASONS
    )


def duplicate_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan ids. One variant indicates a resent record; several indicate conflicting records."""
    return summarize_duplicate_loan_ids(table(spark, data_dir, EXTRACTS))


def validation_summary_by_sender(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize valid row counts and the most frequent validation failures per partner."""
    return summarize_validation_by(
        validate(read_raw_extracts(spark, data_dir), TRAINING_RULES, now), "sender"
    )


def score_supplied_frame(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score each extract row with the current bundle. Invalid rows get rejection reasons instead of a score."""
    result = score_frame(
        read_raw_extracts(spark, data_dir), load_current_bundle(spark, data_dir), now
    )
    return result.rows.select(
        "extract_row_id", "loan_id", "customer_id", *SCORE_COLUMNS, REASONS
    )


def supplied_rejection_breakdown(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count extract rows per scoring rejection reason, alongside the dataset totals."""
    counts = count_validation_results(
        validate(read_raw_extracts(spark, data_dir), SCORING_RULES, now)
    )
    return counts.selectExpr(
        "inline(breakdown)", "total_rows", "valid_rows", "rejected_rows"
    )


def train_on_supplied_rows(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Run the training job on labelled partner extracts instead of the loan book, and return its summary metrics."""
    workspace = Workspace(spark, workspace_dir)
    train_on_dataset(read_raw_extracts(spark, data_dir), workspace, now=now)
    return read_report_summary(workspace)


def encode_supplied_rows(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Encode each valid extract row as model input, using the scales and vocabulary fitted on the loan book."""
    with Scratch(spark) as scratch:
        loans = scratch.keep(
            read_valid_loans(spark, data_dir, now).select(*ALL_FEATURES.columns, LABEL)
        )
        scales, vocabulary = run_concurrently(
            spark, lambda: fit_scales(loans), lambda: Vocabulary.learn(loans)
        )
    valid_df = valid_rows(
        validate(read_raw_extracts(spark, data_dir), SCORING_RULES, now)
    )
    return encode(valid_df, scales, vocabulary, "extract_row_id")
