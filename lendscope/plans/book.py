"""Queries on the loan book: the model dataset, features and data quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendscope.domain import (
    ALL_FEATURES,
    DEFAULT_DATASET_NAME,
    DERIVED_FEATURES,
    LABEL,
    REASONS,
    REPAYMENT_FEATURES,
)
from lendscope.jobs.dataset import create_dataset_view
from lendscope.jobs.inspection import audit_tables, count_tables, inspect_dataset
from lendscope.jobs.training import report_training_rejects
from lendscope.jobs.workspace import Workspace
from lendscope.operators import dataset
from lendscope.operators.features import with_features
from lendscope.operators.quality import profile_features
from lendscope.operators.repayments import (
    compute_figures_as_of_scoring,
    with_repayment_figures,
)
from lendscope.plans.inputs import (
    DEFAULT_AS_OF,
    read_loan_book,
    table,
    read_valid_loans,
)
from lendscope.schemas import LOANS, REPAYMENTS, SCORES
from lendscope.sources.folder import TableFolder


def model_dataset(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_DATASET_NAME
) -> DataFrame:
    """Return one row per loan with its borrower, repayment features and label, and register it as the view ``name``."""
    return create_dataset_view(TableFolder(spark, data_dir), name)


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the three source tables and the model dataset."""
    return count_tables(TableFolder(spark, data_dir))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each primary key, foreign key, allowed-values and length constraint."""
    folder = TableFolder(spark, data_dir)
    return audit_tables(folder, folder)


def repayment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four repayment features for every loan, including loans without a matching borrower."""
    loans = table(spark, data_dir, LOANS).select("loan_id")
    return with_repayment_figures(loans, table(spark, data_dir, REPAYMENTS)).select(
        "loan_id", *REPAYMENT_FEATURES
    )


def history_at_scoring_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's repayment features as of its scoring time, plus the arrears recorded since."""
    return compute_figures_as_of_scoring(
        table(spark, data_dir, SCORES), table(spark, data_dir, REPAYMENTS)
    )


def loan_features(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute all nineteen features for every loan, including loans that fail validation."""
    features_df = with_features(
        dataset.model_dataset(read_loan_book(spark, data_dir)), now
    )
    return features_df.select(
        "loan_id", "customer_id", "date_of_birth", *ALL_FEATURES.columns, LABEL
    )


def training_input(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the loans that pass validation, with their features and label."""
    return read_valid_loans(spark, data_dir, now).select(
        "loan_id", *ALL_FEATURES.columns, LABEL
    )


def inspect_training_dataset(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report training validation counts and rejection reasons, with five valid and five rejected sample loans."""
    return inspect_dataset(TableFolder(spark, data_dir), now)


def training_rejects_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Write the loans rejected from training to CSV, and read back their derived features and rejection reasons."""
    report = Workspace(spark, workspace_dir).training_rejects
    rejected = report_training_rejects(TableFolder(spark, data_dir), report, now)
    return report.read(rejected.schema).select(
        "loan_id", "customer_id", *DERIVED_FEATURES, REASONS
    )


def approx_feature_profile(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Profile each numeric feature across all loans: missing values, min, max and approximate percentiles."""
    return profile_features(loan_features(spark, data_dir, now))
