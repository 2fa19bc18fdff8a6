"""Queries that report on the scored portfolio and on the published models."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendscope.concurrency import run_concurrently
from lendscope.jobs.export import export_portfolio
from lendscope.jobs.intake import load_feed
from lendscope.jobs.training import report_training_rejects
from lendscope.jobs.workspace import Workspace, get_csv_reports
from lendscope.model import monitoring
from lendscope.operators import portfolio
from lendscope.operators.dataset import model_dataset
from lendscope.operators.feeds import BORROWER_CHANGES
from lendscope.plans.inputs import (
    DEFAULT_AS_OF,
    read_loan_book,
    bundles,
    load_current_bundle,
    create_scorer,
    table,
    read_valid_loans,
    create_seeded_workspace,
)
from lendscope.schemas import CUSTOMER_FEED, CUSTOMERS, LOANS, SCORES
from lendscope.sources.folder import TableFolder
from lendscope.sources.scratch import Scratch

_REPORT_SCHEMA = """
    loan_id bigint, customer_id bigint, annual_income decimal(10, 2), prob_default decimal(6, 4),
    rejection_reasons string
"""


def export_scored_loans(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Export the stored scores with current loan and borrower details to CSV, and return the exported rows."""
    folder = TableFolder(spark, data_dir)
    return export_portfolio(
        folder, folder, Workspace(spark, workspace_dir).export, work=Scratch(spark)
    ).rows


def publish_current_reports(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the three CSV reports before and after the borrower feed, and read them as a reporting tool would."""
    workspace = create_seeded_workspace(spark, data_dir, workspace_dir, output=output)
    store = workspace.store
    scorer = create_scorer(workspace, data_dir)

    def score_and_export() -> None:
        scorer.run(now)
        export_portfolio(store, store, workspace.export)

    jobs = (
        partial(report_training_rejects, store, workspace.training_rejects, now),
        score_and_export,
    )
    run_concurrently(spark, *jobs)
    load_feed(store, BORROWER_CHANGES, table(spark, data_dir, CUSTOMER_FEED), now)
    run_concurrently(spark, *jobs)
    report_dfs = (
        report.read(StructType.fromDDL(_REPORT_SCHEMA)).selectExpr(
            f"'{name}' AS report", "*"
        )
        for name, report in get_csv_reports(spark, workspace.output).items()
    )
    return reduce(DataFrame.union, report_dfs)


def portfolio_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan counts, borrower counts and exposure by state, loan type and risk band."""
    loans, customers, scores = (
        table(spark, data_dir, spec) for spec in (LOANS, CUSTOMERS, SCORES)
    )
    return portfolio.compute_exposure_by_band(
        portfolio.build_scored_portfolio(loans, customers, scores)
    )


def riskiest_loans_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten active loans per state for review, ranked by stored probability of default."""
    loans, customers, scores = (
        table(spark, data_dir, spec) for spec in (LOANS, CUSTOMERS, SCORES)
    )
    active_loans = loans.filter("loan_status = 'Active'")
    return portfolio.get_riskiest_loans_by_state(
        portfolio.build_scored_portfolio(active_loans, customers, scores)
    )


def assign_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign risk bands to the stored scores of all model versions using the default cut points."""
    return portfolio.reassign_risk_bands(table(spark, data_dir, SCORES))


def stored_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and target default rates for each stored model version and risk band."""
    return portfolio.backtest_risk_bands(
        table(spark, data_dir, SCORES), table(spark, data_dir, LOANS)
    )


def band_migration(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute how scored loans would migrate between risk bands if rescored with the current bundle."""
    dataset = model_dataset(read_loan_book(spark, data_dir))
    scores = table(spark, data_dir, SCORES)
    return monitoring.compute_band_migration(
        dataset, scores, load_current_bundle(spark, data_dir), now
    )


def compare_stored_bundles(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the risk band assignments of the published bundles on the same loan book."""
    return monitoring.compare_bundles(
        read_valid_loans(spark, data_dir, now), bundles(spark, data_dir).with_models()
    )


def unseen_categories(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find unseen category values, which the current bundle ignores. A large number means retraining is due."""
    return monitoring.find_unseen_categories(
        read_valid_loans(spark, data_dir, now),
        load_current_bundle(spark, data_dir).model,
    )


def feature_drift(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure feature drift for each quarter's loans against the current bundle's training means."""
    return monitoring.compute_feature_drift(
        read_valid_loans(spark, data_dir, now),
        load_current_bundle(spark, data_dir).model,
    )


def leading_score_factors(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the three features that most increase each valid loan's probability of default."""
    return monitoring.get_top_risk_factors(
        read_valid_loans(spark, data_dir, now),
        load_current_bundle(spark, data_dir).model,
    )
