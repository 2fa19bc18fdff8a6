"""Queries that read a table as a stream, run a streaming job over all available data, and return the result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendscope.domain import REASONS
from lendscope.jobs.workspace import Workspace
from lendscope.model.bundle import SCORE_COLUMNS
from lendscope.operators.feeds import BORROWER_CHANGES, NEW_LOANS
from lendscope.plans.inputs import (
    DEFAULT_AS_OF,
    bundles,
    read_scoring_outcomes,
    snapshot_pending_loan_ids,
    create_scorer,
    create_seeded_workspace,
)
from lendscope.schemas import (
    BOOK_TABLES,
    CUSTOMER_FEED,
    EXTRACTS,
    LOAN_FEED,
    LOANS,
    REPAYMENTS,
)
from lendscope.sources.folder import TableFolder
from lendscope.sources.scratch import keep
from lendscope.streaming.daemon import start_scoring_daemon
from lendscope.streaming.extracts import REASON_COUNTS, start_extract_validation
from lendscope.streaming.intake import (
    loans_from_feed,
    rejected_loans,
    start_feed_scoring,
)
from lendscope.streaming.repayments import LOAN_FIGURES, start_repayment_rollup
from lendscope.streaming.runner import TriggerConfig

_OUTCOME_COLUMNS = ("prob_default", "risk_band", REASONS)


def stream_scoring_daemon(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Score loan files as they arrive and return the outcome of each previously unscored loan."""
    workspace = create_seeded_workspace(spark, data_dir, workspace_dir)
    pending_ids_df = snapshot_pending_loan_ids(workspace)
    loan_stream = TableFolder(spark, data_dir).stream(LOANS)
    start_scoring_daemon(
        loan_stream,
        create_scorer(workspace, data_dir),
        workspace,
        TriggerConfig.drain_at(now),
    ).awaitTermination()
    return read_scoring_outcomes(workspace, pending_ids_df).select(
        "loan_id", "customer_id", "outcome", *SCORE_COLUMNS, REASONS, "source_script"
    )


def stream_new_loan_scoring(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Ingest and score new loans from the loan feed, and return the outcome of each accepted loan."""
    workspace = create_seeded_workspace(spark, data_dir, workspace_dir, BOOK_TABLES)
    streams = {NEW_LOANS: TableFolder(spark, data_dir).stream(LOAN_FEED)}
    models = bundles(spark, data_dir)
    start_feed_scoring(
        streams, workspace, models, loans_from_feed, TriggerConfig.drain_at(now)
    ).awaitTermination()
    return read_scoring_outcomes(
        workspace, loans_from_feed(workspace.store)
    ).selectExpr(
        "loan_id",
        "customer_id",
        "coalesce(outcome, 'no_borrower') AS outcome",
        *_OUTCOME_COLUMNS,
    )


def stream_retry_rejected(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Run one scoring pass, retry its rejected loans as borrower corrections arrive, and return their outcomes."""
    workspace = create_seeded_workspace(spark, data_dir, workspace_dir)
    scorer = create_scorer(workspace, data_dir)
    scorer.run(now)
    rejected_ids_df = keep(snapshot_pending_loan_ids(workspace))
    streams = {BORROWER_CHANGES: TableFolder(spark, data_dir).stream(CUSTOMER_FEED)}
    start_feed_scoring(
        streams, workspace, scorer.models, rejected_loans, TriggerConfig.drain_at(now)
    ).awaitTermination()
    return read_scoring_outcomes(workspace, rejected_ids_df).select(
        "loan_id", "customer_id", "outcome", *_OUTCOME_COLUMNS
    )


def stream_repayment_rollup(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Return repayment aggregates for every loan ID in the repayment stream."""
    workspace = Workspace(spark, workspace_dir)
    repayment_stream = TableFolder(spark, data_dir).stream(REPAYMENTS)
    start_repayment_rollup(
        repayment_stream, workspace, TriggerConfig(poll_seconds=None)
    ).awaitTermination()
    return workspace.store.read(LOAN_FIGURES)


def stream_extract_validation(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Validate extracts as they arrive and return per-partner counts of valid rows and of each rejection reason."""
    workspace = Workspace(spark, workspace_dir)
    extract_stream = TableFolder(spark, data_dir).stream(EXTRACTS)
    start_extract_validation(
        extract_stream, workspace, TriggerConfig.drain_at(now)
    ).awaitTermination()
    return workspace.store.read(REASON_COUNTS)
