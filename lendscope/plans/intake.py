"""Queries that ingest the message feeds into the loan book."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lendscope.domain import DEFAULT_DATASET_NAME, REASONS, REPAYMENT_FEATURES
from lendscope.jobs.dataset import MaterializedDataset
from lendscope.jobs.export import export_portfolio
from lendscope.jobs.inspection import inspect_dataset
from lendscope.jobs.intake import (
    load_feed,
    load_feeds,
    reprocess_orphans,
    read_orphans,
    read_ingested_rows,
    run_daily_cycle,
    validate_feeds,
)
from lendscope.jobs.scoring import Scorer
from lendscope.jobs.workspace import Workspace
from lendscope.operators.dataset import filter_unscored_loans, join_customers
from lendscope.operators.feeds import (
    BORROWER_CHANGES,
    FEEDS,
    NEW_LOANS,
    NEW_REPAYMENTS,
    QUARANTINE,
    Feed,
)
from lendscope.plans.inputs import (
    DEFAULT_AS_OF,
    bundles,
    read_scoring_outcomes,
    snapshot_pending_loan_ids,
    create_scorer,
    table,
    create_seeded_workspace,
)
from lendscope.schemas import BOOK_TABLES, CUSTOMERS, LOANS, REPAYMENTS, SCORES
from lendscope.sources.folder import TableFolder
from lendscope.streaming.runner import DEFAULT_POLL_SECONDS

log = logging.getLogger(__name__)


def ingest_loans(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Load the loan feed and return the updated loan table."""
    workspace = create_seeded_workspace(
        spark, data_dir, workspace_dir, (CUSTOMERS, LOANS)
    )
    _load(workspace, data_dir, NEW_LOANS, now)
    return workspace.store.read(LOANS)


def ingest_repayments(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Load the repayment feed and return the rows inserted into the repayment table."""
    workspace = create_seeded_workspace(
        spark, data_dir, workspace_dir, (LOANS, REPAYMENTS)
    )
    _load(workspace, data_dir, NEW_REPAYMENTS, now)
    return read_ingested_rows(workspace.store, NEW_REPAYMENTS).select(
        REPAYMENTS.columns
    )


def merge_customer_feed(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Upsert borrower sign-ups and corrections, and return the updated customer table."""
    workspace = create_seeded_workspace(spark, data_dir, workspace_dir, (CUSTOMERS,))
    _load(workspace, data_dir, BORROWER_CHANGES, now)
    return workspace.store.read(CUSTOMERS)


def feed_quarantine(
    spark: SparkSession, data_dir: str, workspace_dir: str | None = None
) -> DataFrame:
    """Validate the three feeds against the stored tables and return each rejected message with its reason."""
    store = create_seeded_workspace(spark, data_dir, workspace_dir, BOOK_TABLES).store
    return validate_feeds(TableFolder(spark, data_dir), store).select(
        "feed", "message_id", "reason", "payload"
    )


def refresh_repayment_figures(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Materialize the model dataset, load the repayment feed, and return the refreshed features of affected loans."""
    workspace = create_seeded_workspace(spark, data_dir, workspace_dir, BOOK_TABLES)
    dataset = MaterializedDataset(workspace.store)
    dataset.refresh()
    _load(workspace, data_dir, NEW_REPAYMENTS, now)
    dataset.refresh()
    ingested_counts = (
        read_ingested_rows(workspace.store, NEW_REPAYMENTS).groupBy("loan_id").count()
    )
    return (
        dataset.read()
        .join(ingested_counts, "loan_id")
        .selectExpr("loan_id", "count AS new_repayments", *REPAYMENT_FEATURES)
    )


def daily_intake_and_scoring(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Run the daily cycle and return the scoring outcome of each previously unscored loan."""
    workspace = create_seeded_workspace(spark, data_dir, workspace_dir)
    store = workspace.store
    previous_scores = store.read(SCORES)
    run_daily_cycle(
        TableFolder(spark, data_dir), workspace, bundles(spark, data_dir), now
    )
    loans = store.read(NEW_LOANS.tracked)
    pending = join_customers(
        filter_unscored_loans(loans, previous_scores),
        store.read(CUSTOMERS),
        keys_like=loans,
    )
    return read_scoring_outcomes(workspace, pending).selectExpr(
        "loan_id",
        "customer_id",
        "message_id IS NOT NULL AS is_new",
        "outcome",
        "prob_default",
        "risk_band",
        REASONS,
    )


def retry_after_corrections(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Score, merge borrower corrections, retry one poll interval later, and return outcomes for the initial rejects."""
    workspace = create_seeded_workspace(spark, data_dir, workspace_dir)
    scorer = create_scorer(workspace, data_dir)
    scorer.run(now)
    rejected = snapshot_pending_loan_ids(workspace)
    _load(workspace, data_dir, BORROWER_CHANGES, now)
    scorer.run(now + timedelta(seconds=DEFAULT_POLL_SECONDS))
    return read_scoring_outcomes(workspace, rejected).select(
        "loan_id",
        "outcome",
        "prob_default",
        "risk_band",
        "prediction_date",
        REASONS,
        "created_at",
        "updated_at",
    )


def retry_quarantined_orphans(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Load child feeds before their parents, reprocess the quarantined orphan messages, and return their outcomes."""
    workspace = create_seeded_workspace(spark, data_dir, workspace_dir, BOOK_TABLES)
    store = workspace.store
    for feed in reversed(FEEDS):
        _load(workspace, data_dir, feed, now)
    loans = read_orphans(store, NEW_LOANS)
    repayments = read_orphans(store, NEW_REPAYMENTS)
    reprocess_orphans(store, now)

    def get_retry_outcomes(
        orphans: DataFrame, feed: Feed, amount_column: str, status_column: str
    ) -> DataFrame:
        quarantined = (
            store.read(QUARANTINE)
            .filter(f"feed = '{feed.name}'")
            .select("message_id", "reason")
        )
        loaded = read_ingested_rows(store, feed).select(
            "message_id", amount_column, status_column
        )
        return (
            orphans.join(quarantined, "message_id", "left")
            .join(loaded, "message_id", "left")
            .selectExpr(
                f"'{feed.name}' AS feed",
                "message_id",
                f"{feed.target.key[0]} AS row_id",
                f"{feed.parent.key[0]} AS parent_id",
                "coalesce(reason, 'loaded') AS outcome",
                f"CAST({amount_column} AS decimal(20, 2)) AS amount",
                f"{status_column} AS status",
            )
        )

    loan_outcomes = get_retry_outcomes(loans, NEW_LOANS, "loan_amount", "loan_status")
    return loan_outcomes.union(
        get_retry_outcomes(repayments, NEW_REPAYMENTS, "emi_amount", "status")
    )


def score_from_named_dataset(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
    name: str = DEFAULT_DATASET_NAME,
) -> DataFrame:
    """Materialize the model dataset, merge the feed changes into it, then inspect, score and export it by name."""
    workspace = create_seeded_workspace(spark, data_dir, workspace_dir)
    store = workspace.store
    dataset = MaterializedDataset(workspace.store, name)
    dataset.refresh()
    load_feeds(
        store, {feed: table(spark, data_dir, feed.messages) for feed in FEEDS}, now
    )
    dataset.refresh()
    for row in inspect_dataset(store, now, name).collect():
        log.info("%s", row)
    Scorer(
        store, store, bundles(spark, data_dir), workspace.scoring_rejects, dataset=name
    ).run(now)
    return export_portfolio(store, store, workspace.export, name).rows


def _load(workspace: Workspace, data_dir: str, feed: Feed, now: datetime) -> None:
    load_feed(
        workspace.store, feed, table(workspace.spark, data_dir, feed.messages), now
    )
