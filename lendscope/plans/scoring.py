"""Queries that score loans and maintain the rejection ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.domain import REASONS, REPAYMENT_FEATURES
from lendscope.jobs.rejections import clear_rejections, record_rejections
from lendscope.jobs.workspace import Workspace
from lendscope.model.bundle import SCORE_COLUMNS
from lendscope.operators import ledger
from lendscope.operators.dataset import LoanBook, model_dataset, filter_unscored_loans
from lendscope.operators.joins import materialize_unless_small
from lendscope.operators.validation import rejected_rows, get_valid_loans, validate_book
from lendscope.plans.inputs import (
    DEFAULT_AS_OF,
    load_current_bundle,
    create_scorer,
    table,
    read_valid_loans,
    create_seeded_workspace,
)
from lendscope.schemas import CUSTOMERS, LEDGER, LOANS, SCORES
from lendscope.sources.base import create_literal_df
from lendscope.sources.folder import TableFolder
from lendscope.sources.scratch import Scratch, keep

_PASS_SCHEMA = """
    pass_number int, pending_rows bigint, scored_rows bigint, rejected_rows bigint,
    cleared_rejections bigint, message string
"""


def score_portfolio(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each valid loan's probability of default and risk band under the current bundle. Nothing is written."""
    scored = load_current_bundle(spark, data_dir).score(
        read_valid_loans(spark, data_dir, now)
    )
    return scored.select("loan_id", "customer_id", "prob", *SCORE_COLUMNS)


def pending_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscored loans with their repayment features."""
    pending = model_dataset(_read_pending_book(spark, data_dir))
    return pending.select("loan_id", "customer_id", "loan_status", *REPAYMENT_FEATURES)


def score_pending_loans(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Run one scoring pass and return the updated score table."""
    workspace = create_seeded_workspace(spark, data_dir, workspace_dir)
    create_scorer(workspace, data_dir).run(now)
    return workspace.store.read(SCORES)


def scoring_run_summary(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Run two consecutive scoring passes and summarize each. The second only retries the rejected loans."""
    scorer = create_scorer(
        create_seeded_workspace(spark, data_dir, workspace_dir), data_dir
    )
    summaries = [
        {"pass_number": pass_number, **vars(scorer.run(now))} for pass_number in (1, 2)
    ]
    return create_literal_df(spark, summaries, _PASS_SCHEMA)


def scoring_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Simulate a failure after scores are appended, restart the pass, and count score and ledger rows per loan."""
    workspace = create_seeded_workspace(spark, data_dir, workspace_dir)
    interrupted_scorer = create_scorer(workspace, data_dir)
    with Scratch(spark) as scratch:
        interrupted_scorer.append_scores(
            interrupted_scorer.validate_pending(scratch, now)
        )

    reopened_workspace = Workspace(spark, workspace.root)
    create_scorer(reopened_workspace, data_dir).run(now)
    scores = reopened_workspace.store.read(SCORES).selectExpr(
        "loan_id", "1 AS score_row", "prob_default"
    )
    ledger_entries = reopened_workspace.store.read(LEDGER).selectExpr(
        "loan_id", "1 AS ledger_row", REASONS, "created_at"
    )
    return (
        scores.unionByName(ledger_entries, allowMissingColumns=True)
        .groupBy("loan_id")
        .agg(
            F.expr("count(score_row) AS score_rows"),
            F.expr("count(ledger_row) AS ledger_rows"),
            *(
                F.expr(f"max({name}) AS {name}")
                for name in ("prob_default", REASONS, "created_at")
            ),
        )
    )


def rejection_records(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Write pending loans that fail validation to the scoring rejects CSV, and return a ledger record for each."""
    rejected = keep(
        rejected_rows(validate_book(_read_pending_book(spark, data_dir), now))
    )
    Workspace(spark, workspace_dir).scoring_rejects.replace(
        rejected, keep_if_empty=False
    )
    return ledger.build_rejection_records(rejected)


def rejection_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Upsert ledger entries for pending loans that fail validation, and return the updated ledger."""
    store = create_seeded_workspace(spark, data_dir, workspace_dir, (LEDGER,)).store
    rejected = rejected_rows(validate_book(_read_pending_book(spark, data_dir), now))
    record_rejections(store, ledger.build_rejection_records(rejected), now)
    return store.read(LEDGER)


def rejection_ledger_clear(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Delete ledger entries for pending loans that now pass validation, and return the updated ledger."""
    store = create_seeded_workspace(spark, data_dir, workspace_dir, (LEDGER,)).store
    clear_rejections(store, get_valid_loans(_read_pending_book(spark, data_dir), now))
    return store.read(LEDGER)


def ledger_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open rejections by individual reason, including the oldest rejection for each."""
    return ledger.summarize_rejection_reasons(table(spark, data_dir, LEDGER))


def ledger_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which rejected loans have changed since their ledger snapshot was taken."""
    return ledger.detect_snapshot_changes(
        *(table(spark, data_dir, spec) for spec in (LEDGER, LOANS, CUSTOMERS))
    )


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loans against the scores and ledger to find loans missing from both, and stale or orphaned entries."""
    return ledger.compute_scoring_coverage(
        *(table(spark, data_dir, spec) for spec in (LOANS, CUSTOMERS, SCORES, LEDGER))
    )


def _read_pending_book(spark: SparkSession, data_dir: str) -> LoanBook:
    folder = TableFolder(spark, data_dir)
    return LoanBook.around(
        materialize_unless_small(
            filter_unscored_loans(folder.read(LOANS), folder.read(SCORES))
        ),
        folder,
    )
