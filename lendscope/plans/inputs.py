"""Shared input readers and workspace helpers for the predefined queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendscope.jobs.scoring import Scorer
from lendscope.jobs.workspace import Workspace
from lendscope.model.bundle import Bundle
from lendscope.model.registry import BundleTableReader
from lendscope.operators.dataset import LoanBook, filter_unscored_loans, join_customers
from lendscope.operators.ledger import with_outcomes
from lendscope.operators.validation import get_valid_loans
from lendscope.schemas import (
    BOOK_TABLES,
    CUSTOMERS,
    EXTRACTS,
    LEDGER,
    LOANS,
    SCORES,
    SCORING_TABLES,
    TableSpec,
)
from lendscope.sources.folder import TableFolder

DEFAULT_AS_OF = datetime(2025, 1, 1)


def table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return TableFolder(spark, data_dir).read(spec)


def read_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the partner extracts with the columns present in the source files."""
    return TableFolder(spark, data_dir).read_as_supplied(EXTRACTS)


def read_loan_book(spark: SparkSession, data_dir: str) -> LoanBook:
    return LoanBook.read(TableFolder(spark, data_dir))


def read_valid_loans(spark: SparkSession, data_dir: str, now: datetime) -> DataFrame:
    return get_valid_loans(read_loan_book(spark, data_dir), now)


def bundles(spark: SparkSession, data_dir: str) -> BundleTableReader:
    return BundleTableReader(TableFolder(spark, data_dir))


def load_current_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    return bundles(spark, data_dir).current()


def create_seeded_workspace(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None,
    tables: tuple[TableSpec, ...] = BOOK_TABLES + SCORING_TABLES,
    output: str | None = None,
) -> Workspace:
    """Create a workspace seeded with tables from ``data_dir``, without copying any data."""
    workspace = Workspace(spark, workspace_dir, output)
    workspace.store.adopt(TableFolder(spark, data_dir), *tables)
    return workspace


def create_scorer(workspace: Workspace, data_dir: str) -> Scorer:
    """Create a scorer for the workspace's loan book that uses the current bundle in ``data_dir``."""
    return Scorer(
        workspace.store,
        workspace.store,
        bundles(workspace.spark, data_dir),
        workspace.scoring_rejects,
    )


def snapshot_pending_loan_ids(workspace: Workspace) -> DataFrame:
    """Snapshot the ids of unscored loans that have a borrower. Later scoring passes do not affect the result."""
    loans, customers, scores = (
        workspace.store.read(spec) for spec in (LOANS, CUSTOMERS, SCORES)
    )
    return join_customers(
        filter_unscored_loans(loans, scores), customers, keys_like=loans
    ).select("loan_id", "customer_id")


def read_scoring_outcomes(workspace: Workspace, loans: DataFrame) -> DataFrame:
    return with_outcomes(
        loans, workspace.store.read(SCORES), workspace.store.read(LEDGER)
    )
