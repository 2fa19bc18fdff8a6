"""Read-only data quality checks to run on a source before training or scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from lendscope.functions.clock import utc_now
from lendscope.jobs.dataset import read_named_dataset
from lendscope.operators.audit import find_constraint_violations
from lendscope.operators.dataset import LoanBook, count_table_rows
from lendscope.operators.quality import build_inspection_report
from lendscope.operators.validation import (
    TRAINING_COLUMNS,
    TRAINING_RULES,
    validate,
    validate_book,
)
from lendscope.schemas import BOOK_TABLES, SCORING_TABLES
from lendscope.sources.base import Source
from lendscope.sources.scratch import NoScratch


def count_tables(source: Source) -> DataFrame:
    """Return row counts for the source tables and model dataset as a health check. Raise if a table is unreadable."""
    source.verify(*BOOK_TABLES)
    return count_table_rows(LoanBook.read(source))


def inspect_dataset(
    source: Source, as_of: date | None = None, dataset_name: str | None = None
) -> DataFrame:
    """Validate the loan book or a named dataset for training, and report counts, rejection reasons and sample rows."""
    as_of = as_of or utc_now()
    if dataset_name:
        dataset = read_named_dataset(source, dataset_name, TRAINING_COLUMNS)
        return build_inspection_report(
            validate(dataset, TRAINING_RULES, as_of, work=NoScratch())
        )
    source.verify(*BOOK_TABLES)
    return build_inspection_report(validate_book(LoanBook.read(source), as_of))


def audit_tables(source: Source, store: Source) -> DataFrame:
    """Return constraint violations for the loan book in ``source`` and the scores and rejection ledger in ``store``."""
    tables = {spec: source.read(spec) for spec in BOOK_TABLES} | {
        spec: store.read(spec) for spec in SCORING_TABLES
    }
    return find_constraint_violations(tables)
