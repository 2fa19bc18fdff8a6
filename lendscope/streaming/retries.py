"""Determine which unscored loans a streaming job needs to retry."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from lendscope.operators.dataset import LoanBook
from lendscope.operators.joins import semi_join
from lendscope.schemas import BOOK_TABLES, REPAYMENTS, TableSpec
from lendscope.sources.base import Source, create_empty_df
from lendscope.sources.scratch import Scratch


@dataclass(frozen=True)
class PendingChanges:
    """Changes since the last successful batch. ``changes`` is None if all loans must be revalidated."""

    changes: LoanBook | None
    is_empty: bool = False

    @property
    def concerns_all(self) -> bool:
        return self.changes is None

    def concerned(self, loans: DataFrame, scratch: Scratch) -> DataFrame:
        """Filter ``loans`` to those that are new or changed, or have a new instalment or a changed borrower."""
        if self.changes is None:
            return loans
        if self.is_empty:
            return create_empty_df(loans.sparkSession, loans.schema)
        return semi_join(
            loans, scratch.keep(self.changes.loan_ids_touched(loans)), "loan_id"
        )


class BookChangeTracker:
    """Tracks changes to selected loan book tables between batches.

    A validation result depends only on the loan, its borrower, its instalments and the date, not on the model. State is
    kept in memory, so the first batch after a start or failure rechecks every loan.
    """

    def __init__(self, source: Source, tables: Sequence[TableSpec] = BOOK_TABLES):
        self._source, self._tables = source, tables
        self._day: date | None = None
        self._seen: dict[TableSpec, Hashable] = {}

    @contextmanager
    def news(self, run_date: date) -> Iterator[PendingChanges]:
        """Yield the pending changes, and mark them as processed if the ``with`` block succeeds."""
        states = {spec: self._source.state(spec) for spec in self._tables}
        yield (
            self._compared(states)
            if run_date == self._day and None not in states.values()
            else PendingChanges(None)
        )
        self._day, self._seen = run_date, states

    def _compared(self, states: dict[TableSpec, Hashable]) -> PendingChanges:
        changes = [
            (
                create_empty_df(self._source.spark, spec.schema)
                if states.get(spec) == self._seen.get(spec)
                # An updated or deleted instalment no longer identifies the loan it originally belonged to.
                else self._source.changes(
                    spec,
                    self._seen[spec],
                    states[spec],
                    additions_only=spec is REPAYMENTS,
                )
            )
            for spec in BOOK_TABLES
        ]
        return (
            PendingChanges(None)
            if any(df is None for df in changes)
            else PendingChanges(LoanBook(*changes), states == self._seen)
        )
