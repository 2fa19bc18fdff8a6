"""Expose the model dataset to other jobs as a view or an incrementally refreshed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendscope.domain import DEFAULT_DATASET_NAME
from lendscope.operators.dataset import LoanBook, build_dataset_rows, model_dataset
from lendscope.operators.joins import (
    materialize_unless_small,
    prefilter_by_keys,
    semi_join,
)
from lendscope.operators.repayments import (
    LATENESS_TOTAL_FIELDS,
    TOTAL_COLUMNS,
    increment_repayment_totals,
    with_repayment_figures,
)
from lendscope.schemas import (
    BOOK_TABLES,
    CUSTOMERS,
    LOANS,
    MODEL_DATASET,
    REPAYMENTS,
    TableSpec,
)
from lendscope.sources.base import Source
from lendscope.sources.scratch import Scratch
from lendscope.sources.store import ProgressMarkers, Store


def create_dataset_view(source: Source, name: str = DEFAULT_DATASET_NAME) -> DataFrame:
    """Build the model dataset, register it as the temporary view ``name``, and return it."""
    dataset = model_dataset(LoanBook.read(source))
    dataset.createOrReplaceTempView(name)
    return dataset


def read_named_dataset(
    source: Source, name: str, required_columns: Sequence[str]
) -> DataFrame:
    """Read the table or view ``name`` as a model dataset. Only ``required_columns`` must be present."""
    spec = MODEL_DATASET.named(name).needing(*required_columns)
    source.verify(spec)
    return source.read(spec)


class MaterializedDataset:
    """The model dataset, materialized in the same store as its source tables.

    The processed version of each source table is committed atomically with the rows, so every instalment is
    counted exactly once, even when loads and refreshes are interleaved or interrupted.
    """

    def __init__(self, store: Store, name: str = DEFAULT_DATASET_NAME):
        self._store = store
        self._table = store.table(
            MODEL_DATASET.extended(*LATENESS_TOTAL_FIELDS).named(name)
        )

    def read(self) -> DataFrame:
        return self._table.read().select(MODEL_DATASET.columns)

    def refresh(self) -> None:
        """Refresh incrementally, merging only loans affected by inserts, updates or deletes in the source tables.

        Do a full rebuild on the first run, or after a source table is overwritten or an existing instalment changes.
        """
        versions = {spec.name: self._store.table(spec).version for spec in BOOK_TABLES}
        if all(self._table.mark(name) == version for name, version in versions.items()):
            return
        changes = [self._changes(spec) for spec in BOOK_TABLES]
        if any(df is None for df in changes):
            self._table.replace(
                model_dataset(LoanBook.read(self._store), self._table.spec), versions
            )
            return
        with Scratch(self._store.spark) as scratch:
            self._merge(LoanBook(*changes), versions, scratch)

    def _changes(self, spec: TableSpec) -> DataFrame | None:
        last_version = self._table.mark(spec.name)
        return (
            None
            if last_version is None
            else self._store.table(spec).changes_since(
                last_version, additions_only=spec is REPAYMENTS
            )
        )

    def _merge(
        self, changes: LoanBook, versions: ProgressMarkers, scratch: Scratch
    ) -> None:
        """Merge changes, incrementing existing loans' totals. Read repayment history only for newly added loans."""
        all_loans = self._store.read(LOANS)
        affected_ids = scratch.keep(changes.loan_ids_touched(all_loans))
        loans = materialize_unless_small(
            semi_join(all_loans, affected_ids, "loan_id"), scratch
        )
        existing_totals = materialize_unless_small(
            semi_join(
                self._table.read().select("loan_id", *TOTAL_COLUMNS),
                affected_ids,
                "loan_id",
            ),
            scratch,
        )
        new_loans = materialize_unless_small(
            loans.join(existing_totals, "loan_id", "left_anti"), scratch
        )
        loans_with_totals = increment_repayment_totals(
            loans.join(existing_totals, "loan_id"), changes.repayments
        ).unionByName(
            with_repayment_figures(
                new_loans,
                prefilter_by_keys(self._store.read(REPAYMENTS), new_loans, "loan_id"),
            )
        )
        customers = prefilter_by_keys(self._store.read(CUSTOMERS), loans, "customer_id")
        upserts = scratch.keep(
            build_dataset_rows(
                loans_with_totals, customers, self._table.spec, keys_like=loans
            )
        )
        self._table.merge(
            upserts, existing_totals.join(upserts, "loan_id", "left_anti"), versions
        )
