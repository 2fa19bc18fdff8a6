"""Export the scored portfolio as CSV for reporting."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendscope.jobs.dataset import read_named_dataset
from lendscope.operators.portfolio import (
    EXPORT_COLUMNS,
    build_scored_dataset,
    build_scored_portfolio,
)
from lendscope.schemas import CUSTOMERS, LOANS, SCORES
from lendscope.sources.base import Source
from lendscope.sources.reports import CsvReport
from lendscope.sources.scratch import Scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    rows: DataFrame
    row_count: int
    folder: str


def export_portfolio(
    source: Source,
    store: Source,
    report: CsvReport,
    dataset_name: str | None = None,
    work: Scratch | None = None,
) -> ExportResult:
    """Join scores in ``store`` with loans and borrowers in ``source`` and overwrite ``report`` in a single pass.

    If ``dataset_name`` is given, loans and borrowers are read only from that source table or view.

    Pass ``work`` when reusing the returned rows: they are materialized there, so the joins run only once.
    Reading the CSV back is lossy: fractional seconds are dropped, and empty strings become null.
    """
    if dataset_name:
        portfolio = build_scored_dataset(
            read_named_dataset(source, dataset_name, EXPORT_COLUMNS), store.read(SCORES)
        )
    else:
        portfolio = build_scored_portfolio(
            source.read(LOANS), source.read(CUSTOMERS), store.read(SCORES)
        )
    if work:
        portfolio = work.keep(portfolio)
    result = ExportResult(portfolio, report.replace(portfolio), report.location())
    log.info("Exported %s loans to %s", result.row_count, result.folder)
    return result
