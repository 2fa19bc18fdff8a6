"""Scheduled drift check: compare the loan book with the published model and retrain only if drift is detected."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from lendscope.domain import DEFAULT_MODEL_VERSION
from lendscope.functions.clock import utc_now
from lendscope.jobs.training import train
from lendscope.jobs.workspace import Workspace
from lendscope.model.monitoring import summarize_drift
from lendscope.operators.dataset import LoanBook
from lendscope.operators.validation import get_valid_loans
from lendscope.schemas import BOOK_TABLES
from lendscope.sources.base import Source

# Drift thresholds: a feature's mean shift in standard deviations, and the fraction of loans with an unseen category.
SHIFT_LIMIT = 0.1
UNSEEN_SHARE_LIMIT = 0.05

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DriftCheckResult:
    """Metrics on the valid loans for the model that was current when the check began. They are None without loans."""

    model_version: str
    loans: int
    max_shift: float | None
    unseen_loans: int
    brier_score: float | None
    retrained: bool


def retrain_if_drifted(
    source: Source,
    workspace: Workspace,
    now: datetime | None = None,
    shift_limit: float = SHIFT_LIMIT,
    unseen_share_limit: float = UNSEEN_SHARE_LIMIT,
    model_version: str = DEFAULT_MODEL_VERSION,
) -> DriftCheckResult:
    """Check the current bundle against the loan book in one pass. Retrain on drift; otherwise write nothing.

    The new model reuses the current model's features, so deliberately excluded features stay excluded.
    """
    now = now or utc_now()
    bundle = workspace.models.current()
    source.verify(*BOOK_TABLES)
    stats = summarize_drift(
        get_valid_loans(LoanBook.read(source), now), bundle.model
    ).first()
    drifted = stats.loans > 0 and (
        stats.max_shift > shift_limit
        or stats.unseen_loans / stats.loans > unseen_share_limit
    )
    if drifted:
        train(source, workspace, model_version, now, bundle.model.features)
    result = DriftCheckResult(bundle.model_version, **stats.asDict(), retrained=drifted)
    log.info("%s", result)
    return result
