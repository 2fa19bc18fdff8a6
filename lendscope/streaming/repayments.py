"""Incrementally update per-loan repayment features from a stream of instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendscope.domain import REPAYMENT_FEATURES
from lendscope.jobs.workspace import Workspace
from lendscope.operators.repayments import (
    derive_figures_from_totals,
    aggregate_repayments,
)
from lendscope.schemas import MODEL_DATASET, TableSpec
from lendscope.sources.folder import StreamInput
from lendscope.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    start_foreach_batch,
)

LOAN_FIGURES = TableSpec(
    "repayment_figures", MODEL_DATASET.pick("loan_id", *REPAYMENT_FEATURES)
)


def start_repayment_rollup(
    repayments: StreamInput,
    workspace: Workspace,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain the ``repayment_figures`` table from a stream of instalments.

    The state store holds five exact totals per loan. There is no watermark, because late-arriving instalments must
    always be counted. Each micro-batch upserts the features of the affected loans, so replays are idempotent.
    """
    table = workspace.store.table(LOAN_FIGURES)

    def upsert_batch(totals: DataFrame, batch_id: int) -> None:
        repayments.check()
        table.merge(derive_figures_from_totals(totals))

    checkpoint = workspace.checkpoint(LOAN_FIGURES.name)
    return start_foreach_batch(
        aggregate_repayments(repayments.rows),
        upsert_batch,
        checkpoint,
        trigger,
        output_mode="update",
    )
