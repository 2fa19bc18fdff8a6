"""Score loans continuously, either from a file stream or by polling a non-file source."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendscope.jobs.scoring import Scorer
from lendscope.jobs.workspace import Workspace
from lendscope.operators.joins import semi_join
from lendscope.operators.ledger import DAEMON_SCRIPT
from lendscope.operators.validation import valid_rows
from lendscope.schemas import BIGINT, CUSTOMERS, LOANS, REPAYMENTS, Field
from lendscope.sources.folder import StreamInput
from lendscope.sources.scratch import Scratch
from lendscope.streaming.retries import BookChangeTracker
from lendscope.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    create_heartbeat_stream,
    start_foreach_batch,
    with_heartbeat,
)

# Loans that have been received but not yet scored.
WAITING_LOANS = LOANS.extended(Field("arrived_at", BIGINT)).named("waiting_loans")


class ArrivalScorer:
    """Scores incoming loans using the current tables and model bundle.

    Loans left unscored, because they were rejected or their borrower is not yet known, are stored in a retry table so
    that old loan files are never re-read. A waiting loan is retried when it is resent (using its latest record), when
    its borrower or instalments change, and on each new day. A run with no new loans and nothing to retry is a no-op.
    """

    def __init__(self, scorer: Scorer, workspace: Workspace):
        self._scorer = replace(scorer, source_script=DAEMON_SCRIPT)
        self._waiting = workspace.store.table(WAITING_LOANS)
        self._watcher = BookChangeTracker(scorer.source, (CUSTOMERS, REPAYMENTS))

    def run(self, new_loans: DataFrame, now: datetime) -> None:
        with self._watcher.news(now.date()) as changes:
            if changes.is_empty and new_loans.isEmpty():
                return
            with Scratch(self._scorer.store.spark) as scratch:
                new_loans, waiting_loans = scratch.keep(new_loans), self._waiting.read()
                to_retry = changes.concerned(waiting_loans, scratch)
                if not changes.concerns_all:
                    to_retry = scratch.keep(
                        to_retry.union(semi_join(waiting_loans, new_loans, "loan_id"))
                    )
                    if new_loans.isEmpty() and to_retry.isEmpty():
                        return
                to_score = _get_latest_loan_records(to_retry.unionByName(new_loans))
                batch = self._scorer.validate_pending(
                    scratch, now, to_score, is_partial=not changes.concerns_all
                )
                self._scorer.store_verdicts(batch)
                unscored = batch.pending.join(
                    valid_rows(batch.checked), "loan_id", "left_anti"
                )
                self._waiting.merge(
                    unscored,
                    to_retry.select("loan_id")
                    .distinct()
                    .join(unscored, "loan_id", "left_anti"),
                )


def start_scoring_daemon(
    loan_files: StreamInput,
    scorer: Scorer,
    workspace: Workspace,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
    *,
    retry_when_idle: bool = True,
) -> StreamingQuery:
    """Start a query that scores each micro-batch of loan files with an ``ArrivalScorer``.

    With ``retry_when_idle``, check for changes on every trigger, even if no files have arrived. This setting must not
    change between runs in the same workspace.
    """
    arrival_scorer = ArrivalScorer(scorer, workspace)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        loan_files.check()
        arrival_scorer.run(batch_df, trigger.clock())

    loans = loan_files.rows.selectExpr(
        "*", "unix_micros(_metadata.file_modification_time) AS arrived_at"
    )
    stream = with_heartbeat(loans) if retry_when_idle else loans
    return start_foreach_batch(
        stream, score_batch, workspace.checkpoint("scoring_daemon"), trigger
    )


def start_polling(
    scorer: Scorer, workspace: Workspace, trigger: TriggerConfig = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Run the scorer over the whole source on every trigger. Suited to a database that filters pending loans itself."""
    scorer = replace(scorer, source_script=DAEMON_SCRIPT)

    def score_pending(_: DataFrame, batch_id: int) -> None:
        scorer.run(trigger.clock())

    return start_foreach_batch(
        create_heartbeat_stream(workspace.spark),
        score_pending,
        workspace.checkpoint("polling"),
        trigger,
    )


def _get_latest_loan_records(loans: DataFrame) -> DataFrame:
    latest_record = F.max(F.struct("arrived_at", *LOANS.columns[1:])).alias("loan")
    return (
        loans.filter("loan_id IS NOT NULL")
        .groupBy("loan_id")
        .agg(latest_record)
        .select("loan_id", "loan.*")
    )
