"""Validate partner files as they arrive, detecting duplicate loan ids across the whole stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendscope.concurrency import run_concurrently
from lendscope.domain import REASON_SEPARATOR, REASONS
from lendscope.jobs.workspace import Workspace
from lendscope.operators.joins import prefilter_by_keys, semi_join
from lendscope.operators.validation import (
    TRAINING_RULES,
    UNIQUE_ID_RULE,
    rejected_rows,
    validate,
)
from lendscope.schemas import BIGINT, EXTRACTS, TEXT, Field, TableSpec
from lendscope.sources.folder import StreamInput
from lendscope.sources.scratch import Scratch
from lendscope.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    start_foreach_batch,
)

VALID = "valid"

REASON_COUNTS = TableSpec(
    "extract_reason_counts",
    (Field("sender", TEXT), Field("reason", TEXT), Field("row_count", BIGINT)),
    key_width=2,
)
EXTRACT_QUARANTINE = EXTRACTS.extended(Field(REASONS, TEXT)).named("extract_quarantine")
# One row per loan id seen so far. An id that is still unique references its row, which a later duplicate would reject.
SEEN_IDS = TableSpec(
    "extract_loan_ids",
    (
        Field("id_text", TEXT, required=True),
        Field("loan_id", BIGINT),
        Field("extract_row_id", BIGINT),
    ),
)
# Rows whose loan id was unique on arrival. A row is re-read only if a duplicate of its id arrives.
FIRST_LINES = EXTRACTS.named("extract_first_lines")

_BATCH_MARKER_KEY = "batch"
# Null ids count as duplicates of each other, so they map to the same key.
_ID_TEXT_SQL = "coalesce(string(loan_id), '') AS id_text"
_IS_DUPLICATE_SQL = f"contains({REASONS}, '{UNIQUE_ID_RULE.message}') IS TRUE"


def start_extract_validation(
    extracts: StreamInput,
    workspace: Workspace,
    trigger: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain row counts per sender and reason, and quarantine rejected rows with their raw values."""
    counts = workspace.store.table(REASON_COUNTS)
    quarantine = workspace.store.table(EXTRACT_QUARANTINE)
    seen_ids = workspace.store.table(SEEN_IDS)
    first_occurrences = workspace.store.table(FIRST_LINES)

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Seen ids are committed last: a replay before that commit gives the same results, and one after it is skipped.
        if seen_ids.mark(_BATCH_MARKER_KEY) == batch_id:
            return
        extracts.check()
        marks = {_BATCH_MARKER_KEY: batch_id}
        with Scratch(workspace.spark) as scratch:
            candidates = _union_prior_duplicates(
                batch_df, seen_ids.read(), first_occurrences.read(), scratch
            )
            validated = validate(
                candidates, TRAINING_RULES, trigger.clock(), work=scratch
            )
            results = scratch.keep(
                validated.select("loan_id", "line", "is_earlier", REASONS).filter(
                    "line IS NOT NULL"
                )
            )

            def update_counts() -> None:
                if counts.mark(_BATCH_MARKER_KEY) != batch_id:
                    counts.replace(_update_reason_counts(counts.read(), results), marks)

            def update_quarantine() -> None:
                quarantine.merge(rejected_rows(results).select("line.*", REASONS))

            def append_first_occurrences() -> None:
                if first_occurrences.mark(_BATCH_MARKER_KEY) != batch_id:
                    first_occurrences.append(
                        results.filter(f"NOT ({_IS_DUPLICATE_SQL})").select("line.*"),
                        marks,
                    )

            run_concurrently(
                workspace.spark,
                update_counts,
                update_quarantine,
                append_first_occurrences,
            )
            seen_ids.merge(_build_seen_id_rows(results), marks=marks)

    return start_foreach_batch(
        extracts.rows,
        validate_batch,
        workspace.checkpoint("extract_validation"),
        trigger,
    )


def _union_prior_duplicates(
    batch_df: DataFrame,
    seen_ids: DataFrame,
    first_occurrences: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Union the batch with one prior row for each of its previously seen ids, keeping the raw values in ``line``.

    An id already known to be duplicated gets a placeholder row, which only serves to flag the new rows as duplicates.
    """
    candidate_ids = prefilter_by_keys(
        seen_ids.filter("loan_id IS NOT NULL"), batch_df, "loan_id"
    ).union(seen_ids.filter("id_text = ''"))
    matched_ids = scratch.keep(
        candidate_ids.join(
            batch_df.selectExpr(_ID_TEXT_SQL).distinct(), "id_text", "left_semi"
        )
    )
    prior_rows = semi_join(first_occurrences, matched_ids, "extract_row_id")
    placeholders = matched_ids.filter("extract_row_id IS NULL").selectExpr(
        "loan_id", "true AS is_earlier"
    )
    select_exprs = (*EXTRACTS.columns, f"struct({', '.join(EXTRACTS.columns)}) AS line")
    return (
        batch_df.selectExpr(*select_exprs, "false AS is_earlier")
        .union(prior_rows.selectExpr(*select_exprs, "true AS is_earlier"))
        .unionByName(placeholders, allowMissingColumns=True)
    )


def _update_reason_counts(counts: DataFrame, results: DataFrame) -> DataFrame:
    """Count new rows under each of their reasons. Prior rows gain the duplicate reason and no longer count as valid."""
    duplicate_reason = f"'{UNIQUE_ID_RULE.message}'"
    deltas_expr = f"""CASE
        WHEN NOT is_earlier
            THEN map_from_entries(transform(split(coalesce({REASONS}, '{VALID}'), '{REASON_SEPARATOR}'), r -> (r, 1L)))
        WHEN {REASONS} = {duplicate_reason} THEN map({duplicate_reason}, 1L, '{VALID}', -1L)
        ELSE map({duplicate_reason}, 1L)
    END"""
    return (
        counts.union(results.selectExpr("line.sender", f"explode({deltas_expr})"))
        .groupBy("sender", "reason")
        .agg(F.expr("sum(row_count) AS row_count"))
        .filter("row_count > 0")
    )


def _build_seen_id_rows(results: DataFrame) -> DataFrame:
    unique_ids = results.filter(f"NOT ({_IS_DUPLICATE_SQL})").selectExpr(
        _ID_TEXT_SQL, "loan_id", "line.extract_row_id"
    )
    duplicate_ids = (
        results.filter(_IS_DUPLICATE_SQL).selectExpr(_ID_TEXT_SQL, "loan_id").distinct()
    )
    return unique_ids.unionByName(duplicate_ids, allowMissingColumns=True)
