"""The rejection ledger: one open entry per loan that could not be scored, with the reasons and a data snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.domain import REASON_SEPARATOR, REASONS
from lendscope.functions.clock import timestamp_ntz_literal
from lendscope.functions.parsing import replace_bare_nan_with_null, parse_json_object
from lendscope.functions.text import strip_sql
from lendscope.operators.dataset import join_customers
from lendscope.operators.joins import skew_aware_join, prefilter_by_keys, semi_join
from lendscope.operators.ordered import with_row_numbers
from lendscope.schemas import LEDGER
from lendscope.sources.scratch import Scratch

# Provenance values recorded on ledger entries.
SCORING_STAGE = "scoring_validation"
SINGLE_PASS_SCRIPT = "score_loan_once"
DAEMON_SCRIPT = "score_loan_daemon"
UNKNOWN_REASON = "Unknown validation failure"

# Snapshot fields used for change detection, in reporting order.
TRACKED_FIELDS = (
    "annual_income",
    "city",
    "intrest_rate",
    "loan_amount",
    "loan_terms_month",
    "state",
)
_TRACKED_TEXT_FIELDS = ("city", "state")


def build_rejection_records(
    rejected_df: DataFrame,
    source_script: str = SINGLE_PASS_SCRIPT,
    stage: str = SCORING_STAGE,
) -> DataFrame:
    """Build one record per rejected row, with the full row as a JSON snapshot. Rows without a loan id are skipped."""
    reasons = (
        F.col(REASONS) if REASONS in rejected_df.columns else F.lit(UNKNOWN_REASON)
    )
    return rejected_df.filter("loan_id IS NOT NULL").select(
        "loan_id",
        "customer_id",
        F.lit(stage).alias("rejection_stage"),
        reasons.alias(REASONS),
        F.lit(source_script).alias("source_script"),
        F.expr(
            "to_json(struct(*), map('ignoreNullFields', 'false')) AS snapshot_payload"
        ),
    )


def deduplicate_by_loan_id(records: DataFrame) -> DataFrame:
    """Keep one record per loan when supplied data has duplicate ids. The result is independent of row order."""
    non_key_cols = [name for name in records.columns if name != "loan_id"]
    return (
        records.groupBy("loan_id")
        .agg(F.max(F.struct(*non_key_cols)).alias("record"))
        .select("loan_id", "record.*")
    )


def build_ledger_upserts(
    records: DataFrame, ledger: DataFrame, now: datetime
) -> DataFrame:
    """Build the ledger rows to upsert from rejection records, preserving ``created_at`` for existing entries."""
    existing_df = prefilter_by_keys(
        ledger.select("loan_id", "created_at"), records, "loan_id"
    ).selectExpr("*", "true AS is_known")
    now_ts = timestamp_ntz_literal(now)
    timestamps = {
        "created_at": F.when(F.col("is_known"), F.col("created_at")).otherwise(now_ts),
        "updated_at": now_ts,
    }
    return (
        records.join(existing_df, "loan_id", "left")
        .withColumns(timestamps)
        .select(LEDGER.columns)
    )


def find_ledger_loan_ids(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the ids of the ``loans`` that have a ledger entry."""
    ledger_ids = ledger.select("loan_id")
    return semi_join(
        ledger_ids,
        prefilter_by_keys(loans.select("loan_id"), ledger_ids, "loan_id"),
        "loan_id",
    )


def find_pending_loans_and_stale_entries(
    loans: DataFrame, scores: DataFrame, ledger: DataFrame, work: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the unscored ``loans`` and the ids of ledger entries that have a score, scanning ``scores`` once."""
    combined_df = loans.selectExpr("*", "false AS is_entry").unionByName(
        ledger.selectExpr("loan_id", "true AS is_entry"), allowMissingColumns=True
    )
    scored_ids = prefilter_by_keys(
        scores.select("loan_id"), combined_df, "loan_id"
    ).selectExpr("loan_id", "true AS is_scored")
    pending_or_stale_df = work.keep(
        combined_df.join(scored_ids, "loan_id", "left").filter(
            "is_entry = (is_scored IS NOT NULL)"
        )
    )
    return pending_or_stale_df.filter("NOT is_entry").select(
        loans.columns
    ), pending_or_stale_df.filter("is_entry").select("loan_id")


def with_outcomes(loans: DataFrame, scores: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join each loan to its stored score and ledger entry, and add ``outcome``, which is null if it has neither."""
    scored_df = scores.drop("customer_id").selectExpr("*", "'scored' AS score_outcome")
    rejected_df = ledger.drop("customer_id").selectExpr(
        "*", "'rejected' AS ledger_outcome"
    )
    return (
        loans.join(scored_df, "loan_id", "left")
        .join(rejected_df, "loan_id", "left")
        .withColumn("outcome", F.expr("coalesce(score_outcome, ledger_outcome)"))
        .drop("score_outcome", "ledger_outcome")
    )


def summarize_rejection_reasons(ledger: DataFrame) -> DataFrame:
    """Return the occurrence count, loan count and earliest entry time per reason, numbered in code point order."""
    reasons_sql = f"array_remove(transform(split({REASONS}, '{REASON_SEPARATOR}'), piece -> {strip_sql('piece')}), '')"
    counts = (
        ledger.selectExpr("created_at", f"{reasons_sql} AS pieces")
        .selectExpr("*", "explode(array_distinct(pieces)) AS reason")
        .groupBy("reason")
        .agg(
            F.expr(
                "sum(size(pieces) - size(array_remove(pieces, reason))) AS occurrences"
            ),
            F.expr("count(*) AS loans"),
            F.expr("min(created_at) AS oldest_created_at"),
        )
    )
    return with_row_numbers(counts, ["reason"], "position").select(
        "reason", "position", *counts.columns[1:]
    )


def detect_snapshot_changes(
    ledger: DataFrame, loans: DataFrame, customers: DataFrame
) -> DataFrame:
    """Report, per entry, whether its loan is missing, its snapshot is unparseable, or which tracked fields changed."""
    rejected_loans = loans.join(ledger.select("loan_id"), "loan_id", "left_semi")
    current_df = join_customers(rejected_loans, customers, keys_like=loans).selectExpr(
        "loan_id", f"{_tracked_fields_sql('')} AS now"
    )
    # Project the tracked fields before the join to avoid shuffling the full JSON snapshots.
    parsed_df = ledger.select(
        "loan_id",
        parse_json_object(replace_bare_nan_with_null("snapshot_payload")).alias(
            "members"
        ),
    )
    snapshot_df = parsed_df.selectExpr(
        "loan_id",
        f"if(members IS NULL, NULL, {_tracked_fields_sql('members.')}) AS was",
    )
    changed_fields_sql = ", ".join(
        f"if(was.{name} <=> now.{name}, NULL, '{name}')" for name in TRACKED_FIELDS
    )
    status_sql = """CASE
        WHEN now IS NULL THEN 'gone' WHEN was IS NULL THEN 'unreadable' WHEN was = now THEN 'unchanged' ELSE 'changed'
    END"""
    return (
        snapshot_df.join(current_df, "loan_id", "left")
        .selectExpr("*", f"{status_sql} AS finding")
        .selectExpr(
            "loan_id",
            "finding",
            f"if(finding = 'changed', concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields",
        )
    )


def _tracked_fields_sql(prefix: str) -> str:
    """Build a SQL struct of the tracked fields, normalized for comparison: strings trimmed, numbers cast to double."""
    field_exprs = {
        name: f"try_cast({prefix}{name} AS double)" for name in TRACKED_FIELDS
    }
    field_exprs |= {name: strip_sql(f"{prefix}{name}") for name in _TRACKED_TEXT_FIELDS}
    return f"struct({', '.join(f'{expr} AS {name}' for name, expr in field_exprs.items())})"


def compute_scoring_coverage(
    loans: DataFrame, customers: DataFrame, scores: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count loan ids by whether they have a loan record, a matching customer, a score and a ledger entry."""
    flags = ("in_book", "has_borrower", "has_score", "in_ledger")
    flagged_loans = skew_aware_join(
        loans.selectExpr("loan_id", "customer_id", "loan_amount", "true AS in_book"),
        customers.selectExpr("customer_id", "true AS has_borrower"),
        "customer_id",
        "left",
        spread_by=["loan_id"],
    )
    return (
        flagged_loans.unionByName(
            scores.selectExpr("loan_id", "true AS has_score"), allowMissingColumns=True
        )
        .unionByName(
            ledger.selectExpr("loan_id", "true AS in_ledger"), allowMissingColumns=True
        )
        .groupBy("loan_id")
        .agg(
            *(F.expr(f"count({flag}) > 0 AS {flag}") for flag in flags),
            F.expr("max(loan_amount) AS amount"),
        )
        .groupBy(*flags)
        .agg(
            F.expr("count(*) AS loans"),
            F.expr("CAST(coalesce(sum(amount), 0) AS decimal(30, 2)) AS total_amount"),
            F.expr("min(loan_id) AS first_loan_id"),
        )
    )
