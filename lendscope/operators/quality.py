"""Data quality reports: validation failures, their senders, and numeric feature profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.domain import NUMERIC_FEATURES, REASONS
from lendscope.operators.joins import get_shuffle_partitions
from lendscope.operators.validation import count_validation_results

PREVIEW_ROWS = 5
GROUPS_PER_PARTITION = 4
# The relative rank error of approximate quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_ROW_COUNT_COLUMNS = ("total_rows", "valid_rows", "rejected_rows")


def build_inspection_report(
    validated_df: DataFrame, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Report row counts, counts per reason, and the valid and rejected loans with the lowest ids.

    Runs in one pass without materializing: three narrow columns are hashed into evenly sized buckets, and a single
    aggregation counts the rows and collects the first few loans per bucket. Empty input gives an empty report.
    """
    bucket_sql = f"pmod(xxhash64(loan_id, customer_id), {get_shuffle_partitions(validated_df.sparkSession) * GROUPS_PER_PARTITION})"
    row_number_sql = f"row_number() OVER (PARTITION BY {bucket_sql}, {REASONS} IS NULL ORDER BY loan_id, customer_id, {REASONS})"
    ranked_df = validated_df.selectExpr(
        "loan_id", "customer_id", REASONS, f"{row_number_sql} AS place"
    )
    preview_sql = f"collect_list(struct(loan_id, customer_id, {REASONS})) FILTER (WHERE place <= {preview_rows})"
    counts = count_validation_results(
        ranked_df, also=[F.expr(f"sort_array({preview_sql}) AS firsts")]
    ).filter("total_rows > 0")

    def build_count_section(counts_sql: str) -> str:
        return f"transform({counts_sql}, line -> {_report_row_sql('line.reason', 'line.row_count', 'NULL', 'NULL')})"

    def build_sample_section(condition: str) -> str:
        sample_sql = f"slice(filter(firsts, line -> line.{REASONS} {condition}), 1, {preview_rows})"
        return f"transform({sample_sql}, line -> {_report_row_sql(f'line.{REASONS}', 'NULL', 'line.loan_id', 'line.customer_id')})"

    totals_sql = ", ".join(
        f"struct('{name}' AS reason, {name} AS row_count)"
        for name in _ROW_COUNT_COLUMNS
    )
    sections_sql = f"""map(
        'summary', {build_count_section(f"array({totals_sql})")},
        'reason', {build_count_section("breakdown")},
        'valid_sample', {build_sample_section("IS NULL")},
        'rejected_sample', {build_sample_section("IS NOT NULL")}
    )"""
    return (
        counts.selectExpr(f"explode({sections_sql}) AS (section, lines)")
        .selectExpr("section", "posexplode(lines) AS (index, line)")
        .selectExpr("section", "index + 1 AS position", "line.*")
    )


def _report_row_sql(detail: str, row_count: str, loan_id: str, customer_id: str) -> str:
    return f"struct({detail} AS detail, {row_count} AS row_count, {loan_id} AS loan_id, {customer_id} AS customer_id)"


def summarize_validation_by(validated_df: DataFrame, group_col: str) -> DataFrame:
    """Return row counts and the most frequent rejection reason per group, breaking ties by code point order."""
    return (
        count_validation_results(validated_df, group_col)
        .withColumn(
            "top_reason_rows", F.expr("coalesce(array_max(breakdown.row_count), 0L)")
        )
        .selectExpr(
            group_col,
            *_ROW_COUNT_COLUMNS,
            "get(filter(breakdown, counter -> counter.row_count = top_reason_rows), 0).reason AS top_reason",
            "top_reason_rows",
        )
    )


def summarize_duplicate_loan_ids(extracts: DataFrame) -> DataFrame:
    """Return duplicate loan ids with the number of distinct rows and senders for each.

    Rows are aggregated in stages, each with map-side partial aggregation, so no single task has to hold all the
    rows for one id.
    """
    content_cols = [name for name in extracts.columns if name != "extract_row_id"]
    variants = extracts.groupBy(*content_cols).agg(
        F.expr("count(*) AS copies"), F.expr("min(extract_row_id) AS first_id")
    )
    per_sender = variants.groupBy("loan_id", "sender").agg(
        F.expr("sum(copies) AS copies"),
        F.expr("count(*) AS variants"),
        F.expr("min(first_id) AS first_id"),
    )
    per_id = per_sender.groupBy("loan_id").agg(
        F.expr("sum(copies) AS copies"),
        F.expr("sum(variants) AS variants"),
        F.expr("count(sender) AS senders"),
        F.expr("min(first_id) AS first_row_id"),
    )
    return per_id.filter("copies > 1")


def profile_features(
    df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Profile numeric features in one pass: exact counts, min, max, and approximate 1st, 50th and 99th percentiles."""
    profiles_sql = ", ".join(f"""struct(
            '{name}' AS feature,
            count({name}) AS filled,
            count(*) - count({name}) AS missing,
            double(min({name})) AS lowest,
            percentile_approx(double({name}), array(0.01, 0.5, 0.99), {SKETCH_ACCURACY}) AS percentiles,
            double(max({name})) AS highest
        )""" for name in features)
    return (
        df.selectExpr(f"array({profiles_sql}) AS profiles")
        .selectExpr("inline(profiles)")
        .selectExpr(
            "feature",
            "filled",
            "missing",
            "lowest",
            "percentiles[0] AS p01",
            "percentiles[1] AS p50",
            "percentiles[2] AS p99",
            "highest",
        )
    )
