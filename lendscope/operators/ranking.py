"""Metrics for default predictions: ROC and precision-recall curves, ROC AUC, average precision and Brier score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.joins import skew_aware_join
from lendscope.operators.ordered import (
    SLICE_COLUMN,
    slice_by_value,
    with_descending_running_totals,
)
from lendscope.sources.scratch import keep

# Histogram resolution for the approximate metrics. Binning by log-odds keeps bins narrow near probabilities 0 and 1.
BINS_PER_LOG_ODDS = 1024
MAX_LOG_ODDS = 750
# Maximum absolute error allowed in the approximate metrics.
AUC_TOLERANCE = 0.002
AVERAGE_PRECISION_TOLERANCE = 0.005

_CLASS_COUNTS = (
    "count_if(default_flag = 1) AS defaults",
    "count_if(default_flag = 0) AS sound",
)

# Aggregates over curve points. For AUC, each non-default counts the defaults ranked above it, with ties counting half.
_CURVE_TOTALS = {
    "loans": "sum(defaults + sound)",
    "defaults": "sum(defaults)",
    "roc_auc": "try_divide(sum(sound * (tp - defaults / 2)), double(sum(defaults)) * sum(sound))",
    "average_precision": "try_divide(sum(defaults * (tp / (tp + fp))), sum(defaults))",
}


def compute_ranking_curve(predictions: DataFrame) -> DataFrame:
    """Compute each model version's ROC and precision-recall curves, with one point per distinct probability."""
    return _compute_cumulative_counts(predictions).selectExpr(
        "model_version",
        "prob",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        "try_divide(tp, total_defaults) AS recall",
        "try_divide(fp, total_sound) AS false_positive_rate",
    )


def ranking_metrics(predictions: DataFrame) -> DataFrame:
    """Compute exact ROC AUC, average precision and Brier score per version, to four decimals; null if undefined."""
    metrics = ("roc_auc", "average_precision", "brier_score")
    return _compute_exact_metrics(predictions).withColumns(
        {name: F.expr(f"round({name}, 4)") for name in metrics}
    )


def compute_approx_ranking_metrics(
    predictions: DataFrame,
    auc_tolerance: float = AUC_TOLERANCE,
    average_precision_tolerance: float = AVERAGE_PRECISION_TOLERANCE,
) -> DataFrame:
    """Estimate ROC AUC and average precision per model version in one pass, without sorting the loans.

    Loans in the same bin are treated as ties. The histogram also bounds the resulting error, and any version whose
    bound exceeds a tolerance falls back to the exact computation.
    """
    log_odds = (
        f"coalesce(ln(prob), -{MAX_LOG_ODDS}) - coalesce(ln(1 - prob), -{MAX_LOG_ODDS})"
    )
    cumulative_window = (
        "OVER (PARTITION BY model_version ORDER BY bin DESC ROWS UNBOUNDED PRECEDING)"
    )
    best_precision = "tp / (tp + fp - sound)"
    worst_precision = "(tp - defaults + 1) / (tp - defaults + 1 + fp)"
    auc_error = "try_divide(sum(if(is_tie, 0, defaults / 2 * sound)), double(sum(defaults)) * sum(sound))"
    precision_error = f"""try_divide(
        sum(if(is_tie OR defaults = 0, 0, defaults * ({best_precision} - {worst_precision}))), sum(defaults)
    )"""
    exceeds_tolerance = f"({auc_error} > {auc_tolerance}D OR {precision_error} > {average_precision_tolerance}D) IS TRUE"
    estimates = keep(
        predictions.groupBy(
            "model_version", F.expr(f"floor(({log_odds}) * {BINS_PER_LOG_ODDS}) AS bin")
        )
        .agg(*map(F.expr, _CLASS_COUNTS), F.expr("min(prob) = max(prob) AS is_tie"))
        .selectExpr(
            "*",
            f"sum(defaults) {cumulative_window} AS tp",
            f"sum(sound) {cumulative_window} AS fp",
        )
        .groupBy("model_version")
        .agg(
            *(
                F.expr(f"{expr} AS {name}")
                for name, expr in {
                    **_CURVE_TOTALS,
                    "in_doubt": exceeds_tolerance,
                }.items()
            )
        )
    )
    within_tolerance_df = estimates.filter("NOT in_doubt").drop("in_doubt")
    fallback_versions = estimates.filter("in_doubt").select("model_version")
    if fallback_versions.isEmpty():
        return within_tolerance_df
    exact_df = _compute_exact_metrics(
        skew_aware_join(predictions, fallback_versions, "model_version", "left_semi")
    )
    return within_tolerance_df.unionByName(exact_df.drop("brier_score"))


def _compute_exact_metrics(predictions: DataFrame) -> DataFrame:
    brier_score = "sum(defaults * (1 - prob) * (1 - prob) + sound * prob * prob) / sum(defaults + sound)"
    agg_exprs = {**_CURVE_TOTALS, "brier_score": brier_score}
    return (
        _compute_cumulative_counts(predictions)
        .groupBy("model_version")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )


def _compute_cumulative_counts(predictions: DataFrame) -> DataFrame:
    """Return class counts, cumulative ``tp`` and ``fp``, and version totals per version and distinct probability.

    Ties are aggregated before the sort, so skew in model version or probability cannot produce an oversized task.
    """
    class_counts = (
        slice_by_value(predictions, "prob")
        .groupBy("model_version", SLICE_COLUMN, "prob")
        .agg(*map(F.expr, _CLASS_COUNTS))
    )
    cumulative_counts = with_descending_running_totals(
        class_counts, "model_version", "prob", ["defaults", "sound"]
    )
    return cumulative_counts.withColumnsRenamed(
        {"running_defaults": "tp", "running_sound": "fp"}
    )
