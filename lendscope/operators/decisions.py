"""Evaluate decision thresholds: confusion counts, classification metrics and threshold selection.

Here and in the other evaluation modules, ``predictions`` has a non-null ``model_version``, a ``default_flag`` of 0 or
1 and a ``prob`` in [0, 1]. A loan is predicted to default if its probability is at least the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.domain import DEFAULT_THRESHOLD

# Candidate thresholds are the integer percentages in this inclusive range.
MIN_THRESHOLD_PERCENT = 5
MAX_THRESHOLD_PERCENT = 95

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


# Each metric uses a single division, so that accumulated floating-point error cannot hide an exact rounding tie.
_METRIC_EXPRS = {
    "balanced_accuracy": f"""coalesce(
        try_divide(double(tp) * (tn + fp) + double(tn) * (tp + fn), 2D * (tp + fn) * (tn + fp)),
        {_safe_divide_sql("tp + tn", "tp + fp + tn + fn")}
    )""",
    "f1": _safe_divide_sql("2 * tp", "2 * tp + fp + fn"),
    "precision": _safe_divide_sql("tp", "tp + fp"),
    "recall": _safe_divide_sql("tp", "tp + fn"),
}
METRIC_NAMES = tuple(_METRIC_EXPRS)


def compute_decision_metrics(
    predictions: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the confusion counts and the four metrics at ``threshold`` for each model version."""
    return _with_metrics(
        predictions.groupBy("model_version").agg(*_confusion_counts(threshold))
    )


def sweep_thresholds(predictions: DataFrame) -> DataFrame:
    """Return the confusion counts and the four metrics for each model version and candidate threshold.

    A single pass bins the loans by the highest threshold they meet. Cumulative sums over this small histogram then
    give the counts at every threshold.
    """
    underflow_bin = MIN_THRESHOLD_PERCENT - 1
    # Truncating prob * 100 would put a value such as 0.29 in the wrong bin, so round it and check by division.
    bin_sql = "int(rint(prob * 100)) - if(prob < rint(prob * 100) / 100, 1, 0)"
    histogram = predictions.groupBy(
        "model_version",
        F.expr(
            f"greatest({underflow_bin}, least({MAX_THRESHOLD_PERCENT}, {bin_sql})) AS percent"
        ),
    ).agg(
        F.expr(
            "struct(count_if(default_flag = 1) AS defaults, count_if(default_flag = 0) AS sound) AS loans"
        )
    )
    cumulative_window = "OVER (PARTITION BY model_version ORDER BY percent DESC ROWS UNBOUNDED PRECEDING)"
    version_window = "OVER (PARTITION BY model_version)"
    counts = (
        histogram.groupBy("model_version")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(percent, loans))) AS histogram"
            )
        )
        .selectExpr(
            "*",
            f"explode(sequence({underflow_bin}, {MAX_THRESHOLD_PERCENT})) AS percent",
        )
        .selectExpr(
            "model_version", "percent", "try_element_at(histogram, percent) AS loans"
        )
        .selectExpr(
            "model_version",
            "percent",
            f"coalesce(sum(loans.defaults) {cumulative_window}, 0L) AS tp",
            f"coalesce(sum(loans.sound) {cumulative_window}, 0L) AS fp",
            f"sum(loans.defaults) {version_window} AS defaults",
            f"sum(loans.sound) {version_window} AS sound",
        )
        .filter(f"percent >= {MIN_THRESHOLD_PERCENT}")
    )
    threshold = "percent / 100 AS threshold"
    tn = "sound - fp AS tn"
    fn = "defaults - tp AS fn"
    return _with_metrics(
        counts.selectExpr("model_version", "percent", threshold, "tp", "fp", tn, fn)
    )


def select_best_thresholds(predictions: DataFrame) -> DataFrame:
    """Return the threshold with the highest balanced accuracy for each model version, with its counts and metrics.

    Ties are broken by F1, then recall, then proximity to 0.5.
    """
    sort_key = f"struct(balanced_accuracy, f1, recall, -abs(threshold - {DEFAULT_THRESHOLD}D), -threshold)"
    row_sql = f"struct(threshold, {', '.join(CONFUSION_COLUMNS + METRIC_NAMES)})"
    best = (
        sweep_thresholds(predictions)
        .groupBy("model_version")
        .agg(F.expr(f"max_by({row_sql}, {sort_key}) AS best"))
    )
    return best.select("model_version", "best.*")


def classification_report(
    confusion_df: DataFrame, carry: Sequence[str] = ("model_version",)
) -> DataFrame:
    """Expand each row of confusion counts into per-class metrics, accuracy, and macro and weighted averages."""

    def class_metrics_sql(tp: str, fp: str, fn: str) -> str:
        return f"""struct(
            {_safe_divide_sql(tp, f"{tp} + {fp}")} AS precision,
            {_safe_divide_sql(tp, f"{tp} + {fn}")} AS recall,
            {_safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")} AS f1,
            {tp} + {fn} AS support
        )"""

    def average_metrics_sql(negative_weight: str, positive_weight: str) -> str:
        averages = (
            f"(sound.{name} * {negative_weight} + defaults.{name} * {positive_weight})"
            f" / ({negative_weight} + {positive_weight}) AS {name}"
            for name in ("precision", "recall", "f1")
        )
        return f"struct({', '.join(averages)}, loans AS support)"

    report_sql = f"""map(
        '0', sound,
        '1', defaults,
        'accuracy', struct(double(NULL) AS precision, double(NULL) AS recall, hits / loans AS f1, loans AS support),
        'macro avg', {average_metrics_sql("1", "1")},
        'weighted avg', {average_metrics_sql("sound.support", "defaults.support")}
    )"""
    return (
        confusion_df.selectExpr(
            *carry,
            f"{class_metrics_sql('tn', 'fn', 'fp')} AS sound",
            f"{class_metrics_sql('tp', 'fp', 'fn')} AS defaults",
            "tp + tn AS hits",
            "tp + fp + tn + fn AS loans",
        )
        .selectExpr(*carry, f"explode({report_sql}) AS (line, scores)")
        .select(*carry, "line", "scores.*")
    )


def compute_segment_metrics(
    predictions: DataFrame,
    segment_cols: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return error rates per model version and segment. Each loan is counted once per segment column."""
    return (
        predictions.groupBy("model_version", *segment_cols)
        .agg(*_confusion_counts(threshold))
        .unpivot(
            ["model_version", *CONFUSION_COLUMNS],
            list(segment_cols),
            "attribute",
            "segment",
        )
        .groupBy("model_version", "attribute", "segment")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in CONFUSION_COLUMNS))
        .selectExpr(
            "*",
            "(tp + fp) / (tp + fp + tn + fn) AS flagged_share",
            f"{_METRIC_EXPRS['recall']} AS recall",
            f"{_safe_divide_sql('fp', 'fp + tn')} AS false_positive_rate",
        )
    )


def _confusion_counts(threshold: float) -> list[Column]:
    outcomes = {"tp": (">=", 1), "fp": (">=", 0), "tn": ("<", 0), "fn": ("<", 1)}
    return [
        F.expr(f"count_if(prob {op} {threshold}D AND default_flag = {label}) AS {name}")
        for name, (op, label) in outcomes.items()
    ]


def _with_metrics(confusion_df: DataFrame) -> DataFrame:
    return confusion_df.selectExpr(
        "*", *(f"round({expr}, 4) AS {name}" for name, expr in _METRIC_EXPRS.items())
    )
