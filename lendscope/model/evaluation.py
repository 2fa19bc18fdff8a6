"""Compute the decision threshold, cut points and evaluation metrics from pooled training predictions."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from lendscope.concurrency import run_concurrently
from lendscope.domain import LABEL, CutPoints
from lendscope.operators.calibration import CUT_POINT_COLUMNS, band_summary, calibrate
from lendscope.operators.decisions import (
    METRIC_NAMES,
    select_best_thresholds,
    classification_report,
)
from lendscope.operators.ordered import slice_by_value
from lendscope.operators.ranking import ranking_metrics


@dataclass(frozen=True)
class Evaluation:
    """The tuned threshold and cut points, with the resulting performance metrics."""

    threshold_stats: dict[str, float]
    cut_points: CutPoints
    band_summary: dict[str, dict[str, float]]
    metrics: dict[str, Any]


def evaluate(predictions: DataFrame) -> Evaluation:
    """Evaluate ``prob`` against ``default_flag``. The input is scanned several times, so it should be materialized."""
    pooled = slice_by_value(
        predictions.selectExpr("'pooled' AS model_version", LABEL, "prob"), "prob"
    )
    best_threshold = select_best_thresholds(pooled).selectExpr(
        "*", f"struct(threshold, {', '.join(METRIC_NAMES)}) AS stats"
    )
    ranking, report_rows, band_rows = run_concurrently(
        predictions.sparkSession,
        lambda: ranking_metrics(pooled)
        .select("roc_auc", "average_precision", "brier_score")
        .first(),
        lambda: classification_report(best_threshold, carry=["stats"]).collect(),
        lambda: band_summary(calibrate(pooled), carry=CUT_POINT_COLUMNS).collect(),
    )
    stats = report_rows[0].stats.asDict()
    report = {
        row.line: {
            "precision": row.precision,
            "recall": row.recall,
            "f1-score": row.f1,
            "support": row.support,
        }
        for row in report_rows
    }
    report["accuracy"] = report["accuracy"]["f1-score"]
    return Evaluation(
        threshold_stats=stats,
        cut_points=CutPoints(*(band_rows[0][name] for name in CUT_POINT_COLUMNS)),
        band_summary={
            row.risk_band: {"count": row.loans, "default_rate": row.default_rate}
            for row in band_rows
        },
        metrics={
            **ranking.asDict(),
            **{name: stats[name] for name in METRIC_NAMES},
            "classification_report": report,
        },
    )
