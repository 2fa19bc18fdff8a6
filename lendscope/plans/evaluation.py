"""Queries that evaluate and tune models on holdout predictions. Results are computed per model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import calibration, decisions, quantiles, ranking
from lendscope.operators.dataset import join_customers
from lendscope.plans.inputs import table
from lendscope.schemas import CUSTOMERS, LOANS, PREDICTIONS

SEGMENT_ATTRIBUTES = ("gender", "marital_status", "employment_status", "loan_type")


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, average precision and Brier score."""
    return ranking.ranking_metrics(table(spark, data_dir, PREDICTIONS))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC to within 0.002 and average precision to within 0.005, without sorting the predictions."""
    return ranking.compute_approx_ranking_metrics(table(spark, data_dir, PREDICTIONS))


def ranking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on the ROC and precision-recall curves."""
    return ranking.compute_ranking_curve(table(spark, data_dir, PREDICTIONS))


def decision_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, balanced accuracy, F1, precision and recall at the default threshold."""
    return decisions.compute_decision_metrics(table(spark, data_dir, PREDICTIONS))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decision metrics at each of the 91 candidate thresholds."""
    return decisions.sweep_thresholds(table(spark, data_dir, PREDICTIONS))


def best_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold with the highest balanced accuracy."""
    return decisions.select_best_thresholds(table(spark, data_dir, PREDICTIONS)).drop(
        *decisions.CONFUSION_COLUMNS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and averaged precision, recall, F1 and support at the best threshold."""
    return decisions.classification_report(
        decisions.select_best_thresholds(table(spark, data_dir, PREDICTIONS))
    )


def segment_decision_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates by gender, marital status, employment status and loan type."""
    loans = join_customers(
        table(spark, data_dir, LOANS), table(spark, data_dir, CUSTOMERS)
    )
    enriched_predictions = table(spark, data_dir, PREDICTIONS).join(
        loans.select("loan_id", *SEGMENT_ATTRIBUTES), "loan_id"
    )
    return decisions.compute_segment_metrics(enriched_predictions, SEGMENT_ATTRIBUTES)


def quartile_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and the fallback cut points derived from them."""
    predictions = table(spark, data_dir, PREDICTIONS)
    return (
        calibration.compute_quartile_cut_points(predictions)
        .join(quantiles.count_distinct_probabilities(predictions), "model_version")
        .select(
            "model_version",
            "loans",
            "distinct_probs",
            "q25",
            "q50",
            "q75",
            *calibration.CUT_POINT_COLUMNS,
        )
    )


def band_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate cut points, with the loan and default counts below each."""
    return calibration.compute_candidate_cut_points(table(spark, data_dir, PREDICTIONS))


def band_triple_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every triple of candidate cut points by how closely its bands match the target default rates."""
    return calibration.evaluate_cut_point_triples(table(spark, data_dir, PREDICTIONS))


def calibrate_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected cut points and whether they came from the search or the quartile fallback."""
    return calibration.calibrate(table(spark, data_dir, PREDICTIONS)).drop("bands")


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and observed default rate of each calibrated band."""
    return calibration.band_summary(
        calibration.calibrate(table(spark, data_dir, PREDICTIONS))
    )


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sketch-based estimates of the quantiles and distinct count used in calibration."""
    return quantiles.compute_approx_quantiles(
        table(spark, data_dir, PREDICTIONS), calibration.ALL_PERCENTILES
    )
