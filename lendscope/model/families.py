"""Cross-validate challenger classifiers against the logistic model, using the same folds and class weights."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.concurrency import run_concurrently
from lendscope.model.bundle import Model
from lendscope.model.fitting import TrainingSet, cross_validate
from lendscope.model.trees import ClassifierFactory, TreeTrainingSet
from lendscope.operators.decisions import select_best_thresholds
from lendscope.operators.ranking import ranking_metrics
from lendscope.sources.scratch import Scratch

LOGISTIC = "logistic_regression"
CHALLENGERS: Mapping[str, ClassifierFactory] = {
    "gradient_boosted_trees": partial(
        GBTClassifier, maxIter=12, maxDepth=3, stepSize=0.3
    ),
    "random_forest": partial(RandomForestClassifier, numTrees=30, maxDepth=6),
    "decision_tree": partial(DecisionTreeClassifier, maxDepth=5),
}
# A logistic model can be explained to a borrower term by term, so a challenger must beat its ROC AUC by this margin.
REQUIRED_GAIN = 0.005
# Each tree fit caches its own copy of the input, so concurrency is limited by this budget of cached loans per core.
CACHED_LOANS_PER_CORE = 2_000_000


@dataclass(frozen=True)
class ModelSelection:
    """The selected family's model, fitted on all loans, and its out-of-fold predictions.

    If challengers were evaluated, ``ranking`` has each family's metrics, ``position`` by ROC AUC and ``selected`` flag.
    """

    model: Model
    predictions: DataFrame
    ranking: list[dict[str, Any]]


def choose_model(
    training: TrainingSet,
    loans: DataFrame,
    scratch: Scratch,
    challengers: Mapping[str, ClassifierFactory] | None = None,
    required_gain: float = REQUIRED_GAIN,
) -> ModelSelection:
    """Select the logistic model unless a challenger beats it by ``required_gain``. Results read from ``scratch``."""
    if not challengers:
        predictions, final_fit = cross_validate(training)
        return ModelSelection(
            training.model_of(final_fit), scratch.keep(predictions), []
        )

    spark = loans.sparkSession
    tree_training = TreeTrainingSet(training, loans, scratch)

    def predict_fold(family: str, fold: int | None) -> DataFrame:
        return tree_training.held_out_predictions(challengers[family], fold).withColumn(
            "model_version", F.lit(family)
        )

    folds = range(training.balance.folds) or [None]
    cores = spark.sparkContext.defaultParallelism
    fit_jobs = [
        partial(predict_fold, family, fold) for family in challengers for fold in folds
    ]
    parallelism = min(
        cores, max(1, cores * CACHED_LOANS_PER_CORE // training.balance.loans)
    )
    (logistic_preds, final_fit), *tree_preds = run_concurrently(
        spark, partial(cross_validate, training), *fit_jobs, at_once=parallelism
    )
    predictions = scratch.keep(
        reduce(
            DataFrame.union,
            tree_preds,
            logistic_preds.withColumn("model_version", F.lit(LOGISTIC)),
        )
    )

    ranking = _rank_families(predictions, required_gain)
    (best_family,) = (result["family"] for result in ranking if result["selected"])
    model = (
        training.model_of(final_fit)
        if best_family == LOGISTIC
        else tree_training.final_model(challengers[best_family])
    )
    return ModelSelection(
        model, predictions.filter(F.col("model_version") == best_family), ranking
    )


def _rank_families(
    predictions: DataFrame, required_gain: float
) -> list[dict[str, Any]]:
    thresholds = select_best_thresholds(predictions).select(
        "model_version", "threshold", "balanced_accuracy", "f1"
    )
    metrics = (
        ranking_metrics(predictions)
        .join(thresholds, "model_version")
        .withColumnRenamed("model_version", "family")
    )
    ranked = sorted(metrics.collect(), key=lambda row: (-row.roc_auc, row.family))
    best = max(
        ranked,
        key=lambda row: (
            row.roc_auc + required_gain * (row.family == LOGISTIC),
            -row.brier_score,
        ),
    )
    return [
        {**row.asDict(), "position": position, "selected": row is best}
        for position, row in enumerate(ranked, 1)
    ]
