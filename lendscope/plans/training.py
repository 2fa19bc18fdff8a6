"""Queries that prepare, fit and evaluate the probability-of-default model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lendscope.domain import (
    ALL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PROTECTED_ATTRIBUTES,
    FeatureSet,
)
from lendscope.jobs.export import export_portfolio
from lendscope.jobs.retraining import retrain_if_drifted
from lendscope.jobs.scoring import Scorer
from lendscope.jobs.training import read_report_summary, train
from lendscope.jobs.workspace import Workspace
from lendscope.model.encoding import index_categories, fit_scales, standardize
from lendscope.model.families import CHALLENGERS
from lendscope.model.fitting import TrainingSet, Variant, cross_validate, fit_model
from lendscope.model.folds import ClassBalance, assign_folds
from lendscope.plans.book import training_input
from lendscope.plans.inputs import DEFAULT_AS_OF, load_current_bundle, read_valid_loans
from lendscope.sources.base import create_literal_df
from lendscope.sources.folder import TableFolder
from lendscope.sources.scratch import Scratch, keep

OUT_OF_TIME_CUTOFF = date(2024, 1, 1)

_BALANCE_SCHEMA = "default_flag int, loans bigint, class_weight double, validation_mode string, folds int"
_RANKING_SCHEMA = """
    family string, loans bigint, defaults bigint, roc_auc double, average_precision double, brier_score double,
    threshold double, balanced_accuracy double, f1 double, position int, selected boolean
"""
_DRIFT_CHECK_SCHEMA = """
    run_number int, model_version string, loans bigint, max_shift double, unseen_loans bigint, brier_score double,
    retrained boolean
"""


def train_and_publish_model(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Run the training job and return the summary metrics from its saved report."""
    workspace = Workspace(spark, workspace_dir)
    train(TableFolder(spark, data_dir), workspace, now=now)
    return read_report_summary(workspace)


def train_score_export(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Bootstrap a new installation: train, score the whole portfolio with the reloaded bundle, and export it."""
    source = TableFolder(spark, data_dir)
    workspace = Workspace(spark, workspace_dir)
    train(source, workspace, now=now)
    Scorer(source, workspace.store, workspace.models, workspace.scoring_rejects).run(
        now
    )
    return export_portfolio(source, workspace.store, workspace.export).rows


def class_balance(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the size and balancing weight of each class, along with the validation strategy for these loans."""
    balance = ClassBalance.of(read_valid_loans(spark, data_dir, now))
    strategy = {"validation_mode": balance.validation_mode, "folds": balance.folds}
    class_rows = [
        {LABEL: label, "loans": size, "class_weight": balance.weight(label), **strategy}
        for label, size in enumerate(balance.sizes)
    ]
    return create_literal_df(spark, class_rows, _BALANCE_SCHEMA)


def stratified_folds(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Assign each valid loan to a stratified cross-validation fold."""
    loans_df = keep(read_valid_loans(spark, data_dir, now).select("loan_id", LABEL))
    return loans_df.withColumn(
        "fold", assign_folds(loans_df, ClassBalance.of(loans_df).folds)
    )


def standardized_features(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Center and scale the numeric features of the valid loans. Scaling parameters are stored in column metadata."""
    loans_df = keep(
        read_valid_loans(spark, data_dir, now).select("loan_id", *NUMERIC_FEATURES)
    )
    return standardize(loans_df, fit_scales(loans_df))


def category_vocabulary(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return every category value in the valid loans, with its index in the model input."""
    return index_categories(read_valid_loans(spark, data_dir, now))


def fit_default_model(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Fit the model on all valid loans and return its terms."""
    training_set = _prepare_training_set(spark, data_dir, now)
    return training_set.model_of(*training_set.fit(Variant())).terms()


def in_sample_probabilities(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Fit the model on all valid loans and return each loan's in-sample probability of default."""
    training_set = _prepare_training_set(spark, data_dir, now)
    (fit,) = training_set.fit(Variant())
    return training_set.predict({"prob": fit}).drop("fold")


def out_of_fold_probabilities(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each valid loan's probability of default from a model trained with that loan held out."""
    predictions_df, _ = cross_validate(
        _prepare_training_set(spark, data_dir, now, folded=True)
    )
    return predictions_df


def train_without_personal_traits(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    features: FeatureSet = ALL_FEATURES,
    traits: Sequence[str] = PROTECTED_ATTRIBUTES,
) -> DataFrame:
    """Return each valid loan's probability of default from the full model and from one that excludes ``traits``."""
    training_set = _prepare_training_set(spark, data_dir, now, features)
    full_fit, restricted_fit = training_set.fit(
        Variant(), Variant(features=features.without(*traits))
    )
    return training_set.predict(
        {"prob_full": full_fit, "prob_restricted": restricted_fit}
    ).drop("fold")


def out_of_time_probabilities(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    newer_from: date = OUT_OF_TIME_CUTOFF,
) -> DataFrame:
    """Train on loans disbursed before ``newer_from`` and score those disbursed on or after it, as in production."""
    is_newer_expr = f"disdursment_date >= DATE '{newer_from:%Y-%m-%d}' AS is_newer"
    loans_df = keep(
        read_valid_loans(spark, data_dir, now).selectExpr(
            "loan_id", LABEL, *ALL_FEATURES.columns, is_newer_expr
        )
    )
    model = fit_model(loans_df.filter("NOT is_newer"))
    return model.predict(loans_df.filter("is_newer")).select(
        "loan_id", LABEL, "unseen_values", "prob"
    )


def compare_model_families(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Return out-of-fold metrics for the logistic model and three tree-based models, and publish the selected one."""
    report = train(
        TableFolder(spark, data_dir),
        Workspace(spark, workspace_dir),
        now=now,
        challengers=CHALLENGERS,
    )
    return create_literal_df(spark, report["model_families"], _RANKING_SCHEMA)


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_AS_OF,
    workspace_dir: str | None = None,
) -> DataFrame:
    """Run the drift check twice, starting from the current bundle in ``data_dir``. Retraining clears any drift."""
    source = TableFolder(spark, data_dir)
    workspace = Workspace(spark, workspace_dir)
    workspace.models.publish(load_current_bundle(spark, data_dir))
    drift_checks = [
        {"run_number": run_number, **vars(retrain_if_drifted(source, workspace, now))}
        for run_number in (1, 2)
    ]
    return create_literal_df(spark, drift_checks, _DRIFT_CHECK_SCHEMA)


def _prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    now: datetime,
    features: FeatureSet = ALL_FEATURES,
    *,
    folded: bool = False,
) -> TrainingSet:
    with Scratch(spark) as scratch:
        return TrainingSet.prepare(
            scratch.keep(training_input(spark, data_dir, now)), features, folded=folded
        )
