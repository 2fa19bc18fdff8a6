"""The training job: validate, cross-validate, tune the threshold and risk bands, fit on all loans, and publish."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lendscope.concurrency import run_concurrently
from lendscope.domain import ALL_FEATURES, DEFAULT_MODEL_VERSION, FeatureSet
from lendscope.errors import TrainingDataError
from lendscope.functions.clock import utc_now
from lendscope.jobs.workspace import Workspace
from lendscope.model.bundle import Bundle
from lendscope.model.evaluation import evaluate
from lendscope.model.families import choose_model
from lendscope.model.fitting import TrainingSet
from lendscope.model.trees import ClassifierFactory
from lendscope.operators.dataset import LoanBook, model_dataset
from lendscope.operators.validation import (
    ROW_RULES,
    TRAINING_RULES,
    ValidationRule,
    rejected_rows,
    summarize_validation,
    valid_rows,
    validate,
    validate_book,
)
from lendscope.schemas import BOOK_TABLES
from lendscope.sources.base import Source
from lendscope.sources.reports import CsvReport
from lendscope.sources.scratch import Scratch

_REPORT_SUMMARY_SCHEMA = """
    model_version string,
    validation_mode string,
    dataset_summary struct<total_rows bigint, valid_rows bigint, rejected_rows bigint>,
    decision_threshold double,
    risk_band_thresholds struct<low_max double, medium_max double, high_max double>,
    metrics struct<
        roc_auc double, average_precision double, brier_score double,
        balanced_accuracy double, f1 double, precision double, recall double
    >
"""


def train(
    source: Source,
    workspace: Workspace,
    model_version: str = DEFAULT_MODEL_VERSION,
    now: datetime | None = None,
    features: FeatureSet = ALL_FEATURES,
    *,
    challengers: Mapping[str, ClassifierFactory] | None = None,
) -> dict[str, Any]:
    """Train on the loan book in ``source``, publish the bundle to ``workspace``, and return the training report.

    Any tree model families in ``challengers`` are compared with logistic regression. The best model is published, and
    the report lists all candidates under ``model_families``.
    """
    source.verify(*BOOK_TABLES)
    dataset = model_dataset(LoanBook.read(source))
    return train_on_dataset(
        dataset,
        workspace,
        model_version,
        now,
        features,
        ROW_RULES,
        challengers=challengers,
    )


def train_on_dataset(
    dataset: DataFrame,
    workspace: Workspace,
    model_version: str = DEFAULT_MODEL_VERSION,
    now: datetime | None = None,
    features: FeatureSet = ALL_FEATURES,
    rules: Sequence[ValidationRule] = TRAINING_RULES,
    *,
    challengers: Mapping[str, ClassifierFactory] | None = None,
) -> dict[str, Any]:
    """Like ``train``, for any dataset with one row per loan. The previous bundle stays current until the final step."""
    spark, now = workspace.spark, now or utc_now()
    with Scratch(spark) as scratch:
        validated_df = scratch.keep(validate(dataset, rules, now))
        summary = summarize_validation(validated_df)
        if not summary.total_rows:
            raise TrainingDataError("There are no loans to train on.")

        def prepare() -> TrainingSet:
            if not summary.valid_rows:
                raise TrainingDataError(
                    f"Validation rejected all {summary.total_rows} loans; see the rejects report."
                )
            return TrainingSet.prepare(valid_rows(validated_df), features, folded=True)

        training_set, _ = run_concurrently(
            spark,
            prepare,
            lambda: workspace.training_rejects.replace(
                rejected_rows(validated_df), keep_if_empty=False
            ),
        )
        selection = choose_model(
            training_set, valid_rows(validated_df), scratch, challengers
        )
        evaluation = evaluate(selection.predictions)
        metadata = {
            "trained_at": now.isoformat(timespec="seconds"),
            "validation_mode": training_set.balance.validation_mode,
            "dataset_summary": asdict(summary),
            "decision_threshold": evaluation.threshold_stats["threshold"],
            "decision_threshold_stats": evaluation.threshold_stats,
            "risk_band_summary": evaluation.band_summary,
            "metrics": evaluation.metrics,
            **({"model_families": selection.ranking} if selection.ranking else {}),
        }
        report = {
            "model_version": model_version,
            **metadata,
            "risk_band_thresholds": evaluation.cut_points._asdict(),
            "feature_columns": features.columns,
        }
        workspace.models.publish(
            Bundle(selection.model, model_version, evaluation.cut_points, metadata),
            report,
        )
    return workspace.models.report()


def report_training_rejects(
    source: Source, report: CsvReport, as_of: date | None = None
) -> DataFrame:
    """Overwrite ``report`` with the loans that training would reject and return them, without training a model."""
    rejected_df = rejected_rows(
        validate_book(LoanBook.read(source), as_of or utc_now())
    )
    report.replace(rejected_df, keep_if_empty=False)
    return rejected_df


def read_report_summary(workspace: Workspace) -> DataFrame:
    """Read the key metrics from the current training report file as a single row."""
    report_df = workspace.spark.read.json(
        workspace.models.report_path(), _REPORT_SUMMARY_SCHEMA, multiLine=True
    )
    struct_columns = {
        field.name
        for field in report_df.schema
        if isinstance(field.dataType, StructType)
    }
    return report_df.select(
        *(f"{name}.*" if name in struct_columns else name for name in report_df.columns)
    )
