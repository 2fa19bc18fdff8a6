"""Model bundle: a fitted model and the metadata needed to score with it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.domain import (
    DEFAULT_CUT_POINTS,
    DEFAULT_MODEL_VERSION,
    REASONS,
    CutPoints,
)
from lendscope.functions.bands import risk_band
from lendscope.model.logistic import LogisticModel
from lendscope.model.trees import TreeModel
from lendscope.operators.validation import (
    SCORING_RULES,
    ValidationSummary,
    rejected_rows,
    summarize_validation,
    valid_rows,
    validate,
)

SCORE_COLUMNS = ("prob_default", "risk_band", "model_version")

Model = LogisticModel | TreeModel


@dataclass(frozen=True)
class Bundle:
    """A published model. ``details`` holds metadata, such as training time and metrics, that scoring does not use."""

    model: Model
    model_version: str = DEFAULT_MODEL_VERSION
    cut_points: CutPoints = DEFAULT_CUT_POINTS
    details: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def with_defaults(
        cls,
        model: Model,
        model_version: str | None,
        cut_points: Sequence[float | None],
        details: Mapping[str, Any],
    ) -> Bundle:
        """Build a bundle from stored values. If any cut point is missing, all three fall back to the defaults."""
        return cls(
            model,
            DEFAULT_MODEL_VERSION if model_version is None else model_version,
            DEFAULT_CUT_POINTS if None in cut_points else CutPoints(*cut_points),
            details,
        )

    def score(self, loans: DataFrame) -> DataFrame:
        """Add ``prob`` and the score columns to valid loans. The risk band uses the unrounded probability."""
        return self.model.predict(loans).withColumns(
            {
                "prob_default": F.expr("CAST(prob AS decimal(6, 4))"),
                "risk_band": risk_band("prob", self.cut_points),
                "model_version": F.lit(self.model_version),
            }
        )


class BundleSource(Protocol):
    """Provides the model bundle for a scoring job."""

    def current(self) -> Bundle:
        """The newest published bundle. Raises ``NoModelError`` if there is none or it holds no model."""


class ScoredFrame(NamedTuple):
    """Scoring result: ``checked`` has the features and rejection reasons, and ``rows`` also has the scores."""

    checked: DataFrame
    rows: DataFrame

    @property
    def scored(self) -> DataFrame:
        return valid_rows(self.rows)

    @property
    def rejected(self) -> DataFrame:
        return rejected_rows(self.checked)

    def summary(self) -> ValidationSummary:
        return summarize_validation(self.checked)


def score_frame(
    df: DataFrame, bundle: Bundle, as_of: date, date_formats: Sequence[str] = ()
) -> ScoredFrame:
    """Validate and score typed or raw string data without a store. Each row gets a score or rejection reasons."""
    validated = validate(df, SCORING_RULES, as_of, date_formats)
    masked_scores = {
        name: F.expr(f"if({REASONS} IS NULL, {name}, NULL)")
        for name in ("prob", *SCORE_COLUMNS)
    }
    return ScoredFrame(validated, bundle.score(validated).withColumns(masked_scores))
