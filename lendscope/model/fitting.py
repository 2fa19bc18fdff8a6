"""Fit the class-balanced logistic regression on all loans or per cross-validation fold."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.concurrency import run_concurrently
from lendscope.domain import ALL_FEATURES, LABEL, FeatureSet
from lendscope.model import newton
from lendscope.model.categories import CategoryTable
from lendscope.model.derivatives import LEADING_COLUMNS, Candidate
from lendscope.model.encoding import (
    Vocabulary,
    compute_moments_by_group,
    compute_pooled_scales,
)
from lendscope.model.folds import ClassBalance, assign_folds
from lendscope.model.logistic import LogisticModel, NumericTerm
from lendscope.sources.scratch import keep

# Only this many of the most frequent categories get their own Hessian row, which bounds the size of the matrix.
CURVATURE_ROWS = 768
# Every task emits a full set of partial sums, so small inputs are coalesced to about this many loans per task.
MIN_LOANS_PER_TASK = 50_000

log = logging.getLogger(__name__)


class Variant(NamedTuple):
    """Specification of a model to fit: an optional held-out fold and an optional feature subset."""

    held_out: int | None = None
    features: FeatureSet | None = None


class FitResult(NamedTuple):
    features: FeatureSet
    optimum: Candidate


@dataclass(frozen=True)
class TrainingSet:
    """Valid loans with indexed categories, materialized once and reused across fits.

    Sharing the vocabulary across folds causes no data leakage: a category absent from a fit's training data is an
    all-zero column in that fit, so its weight is 0, as if it had not been indexed.
    """

    rows: DataFrame
    vocabulary: Vocabulary
    balance: ClassBalance

    @classmethod
    def prepare(
        cls,
        loans: DataFrame,
        features: FeatureSet = ALL_FEATURES,
        *,
        folded: bool = False,
    ) -> TrainingSet:
        """Build the training set. ``loans`` is scanned several times, so it should be materialized."""
        loans = loans.selectExpr(
            "loan_id", f"int(double({LABEL})) AS {LABEL}", *features.columns
        )

        def stratify() -> tuple[ClassBalance, Column]:
            balance = ClassBalance.of(loans)
            return balance, assign_folds(loans, balance.folds if folded else 0)

        (balance, fold), vocabulary = run_concurrently(
            loans.sparkSession, stratify, lambda: Vocabulary.learn(loans, features)
        )
        indexed = vocabulary.locate(loans).withColumn("fold", fold)
        position_cols = (f"position_{name}" for name in features.categorical)
        return cls(
            keep(
                indexed.selectExpr(*LEADING_COLUMNS, *features.numeric, *position_cols)
            ),
            vocabulary,
            balance,
        )

    def fit(self, *variants: Variant) -> list[FitResult]:
        """Fit the variants in shared passes. Each derives its scales and class weights from its own training data."""
        all_features = self.vocabulary.features
        moments = compute_moments_by_group(self.rows, all_features.numeric, "fold")
        groups = self._curvature_groups()
        optimizers = []
        for held_out, features in variants:
            scales = compute_pooled_scales(
                [
                    stats
                    for fold, stats in moments.items()
                    if held_out is None or fold != held_out
                ]
            )
            centers, spreads = np.array(scales).reshape(-1, 2).T
            balance = self.balance.without_fold(held_out)
            class_weights = np.array([balance.weight(0), balance.weight(1)])
            initial = Candidate(
                held_out, class_weights, centers, spreads, np.zeros(len(groups))
            )
            optimizers.append(
                newton.NewtonOptimizer(
                    initial,
                    np.r_[True, self._inputs_of(features or all_features)],
                    groups,
                )
            )
        num_partitions = math.ceil(self.balance.loans / MIN_LOANS_PER_TASK)
        num_passes = newton.minimize(
            self.rows.coalesce(num_partitions), optimizers, groups
        )
        log.info(
            "Fitted %s model(s) in %s passes over %s loans.",
            len(variants),
            num_passes,
            self.balance.loans,
        )
        return [
            FitResult(variant.features or all_features, optimizer.candidate)
            for variant, optimizer in zip(variants, optimizers)
        ]

    def predict(self, fits: Mapping[str, FitResult]) -> DataFrame:
        """Return each loan's ID, label and fold, with one probability column per named fit."""
        return newton.predict(self.rows, [fit.optimum for fit in fits.values()]).toDF(
            *LEADING_COLUMNS, *fits
        )

    def model_of(self, fit: FitResult) -> LogisticModel:
        """Convert a fit to a ``LogisticModel`` that can score loans outside the training set."""
        optimum = fit.optimum
        lookup = self.vocabulary.table
        intercept = float(optimum.weights[0])
        weights = optimum.weights[1:]
        terms = zip(
            self.vocabulary.features.numeric, optimum.centers, optimum.spreads, weights
        )
        numeric = tuple(
            NumericTerm(name, *map(float, params))
            for name, *params in terms
            if name in fit.features.numeric
        )
        positions = np.flatnonzero(self._inputs_of(fit.features))
        weights_df = self.rows.sparkSession.createDataFrame(
            pa.table({"position": positions, "weight": weights[positions]})
        )
        categories = lookup.rows.join(weights_df, "position").select(
            "feature", "category", "weight"
        )
        return LogisticModel(
            intercept,
            numeric,
            fit.features.categorical,
            CategoryTable(categories, lookup.size_bytes),
        )

    def _inputs_of(self, features: FeatureSet) -> np.ndarray:
        """Return a boolean mask of the feature vector positions that belong to ``features``."""
        mask = np.zeros(self.vocabulary.input_size, dtype=bool)
        mask[
            [self.vocabulary.features.numeric.index(name) for name in features.numeric]
        ] = True
        for span in (self.vocabulary.spans[name] for name in features.categorical):
            mask[span.start : span.stop] = True
        return mask

    def _curvature_groups(self) -> np.ndarray:
        """Map the intercept and each input to a Hessian row. A feature's infrequent categories share one row."""
        vocabulary = self.vocabulary
        group_keys = np.arange(vocabulary.input_size, dtype=float)
        if sum(map(len, vocabulary.spans.values())) > CURVATURE_ROWS:
            by_frequency = vocabulary.table.rows.orderBy(F.desc("loans"), "position")
            frequent_positions = [
                row.position
                for row in by_frequency.select("position").take(CURVATURE_ROWS)
            ]
            for span in vocabulary.spans.values():
                group_keys[span.start : span.stop] = span.stop - 0.5
            group_keys[frequent_positions] = frequent_positions
        return np.r_[0, 1 + np.unique(group_keys, return_inverse=True)[1]]


def fit_model(loans: DataFrame, features: FeatureSet = ALL_FEATURES) -> LogisticModel:
    """Fit the probability-of-default model on all the given loans, which must be valid."""
    training = TrainingSet.prepare(loans, features)
    return training.model_of(*training.fit(Variant()))


def cross_validate(training: TrainingSet) -> tuple[DataFrame, FitResult]:
    """Return each loan's ``fold`` and out-of-fold ``prob``, along with the final fit on all loans.

    Falls back to in-sample predictions if the dataset is too small to split into folds.
    """
    final_fit, *fold_fits = training.fit(
        Variant(), *(Variant(held_out=fold) for fold in range(training.balance.folds))
    )
    if not fold_fits:
        return training.predict({"prob": final_fit}), final_fit
    fits = {f"without_fold_{fold}": fit for fold, fit in enumerate(fold_fits)}
    return (
        training.predict(fits).selectExpr(
            *LEADING_COLUMNS, f"array({', '.join(fits)})[fold] AS prob"
        ),
        final_fit,
    )
