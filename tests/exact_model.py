"""A dense, single-machine logistic regression for loan default, used as a reference for the distributed fit."""

from __future__ import annotations

import numpy as np

from lendscope.domain import ALL_FEATURES, LABEL


class ReferenceModel:
    def __init__(self, loans: list[dict], features=ALL_FEATURES):
        self.features = features
        numeric_values = self._numbers(loans)
        self.centers = numeric_values.mean(axis=0)
        self.spreads = np.where(
            np.ptp(numeric_values, axis=0) > 0, numeric_values.std(axis=0), 1.0
        )
        self.levels = list(
            dict.fromkeys(
                (name, loan[name]) for name in features.categorical for loan in loans
            )
        )
        self.inputs = self.encode(loans)
        self.labels = np.array([loan[LABEL] for loan in loans])
        self.importance = (len(loans) / (2 * np.bincount(self.labels)))[self.labels]

        l2_mask = np.arange(self.inputs.shape[1]) > 0
        self.weights = np.zeros(len(l2_mask))
        for _ in range(30):
            prob = 1 / (1 + np.exp(-self.inputs @ self.weights))
            gradient = (
                self.inputs.T @ (self.importance * (prob - self.labels))
                + l2_mask * self.weights
            )
            hessian = (
                self.inputs.T * (self.importance * prob * (1 - prob))
            ) @ self.inputs + np.diag(l2_mask * 1.0)
            self.weights -= np.linalg.solve(hessian, gradient)
        assert np.abs(gradient).max() < 1e-8

    def encode(self, loans: list[dict]) -> np.ndarray:
        one_hot = np.array(
            [[loan[name] == value for name, value in self.levels] for loan in loans],
            dtype=float,
        )
        return np.column_stack(
            [
                np.ones(len(loans)),
                (self._numbers(loans) - self.centers) / self.spreads,
                one_hot,
            ]
        )

    def predict(self, loans: list[dict]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.encode(loans) @ self.weights))

    def objective(self, weights: np.ndarray) -> float:
        log_odds = self.inputs @ weights
        return (
            self.importance @ (np.logaddexp(0, log_odds) - self.labels * log_odds)
            + weights[1:] @ weights[1:] / 2
        )

    def weights_from(self, terms) -> np.ndarray:
        """Return the weights of ``terms`` in this model's coefficient order."""
        weight_by_term = {(term.feature, term.category): term.weight for term in terms}
        term_order = [
            ("intercept", None),
            *((name, None) for name in self.features.numeric),
            *self.levels,
        ]
        assert len(terms) == len(term_order)
        return np.array([weight_by_term[key] for key in term_order])

    def _numbers(self, loans: list[dict]) -> np.ndarray:
        return np.array(
            [[loan[name] for name in self.features.numeric] for loan in loans],
            dtype=float,
        )
