"""Fit several L2-regularized logistic regressions at once, with one Spark aggregation per Newton step.

Cross-validation and the final fit train six models on nearly the same loans. Fitted separately with a gradient-only
solver, as in MLlib, each takes a hundred passes or more. Using the Hessian and sharing each pass across all models
cuts this to about ten passes in total, with no caching.

Executors return only aggregates: two values per weight and a Hessian matrix of bounded size. Weights are broadcast to
the executors. Models are batched so that both the weights and the aggregates stay within a memory limit.
"""

from __future__ import annotations

import logging
import math
from collections import deque
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame

from lendscope.errors import TrainingDataError
from lendscope.model import derivatives
from lendscope.model.derivatives import Candidate

MAX_ITERATIONS = 1000
# A fit has converged when a full step is expected to reduce the objective by less than this fraction.
TOLERANCE = 1e-7
# Armijo condition: accept a step if it achieves this fraction of the decrease its slope predicts, otherwise halve it.
SUFFICIENT_DECREASE = 1e-4
HISTORY_SIZE = 6
# Memory limit for the weights of all models in one pass. Their aggregates take twice as much.
MAX_WEIGHT_BYTES = 256 * 1024**2

log = logging.getLogger(__name__)
cloudpickle.register_pickle_by_value(derivatives)


class NewtonOptimizer:
    """Minimize one model's loss plus an L2 penalty of half the sum of its squared weights.

    ``trainable_mask`` marks the weights to optimize. Where rare categories share a row of the Hessian, the step adds
    a diagonal term for each and is corrected using the last few steps, as in L-BFGS. The loss and gradient are always
    exact, so sharing rows affects the number of iterations but not the solution.
    """

    def __init__(
        self, start: Candidate, trainable_mask: np.ndarray, groups: np.ndarray
    ):
        self.candidate = start
        self.is_done = False
        self._free, self._groups = trainable_mask, groups
        self._penalized = np.arange(len(groups)) > 0
        self._shares_row = trainable_mask & (np.bincount(groups)[groups] > 1)
        self._history = deque(maxlen=HISTORY_SIZE if self._shares_row.any() else 0)
        self._objective = math.inf
        self._origin = start.weights
        self._gradient = self._step = np.zeros(len(groups))

    def advance(self, aggregates: np.ndarray) -> None:
        """Run one iteration, given the current candidate's loss and derivatives summed over all loans."""
        loss, gradient, hessian_diag, hessian_upper = derivatives.unpack(
            aggregates, self._groups
        )
        weights = self.candidate.weights
        objective = loss[0] + weights[1:] @ weights[1:] / 2
        if objective <= self._objective + SUFFICIENT_DECREASE * (
            self._gradient @ self._step
        ):
            gradient = (gradient + weights * self._penalized) * self._free
            if self._step.any():
                self._history.append((self._step, gradient - self._gradient))
            self._objective, self._origin, self._gradient = objective, weights, gradient
            self._step = -self._divided_by_curvature(
                gradient, hessian_diag, hessian_upper
            )
            self.is_done = -(gradient @ self._step) / 2 <= TOLERANCE * objective
        else:
            self._step = self._step / 2
        self.candidate = replace(self.candidate, weights=self._origin + self._step)

    def _divided_by_curvature(
        self, vector: np.ndarray, diagonal: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        alphas = []
        for step, grad_diff in reversed(self._history):
            alphas.append((step @ vector) / (step @ grad_diff))
            vector = vector - alphas[-1] * grad_diff

        hessian = (
            np.triu(upper)
            + np.triu(upper, 1).T
            + np.diag(np.bincount(self._groups, self._penalized))
        )
        active = np.unique(self._groups[self._free])
        per_group = np.zeros(len(hessian))
        per_group[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], np.bincount(self._groups, vector)[active]
        )
        result = per_group[self._groups] + self._shares_row * vector / (diagonal + 1)

        for (step, grad_diff), alpha in zip(self._history, reversed(alphas)):
            result = result + step * (alpha - (grad_diff @ result) / (step @ grad_diff))
        return result


def minimize(
    df: DataFrame, optimizers: Sequence[NewtonOptimizer], groups: np.ndarray
) -> int:
    """Run all optimizers to completion and return the number of passes over ``df``."""
    batch_size = MAX_WEIGHT_BYTES // optimizers[0].candidate.weights.nbytes
    if not batch_size:
        raise TrainingDataError(
            f"{len(groups)} inputs are too many for one model. Leave out a free-text feature."
        )
    return sum(
        _minimize(df, optimizers[i : i + batch_size], groups)
        for i in range(0, len(optimizers), batch_size)
    )


def _minimize(
    df: DataFrame, optimizers: Sequence[NewtonOptimizer], groups: np.ndarray
) -> int:
    for num_passes in range(MAX_ITERATIONS):
        running = [opt for opt in optimizers if not opt.is_done]
        if not running:
            return num_passes
        for opt, aggregates in zip(
            running, _sums(df, [opt.candidate for opt in running], groups)
        ):
            opt.advance(aggregates)
    log.warning("The fit stopped after %s passes without converging.", MAX_ITERATIONS)
    return MAX_ITERATIONS


def predict(df: DataFrame, candidates: Sequence[Candidate]) -> DataFrame:
    """Return the leading columns of ``df`` and each candidate's predicted probability as ``model_<index>``."""
    schema = f"{df.select(*derivatives.LEADING_COLUMNS).schema.toDDL()}, {_build_model_schema(candidates)}"
    bc_candidates = _broadcast(df, candidates)
    map_fn = derivatives.probabilities
    return df.mapInArrow(
        lambda batches: map_fn(
            [Candidate(**bc.value) for bc in bc_candidates], batches
        ),
        schema,
    )


def _sums(
    df: DataFrame, candidates: Sequence[Candidate], groups: np.ndarray
) -> np.ndarray:
    bc_candidates = _broadcast(df, candidates)
    bc_groups = df.sparkSession.sparkContext.broadcast(groups)
    map_fn = derivatives.loss_and_derivatives
    partial_sums = df.mapInArrow(
        lambda batches: map_fn(
            [Candidate(**bc.value) for bc in bc_candidates], bc_groups.value, batches
        ),
        f"cell bigint, {_build_model_schema(candidates)}",
    )
    cells, *totals = (
        partial_sums.groupBy("cell").sum(*partial_sums.columns[1:]).toArrow().columns
    )
    for bc in (*bc_candidates, bc_groups):
        bc.destroy()
    aggregates = np.zeros((len(candidates), derivatives.cell_count(groups)))
    aggregates[:, cells.to_numpy()] = [total.to_numpy() for total in totals]
    return aggregates


def _broadcast(df: DataFrame, candidates: Sequence[Candidate]) -> list[Broadcast]:
    """Broadcast each candidate as a plain dict, so executors can deserialize it without this library."""
    return [
        df.sparkSession.sparkContext.broadcast(vars(candidate))
        for candidate in candidates
    ]


def _build_model_schema(candidates: Sequence[Candidate]) -> str:
    return ", ".join(f"model_{index} double" for index in range(len(candidates)))
