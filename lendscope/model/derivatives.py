"""Executor-side computation of predictions, loss, gradient and Hessian over Arrow batches of loans.

This module is pickled by value and has no other lendscope imports, so executors do not need the package installed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Batch column order: these columns, then the numeric features, then the category positions.
LEADING_COLUMNS = ("loan_id", "default_flag", "fold")


@dataclass(frozen=True)
class Candidate:
    """Model state at one optimizer iteration. ``weights`` holds the intercept, then one weight per input position."""

    held_out: int | None
    class_weights: np.ndarray
    centers: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray

    def log_odds(
        self, numerics: np.ndarray, weight_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds and the dense inputs: an intercept row of ones and the standardized numeric features."""
        dense = np.vstack(
            [
                np.ones(numerics.shape[1]),
                (numerics - self.centers[:, None]) / self.spreads[:, None],
            ]
        )
        return (
            self.weights[: len(dense)] @ dense
            + self.weights[weight_indices].sum(axis=0),
            dense,
        )


def probabilities(
    candidates: Sequence[Candidate], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with the leading columns and each candidate's probability of default."""
    for batch in batches:
        numerics, weight_indices = _inputs(batch, len(candidates[0].centers))
        result = batch.select(LEADING_COLUMNS)
        for index, candidate in enumerate(candidates):
            result = result.append_column(
                f"model_{index}",
                pa.array(_sigmoid(candidate.log_odds(numerics, weight_indices)[0])),
            )
        yield result


def loss_and_derivatives(
    candidates: Sequence[Candidate],
    groups: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's partial sums for all candidates: one row per nonzero ``cell``, in ``unpack`` order.

    ``groups`` maps each weight to its Hessian row. It is non-decreasing from one feature to the next, so only the
    upper triangle is filled.
    """
    hessian_dim = groups.max() + 1
    sums = np.zeros((len(candidates), cell_count(groups)))
    for batch in batches:
        numerics, weight_indices = _inputs(batch, len(candidates[0].centers))
        labels = batch["default_flag"].to_numpy()
        folds = batch["fold"].fill_null(-1).to_numpy()
        group_indices = groups[weight_indices]
        first, second = np.triu_indices(len(weight_indices))
        pair_indices = group_indices[first] * hessian_dim + group_indices[second]
        for candidate, candidate_sums in zip(candidates, sums):
            loss, gradient, diagonal, hessian = unpack(candidate_sums, groups)
            log_odds, dense = candidate.log_odds(numerics, weight_indices)
            prob = _sigmoid(log_odds)
            sample_weights = candidate.class_weights[labels] * (
                folds != candidate.held_out
            )
            sample_grad = sample_weights * (prob - labels)
            sample_hess = sample_weights * prob * (1 - prob)

            loss += sample_weights @ np.logaddexp(
                0, np.where(labels, -log_odds, log_odds)
            )
            gradient[: len(dense)] += dense @ sample_grad
            _scatter_add(gradient, weight_indices, sample_grad)
            _scatter_add(diagonal, weight_indices, sample_hess)
            weighted_dense = dense * sample_hess
            hessian[: len(dense), : len(dense)] += weighted_dense @ dense.T
            for hessian_row, values in zip(hessian, weighted_dense):
                _scatter_add(hessian_row, group_indices, values)
            _scatter_add(hessian.reshape(-1), pair_indices, sample_hess)
    cells = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch(
        {
            "cell": cells,
            **{f"model_{index}": total[cells] for index, total in enumerate(sums)},
        }
    )


def cell_count(groups: np.ndarray) -> int:
    return 1 + 2 * len(groups) + (groups.max() + 1) ** 2


def unpack(
    sums: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return views of one candidate's loss, gradient, Hessian diagonal for category weights, and grouped Hessian."""
    loss, gradient, diagonal, hessian = np.split(
        sums, [1, 1 + len(groups), 1 + 2 * len(groups)]
    )
    hessian_dim = round(len(hessian) ** 0.5)
    return loss, gradient, diagonal, hessian.reshape(hessian_dim, hessian_dim)


def _inputs(batch: pa.RecordBatch, numeric_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Extract the numeric features and the categories' weight indices, as arrays with one column per loan."""
    columns = [column.to_numpy() for column in batch.columns[len(LEADING_COLUMNS) :]]
    numerics = np.array(columns[:numeric_count], dtype=float).reshape(
        -1, batch.num_rows
    )
    positions = np.array(columns[numeric_count:], dtype=np.intp).reshape(
        -1, batch.num_rows
    )
    return numerics, positions + 1


def _scatter_add(totals: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    # Unpickled arrays carry copies of NumPy's dtypes, which make ``add.at`` use a code path that is ten times slower.
    values = values.view(np.float64)
    for index_row in indices.view(np.intp):
        np.add.at(totals, index_row, values)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))
