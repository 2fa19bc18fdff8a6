"""Noisy-OR model for multiple-instance learning, trained on bag-level labels.

Probabilities are represented as hazards, -log(1 - p), so that a noisy-OR reduces to a sum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Intercept of the logistic function for instance probabilities, which are rescaled to be 0 when there is no evidence.
INTERCEPT = -1.0
MIN_LEAK = 1e-4
# L1 regularization strength, in log-likelihood per unit of weight. It drives the weights of redundant features to 0.
L1_PENALTY = 0.5
NUM_ITERATIONS = 200
# Multiplicative updates never reach exactly 0, so weights below this threshold are set to 0.
MIN_WEIGHT = 1e-4


@dataclass(frozen=True)
class Bags:
    """Training data: bag labels, each instance's bag, and the instance and feature (cue) index of each occurrence."""

    labels: np.ndarray
    instance_bags: np.ndarray
    instances: np.ndarray
    cues: np.ndarray


def compute_hazards(evidence: np.ndarray) -> np.ndarray:
    """Compute each instance's hazard from the sum of its feature weights."""
    return np.logaddexp(0, INTERCEPT + evidence) - np.logaddexp(0, INTERCEPT)


def fit_noisy_or(bags: Bags, num_features: int) -> tuple[np.ndarray, float]:
    """Fit the feature weights and leak term by maximizing the L1-penalized log-likelihood.

    Each parameter's gradient is a contribution from the positive bags minus one from the negative bags and the penalty.
    As in expectation maximization, each iteration multiplies the parameter by the ratio of its responsibility to its
    exposure. This keeps it positive and has a fixed point exactly where the gradient is zero.
    """
    weights, leak = np.full(num_features, 0.05), 0.01
    instances, features = bags.instances, bags.cues
    for _ in range(NUM_ITERATIONS):
        evidence = np.bincount(instances, weights[features], len(bags.instance_bags))
        bag_hazards = leak + np.bincount(
            bags.instance_bags, compute_hazards(evidence), len(bags.labels)
        )
        label_ratios = bags.labels / -np.expm1(-bag_hazards)
        slopes = (1 / (1 + np.exp(-INTERCEPT - evidence)))[instances]
        responsibilities = np.bincount(
            features, slopes * label_ratios[bags.instance_bags[instances]], num_features
        )
        weights *= responsibilities / (
            np.bincount(features, slopes, num_features) + L1_PENALTY
        )
        weights[weights < MIN_WEIGHT] = 0
        leak = max(leak * label_ratios.mean(), MIN_LEAK)
        instances = instances[weights[features] > 0]
        features = features[weights[features] > 0]
    return weights, float(leak)
