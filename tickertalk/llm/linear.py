"""Shared utilities for linear models over hashed text features: a sparse matrix and an L1-regularised optimiser."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tickertalk.llm.batches import segment_sums


class Features(NamedTuple):
    """A sparse CSR matrix. Row i's `values` and column indices (`buckets`) span `bounds[i]` to `bounds[i + 1]`."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.buckets] * self.values, self.bounds)


def sparse_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    parameters: np.ndarray,
    learning_rates: np.ndarray | float,
    l1_penalties: np.ndarray | float,
    num_steps: int,
) -> np.ndarray:
    """Minimise a smooth loss with L1 regularisation, using Adam updates followed by soft thresholding.

    The penalties are annealed from 16 times their final value, so well-supported features are fitted before rare ones.
    """
    first_moment = second_moment = np.zeros(len(parameters))
    for step in range(1, num_steps + 1):
        grad = gradient_fn(parameters)
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        remaining = 1 - step / (num_steps + 1)
        penalty = l1_penalties * 16 ** max(2 * remaining - 1, 0)
        step_size = (
            learning_rates
            * min(1, 3 * remaining)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + penalty + 1e-9)
        )
        updated = parameters - step_size * first_moment / (1 - 0.8**step)
        parameters = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * penalty, 0
        )
    return parameters


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))
