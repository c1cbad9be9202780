"""Gradient descent for small models fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from perturbspark.runtime import register_module_by_value

register_module_by_value(__name__)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def sigmoid_column(value: Column) -> Column:
    """Compute the logistic function of a column without overflow."""
    return 0.5 + 0.5 * F.tanh(0.5 * value)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    n_steps: int,
    rate: float,
    constrain: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Run Adam (Kingma and Ba 2015) with linear learning rate decay, applying `constrain` after every step."""
    params = initial_params.astype(np.float64)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (first_moment / (1 - 0.9**step)) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        )
        params = constrain(params - rate * (1 - (step - 1) / n_steps) * direction)
    return params
