"""The Adam optimiser (Kingma and Ba, 2015), for small models fitted on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np

_MOMENTUM = 0.9
_VARIANCE_DECAY = 0.99
_EPSILON = 1e-8


def minimise(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update the weights in place, with a learning rate that decays linearly to zero."""
    means, variances = ([np.zeros_like(weight) for weight in weights] for _ in range(2))
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - _VARIANCE_DECAY**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        for weight, gradient, mean, variance in zip(
            weights, gradient_fn(), means, variances
        ):
            mean += (1 - _MOMENTUM) * (gradient - mean)
            variance += (1 - _VARIANCE_DECAY) * (gradient**2 - variance)
            weight -= step_size * mean / (np.sqrt(variance) + _EPSILON)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
