"""Training utilities shared by this package's two small neural networks."""

from collections.abc import Callable, Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def optimize_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence],
    steps: int,
    rate: float,
) -> None:
    """Update `weights` in place using Adam, with a learning rate that decays linearly from `rate` to 0."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
