"""Adam optimiser for small models fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

# Decay rates for the gradient's first and second moments, as recommended by Kingma and Ba.
_BETA1 = 0.9
_BETA2 = 0.999


def adam_optimise(
    params: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update the parameters in place using Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, num_steps + 1):
        bias_correction = (1 - _BETA2**step) ** 0.5 / (1 - _BETA1**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / num_steps)
        for param, gradient, m, v in zip(
            params, gradient_fn(), first_moments, second_moments
        ):
            m += (1 - _BETA1) * (gradient - m)
            v += (1 - _BETA2) * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
