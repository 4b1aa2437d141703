"""The Adam optimiser (Kingma and Ba 2015)."""

from __future__ import annotations

import numpy as np

from warmtrace.session import pickle_module_by_value

pickle_module_by_value(__name__)

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


class Adam:
    """Updates a weight array in place. ``lr_scale`` is a scalar or per-weight learning rate multiplier."""

    def __init__(self, weights: np.ndarray, lr_scale: np.ndarray | float = 1.0) -> None:
        self.weights = weights
        self.shares = lr_scale
        self.steps = 0
        self.total = np.zeros_like(weights)
        self.squares = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one update. Each weight's change is roughly bounded by its scaled ``learning_rate``."""
        self.steps += 1
        # The offset keeps the moments of unused weights from decaying into subnormal numbers, which are very slow.
        buffer = gradient + _EPSILON**2
        self.total *= _MEAN_DECAY
        self.total += buffer
        self.squares *= _SQUARE_DECAY
        self.squares += np.square(buffer, out=buffer)
        # Moments are stored as decayed sums. These normalisers give bias-corrected means without an extra array pass.
        m_norm, v_norm = (
            (1 - decay**self.steps) / (1 - decay)
            for decay in (_MEAN_DECAY, _SQUARE_DECAY)
        )
        np.sqrt(self.squares, out=buffer)
        buffer += _EPSILON * v_norm**0.5
        np.divide(self.total, buffer, out=buffer)
        buffer *= self.shares
        buffer *= learning_rate * v_norm**0.5 / m_norm
        self.weights -= buffer
