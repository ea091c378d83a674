"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated in flat arrays, and each forward-backward step is vectorised across all sequences.
With two labels, a message is a single number: the log odds of label 1.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from millrace.llm.batches import sizes_to_offsets


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF that scores ``features @ weights`` at each label 1 plus ``transitions[previous, next]`` per step."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        sizes: np.ndarray,
        penalty: float = 1.0,
    ) -> ChainCrf:
        """Fit to sequences of the given ``sizes`` by maximising the conditional likelihood with an L2 penalty."""
        targets = np.setdiff1d(np.arange(len(labels)), sizes_to_offsets(sizes))
        observed = np.append(
            labels @ features,
            np.bincount(2 * labels[targets - 1] + labels[targets], minlength=4),
        )

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(parameters[:-4], parameters[-4:].reshape(2, 2))
            log_partition, expected = model._expectations(features, sizes, targets)
            value = (
                log_partition
                - parameters @ observed
                + penalty * parameters @ parameters / 2
            )
            return value, expected - observed + penalty * parameters

        optimum = _minimise_lbfgs(loss, np.zeros(len(observed)))
        return cls(optimum[:-4], optimum[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at every position, using the forward-backward algorithm."""
        return _sigmoid(sum(self._messages(features, sizes)))

    def _messages(
        self, features: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the forward message, unary score and backward message at each position, as log odds."""
        unary = features @ self.weights
        offsets = sizes_to_offsets(sizes)
        forward, backward = np.zeros((2, len(unary)))
        fwd_idx = offsets[:-1]
        bwd_idx = offsets[1:] - 1
        remaining = sizes - 1
        while (active := remaining > 0).any():
            fwd_idx = fwd_idx[active] + 1
            bwd_idx = bwd_idx[active] - 1
            remaining = remaining[active] - 1
            forward[fwd_idx] = _propagate_log_odds(
                forward[fwd_idx - 1] + unary[fwd_idx - 1], self.transitions
            )
            backward[bwd_idx] = _propagate_log_odds(
                backward[bwd_idx + 1] + unary[bwd_idx + 1], self.transitions.T
            )
        return forward, unary, backward

    def _expectations(
        self, features: np.ndarray, sizes: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the log partition function and its gradient. ``targets`` lists the positions with a predecessor."""
        forward, unary, backward = self._messages(features, sizes)
        prev_odds = (forward + unary)[targets - 1]
        next_odds = (unary + backward)[targets]
        pairs = self.transitions.reshape(4, 1) + [
            np.zeros(len(targets)),
            next_odds,
            prev_odds,
            prev_odds + next_odds,
        ]
        pairs = np.exp(pairs - pairs.max(axis=0))
        step_log_norm = np.logaddexp(
            self.transitions[0, 0], prev_odds + self.transitions[1, 0]
        ).sum()
        final_log_norm = np.logaddexp(0, np.delete(forward + unary, targets - 1)).sum()
        expected = np.append(
            _sigmoid(forward + unary + backward) @ features,
            (pairs / pairs.sum(axis=0)).sum(axis=1),
        )
        return step_log_norm + final_log_norm, expected


def _propagate_log_odds(odds: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.logaddexp(scores[0, 1], odds + scores[1, 1]) - np.logaddexp(
        scores[0, 0], odds + scores[1, 0]
    )


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(odds / 2)) / 2


def _minimise_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimise a strictly convex ``loss``, which returns its value and gradient, using L-BFGS with backtracking."""
    value, gradient = loss(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / np.linalg.norm(gradient)
        for step, grad_diff in history:
            direction = direction + step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )
        while (trial := loss(x + direction))[0] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        if value - trial[0] < 1e-5 * value:
            return x + direction
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x
