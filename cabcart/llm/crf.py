"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

A labelling's score is the sum of the weighted features at positions labelled 1, plus ``coupling``
for each adjacent pair with equal labels. ``has_prev`` marks the positions that belong to the same
sequence as the previous position.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

# Prior log-odds of label 1.
_PRIOR = 2.0
_MAX_LOG_ODDS = 50.0
_LBFGS_HISTORY_SIZE = 20


class ChainCrf(NamedTuple):
    """CRF parameters: feature weights and the transition score for equal adjacent labels."""

    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        has_prev: np.ndarray,
        labels: np.ndarray,
        penalty: float = 0.1,
        iterations: int = 100,
    ) -> Self:
        """Fit the model by maximising the conditional log-likelihood with an L2 penalty."""
        # Optimising in whitened coordinates converges in far fewer iterations.
        gram_matrix = features.T @ features / 100 + penalty * np.eye(features.shape[1])
        basis = np.eye(len(gram_matrix) + 1) / np.sqrt(len(labels) / 100 + penalty)
        basis[:-1, :-1] = np.linalg.inv(np.linalg.cholesky(gram_matrix)).T
        agreements = np.count_nonzero(has_prev & (labels == np.roll(labels, 1)))

        def loss(point: np.ndarray) -> tuple[float, np.ndarray]:
            params = basis @ point
            posterior = _ForwardBackward(
                cls(params[:-1], params[-1]), features, has_prev
            )
            score = posterior.evidence @ labels + posterior.coupling * agreements
            weight_grad = (posterior.marginals() - labels) @ features
            gradient = (
                np.append(weight_grad, posterior.agreements() - agreements)
                + penalty * params
            )
            return (
                posterior.log_total() - score + penalty / 2 * params @ params,
                gradient @ basis,
            )

        params = basis @ _minimise(loss, np.zeros(len(basis)), iterations)
        return cls(params[:-1], float(params[-1]))

    def marginals(self, features: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        """Return each position's marginal probability of label 1, given its whole sequence."""
        return _ForwardBackward(self, features, has_prev).marginals()

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return each position's unary log-odds of label 1, ignoring its neighbours."""
        return np.clip(features @ self.weights + _PRIOR, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)


class _ForwardBackward:
    """Forward and backward messages as log-odds. Both include the position's unary score."""

    def __init__(self, model: ChainCrf, features: np.ndarray, has_prev: np.ndarray):
        self.evidence = model.evidence(features)
        self._linked = has_prev
        self.coupling = np.clip(model.coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        self._odds, self._stay = np.exp(self.evidence), np.exp(self.coupling * has_prev)
        self._forward = _propagate_messages(self._odds, self._stay)
        self._backward = _propagate_messages(
            self._odds[::-1], np.roll(self._stay[::-1], 1)
        )[::-1]

    def marginals(self) -> np.ndarray:
        return _sigmoid(self._forward + self._backward - self.evidence)

    def agreements(self) -> float:
        """Return the expected number of adjacent pairs with equal labels."""
        p_prev = _sigmoid(np.roll(self._forward, 1))
        p_curr = _sigmoid(self._backward)
        p_equal = p_prev * p_curr + (1 - p_prev) * (1 - p_curr)
        return (
            self._stay * p_equal / (self._stay * p_equal + (1 - p_equal))
        ) @ self._linked

    def log_total(self) -> float:
        """Return the log partition function."""
        p_prev = _sigmoid(np.roll(self._forward, 1))
        odds = self._odds
        self_transition = self._stay
        return np.log(
            (1 - p_prev) * (self_transition + odds)
            + p_prev * (1 + self_transition * odds)
        ).sum()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _propagate_messages(odds: np.ndarray, self_transition: np.ndarray) -> np.ndarray:
    """Compute the log-odds messages in one direction.

    Where ``self_transition`` is 1, the transition matrix has equal rows, so nothing carries over
    from the previous sequence.
    """
    transitions = np.array(
        [[self_transition, odds], [np.ones_like(odds), self_transition * odds]]
    )
    message_0, message_1 = _prefix_products(transitions).sum(axis=0)
    return np.log(message_1 / message_0)


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute prefix products along the last axis, up to scale, with a recursive pairwise scan."""

    def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        result = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        return result / result.sum(axis=(0, 1))

    count = matrices.shape[-1]
    products = matrices.copy()
    if count > 1:
        pairs = _prefix_products(multiply(matrices[..., :-1:2], matrices[..., 1::2]))
        products[..., 1::2] = pairs
        products[..., 2::2] = multiply(
            pairs[..., : (count - 1) // 2], matrices[..., 2::2]
        )
    return products


def _minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a convex loss using L-BFGS with a backtracking line search."""
    value, gradient = loss(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
        while (expected_decrease := -gradient @ step) > 1e-3:
            new_value, new_gradient = loss(point + step)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            return point
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point
